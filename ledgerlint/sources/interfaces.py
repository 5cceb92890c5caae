"""The compiler's interfaces of contracts: quarantine, and functions with their full signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import whole_json
from ..session import ensure_checkpoint_dir
from .compiler import ORPHANED

UNREADABLE = "unreadable interface"
#: Comes after every place in a list of inputs.
AFTER_ALL = 2**31 - 1


def parsed(contract_interfaces: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each interface with its ``entries`` and, where it can't be used, the ``reason``.

    ``accepted`` has the contract_id of every submission that was taken in.
    """
    entries = F.try_variant_get(whole_json("abi_json"), "$", "array<variant>")
    known = accepted.select("contract_id").distinct().withColumn("known", F.lit(True))
    rows = contract_interfaces.select("interface_id", "contract_id", "contract_name", entries.alias("entries"))
    reason = F.when(F.col("entries").isNull(), UNREADABLE).when(F.col("known").isNull(), ORPHANED)
    return rows.join(known, "contract_id", "left").withColumn("reason", reason).drop("known")


def quarantine(interfaces: DataFrame) -> DataFrame:
    return interfaces.where("reason is not null").select("interface_id", "contract_id", "reason")


def signatures(interfaces: DataFrame) -> DataFrame:
    """Functions of the usable interfaces: contract_id, contract_name, name, signature, changes_state.

    Inputs are opened one level of tuples at a time, and every type or bracket
    keeps its place, a list of positions from the outermost input inwards. In
    the order of places they read as the signature.
    """
    ensure_checkpoint_dir(interfaces.sparkSession)
    entry = interfaces.where("reason is null").select(
        "interface_id", "contract_id", "contract_name", F.posexplode("entries").alias("entry_no", "entry"))
    text = lambda path: F.try_variant_get("entry", path, "string")
    functions = entry.where(text("$.type") == "function").select(
        "interface_id", "entry_no", "contract_id", "contract_name", F.coalesce(text("$.name"), F.lit("")).alias("name"),
        F.coalesce(text("$.stateMutability").isin("nonpayable", "payable"), F.lit(False)).alias("changes_state"),
        F.try_variant_get("entry", "$.inputs", "array<variant>").alias("inputs"))
    key = ["interface_id", "entry_no"]

    nodes = functions.select(*key, F.array().cast("array<int>").alias("outer"), F.posexplode("inputs").alias("at", "node"))
    parts = None
    while True:
        node = nodes.select(
            *key, F.concat("outer", F.array("at")).alias("place"), F.when(F.col("at") > 0, ",").otherwise("").alias("comma"),
            F.coalesce(F.try_variant_get("node", "$.type", "string"), F.lit("")).alias("type"),
            F.try_variant_get("node", "$.components", "array<variant>").alias("components")).checkpoint()
        is_tuple = F.col("type").startswith("tuple")
        opened = F.struct("place", F.concat("comma", F.when(is_tuple, "(").otherwise(F.col("type"))).alias("text"))
        closed = F.struct(F.concat("place", F.array(F.lit(AFTER_ALL))).alias("place"),
                          F.concat(F.lit(")"), F.substring("type", len("tuple") + 1, AFTER_ALL)).alias("text"))
        level = node.select(*key, F.explode(F.when(is_tuple, F.array(opened, closed)).otherwise(F.array(opened))).alias("part"))
        parts = level if parts is None else parts.unionByName(level)
        inner = node.where(is_tuple & (F.size("components") > 0))
        if inner.isEmpty():
            break
        nodes = inner.select(*key, F.col("place").alias("outer"), F.posexplode("components").alias("at", "node"))

    inputs = parts.groupBy(*key).agg(F.array_join(F.array_sort(F.collect_list("part")).getField("text"), "").alias("types"))
    signature = F.concat("name", F.lit("("), F.coalesce("types", F.lit("")), F.lit(")")).alias("signature")
    return functions.drop("inputs").join(inputs, key, "left").select(
        "contract_id", "contract_name", "name", signature, "changes_state")


def unseen_entry_points(signed: DataFrame, definitions: DataFrame, functions: DataFrame) -> DataFrame:
    """Signatures whose function the text parser has not found, by name, in the contract of that name."""
    seen = functions.select("contract_id", "def_no", "name").join(
        definitions.select("contract_id", "def_no", F.col("name").alias("contract_name")), ["contract_id", "def_no"])
    unseen = signed.join(seen, ["contract_id", "contract_name", "name"], "left_anti")
    return unseen.groupBy("contract_id", "contract_name", "signature").agg(F.max("changes_state").alias("changes_state"))
