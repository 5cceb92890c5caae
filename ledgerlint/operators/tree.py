"""Compiler syntax trees flattened level by level, and the structural facts read from them.

A tree of unknown depth is flattened with a bounded loop over its levels:
each step explodes the JSON containers of the previous level
(``variant_explode`` on object members and array elements), emits the
children that are nodes (objects with a 'nodeType'), and writes the next
level with a reliable checkpoint so no step recomputes the ones before it.
The loop ends when a level is empty, so trees of any depth are flattened
completely. Each row carries what later rules need from its path: the
nearest node above it, the enclosing FunctionDefinition and whether the row
lies inside that function's body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..sources import compiler
from . import dual

CALL_MEMBERS = ["call", "send", "transfer", "delegatecall", "staticcall"]
VALUE_MEMBERS = ["call", "send", "transfer"]
STATE_LHS = ["IndexAccess", "MemberAccess", "Identifier"]


def _src_off(value: str = "value"):
    src = F.try_variant_get(F.col(value), "$.src", "string")
    return F.when(src.isNotNull(), F.split(src, ":").getItem(0).try_cast("bigint"))


def _attrs(value: str = "value"):
    """Node attributes read by the tree rules (NULL where they do not apply)."""
    v = F.col(value)

    def g(path: str, t: str = "string"):
        return F.try_variant_get(v, path, t)

    return [
        g("$.name").alias("name"),
        g("$.kind").alias("kind"),
        g("$.visibility").alias("visibility"),
        g("$.stateMutability").alias("state_mutability"),
        F.transform(g("$.modifiers", "array<variant>"),
                    lambda m: F.try_variant_get(m, "$.modifierName.name", "string")).alias("modifier_names"),
        F.transform(g("$.baseContracts", "array<variant>"),
                    lambda b: F.try_variant_get(b, "$.baseName.name", "string")).alias("base_names"),
        g("$.expression.nodeType").alias("expr_type"),
        g("$.expression.memberName").alias("expr_member"),
        # What a call with options (``f{value: x}``) is made on.
        g("$.expression.expression.nodeType").alias("options_type"),
        g("$.expression.expression.memberName").alias("options_member"),
        g("$.leftHandSide.nodeType").alias("lhs_type"),
    ]


def roots(runs: DataFrame) -> DataFrame:
    """One row per source's 'ast' root: contract_id, source_path, value."""
    spark = runs.sparkSession
    src = runs.select("contract_id", F.try_variant_get("out", "$.sources", "variant").alias("sources"))
    e = src.lateralJoin(spark.tvf.variant_explode(F.col("sources").outer()))
    r = e.select("contract_id", F.col("key").alias("source_path"), F.try_variant_get("value", "$.ast", "variant").alias("value"))
    return r.where(F.try_variant_get("value", "$.nodeType", "string").isNotNull())


def flatten(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """Every node of every tree: contract_id, source_path, node_path, node_type, depth, parent_type,
    member, src_off, parent_path, fn_path, in_body and the attributes of ``_attrs``."""
    session.ensure_checkpoint_dir(spark)
    r = roots(runs)
    root_type = F.try_variant_get("value", "$.nodeType", "string")
    level = r.select(
        "contract_id", "source_path", F.lit("").alias("path"), F.col("value").alias("v"),
        F.lit(1).alias("n_above"), root_type.alias("near_type"), F.lit("").alias("near_path"),
        F.lit(None).cast("string").alias("member"),
        F.when(root_type == "FunctionDefinition", F.lit("")).alias("fn_path"),
        F.lit(False).alias("in_body"),
    ).checkpoint(eager=True)
    nodes = [
        level.select(
            "contract_id", "source_path", F.col("path").alias("node_path"), F.col("near_type").alias("node_type"),
            F.lit(0).alias("depth"), F.lit(None).cast("string").alias("parent_type"), F.lit(None).cast("string").alias("member"),
            _src_off("v").alias("src_off"), F.lit(None).cast("string").alias("parent_path"), "fn_path", "in_body",
            *_attrs("v"),
        )
    ]
    while True:
        e = level.lateralJoin(spark.tvf.variant_explode(F.col("v").outer()))
        seg = F.coalesce(F.col("key"), F.col("pos").cast("string"))
        c_type = F.try_variant_get(F.col("value"), "$.nodeType", "string")
        child = e.select(
            level["contract_id"], level["source_path"],
            F.when(level["path"] == "", seg).otherwise(F.concat(level["path"], F.lit("/"), seg)).alias("path"),
            F.col("value"),
            c_type.alias("c_type"),
            level["n_above"].alias("p_above"), level["near_type"].alias("p_type"), level["near_path"].alias("p_path"),
            F.coalesce(F.col("key"), level["member"]).alias("member"),
            level["fn_path"].alias("p_fn"),
            (level["in_body"] | F.coalesce((level["path"] == level["fn_path"]) & (F.col("key") == "body"), F.lit(False)))
            .alias("p_in_body"),
        )
        child = child.select(
            "contract_id", "source_path", "path", "value", "c_type", "p_above", "p_type", "p_path", "member",
            F.when(F.col("c_type") == "FunctionDefinition", F.col("path")).otherwise(F.col("p_fn")).alias("fn_path"),
            F.when(F.col("c_type") == "FunctionDefinition", F.lit(False)).otherwise(F.col("p_in_body")).alias("in_body"),
        ).checkpoint(eager=True)
        if child.isEmpty():
            break
        nodes.append(
            child.where(F.col("c_type").isNotNull()).select(
                "contract_id", "source_path", F.col("path").alias("node_path"), F.col("c_type").alias("node_type"),
                F.col("p_above").alias("depth"), F.col("p_type").alias("parent_type"), "member",
                _src_off().alias("src_off"), F.col("p_path").alias("parent_path"), "fn_path", "in_body", *_attrs(),
            )
        )
        is_node = F.col("c_type").isNotNull()
        level = child.select(
            "contract_id", "source_path", "path", F.col("value").alias("v"),
            (F.col("p_above") + is_node.cast("int")).alias("n_above"),
            F.coalesce("c_type", "p_type").alias("near_type"),
            F.when(is_node, F.col("path")).otherwise(F.col("p_path")).alias("near_path"),
            "member", "fn_path", "in_body",
        )
    out = nodes[0]
    for n in nodes[1:]:
        out = out.unionByName(n)
    return out


def with_lines(df: DataFrame, code: DataFrame, off_col: str) -> DataFrame:
    """Add ``line``: 1 + LF bytes before byte offset ``off_col`` of the stored code (1 when unknown).

    ``code`` is a ``sources.compiler.stored_code`` table; see
    ``sources.compiler.with_lines`` for how offsets meet texts without
    shuffling the texts.
    """
    return compiler.with_lines(df, code, off_col)


def functions(nodes: DataFrame, code: DataFrame) -> DataFrame:
    fn = nodes.where((F.col("node_type") == "FunctionDefinition") & (F.col("parent_type") == "ContractDefinition"))
    ct = nodes.where(F.col("node_type") == "ContractDefinition").select(
        "contract_id", "source_path", F.col("node_path").alias("parent_path"),
        F.col("name").alias("contract_name"), F.coalesce("base_names", F.array()).alias("cbase"),
    )
    j = fn.join(ct, ["contract_id", "source_path", "parent_path"])
    name = F.when(F.coalesce(F.col("name"), F.lit("")) == "", F.col("kind")).otherwise(F.col("name"))
    j = j.select(
        "contract_id", "source_path", F.col("node_path").alias("fn_path"), "contract_name",
        F.col("cbase").alias("base_names"), name.alias("name"), "kind", "visibility",
        (F.col("state_mutability") == "payable").alias("payable"),
        F.coalesce(F.filter("modifier_names", lambda m: m.isNotNull()), F.array()).alias("modifiers"),
        "src_off", "parent_path",
    )
    return with_lines(j, code, "src_off")


def external_calls(nodes: DataFrame, fns: DataFrame, code: DataFrame) -> DataFrame:
    calls = nodes.where(
        F.col("in_body") & (F.col("node_type") == "FunctionCall") & (F.col("expr_type") == "MemberAccess")
        & F.col("expr_member").isin(*CALL_MEMBERS)
    ).select(
        "contract_id", "source_path", "fn_path", F.col("src_off").alias("call_off"),
        F.col("expr_member").alias("member_name"), F.col("expr_member").isin(*VALUE_MEMBERS).alias("has_value"),
    )
    calls = calls.join(fns.select("contract_id", "source_path", "fn_path"), ["contract_id", "source_path", "fn_path"], "left_semi")
    return with_lines(calls, code, "call_off")


def cei_assignments(nodes: DataFrame, calls: DataFrame, code: DataFrame) -> DataFrame:
    last = calls.groupBy("contract_id", "source_path", "fn_path").agg(F.max(F.coalesce("call_off", F.lit(0))).alias("last"))
    a = nodes.where(F.col("in_body") & (F.col("node_type") == "Assignment") & F.col("lhs_type").isin(*STATE_LHS)).select(
        "contract_id", "source_path", "fn_path", F.col("src_off").alias("assign_off"), "lhs_type"
    )
    j = a.join(last, ["contract_id", "source_path", "fn_path"]).where(F.coalesce(F.col("assign_off"), F.lit(0)) > F.col("last"))
    return with_lines(j.drop("last"), code, "assign_off")


def path_order(path: str):
    """Sort key of a node path in which list positions count as numbers."""
    return F.transform(F.split(path, "/"), lambda s: F.when(s.rlike(r"^\d+$"), F.lpad(s, 10, "0")).otherwise(s))


def contracts(nodes: DataFrame, code: DataFrame) -> DataFrame:
    """Contract definitions, also those without functions: contract_id, source_path, parent_path (their own), name, inherits, line."""
    found = nodes.where(F.col("node_type") == "ContractDefinition").select(
        "contract_id", "source_path", F.col("node_path").alias("parent_path"), "name",
        F.coalesce("base_names", F.array()).alias("inherits"), "src_off")
    return with_lines(found, code, "src_off").drop("src_off")


def cross_function(nodes: DataFrame, fns: DataFrame, code: DataFrame, lines: DataFrame) -> DataFrame:
    """Functions that make external calls and share state variables with others of their contract that do.

    A call with options counts like one without. ``lines`` (contract_id, line,
    _s) has the stripped lines of the stored texts. Columns: those of ``fns``
    and ``shared``, the text of the finding.
    """
    c = F.col
    direct = (c("expr_type") == "MemberAccess") & c("expr_member").isin(*CALL_MEMBERS)
    optioned = (c("expr_type") == "FunctionCallOptions") & (c("options_type") == "MemberAccess") & c("options_member").isin(*CALL_MEMBERS)
    function = ["contract_id", "source_path", "fn_path"]
    calls = nodes.where(c("in_body") & (c("node_type") == "FunctionCall") & (direct | optioned)).select(*function, "src_off")
    calls = with_lines(calls, code, "src_off").join(fns.select(*function, "parent_path"), function)
    callers = fns.withColumn("nr", F.array_contains("modifiers", "nonReentrant")).join(calls.select(*function).distinct(), function, "left_semi")
    definition = ["contract_id", "source_path", "parent_path"]
    said = calls.select(*definition, "fn_path", "line").unionByName(callers.select(*definition, "fn_path", "line")).distinct()
    declared = nodes.where((c("node_type") == "VariableDeclaration") & (c("parent_type") == "ContractDefinition") & (c("member") == "nodes")
                           & (c("name") != "")).groupBy("contract_id", "source_path", "parent_path").agg(F.collect_set("name").alias("state_vars"))
    return dual.sharing_functions(callers, said.join(lines, ["contract_id", "line"]), declared, definition, "fn_path")


def state_vars(nodes: DataFrame) -> DataFrame:
    sv = nodes.where((F.col("node_type") == "StateVariableDeclaration") & (F.col("parent_type") == "ContractDefinition")
                     & (F.col("member") == "nodes"))
    ct = nodes.where(F.col("node_type") == "ContractDefinition").select(
        "contract_id", "source_path", F.col("node_path").alias("parent_path"), F.col("name").alias("contract_name")
    )
    return sv.join(ct, ["contract_id", "source_path", "parent_path"]).select("contract_id", "contract_name", "name")
