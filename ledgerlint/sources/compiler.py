"""Ingest of compiler standard-JSON output: parse, quarantine, latest run, issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import session
from ..functions.text import utf8_lf_before

UNREADABLE = "unreadable output"
ORPHANED = "orphaned contract id"


def _variant(json: str) -> Column:
    """JSON text as VARIANT at any depth of nesting; NULL where it is not valid JSON."""
    return F.from_json(json, "variant", {"maxNestingDepth": str(2**31 - 1)})


def _parsed(compiler_outputs: DataFrame) -> DataFrame:
    j = F.col("output_json")
    readable = j.isNotNull() & _variant("output_json").isNotNull() & j.rlike(r"^\s*\{")
    return compiler_outputs.select(
        "output_id", "contract_id", "compiler_version", "compiled_at", "output_json",
        F.coalesce(readable, F.lit(False)).alias("readable"),
    )


def _known(contract_sources: DataFrame) -> DataFrame:
    return contract_sources.select("contract_id").distinct()


def quarantine(compiler_outputs: DataFrame, contract_sources: DataFrame) -> DataFrame:
    """Runs that cannot be used: NULL / invalid / non-object JSON, or no such submission."""
    p = _parsed(compiler_outputs)
    bad = p.where(~F.col("readable")).select("output_id", "contract_id", F.lit(UNREADABLE).alias("reason"))
    orphan = p.where("readable").join(_known(contract_sources), "contract_id", "left_anti").select(
        "output_id", "contract_id", F.lit(ORPHANED).alias("reason")
    )
    return bad.unionByName(orphan)


def latest_runs(compiler_outputs: DataFrame, contract_sources: DataFrame) -> DataFrame:
    """The newest readable run per known contract_id (ties: larger output_id), output parsed as VARIANT.

    ``max_by`` is combined map-side, so a contract compiled very many times
    sends one candidate per task to the reducer.
    """
    p = _parsed(compiler_outputs).where("readable").join(_known(contract_sources), "contract_id", "left_semi")
    best = p.groupBy("contract_id").agg(
        F.max_by(F.struct("output_id", "compiled_at", "compiler_version", "output_json"),
                 F.struct("compiled_at", "output_id")).alias("r")
    )
    return best.select(
        "contract_id", "r.output_id", "r.compiled_at", "r.compiler_version", _variant("r.output_json").alias("out"),
    )


def stored_code(contract_sources: DataFrame) -> DataFrame:
    """contract_id and the code exactly as stored (not stripped), one row per
    delivered copy (copies are identical); byte offsets refer to it."""
    return contract_sources.select("contract_id", "code").where(F.col("code").isNotNull())


def with_lines(df: DataFrame, code: DataFrame, off_col: str, out: str = "line") -> DataFrame:
    """Add ``out``: 1 + LF bytes before byte offset ``off_col`` of the stored text (1 when unknown).

    The distinct (contract_id, offset) pairs meet the texts on contract_id,
    once for each submission however often it was delivered. ``df`` is
    checkpointed first, so joining the lines back does not compute it twice.
    """
    df = session.checkpoint_keeping_partitioning(df)
    pairs = df.where(F.col("contract_id").isNotNull() & F.col(off_col).isNotNull()).select(
        "contract_id", F.col(off_col).alias("_off")
    ).distinct()
    m = code.dropDuplicates(["contract_id"]).join(pairs, "contract_id")
    located = m.select(
        "contract_id", F.col("_off").alias(off_col), utf8_lf_before("code", "_off").alias("_line")
    )
    j = df.join(located, ["contract_id", off_col], "left")
    line = F.coalesce(F.col("_line"), F.lit(1)).cast("int").alias(out)
    return j.select(*[c for c in df.columns if c != out], line)


def issues(runs: DataFrame, contract_sources: DataFrame) -> DataFrame:
    """One row per errors[] entry of each kept run: severity, message and 1-based line."""
    e = runs.select(
        "contract_id", "output_id",
        F.posexplode(F.try_variant_get("out", "$.errors", "array<variant>")).alias("k", "e"),
    )
    e = e.select(
        "contract_id", "output_id", (F.col("k") + 1).cast("int").alias("entry_no"),
        F.lower(F.try_variant_get("e", "$.severity", "string")).alias("severity"),
        F.try_variant_get("e", "$.message", "string").alias("message"),
        F.try_variant_get("e", "$.sourceLocation.start", "bigint").alias("start"),
    )
    j = with_lines(e, stored_code(contract_sources), "start")
    return j.select("contract_id", "output_id", "entry_no", "severity", "message", "line")
