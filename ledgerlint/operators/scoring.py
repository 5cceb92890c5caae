"""Severity summaries, 0-100 scores, labels and report ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEVERITIES = ("critical", "high", "medium", "low", "info", "warning", "error")

# Report order of severities (most severe first).
SEVERITY_RANK = {"critical": 0, "error": 0, "high": 1, "medium": 2, "low": 3, "warning": 4, "info": 5}


def severity_rank(sev: str = "severity"):
    expr = F.lit(9)
    for name, rank in sorted(SEVERITY_RANK.items(), key=lambda kv: -kv[1]):
        expr = F.when(F.col(sev) == name, F.lit(rank)).otherwise(expr)
    return expr


def summary(contracts: DataFrame, findings: DataFrame, engine: str) -> DataFrame:
    """Zero-filled severity counts per contract (one row per contract, also with no finding).

    ``contracts`` holds contract_id; ``findings`` holds contract_id and
    severity. Both are partitioned on contract_id, so the aggregate and the
    left join reuse that partitioning.
    """
    counts = findings.groupBy("contract_id").agg(
        *[F.count(F.when(F.col("severity") == s, 1)).alias(s) for s in SEVERITIES]
    )
    j = contracts.select("contract_id").join(counts, "contract_id", "left")
    cols = [F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in SEVERITIES]
    out = j.select("contract_id", F.lit(engine).alias("engine"), *cols)
    return out.withColumn("total", sum((F.col(s) for s in SEVERITIES), F.lit(0)).cast("long"))


def score(contracts: DataFrame, findings: DataFrame, weights: DataFrame, engine: str, bonus: DataFrame) -> DataFrame:
    """100 minus the engine's points per finding, plus 10 when ``bonus`` holds, clamped to 0..100.

    ``bonus`` has contract_id and a boolean column ``bonus``. Weights come
    from the (broadcast) weight table; severities without a weight count 0.
    """
    w = weights.where(F.col("engine") == engine).select("severity", "points")
    pts = findings.join(w, "severity", "left").groupBy("contract_id").agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0))).alias("deduct")
    )
    j = contracts.select("contract_id").join(pts, "contract_id", "left").join(bonus, "contract_id", "left")
    b = F.coalesce(F.col("bonus"), F.lit(False))
    raw = F.lit(100) - F.coalesce(F.col("deduct"), F.lit(0)) + F.when(b, 10).otherwise(0)
    return j.select("contract_id", F.greatest(F.lit(0), F.least(F.lit(100), raw)).cast("int").alias("score"), b.alias("bonus"))


def risk_label(score_col: str = "score"):
    s = F.col(score_col)
    return (
        F.when(s >= 80, "LOW RISK").when(s >= 60, "MODERATE RISK").when(s >= 40, "HIGH RISK").otherwise("CRITICAL RISK")
    )


def protection_label(score_col: str = "score"):
    s = F.col(score_col)
    return (
        F.when(s >= 80, "WELL PROTECTED").when(s >= 60, "PARTIALLY PROTECTED")
        .when(s >= 40, "POORLY PROTECTED").otherwise("UNPROTECTED")
    )


def dedupe(findings: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row per ``keys`` in ``order``.

    The window is partitioned on keys that start with contract_id, which the
    findings are already partitioned on, so this is a local sort, not a shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return findings.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
