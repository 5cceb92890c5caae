"""Fixed dimension tables: rule catalog, keyword sets and severity weights.

These tables are fixed in size (31 patterns, 52 keywords, 17 weights) and do
not grow with the corpus, which is what makes broadcasting them safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENGINES = ("line", "dual", "access")

# Patterns that report a protection being present rather than a weakness.
POSITIVE_PATTERNS = ("reentrancy_guard_present", "modifier_present", "openzeppelin_ownable")


def patterns(audit_patterns: DataFrame) -> DataFrame:
    """De-duplicated catalog: engine, pattern_id, name, severity, description, fix, ref, polarity."""
    return F.broadcast(
        audit_patterns.select("engine", "pattern_id", "name", "severity", "description", "fix", "ref", "polarity")
        .dropDuplicates(["engine", "pattern_id"])
    )


def keywords(audit_keywords: DataFrame, set_name: str) -> DataFrame:
    """Distinct lower-case names of one keyword set, as ``name_lower``."""
    return F.broadcast(
        audit_keywords.where(F.col("set_name") == set_name)
        .select(F.lower("keyword").alias("name_lower"))
        .distinct()
    )


def weights(severity_weights: DataFrame) -> DataFrame:
    return F.broadcast(
        severity_weights.select("engine", "severity", F.col("points").cast("int").alias("points"))
        .dropDuplicates(["engine", "severity"])
    )


def with_catalog(findings: DataFrame, catalog: DataFrame, engine: str | None = None) -> DataFrame:
    """Attach severity, name, description, fix and ref; an id missing from the catalog fails the job."""
    cat = catalog if engine is None else catalog.where(F.col("engine") == engine).drop("engine")
    keys = ["engine", "pattern_id"] if engine is None else ["pattern_id"]
    j = findings.join(cat, keys, "left")
    missing = F.raise_error(F.concat(F.lit("pattern id not in the catalog: "), F.col("pattern_id")))
    return j.withColumn("severity", F.when(F.col("name").isNull(), missing).otherwise(F.col("severity")))
