"""Named demo texts: listing and answering sample requests with any engine.

The demo texts form a fixed catalog (one row per name). They are audited once
with all three engines, giving at most 3 x |samples| result rows; that small,
fixed table is broadcast to the request stream, so a name asked for by a third
of all requests never concentrates in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE, count_lf, strip
from .corpus import Corpus
from .reports import Audits


def sample_names(demo_samples: DataFrame) -> DataFrame:
    return demo_samples.select(
        "sample_name", "engine", (count_lf(strip("code")) + 1).cast("int").alias("line_count")
    )


def sample_corpus(demo_samples: DataFrame, audit_patterns: DataFrame, severity_weights: DataFrame,
                  audit_keywords: DataFrame) -> Corpus:
    """The demo texts as a corpus; each text's id is a 64-bit hash of its (unique) name."""
    src = demo_samples.select(
        F.xxhash64("sample_name").alias("contract_id"), F.lit("demo").alias("project"),
        F.col("sample_name").alias("path"), "code",
        F.lit(None).cast("timestamp_ntz").alias("submitted_at"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )
    return Corpus(src, audit_patterns, severity_weights, audit_keywords)


def sample_results(demo_samples: DataFrame, audit_patterns: DataFrame, severity_weights: DataFrame,
                   audit_keywords: DataFrame) -> DataFrame:
    """sample_name, engine, score, findings for every demo text under every engine."""
    corpus = sample_corpus(demo_samples, audit_patterns, severity_weights, audit_keywords)
    a = Audits(corpus)
    counts = a.severity_summary().select("contract_id", "engine", F.col("total").alias("findings"))
    res = a.scores.join(counts, ["contract_id", "engine"]).select("contract_id", "engine", "score", "findings")
    names = demo_samples.select(F.xxhash64("sample_name").alias("contract_id"), "sample_name")
    return res.join(names, "contract_id").select("sample_name", "engine", "score", "findings")


def answer(requests: DataFrame, results: DataFrame) -> DataFrame:
    """One row per request: found, and the score / finding count of the named sample under the asked engine."""
    r = requests.dropDuplicates(["request_id"]).select("request_id", "sample_name", "engine")
    j = r.join(F.broadcast(results.withColumn("found", F.lit(True))), ["sample_name", "engine"], "left")
    return j.select(
        "request_id", "sample_name", "engine",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        F.col("score").cast("int"), F.col("findings").cast("long"),
    )


# Reference SQL (DuckDB) for sample_names.
SAMPLE_NAMES_SQL = f"""
SELECT sample_name, engine,
       CAST(length(trim(code, '{WHITESPACE}')) - length(replace(trim(code, '{WHITESPACE}'), chr(10), '')) + 1 AS INTEGER)
         AS line_count
FROM demo_samples
"""
