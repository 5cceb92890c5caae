"""Validation of submitted texts: accepted rows and the quarantine of rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE, count_lf, strip

NO_CODE = "No code provided"
EMPTY = "Empty contract"


def validate(contract_sources: DataFrame) -> DataFrame:
    """One row per contract_id with the stripped text and a reject reason (NULL if accepted).

    Redelivered copies share a contract_id and are identical, so the
    de-duplication keeps any one of them. It is the only exchange that moves
    the texts: every later table is derived inside the partitions it creates
    (hash of contract_id), and copies of one submission are combined map-side
    before the shuffle, so a hot, often-redelivered id costs one row per task.
    Lines are counted before it, so that tables without texts don't move them.
    """
    code = F.col("code")
    stripped = strip(code)
    reason = F.when(code.isNull(), F.lit(NO_CODE)).when(stripped == "", F.lit(EMPTY))
    v = contract_sources.select(
        "contract_id", "project", "path", stripped.alias("code"),
        (count_lf(stripped) + 1).cast("int").alias("line_count"), "submitted_at", "received_at", reason.alias("reject_reason"),
    )
    return v.dropDuplicates(["contract_id"])


def accepted(validated: DataFrame) -> DataFrame:
    """Submissions with non-blank code; ``line_count`` = pieces of the text split on LF."""
    return validated.where(F.col("reject_reason").isNull()).select(
        "contract_id", "project", "path", "code", "line_count", "received_at", "submitted_at",
    )


def rejects(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNotNull()).select(
        "contract_id", F.col("reject_reason").alias("reason")
    )


# Reference SQL (DuckDB) for accepted_sources and submission_rejects.
_WS = WHITESPACE
ACCEPTED_SOURCES_SQL = f"""
WITH v AS (
  SELECT DISTINCT contract_id, project, path, trim(code, '{_WS}') AS code, received_at
  FROM contract_sources WHERE code IS NOT NULL
)
SELECT contract_id, project, path, code,
       CAST(length(code) - length(replace(code, chr(10), '')) + 1 AS INTEGER) AS line_count, received_at
FROM v WHERE code <> ''
"""
SUBMISSION_REJECTS_SQL = f"""
SELECT DISTINCT contract_id,
       CASE WHEN code IS NULL THEN '{NO_CODE}' ELSE '{EMPTY}' END AS reason
FROM contract_sources
WHERE code IS NULL OR trim(code, '{_WS}') = ''
"""
