"""Line engine: per-rule outputs, the batch audit, scores and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE
from ..operators import scoring
from .corpus import Corpus

RULE_COLUMNS = ["contract_id", "engine", "pattern_id", "severity", "line", "snippet"]


def rule_rows(corpus: Corpus, rule_no: int) -> DataFrame:
    """Findings of one line rule for both engines ('line' and the dual line layer)."""
    return corpus.line_layer.where(F.col("rule_no") == rule_no).select(*RULE_COLUMNS)


def line_findings(corpus: Corpus) -> DataFrame:
    """All line-layer findings in rule order with their position ``ord`` per text and engine."""
    f = corpus.line_layer
    w = Window.partitionBy("contract_id", "engine").orderBy("rule_no", "line")
    return f.select(*RULE_COLUMNS, "rule_no", F.row_number().over(w).cast("int").alias("ord"))


def audit_findings(corpus: Corpus) -> DataFrame:
    """Line-engine findings of every accepted text (one row per finding)."""
    f = corpus.line_layer.where(F.col("engine") == "line")
    return f.select("contract_id", "pattern_id", "severity", "line", "snippet", "name", "description", "rule_no")


def audit(corpus: Corpus) -> DataFrame:
    return audit_findings(corpus).drop("rule_no")


def scores(corpus: Corpus) -> DataFrame:
    """Score, guard flag and risk label per accepted text."""
    bonus = corpus.guards.select("contract_id", F.col("guarded").alias("bonus"))
    s = scoring.score(corpus.contracts, audit_findings(corpus), corpus.weights, "line", bonus)
    return s.select("contract_id", "score", F.col("bonus").alias("guarded"), scoring.risk_label().alias("risk_label"))


def summary(corpus: Corpus) -> DataFrame:
    return scoring.summary(corpus.contracts, audit_findings(corpus), "line")


def text_reuse(corpus: Corpus) -> DataFrame:
    """Texts that several submissions share, with how many ids and projects have each, and its score.

    Texts are compared by their SHA-256, so none is shuffled.
    """
    digests = corpus.texts.select("contract_id", F.sha2("code", 256).alias("digest"))
    shared = digests.join(corpus.contracts, "contract_id").groupBy("digest").agg(
        F.min("contract_id").alias("first_id"), F.count("*").alias("ids"), F.countDistinct("project").alias("projects"),
        F.min("received_at").alias("first_received")).where("ids > 1")
    scored = scores(corpus).select(F.col("contract_id").alias("first_id"), "score", "risk_label")
    return shared.drop("digest").join(scored, "first_id")


def range_join_check(corpus: Corpus) -> DataFrame:
    """Call-before-update hits by an explicit range join of value-call lines with update_v1 lines.

    Each call line expands to its ten candidate lines (c+1 .. c+10), which
    turns the range predicate into an equi-join on (contract_id, line).
    """
    cl = corpus.line_facts
    calls = cl.where("call_with_value").select(
        "contract_id", F.col("line_no").alias("call_line"),
        F.explode(F.sequence(F.col("line_no") + 1, F.col("line_no") + 10)).alias("u"),
    )
    ups = cl.where("update_v1").select("contract_id", F.col("line_no").alias("u"))
    j = calls.join(ups, ["contract_id", "u"])
    return j.groupBy("contract_id", "call_line").agg(
        F.min("u").cast("int").alias("first_update"), F.count("*").cast("int").alias("updates")
    )


def _line_rule_sql(regex: str, pattern_line: str, pattern_dual: str) -> str:
    ws = WHITESPACE
    return f"""
WITH a AS (
  SELECT DISTINCT contract_id, trim(code, '{ws}') AS code FROM contract_sources
  WHERE code IS NOT NULL AND trim(code, '{ws}') <> ''
),
l AS (
  SELECT contract_id, unnest(string_split(code, chr(10))) AS raw,
         generate_subscripts(string_split(code, chr(10)), 1) AS line_no
  FROM a
),
e AS (SELECT * FROM (VALUES ('line', '{pattern_line}'), ('dual', '{pattern_dual}')) t(engine, pattern_id)),
p AS (SELECT DISTINCT engine, pattern_id, severity FROM audit_patterns)
SELECT l.contract_id, e.engine, e.pattern_id, p.severity, CAST(l.line_no AS INTEGER) AS line,
       trim(l.raw, '{ws}') AS snippet
FROM l CROSS JOIN e JOIN p ON p.engine = e.engine AND p.pattern_id = e.pattern_id
WHERE regexp_matches(l.raw, '{regex}')
"""


# Reference SQL (DuckDB) for the send/transfer and delegatecall line rules.
SEND_TRANSFER_LINES_SQL = _line_rule_sql(r"\.(send|transfer)\s*\(", "send_transfer", "send_transfer")
DELEGATECALL_LINES_SQL = _line_rule_sql(r"\.delegatecall\s*\(", "delegatecall", "delegatecall_usage")
