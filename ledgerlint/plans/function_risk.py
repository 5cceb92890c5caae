"""Weaknesses by the function they are in, and function bodies with a late update that projects share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE
from . import line_audit
from .dual_audit import DualAudit
from .reports import Audits

#: Functions and lines meet in blocks of this many lines.
BLOCK_LINES = 64


def innermost(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """The last-starting function around each line: contract_id, line, fn_no; lines outside all functions are left out.

    ``lines`` has distinct (contract_id, line), ``spans`` has contract_id,
    fn_no, first_line and last_line, both included. A line meets only the
    functions that touch its block of ``BLOCK_LINES`` lines.
    """
    block = lambda line: F.floor(F.col(line) / BLOCK_LINES)
    blocks = spans.select("contract_id", "fn_no", "first_line", "last_line",
                          F.explode(F.sequence(block("first_line"), block("last_line"))).alias("block"))
    met = lines.withColumn("block", block("line")).join(blocks, ["contract_id", "block"])
    return met.where("line between first_line and last_line").groupBy("contract_id", "line").agg(F.max("fn_no").alias("fn_no"))


def function_spans(audits: Audits) -> DataFrame:
    """First and last line of each function; one whose body never closes reaches to the end of the text."""
    c = audits.corpus
    f = audits.access.functions.select("contract_id", "fn_no", "name", F.col("line").alias("first_line"), "close_line")
    f = f.join(c.contracts.select("contract_id", "line_count"), "contract_id")
    return f.select("contract_id", "fn_no", "name", "first_line", F.coalesce("close_line", "line_count").alias("last_line"))


def function_risk(audits: Audits) -> DataFrame:
    """Weaknesses of the line and access engines by the innermost function around them.

    Row ``fn_no`` 0 of a text has those outside all functions. ``points`` is what they cost in the scores.
    """
    c = audits.corpus
    found = [f.select("contract_id", F.lit(e).alias("engine"), "pattern_id", "severity", "line")
             for e, f in (("line", line_audit.audit_findings(c)), ("access", audits.access.findings))]
    weak = c.patterns.where("polarity = 'negative'").select("engine", "pattern_id")
    weaknesses = c.keep(found[0].unionByName(found[1]).join(weak, ["engine", "pattern_id"], "left_semi")
                        .join(c.weights, ["engine", "severity"], "left"))
    spans = c.keep(function_spans(audits))
    owner = innermost(weaknesses.select("contract_id", "line").distinct(), spans)
    counted = weaknesses.join(owner, ["contract_id", "line"], "left").groupBy(
        "contract_id", F.coalesce("fn_no", F.lit(0)).alias("fn_no")).agg(
        F.count("*").alias("findings"), F.array_sort(F.collect_set("pattern_id")).alias("patterns"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points"))
    return counted.join(spans, ["contract_id", "fn_no"], "left").select(
        "contract_id", "fn_no", "name", "first_line", "last_line", "findings", "patterns", "points")


def copied_weak_functions(audit: DualAudit) -> DataFrame:
    """Bodies that update state after an external call and are in the current files of two projects or more.

    Bodies count as equal when they differ in white space and comments only,
    and are compared by their SHA-256. Each is known by its first copy.
    """
    c = audit.corpus
    newest = c.contracts.groupBy("project", "path").agg(F.max(F.struct("received_at", "contract_id")).alias("v"))
    current = newest.select("project", F.col("v.contract_id").alias("contract_id"))
    key = ["contract_id", "def_no", "fn_no"]
    late = audit.functions.join(audit.updates_after_call.select(*key).distinct(), key, "left_semi")
    body = F.sha2(F.translate("fbody", WHITESPACE, ""), 256).alias("body")
    by_file = late.select(*key, "name", "line", body).join(current, "contract_id").groupBy("body", "project", "contract_id").agg(
        F.min(F.struct(*key, "name", "line")).alias("first"), F.count("*").alias("copies"))
    by_project = by_file.groupBy("body", "project").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies"), F.count("*").alias("files"))
    shared = by_project.groupBy("body").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies"), F.sum("files").alias("files"), F.count("*").alias("projects"))
    return shared.where("projects > 1").select("first.*", "copies", "files", "projects")
