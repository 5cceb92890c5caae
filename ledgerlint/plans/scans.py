"""Raw scan requests answered in bulk: read each body, audit its code with the engine asked, or say what is wrong."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session
from ..functions.json import json_string, whole_json
from ..functions.text import strip
from ..operators.scoring import SEVERITIES
from ..sources.submissions import EMPTY, NO_CODE
from . import line_audit
from .access_audit import AccessAudit
from .corpus import Corpus
from .dual_audit import DualAudit


class ScanAnswers:
    """Answers to ``requests`` (request_id, engine, body).

    A body is a JSON object with the source text under ``code``. Each distinct
    text is audited once by each engine that is asked about it, as a submission
    with the least of its request ids.
    """

    def __init__(self, requests: DataFrame, audit_patterns: DataFrame, severity_weights: DataFrame, audit_keywords: DataFrame):
        session.ensure_checkpoint_dir(requests.sparkSession)
        self.catalog = (audit_patterns, severity_weights, audit_keywords)
        code = json_string(whole_json("body"), "$.code")
        read = requests.select("request_id", "engine", code.alias("code")).select(
            "request_id", "engine", strip("code").alias("code"),
            F.when(F.col("code").isNull(), NO_CODE).when(strip("code") == "", EMPTY).alias("error"))
        self.read = read.withColumn("digest", F.sha2("code", 256)).dropDuplicates(["request_id"]).checkpoint()
        self.first = self.read.where("error is null").groupBy("engine", "digest").agg(F.min("request_id").alias("contract_id")).checkpoint()

    def _corpus(self, engine: str) -> Corpus:
        texts = self.read.join(self.first.where(F.col("engine") == engine).select(F.col("contract_id").alias("request_id")),
                               "request_id", "left_semi")
        time = F.lit(None).cast("timestamp_ntz")
        return Corpus(texts.select(
            F.col("request_id").alias("contract_id"), F.lit("request").alias("project"), F.lit("").alias("path"), "code",
            time.alias("submitted_at"), time.alias("received_at")), *self.catalog)

    @cached_property
    def audits(self) -> dict[str, tuple[Corpus, DataFrame, DataFrame, DataFrame]]:
        """For each engine its corpus, findings, scores and severity counts."""
        line, dual, access = self._corpus("line"), DualAudit(self._corpus("dual")), AccessAudit(self._corpus("access"))
        return {"line": (line, line_audit.audit_findings(line), line_audit.scores(line), line_audit.summary(line)),
                "dual": (dual.corpus, dual.findings, dual.scores, dual.summary()),
                "access": (access.corpus, access.findings, access.scores, access.summary())}

    def findings(self) -> DataFrame:
        """Findings of each answered request: request_id, engine, pattern_id, severity, line, snippet."""
        found = None
        for engine, (_, rows, _, _) in self.audits.items():
            part = rows.select("contract_id", F.lit(engine).alias("engine"), "pattern_id", "severity", "line", "snippet")
            found = part if found is None else found.unionByName(part)
        return self._asked().join(found, ["contract_id", "engine"]).drop("contract_id")

    def quarantine(self) -> DataFrame:
        """Rejected requests with the reason."""
        return self.read.where("error is not null").select("request_id", "engine", F.col("error").alias("reason"))

    def _asked(self) -> DataFrame:
        """Answerable requests with the submission that stands for their text."""
        return self.read.where("error is null").select("request_id", "engine", "digest").join(
            self.first, ["engine", "digest"]).drop("digest")

    def answers(self) -> DataFrame:
        """One row for each request: status 200 with score, severity counts and line count, or 400 with the error."""
        counts = [F.col(s).alias("error_count" if s == "error" else s) for s in SEVERITIES]
        results = None
        for engine, (corpus, _, scores, summary) in self.audits.items():
            part = summary.select("contract_id", "engine", *counts).join(scores.select("contract_id", "score"), "contract_id").join(
                corpus.contracts.select("contract_id", "line_count"), "contract_id")
            results = part if results is None else results.unionByName(part)
        columns = ["score", *["error_count" if s == "error" else s for s in SEVERITIES], "line_count"]
        good = self._asked().join(results, ["contract_id", "engine"]).select(
            "request_id", "engine", F.lit(200).alias("status"), F.lit(None).cast("string").alias("error"), *columns)
        bad = self.read.where("error is not null").select("request_id", "engine", F.lit(400).alias("status"), "error")
        return good.unionByName(bad, allowMissingColumns=True)
