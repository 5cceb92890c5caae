"""Corpus-level reports over the findings and scores of all three engines."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators import scoring
from ..sources.catalog import ENGINES, POSITIVE_PATTERNS
from . import line_audit
from .access_audit import AccessAudit
from .corpus import Corpus
from .dual_audit import DualAudit

# Patterns of the line engine and the dual engine's name for the same rule.
SAME_RULE = {
    "raw_call": "raw_call_no_guard",
    "loop_external": "loop_external_call",
    "delegatecall": "delegatecall_usage",
    "fallback_logic": "complex_fallback",
}


def _without_counterpart(own: str, other: str, names: dict[str, str]) -> Column:
    """The pattern ids in ``own`` that ``other`` has neither under the same id nor under that of ``names``."""
    renamed = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.array_sort(F.filter(own, lambda p: ~F.array_contains(other, p)
                                 & ~F.coalesce(F.array_contains(other, F.try_element_at(renamed, p)), F.lit(False))))


class Audits:
    """The three audits of one corpus, sharing its tables."""

    def __init__(self, corpus: Corpus):
        self.corpus = corpus
        self.dual = DualAudit(corpus)
        self.access = AccessAudit(corpus)

    @cached_property
    def findings(self) -> DataFrame:
        """Every engine's de-duplicated findings with report-order keys.

        Columns: contract_id, engine, pattern_id, severity, line, snippet,
        source, message, src_rank, rule_no.
        """
        ln = line_audit.audit_findings(self.corpus).select(
            "contract_id", F.lit("line").alias("engine"), "pattern_id", "severity", "line", "snippet",
            F.lit("regex").alias("source"), F.lit("").alias("message"), F.lit(0).alias("src_rank"), "rule_no",
        )
        du = self.dual.findings.select(
            "contract_id", F.lit("dual").alias("engine"), "pattern_id", "severity", "line", "snippet",
            "source", "message", "src_rank", "rule_no",
        )
        ac = self.access.findings.select(
            "contract_id", F.lit("access").alias("engine"), "pattern_id", "severity", "line", "snippet",
            F.lit("auditor").alias("source"), F.lit("").alias("message"), F.lit(0).alias("src_rank"), "rule_no",
        )
        return self.corpus.keep(ln.unionByName(du).unionByName(ac))

    @cached_property
    def scores(self) -> DataFrame:
        """contract_id, engine, score, label."""
        ls = line_audit.scores(self.corpus).select("contract_id", F.lit("line").alias("engine"), "score", F.col("risk_label").alias("label"))
        ds = self.dual.scores.select("contract_id", F.lit("dual").alias("engine"), "score", F.col("risk_label").alias("label"))
        acs = self.access.scores.select("contract_id", F.lit("access").alias("engine"), "score", F.col("protection_label").alias("label"))
        return self.corpus.keep(ls.unionByName(ds).unionByName(acs))

    def severity_summary(self) -> DataFrame:
        c = self.corpus
        parts = [
            scoring.summary(c.contracts, self.findings.where(F.col("engine") == e), e) for e in ENGINES
        ]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def corpus_report(self) -> DataFrame:
        """Findings and affected contracts per (engine, severity, pattern_id) with rollup subtotals."""
        return self.findings.rollup("engine", "severity", "pattern_id").agg(
            F.count("*").alias("findings"), F.countDistinct("contract_id").alias("contracts")
        )

    def findings_report_order(self) -> DataFrame:
        w = Window.partitionBy("contract_id", "engine").orderBy(
            scoring.severity_rank(), "src_rank", "rule_no", "line", "pattern_id", "message"
        )
        return self.findings.select(
            "contract_id", "engine", F.row_number().over(w).cast("int").alias("pos"), "pattern_id", "severity", "line"
        )

    def detected_patterns(self) -> DataFrame:
        g = self.findings.groupBy("contract_id", "engine").agg(F.array_sort(F.collect_set("pattern_id")).alias("patterns"))
        return g.select("contract_id", "engine", "patterns", F.size("patterns").cast("int").alias("n_patterns"))

    def _per_engine_contracts(self) -> DataFrame:
        """Every accepted contract once per engine."""
        return self.corpus.contracts.select("contract_id", F.explode(F.array(*[F.lit(e) for e in ENGINES])).alias("engine"))

    def pattern_checklist(self) -> DataFrame:
        """Every accepted contract x every catalog pattern of each engine, with its status.

        The catalog side is a fixed 31-row broadcast table joined on engine;
        the found flags join back on keys led by contract_id.
        """
        pats = self.corpus.patterns.select("engine", "pattern_id")
        grid = self._per_engine_contracts().join(pats, "engine")
        found = self.findings.select("contract_id", "engine", "pattern_id").distinct().withColumn("found", F.lit(True))
        j = grid.join(found, ["contract_id", "engine", "pattern_id"], "left")
        found_col = F.coalesce(F.col("found"), F.lit(False))
        any_found = F.max(found_col.cast("int")).over(Window.partitionBy("contract_id", "engine"))
        positive = F.col("pattern_id").isin(*POSITIVE_PATTERNS)
        status = (
            F.when(any_found == 0, "PENDING")
            .when(positive, F.when(found_col, "FOUND").otherwise("ABSENT"))
            .otherwise(F.when(found_col, "DETECTED").otherwise("CLEAN"))
        )
        return j.select("contract_id", "engine", "pattern_id", found_col.alias("found"), status.alias("status"))

    def pattern_prevalence(self) -> DataFrame:
        pats = self.corpus.patterns.select("engine", "pattern_id")
        hit = self.findings.groupBy("engine", "pattern_id").agg(F.countDistinct("contract_id").alias("contracts"))
        audited = self._per_engine_contracts().groupBy("engine").agg(F.count("*").alias("audited"))
        j = pats.join(hit, ["engine", "pattern_id"], "left").join(audited, "engine", "left")
        n = F.coalesce(F.col("contracts"), F.lit(0)).cast("long")
        a = F.coalesce(F.col("audited"), F.lit(0)).cast("long")
        return j.select(
            "engine", "pattern_id", n.alias("contracts"), a.alias("audited"),
            F.when(a > 0, n / a).otherwise(F.lit(0.0)).cast("double").alias("share"),
        )

    def label_distribution(self) -> DataFrame:
        """Count, mean, min, max and exact lower median score per engine and label.

        The median comes from a (score -> count) histogram per label, which
        has at most 101 entries whatever the corpus size.
        """
        s = self.scores
        hist = s.groupBy("engine", "label", "score").agg(F.count("*").alias("n"))
        w = Window.partitionBy("engine", "label").orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        tot = Window.partitionBy("engine", "label")
        hist = hist.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(tot))
        # Lower middle of n sorted values: the value at 1-based rank floor((n + 1) / 2).
        med = hist.where(F.col("cum") >= F.floor((F.col("total") + 1) / 2)).groupBy("engine", "label").agg(
            F.min("score").alias("median_score")
        )
        stats = s.groupBy("engine", "label").agg(
            F.count("*").alias("contracts"), F.avg("score").alias("avg_score"),
            F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        )
        return stats.join(med, ["engine", "label"]).select(
            "engine", "label", F.col("contracts").cast("long"), F.col("avg_score").cast("double"),
            F.col("min_score").cast("int"), F.col("max_score").cast("int"), F.col("median_score").cast("int"),
        )

    def score_quantiles_approx(self) -> DataFrame:
        qs = [0.1, 0.25, 0.5, 0.75, 0.9]
        g = self.scores.groupBy("engine").agg(
            F.percentile_approx("score", qs, 10000).alias("vals"), F.count("*").alias("contracts")
        )
        z = g.select("engine", "contracts", F.posexplode("vals").alias("k", "score_q"))
        qarr = F.array(*[F.lit(q) for q in qs])
        return z.select(
            "engine", F.element_at(qarr, F.col("k") + 1).cast("double").alias("q"),
            F.col("score_q").cast("int"), F.col("contracts").cast("long"),
        )

    def worst_contracts(self, k: int = 100) -> DataFrame:
        """The ``k`` lowest-scoring contracts per engine (ties: more findings, then smaller id).

        ``row_number() <= k`` over an engine-wide window is planned with a
        partial per-partition limit before the shuffle, so each task sends at
        most ``k`` rows per engine instead of the whole corpus.
        """
        totals = self.severity_summary().select("contract_id", "engine", F.col("total").alias("findings"))
        meta = self.corpus.contracts.select("contract_id", "project", "path")
        s = self.scores.join(totals, ["contract_id", "engine"]).join(meta, "contract_id")
        w = Window.partitionBy("engine").orderBy(F.col("score").asc(), F.col("findings").desc(), F.col("contract_id").asc())
        r = s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        return r.select("engine", F.col("rank").cast("int"), "contract_id", "project", "path", "score", "findings")

    def engine_disagreement(self) -> DataFrame:
        """Contracts that the line and dual engines label differently, with the patterns only one of them found."""
        scores = [s.select("contract_id", F.col("score").alias(f"{e}_score"), F.col("risk_label").alias(f"{e}_label"))
                  for e, s in (("line", line_audit.scores(self.corpus)), ("dual", self.dual.scores))]
        differ = scores[0].join(scores[1], "contract_id").where("line_label <> dual_label")
        found = [f.groupBy("contract_id").agg(F.collect_set("pattern_id").alias(e))
                 for e, f in (("line", line_audit.audit_findings(self.corpus)), ("dual", self.dual.findings))]
        none = F.array().cast("array<string>")
        j = differ.join(found[0], "contract_id", "left").join(found[1], "contract_id", "left").select(
            *differ.columns, *[F.coalesce(e, none).alias(e) for e in ("line", "dual")])
        return j.select(
            *differ.columns, _without_counterpart("line", "dual", SAME_RULE).alias("line_only"),
            _without_counterpart("dual", "line", {d: n for n, d in SAME_RULE.items()}).alias("dual_only"))

    def result_documents(self) -> DataFrame:
        """One JSON result document per contract and engine: findings in report order, summary, score, extras."""
        c = self.corpus
        order = Window.partitionBy("contract_id", "engine").orderBy(
            scoring.severity_rank(), "src_rank", "rule_no", "line", "pattern_id", "message"
        )
        f = self.findings.withColumn("pos", F.row_number().over(order))
        docs = f.groupBy("contract_id", "engine").agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("pos", "pattern_id", "severity", "line", "snippet", "source", "message"))),
                lambda x: x.dropFields("pos"),
            ).alias("findings")
        )
        summ = self.severity_summary()
        sev = F.struct(*[F.col(s) for s in scoring.SEVERITIES]).alias("summary")
        base = summ.select("contract_id", "engine", sev, "total").join(self.scores, ["contract_id", "engine"]).join(
            c.contracts.select("contract_id", "line_count"), "contract_id"
        )
        j = base.join(docs, ["contract_id", "engine"], "left")
        extras_access = self.access.scores.select("contract_id", F.lit("access").alias("engine"), "contract_name")
        meta = self.dual.parser_meta().select(
            "contract_id", F.lit("dual").alias("engine"),
            F.struct("parser", "version", "ast_available", "contract_count").alias("compiler"),
        )
        j = j.join(extras_access, ["contract_id", "engine"], "left").join(meta, ["contract_id", "engine"], "left")
        doc = F.struct(
            F.coalesce(F.col("findings"), F.array()).alias("findings"), "score", F.col("label"), "summary",
            "line_count", "contract_name", "compiler",
        )
        return j.select("contract_id", "engine", F.to_json(doc, {"ignoreNullFields": "true"}).alias("document"))
