"""Dual engine: structural layer on the text parser, line layer, syntax issues, merge and score."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import dual, scoring
from ..sources import catalog
from .corpus import Corpus

STRUCT_COLUMNS = ["contract_id", "def_no", "pattern_id", "severity", "line", "snippet", "fn_no"]
AUDIT_COLUMNS = ["contract_id", "pattern_id", "severity", "line", "snippet", "source", "message"]
SOURCE_RANK = {"ast": 0, "regex": 1, "solc": 2}


class DualAudit:
    def __init__(self, corpus: Corpus):
        self.corpus = corpus

    @cached_property
    def definitions(self) -> DataFrame:
        c = self.corpus
        return c.keep(dual.contract_definitions(c.texts))

    @cached_property
    def functions(self) -> DataFrame:
        return self.corpus.keep(dual.functions(self.definitions))

    @cached_property
    def outlines(self) -> DataFrame:
        """The definitions without their bodies, which the structural rules read several times."""
        return self.corpus.keep(self.definitions.drop("body"))

    @cached_property
    def function_heads(self) -> DataFrame:
        return self.corpus.keep(self.functions.drop("fbody"))

    @cached_property
    def pieces(self) -> DataFrame:
        return self.corpus.keep(dual.body_lines(self.functions))

    @cached_property
    def call_lines(self) -> DataFrame:
        return dual.call_lines(self.pieces)

    @cached_property
    def updates_after_call(self) -> DataFrame:
        return dual.updates_after_call(self.pieces)

    @cached_property
    def function_facts(self) -> DataFrame:
        """Per-function calls, updates and guards; read by every structural rule."""
        return self.corpus.keep(dual.function_facts(self.outlines, self.function_heads, self.call_lines, self.updates_after_call))

    @cached_property
    def snippets(self) -> DataFrame:
        """The few raw lines the structural rules quote, found in one pass over the texts."""
        return self.corpus.keep(dual.snippet_lookup(self.function_heads, self.call_lines, self.corpus.texts))

    @cached_property
    def structural_raw(self) -> DataFrame:
        c = self.corpus
        f = dual.structural_findings(self.outlines, self.function_facts, self.call_lines, self.snippets)
        return catalog.with_catalog(f, c.patterns, "dual")

    def structural_rule(self, phase: int) -> DataFrame:
        return self.structural_raw.where(F.col("phase") == phase).select(*STRUCT_COLUMNS)

    @cached_property
    def syntax_checks(self) -> DataFrame:
        return dual.syntax_checks(self.corpus.texts)

    @cached_property
    def issues(self) -> DataFrame:
        """What the text checks report: contract_id, check_no, pattern_id, severity, line, message."""
        return self.syntax_checks.withColumn("pattern_id", F.lit("syntax_error"))

    def syntax_issue_findings(self) -> DataFrame:
        return self.syntax_checks.select(
            "contract_id", "check_no", F.lit("syntax_error").alias("pattern_id"), "severity", "line",
            F.col("message").alias("description"), F.lit("").alias("snippet"),
        )

    @cached_property
    def line_layer(self) -> DataFrame:
        return self.corpus.line_layer.where(F.col("engine") == "dual")

    @cached_property
    def findings(self) -> DataFrame:
        """Merged findings with order keys: structural first on (pattern_id, line), then issues appended."""
        s = self.structural_raw.select(
            "contract_id", "pattern_id", "severity", "line", "snippet",
            F.lit("ast").alias("source"), F.lit("").alias("message"),
            F.lit(SOURCE_RANK["ast"]).alias("src_rank"), F.col("phase").alias("rule_no"),
            F.col("def_no").alias("o1"), F.col("fn_no").alias("o2"), F.col("sub").alias("o3"),
        )
        r = self.line_layer.select(
            "contract_id", "pattern_id", "severity", "line", "snippet",
            F.lit("regex").alias("source"), F.lit("").alias("message"),
            F.lit(SOURCE_RANK["regex"]).alias("src_rank"), "rule_no",
            F.col("rule_no").alias("o1"), F.col("line").alias("o2"), F.lit(0).alias("o3"),
        )
        merged = scoring.dedupe(
            s.unionByName(r), ["contract_id", "pattern_id", "line"], ["src_rank", "o1", "rule_no", "o2", "o3", "line"]
        )
        issues = self.issues.select(
            "contract_id", "pattern_id", "severity", "line", F.lit("").alias("snippet"),
            F.lit("solc").alias("source"), "message", F.lit(SOURCE_RANK["solc"]).alias("src_rank"),
            F.col("check_no").alias("rule_no"), F.col("check_no").alias("o1"), F.lit(0).alias("o2"), F.lit(0).alias("o3"),
        )
        return self.corpus.keep(merged.unionByName(issues))

    def audit(self) -> DataFrame:
        return self.findings.select(*AUDIT_COLUMNS)

    @cached_property
    def scores(self) -> DataFrame:
        c = self.corpus
        f = self.findings
        bonus = f.groupBy("contract_id").agg(
            F.max(F.col("pattern_id") == "reentrancy_guard_present").alias("bonus")
        )
        s = scoring.score(c.contracts, f, c.weights, "dual", bonus)
        return s.select("contract_id", "score", F.col("bonus").alias("guarded"), scoring.risk_label().alias("risk_label"))

    def summary(self) -> DataFrame:
        return scoring.summary(self.corpus.contracts, self.findings, "dual")

    def layer_breakdown(self) -> DataFrame:
        f = self.findings
        c = F.col
        counts = f.groupBy("contract_id").agg(
            F.count(F.when(c("source") == "ast", 1)).alias("structural"),
            F.count(F.when(c("source") == "regex", 1)).alias("line_layer"),
            F.count(F.when((c("source") == "solc") & (c("severity") == "error"), 1)).alias("syntax_errors"),
            F.count(F.when((c("source") == "solc") & (c("severity") == "warning"), 1)).alias("warnings"),
        )
        j = self.corpus.contracts.select("contract_id").join(counts, "contract_id", "left")
        return j.select("contract_id", *[F.coalesce(c(n), F.lit(0)).cast("long").alias(n)
                                         for n in ("structural", "line_layer", "syntax_errors", "warnings")])

    def layer_agreement(self) -> DataFrame:
        keys = ["contract_id", "pattern_id", "line"]
        s = self.structural_raw.select(*keys).distinct().withColumn("_s", F.lit(True))
        r = self.line_layer.select(*keys).distinct().withColumn("_r", F.lit(True))
        j = s.join(r, keys, "full_outer")
        return j.select(
            *keys,
            F.when(F.col("_s") & F.col("_r"), "both").when(F.col("_s"), "structural_only").otherwise("line_only").alias("agreement"),
        )

    def parser_meta(self) -> DataFrame:
        n = self.definitions.groupBy("contract_id").agg(F.count("*").alias("n"))
        j = self.corpus.contracts.select("contract_id").join(n, "contract_id", "left")
        return j.select(
            "contract_id", F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("contract_count"),
            F.lit("builtin_parser").alias("parser"), F.lit("builtin").alias("version"), F.lit(False).alias("ast_available"),
        )

    def read_only_reentrancy(self) -> DataFrame:
        return dual.read_only_reentrancy(self.definitions, self.functions, self.pieces)

    def definitions_table(self) -> DataFrame:
        return self.definitions.select("contract_id", "def_no", "name", "line", "inherits", "state_vars")

    def functions_table(self) -> DataFrame:
        return self.functions.select("contract_id", "def_no", "fn_no", "name", "line", "visibility", "payable", "modifiers")

    def call_lines_table(self) -> DataFrame:
        return self.call_lines.select("contract_id", "def_no", "fn_no", "call_line", "has_value", "fn_value")
