"""Access engine: structure tables, per-rule outputs, the batch audit and scores."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import snippet120
from ..operators import access, scoring
from ..operators.matching import from_texts
from ..sources import catalog
from .corpus import Corpus

FINDING_COLUMNS = ["contract_id", "pattern_id", "severity", "line", "snippet", "detail"]


class AccessAudit:
    """Access-control audit of one corpus; every property is a lazy plan."""

    def __init__(self, corpus: Corpus):
        self.corpus = corpus

    @cached_property
    def functions_with_bodies(self) -> DataFrame:
        return access.scanned_functions(self.corpus.texts, self.corpus.keywords("sensitive"))

    @cached_property
    def functions(self) -> DataFrame:
        """Every function without its bodies, which the rules have no more use for."""
        return self.corpus.keep(self.functions_with_bodies.drop("body", "prefix_body"))

    @cached_property
    def modifiers(self) -> DataFrame:
        c = self.corpus
        return c.keep(access.modifiers(c.texts))

    @cached_property
    def roles(self) -> DataFrame:
        return access.roles(self.corpus.texts)

    @cached_property
    def base_flags(self) -> DataFrame:
        return self.corpus.keep(access.base_flags(self.corpus.texts))

    @cached_property
    def contract_names(self) -> DataFrame:
        return access.contract_names(self.corpus.texts)

    @cached_property
    def raw_findings(self) -> DataFrame:
        c = self.corpus
        return access.findings(
            self.functions, self.modifiers, c.access_lines, self.base_flags,
            c.keywords("init"), c.keywords("ownership"),
        )

    @cached_property
    def findings(self) -> DataFrame:
        """De-duplicated findings (first per (pattern_id, line) in rule order) with catalog fields."""
        c = self.corpus
        f = scoring.dedupe(self.raw_findings, ["contract_id", "pattern_id", "line"], ["rule_no", "sub"])
        lines = c.texts.select("contract_id", F.split("code", "\n", -1).alias("_lines"))
        f = from_texts(f, lines, snippet=lambda row: F.coalesce(snippet120(F.get("_lines", row["line"] - 1)), F.lit("")))
        f = catalog.with_catalog(f, c.patterns, "access")
        desc = F.when(F.col("detail") != "", F.concat(F.col("description"), F.lit(" — "), F.col("detail"))).otherwise(
            F.col("description")
        )
        return c.keep(f.withColumn("description", desc))

    def rule(self, *pattern_ids: str) -> DataFrame:
        return self.findings.where(F.col("pattern_id").isin(*pattern_ids)).select(*FINDING_COLUMNS)

    def audit(self) -> DataFrame:
        return self.findings.select("contract_id", "pattern_id", "severity", "line", "snippet", "ref", "description")

    @cached_property
    def scores(self) -> DataFrame:
        c = self.corpus
        bonus = self.base_flags.select("contract_id", (F.col("ownable") | F.col("access_control")).alias("bonus"))
        s = scoring.score(c.contracts, self.findings, c.weights, "access", bonus)
        j = s.join(self.contract_names, "contract_id").join(c.contracts.select("contract_id", "line_count"), "contract_id")
        return j.select(
            "contract_id", "contract_name", "score",
            scoring.protection_label().alias("protection_label"), "line_count",
        )

    def summary(self) -> DataFrame:
        return scoring.summary(self.corpus.contracts, self.findings, "access")

    def functions_table(self) -> DataFrame:
        return self.functions.select(
            "contract_id", "fn_no", "name", "line", "visibility", "payable", "modifiers",
            "writes", "selfdestructs", "transfers", "has_require", "sensitive",
        )

    def prefix_bodies(self) -> DataFrame:
        return self.functions_with_bodies.select("contract_id", "fn_no", "prefix_body", "own")

    def roles_table(self) -> DataFrame:
        return self.roles.select("contract_id", "kind", "name", "line")

    def function_flags(self) -> DataFrame:
        c = F.col
        f = self.functions.select(
            "contract_id", F.lit("function").alias("kind"), c("fn_no").alias("item_no"), "name", "line",
            F.filter(
                F.array(
                    F.when(c("sensitive"), F.lit("SENSITIVE")),
                    F.when(c("payable"), F.lit("PAYABLE")),
                    F.when(c("writes"), F.lit("WRITES")),
                    F.when(c("selfdestructs"), F.lit("SELFDESTRUCT")),
                    F.when(F.size("modifiers") == 0, F.lit("none")),
                ),
                lambda x: x.isNotNull(),
            ).alias("flags"),
        )
        m = self.modifiers.select(
            "contract_id", F.lit("modifier").alias("kind"), c("mod_no").alias("item_no"), "name", "line",
            F.array(F.when(c("has_require"), F.lit("VALID")).otherwise(F.lit("WEAK"))).alias("flags"),
        )
        return f.unionByName(m)
