"""The audited corpus: lazily built, shared plans over one set of input tables.

A ``Corpus`` holds DataFrames (plans, not data). Each property is built once
per object, so every output of one job shares the same sub-plans and Spark
reuses their exchanges. All per-text tables carry contract_id and stay in the
partitions made by the single de-duplication shuffle of the submissions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import access, line_rules, lines
from ..operators.matching import brace_table
from ..sources import catalog, submissions, tables


class Corpus:
    def __init__(
        self,
        contract_sources: DataFrame,
        audit_patterns: DataFrame,
        severity_weights: DataFrame,
        audit_keywords: DataFrame | None = None,
        materialize: bool = True,
    ):
        self.materialize = materialize
        self.contract_sources = contract_sources
        self.audit_patterns = audit_patterns
        self.severity_weights = severity_weights
        self.audit_keywords = audit_keywords

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Corpus":
        return cls(
            tables.contract_sources(spark, folder),
            tables.audit_patterns(spark, folder),
            tables.severity_weights(spark, folder),
            tables.audit_keywords(spark, folder),
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once to the session's checkpoint folder when it feeds many outputs.

        The texts and the parsed structure tables are read by a dozen rules
        each; a reliable checkpoint computes them once, keeps their
        contract_id hash partitioning (see
        ``session.checkpoint_keeping_partitioning``) and cuts the lineage, so
        later windows and joins on contract_id do not shuffle the table again
        and a lost executor re-reads the written blocks instead of re-running
        the regex passes.
        """
        if not self.materialize:
            return df
        return session.checkpoint_keeping_partitioning(df)

    # ---- dimensions -------------------------------------------------------
    @cached_property
    def patterns(self) -> DataFrame:
        return catalog.patterns(self.audit_patterns)

    @cached_property
    def weights(self) -> DataFrame:
        return catalog.weights(self.severity_weights)

    def keywords(self, set_name: str) -> DataFrame:
        if self.audit_keywords is None:
            raise ValueError("this corpus was built without audit_keywords")
        return catalog.keywords(self.audit_keywords, set_name)

    # ---- submissions ------------------------------------------------------
    @cached_property
    def validated(self) -> DataFrame:
        return submissions.validate(self.contract_sources)

    @cached_property
    def accepted(self) -> DataFrame:
        return submissions.accepted(self.validated)

    @cached_property
    def contracts(self) -> DataFrame:
        """Accepted submissions without their texts (contract_id, project, path,
        line_count, received_at, submitted_at), kept: every per-contract
        summary, score and report joins it, and deriving it again from the
        submissions would re-read every text to validate it."""
        return self.keep(self.accepted.drop("code"))

    @cached_property
    def rejects(self) -> DataFrame:
        return submissions.rejects(self.validated)

    # ---- text tables ------------------------------------------------------
    @cached_property
    def texts(self) -> DataFrame:
        return self.keep(lines.texts(self.accepted))

    @cached_property
    def lines(self) -> DataFrame:
        return lines.explode_lines(self.texts)

    @cached_property
    def classified(self) -> DataFrame:
        return lines.classify(self.lines)

    @cached_property
    def line_facts(self) -> DataFrame:
        """Every line's classes and snippet, without the raw and clean texts."""
        return self.classified.drop("raw", "clean")

    @cached_property
    def access_lines(self) -> DataFrame:
        """Lines that the access engine reports; only texts that may have some are split."""
        clean = F.col("clean")
        return access.flagged_lines(lines.explode_lines(self.texts.where(clean.contains("tx.origin") | clean.contains("0x"))))

    @cached_property
    def raw_braces(self) -> DataFrame:
        return brace_table(self.texts, ["contract_id"], "code")

    # ---- line rule sets ---------------------------------------------------
    @cached_property
    def line_layer(self) -> DataFrame:
        """Line-layer findings of both engines with catalog severity."""
        f = line_rules.findings(self.texts)
        return self.keep(catalog.with_catalog(f, self.patterns))

    @cached_property
    def guards(self) -> DataFrame:
        return line_rules.guard_flags(self.texts)
