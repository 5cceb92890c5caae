"""Dual audit that takes structure from the compiler where a submission was compiled, and from the text elsewhere.

One rule set reads contract definitions, functions, calls and late updates. For
a submission with a kept compile run they come from its syntax trees, for
others from the text parser. The compiler's own errors take the place of the
text checks. The line layer is the same for both.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..functions.text import WHITESPACE, count_lf, strip
from ..operators import dual, scoring
from ..operators import tree as tree_ops
from ..sources import catalog, compiler, tables
from .corpus import Corpus
from .dual_audit import AUDIT_COLUMNS, DualAudit


def stored_lines(code: DataFrame) -> DataFrame:
    """Numbered, stripped lines of each stored text: contract_id, line, _s."""
    x = code.dropDuplicates(["contract_id"]).select("contract_id", F.posexplode(F.split("code", "\n", -1)).alias("p", "raw"))
    return x.select("contract_id", (F.col("p") + 1).cast("int").alias("line"), strip("raw").alias("_s"))


def removed_lines(code: DataFrame) -> DataFrame:
    """How many line feeds stripping takes from the start of each text: contract_id, removed."""
    cut = count_lf("code") - count_lf(F.ltrim("code", F.lit(WHITESPACE)))
    return code.dropDuplicates(["contract_id"]).select("contract_id", cut.alias("removed"))


class CompiledAudit(DualAudit):
    """The dual audit with compiler structure for compiled submissions."""

    def __init__(self, corpus: Corpus, compiler_outputs: DataFrame):
        super().__init__(corpus)
        self.runs = corpus.keep(compiler.latest_runs(compiler_outputs, corpus.contract_sources))
        self.code = compiler.stored_code(corpus.contract_sources)

    @cached_property
    def compiled(self) -> DataFrame:
        return self.runs.select("contract_id", "compiler_version", F.lit("solc").alias("parser"))

    @cached_property
    def nodes(self) -> DataFrame:
        return self.corpus.keep(tree_ops.flatten(self.runs.sparkSession, self.runs))

    @cached_property
    def tree_functions(self) -> DataFrame:
        return self.corpus.keep(tree_ops.functions(self.nodes, self.code))

    @cached_property
    def tree_contracts(self) -> DataFrame:
        """Definitions of accepted submissions, numbered in tree order."""
        order = Window.partitionBy("contract_id").orderBy("source_path", tree_ops.path_order("parent_path"))
        found = tree_ops.contracts(self.nodes, self.code).join(self.corpus.contracts.select("contract_id"), "contract_id", "left_semi")
        return self.corpus.keep(found.withColumn("def_no", F.row_number().over(order)))

    @cached_property
    def definitions(self) -> DataFrame:
        """What the text parser finds in submissions without a compile run."""
        c = self.corpus
        return c.keep(dual.contract_definitions(c.texts.join(self.compiled, "contract_id", "left_anti")))

    def _in_accepted_text(self, found: DataFrame, *columns: str) -> DataFrame:
        """Move line numbers of the stored text to where the lines stand in the accepted one."""
        j = found.join(removed_lines(self.code), "contract_id")
        return j.withColumns({k: F.greatest(F.lit(1), F.col(k) - F.col("removed")).cast("int") for k in columns}).drop("removed")

    @cached_property
    def tree_rows(self) -> DataFrame:
        """Structural findings on the syntax trees, in the columns of ``dual.structural_findings``."""
        function, definition = ["contract_id", "source_path", "fn_path"], ["contract_id", "source_path", "parent_path"]
        defs = self.tree_contracts
        in_def = Window.partitionBy("contract_id", "def_no").orderBy(tree_ops.path_order("fn_path"))
        fns = self.tree_functions.join(defs.select(*definition, "def_no"), definition).withColumn("fn_no", F.row_number().over(in_def))
        numbers = fns.select(*function, "def_no", "fn_no")
        found = self.corpus.keep(tree_ops.external_calls(self.nodes, self.tree_functions, self.code))
        in_fn = Window.partitionBy(*function)
        calls = found.select(
            *function, F.col("line").alias("call_line"), "has_value", F.max("has_value").over(in_fn).alias("fn_value"),
            (F.row_number().over(in_fn.orderBy("call_off", "member_name")) - 1).alias("piece_no")).join(numbers, function)
        updates = tree_ops.cei_assignments(self.nodes, found, self.code).join(numbers, function)

        defs = self._in_accepted_text(defs.withColumn("state_vars", F.array().cast("array<string>")), "line")
        calls = self.corpus.keep(self._in_accepted_text(calls, "call_line"))
        placed = self.corpus.keep(self._in_accepted_text(fns, "line"))
        facts = dual.function_facts(defs, placed, calls, updates)
        rows = dual.structural_findings(defs, facts, calls, dual.snippet_lookup(placed, calls, self.corpus.texts))
        sharing = self._in_accepted_text(self.cross_function().join(numbers, function), "line").select(
            "contract_id", "def_no", F.lit("cross_function_reentrancy").alias("pattern_id"), "line", F.col("shared").alias("snippet"),
            F.lit(dual.RULE_NO["cross_function"]).alias("phase"), "fn_no", F.lit(0).alias("sub"))
        return rows.unionByName(sharing)

    def cross_function(self) -> DataFrame:
        return tree_ops.cross_function(self.nodes, self.tree_functions, self.code, stored_lines(self.code))

    @cached_property
    def structural_raw(self) -> DataFrame:
        return super().structural_raw.unionByName(catalog.with_catalog(self.tree_rows, self.corpus.patterns, "dual"))

    @cached_property
    def issues(self) -> DataFrame:
        """The compiler's errors of compiled submissions, the text checks of the others."""
        error = F.col("severity") == "error"
        own = compiler.issues(self.runs, self.corpus.contract_sources).join(self.corpus.contracts.select("contract_id"), "contract_id", "left_semi")
        own = self._in_accepted_text(own, "line").select(
            "contract_id", F.col("entry_no").alias("check_no"), F.when(error, "syntax_error").otherwise("compiler_warning").alias("pattern_id"),
            F.when(error, "error").otherwise("warning").alias("severity"), "line", "message")
        return super().issues.join(self.compiled, "contract_id", "left_anti").select(own.columns).unionByName(own)

    def audit(self) -> DataFrame:
        f = self.findings.select(*AUDIT_COLUMNS).join(self.compiled.select("contract_id", "parser"), "contract_id", "left")
        return f.withColumn("parser", F.coalesce("parser", F.lit("builtin_parser")))

    def results(self) -> DataFrame:
        """Score, severity counts and parser details of each accepted submission."""
        c = F.col
        counted = self.definitions.select("contract_id").unionByName(self.tree_contracts.select("contract_id"))
        number = counted.groupBy("contract_id").agg(F.count("*").cast("int").alias("n"))
        j = self.scores.join(self.summary(), "contract_id").join(self.compiled, "contract_id", "left").join(number, "contract_id", "left")
        return j.select(
            "contract_id", "score", "guarded", "risk_label", *scoring.SEVERITIES, F.coalesce("parser", F.lit("builtin_parser")).alias("parser"),
            F.when(c("parser").isNull(), "builtin").otherwise(c("compiler_version")).alias("version"),
            c("parser").isNotNull().alias("ast_available"), F.coalesce("n", F.lit(0)).alias("contract_count"))


def _audit(spark: SparkSession, folder: str) -> CompiledAudit:
    session.configure(spark)
    return CompiledAudit(Corpus.from_folder(spark, folder), tables.compiler_outputs(spark, folder))


def dual_audit_full(spark: SparkSession, folder: str) -> DataFrame:
    """All findings of the dual audit, by compiler tree or text."""
    return _audit(spark, folder).audit()


def dual_results_full(spark: SparkSession, folder: str) -> DataFrame:
    """Score, severity summary and parser details of each submission, by compiler tree or text."""
    return _audit(spark, folder).results()


def dual_audit_compiled(spark: SparkSession, folder: str) -> DataFrame:
    """The findings of submissions with a readable compile run only."""
    return _audit(spark, folder).audit().where(F.col("parser") == "solc").drop("parser")


def tree_cross_function(spark: SparkSession, folder: str) -> DataFrame:
    """Functions of one compiled contract that make external calls and touch its state variables."""
    a = _audit(spark, folder)
    f = a.cross_function().select("contract_id", "source_path", "fn_path", "contract_name", F.lit("cross_function_reentrancy").alias("pattern_id"),
                                  "line", F.col("shared").alias("snippet"))
    return catalog.with_catalog(f, a.corpus.patterns, "dual").select(
        "contract_id", "source_path", "fn_path", "contract_name", "pattern_id", "severity", "line", "snippet")


def parser_recall(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the compiler's structure the text parser finds, and how much of what it finds is real.

    Items are compared within each submission; one that occurs several times on
    both sides matches as often as on the side that has fewer.
    """
    tree = _audit(spark, folder)
    text = DualAudit(tree.corpus)
    c = F.col
    compiled = tree.tree_contracts.select("contract_id").distinct()

    def items(definitions: DataFrame, functions: DataFrame) -> DataFrame:
        """contract_id, kind and the names that make up each item."""
        item = lambda kind, *names: [F.lit(kind).alias("kind"), F.array(*names).alias("item")]
        base = definitions.select("contract_id", "name", F.explode("inherits").alias("base"))
        modifier = functions.select("contract_id", "contract_name", "name", F.explode("modifiers").alias("modifier"))
        return definitions.select("contract_id", *item("contract", "name")).unionByName(
            base.select("contract_id", *item("base", "name", "base"))).unionByName(
            functions.select("contract_id", *item("function", "contract_name", "name"))).unionByName(
            modifier.select("contract_id", *item("modifier", "contract_name", "name", "modifier")))

    named = text.definitions.select("contract_id", "def_no", c("name").alias("contract_name"))
    by_text = items(text.definitions, text.functions.join(named, ["contract_id", "def_no"])).join(compiled, "contract_id", "left_semi")
    by_tree = items(tree.tree_contracts, tree.tree_functions).join(compiled, "contract_id", "left_semi")
    sides = by_tree.select("*", F.lit(1).alias("t"), F.lit(0).alias("x")).unionByName(by_text.select("*", F.lit(0).alias("t"), F.lit(1).alias("x")))
    counts = sides.groupBy("contract_id", "kind", "item").agg(F.sum("t").alias("t"), F.sum("x").alias("x"))
    total = counts.groupBy("kind").agg(F.sum("t").alias("in_tree"), F.sum("x").alias("in_text"), F.sum(F.least("t", "x")).alias("matched"))
    kinds = spark.createDataFrame([(k,) for k in ("contract", "base", "function", "modifier")], "kind string")
    whole = kinds.join(total, "kind", "left").fillna(0)
    share = lambda of: F.when(c(of) > 0, c("matched") / c(of))
    return whole.select("kind", "in_tree", "in_text", "matched", share("in_tree").alias("recall"), share("in_text").alias("precision"))
