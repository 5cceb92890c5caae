"""Whole projects: inheritance across files, and calls that reach other contracts over helpers.

The texts of a project's files are parsed like submissions, with ``file_id``
as their id. A base in a contract's head means every contract of that name in
the project. Chains are followed one step for all contracts at once; each step
keeps only what is new, so cycles end.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session
from ..functions.text import rx
from .corpus import Corpus
from .dual_audit import DualAudit

DEFINITION = ["contract_id", "def_no"]
FUNCTION = [*DEFINITION, "fn_no"]
GUARDS = ["ReentrancyGuard"]
ACCESS_BASES = ["Ownable", "AccessControl"]
#: A name before an opening bracket that isn't a member of something.
CALLED_NAME = r"(?<![\w.])(\w++)\s*+\("


class ProjectAudit:
    """Contracts of ``project_files`` (file_id, project, path, code)."""

    def __init__(self, project_files: DataFrame, audit_patterns: DataFrame, severity_weights: DataFrame):
        session.ensure_checkpoint_dir(project_files.sparkSession)
        time = F.lit(None).cast("timestamp_ntz")
        sources = project_files.select(F.col("file_id").alias("contract_id"), "project", "path", "code",
                                       time.alias("submitted_at"), time.alias("received_at"))
        self.corpus = Corpus(sources, audit_patterns, severity_weights)
        self.parsed = DualAudit(self.corpus)

    @cached_property
    def definitions(self) -> DataFrame:
        """contract_id, def_no, project, name, inherits."""
        projects = self.corpus.contracts.select("contract_id", "project")
        return self.parsed.definitions.select(*DEFINITION, "name", "inherits").join(projects, "contract_id").checkpoint()

    @cached_property
    def bases(self) -> DataFrame:
        """Every base name each definition inherits over any number of steps, with the fewest steps to it.

        Columns: contract_id, def_no, project, base, depth.
        """
        heads = self.definitions.select("project", "name", F.explode("inherits").alias("next")).distinct().checkpoint()
        new = self.definitions.select(*DEFINITION, "project", F.explode("inherits").alias("base")).distinct()
        new = new.withColumn("depth", F.lit(1)).checkpoint()
        found = new
        while not new.isEmpty():
            further = new.join(heads.withColumnRenamed("name", "base"), ["project", "base"]).select(
                *DEFINITION, "project", F.col("next").alias("base"), F.col("depth") + 1).toDF(*new.columns).distinct()
            new = further.join(found, [*DEFINITION, "base"], "left_anti").select(*found.columns).checkpoint()
            found = found.unionByName(new)
        return found.checkpoint()

    def inherited_protection(self) -> DataFrame:
        """Each definition's ancestors, how near its guard and access bases are, and bases that no file defines."""
        defined = self.definitions.groupBy("project", F.col("name").alias("base")).agg(F.count("*").alias("n"))
        reached = self.bases.join(defined, ["project", "base"], "left")
        nearest = lambda names: F.min(F.when(F.col("base").isin(names), F.col("depth")))
        per_definition = reached.groupBy(*DEFINITION).agg(
            F.sum("n").alias("named"), F.collect_set("base").alias("all"), nearest(GUARDS).alias("guard_depth"),
            nearest(ACCESS_BASES).alias("access_depth"), F.collect_set(F.when(F.col("n").isNull(), F.col("base"))).alias("missing"))
        rows = self.definitions.join(per_definition, DEFINITION, "left")
        itself = F.when(F.array_contains("all", F.col("name")), 1).otherwise(0)
        return rows.select(
            F.col("contract_id").alias("file_id"), "def_no", "name",
            (F.coalesce("named", F.lit(0)) - itself).cast("long").alias("ancestors"), "guard_depth", "access_depth",
            F.array_sort(F.coalesce("missing", F.array().cast("array<string>"))).alias("unresolved"))

    @cached_property
    def calls(self) -> DataFrame:
        """Which function calls which, by name, within a definition and its ancestors.

        Columns: those of ``FUNCTION`` for the caller, i (the piece of its
        body) and to_id, to_def, to_fn for what is called.
        """
        lines = self.parsed.functions.select(*FUNCTION, F.posexplode(F.split("fbody", "\n", -1)).alias("i", "piece"))
        names = F.array_distinct(F.regexp_extract_all("piece", F.lit(rx(CALLED_NAME)), 1))
        called = lines.select(*FUNCTION, "i", F.explode(names).alias("called"))
        owners = self.definitions.select("contract_id", "def_no", "project", F.col("name").alias("base"))
        functions = self.parsed.functions.select(*FUNCTION, F.col("name").alias("called"))
        target = functions.join(owners, DEFINITION).select(
            "project", "base", "called", F.col("contract_id").alias("to_id"), F.col("def_no").alias("to_def"), F.col("fn_no").alias("to_fn"))
        inherited = self.bases.select(*DEFINITION, "project", "base").join(target, ["project", "base"]).drop("project", "base")
        own = functions.select(*DEFINITION, "called", F.col("contract_id").alias("to_id"), F.col("def_no").alias("to_def"),
                               F.col("fn_no").alias("to_fn"))
        # A definition in a cycle is its own ancestor.
        visible = inherited.unionByName(own).distinct()
        return called.join(visible, [*DEFINITION, "called"]).drop("called").checkpoint()

    @cached_property
    def reaching(self) -> DataFrame:
        """Functions that make an external call, themselves (hops 0) or over the fewest ``hops`` calls."""
        links = self.calls.select(*FUNCTION, "to_id", "to_def", "to_fn").distinct().checkpoint()
        new = self.parsed.call_lines.select(*FUNCTION).distinct().withColumn("hops", F.lit(0)).checkpoint()
        found = new
        while not new.isEmpty():
            further = links.join(_as_target(new), ["to_id", "to_def", "to_fn"]).select(*FUNCTION, (F.col("hops") + 1).alias("hops"))
            new = further.distinct().join(found, FUNCTION, "left_anti").checkpoint()
            found = found.unionByName(new)
        return found.checkpoint()

    def call_chain_reentrancy(self) -> DataFrame:
        """Functions that update state after calling one that makes an external call, directly or over others."""
        risky = self.calls.join(_as_target(self.reaching), ["to_id", "to_def", "to_fn"]).groupBy(*FUNCTION).agg(
            F.max("i").alias("last"), (F.min("hops") + 1).cast("int").alias("hops"))
        updates = self.parsed.pieces.where("is_update").select(*FUNCTION, "i")
        late = updates.join(risky, FUNCTION).where("i > last").groupBy(*FUNCTION, "hops").agg(F.count("*").alias("updates"))
        named = self.parsed.functions.select(*FUNCTION, "name", "line")
        return late.join(named, FUNCTION).select(F.col("contract_id").alias("file_id"), "def_no", "fn_no", "name", "line", "hops", "updates")


def _as_target(functions: DataFrame) -> DataFrame:
    return functions.select(F.col("contract_id").alias("to_id"), F.col("def_no").alias("to_def"), F.col("fn_no").alias("to_fn"), "hops")
