"""Tables published together: readers see a whole new release or the whole one before it.

Each release is a new folder of Parquet tables. It counts as published once an
empty file, named for its place in the order and its folder, is there; making
that file is one step on every file system. A run that breaks off before it
leaves a folder that no reader finds, and releases that readers still use are
never changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.catalog import ENGINES
from . import line_audit
from .reports import Audits


class Releases:
    """The releases under one folder on any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _path(self, text: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(text)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def published(self) -> list[str]:
        """Published releases in order: ten digits and the release's folder name."""
        files, path = self._path(f"{self.folder}/published")
        return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []

    def publish(self, tables: dict[str, DataFrame], split_by: dict[str, str] | None = None) -> str:
        """Write ``tables`` (relative path to rows) as a new release and make it the current one; returns its folder.

        ``split_by`` names the column that a table's files are split by, for readers that filter on it.
        Of two runs that publish at once, one ends up as the current release, whole.
        """
        name = uuid.uuid4().hex
        for table, rows in tables.items():
            rows.write.partitionBy(*[c for t, c in (split_by or {}).items() if t == table]).parquet(f"{self.folder}/releases/{name}/{table}")
        before = self.published()
        number = int(before[-1].split("-")[0]) + 1 if before else 1
        files, path = self._path(f"{self.folder}/published/{number:010d}-{name}")
        files.create(path, False).close()
        return f"{self.folder}/releases/{name}"

    def current(self) -> str | None:
        """Folder of the newest published release; a reader that keeps to it sees tables of one release only."""
        found = self.published()
        return f"{self.folder}/releases/{found[-1].split('-')[1]}" if found else None


def audit_tables(audits: Audits) -> dict[str, DataFrame]:
    """Findings, scores and severity counts of each engine, and the structure the access engine reads.

    All come from one corpus, which lists its input files once.
    """
    c = audits.corpus
    found = {
        "line": (line_audit.audit(c), line_audit.scores(c), line_audit.summary(c)),
        "dual": (audits.dual.audit(), audits.dual.scores, audits.dual.summary()),
        "access": (audits.access.audit(), audits.access.scores, audits.access.summary()),
    }
    tables = {f"{name}/{e}": rows for e in ENGINES for name, rows in zip(("findings", "scores", "summary"), found[e])}
    return tables | {"functions/access": audits.access.functions_table(), "roles/access": audits.access.roles_table(),
                     "modifiers/access": audits.access.modifiers}


def contents(spark: SparkSession, release: str, tables: list[str]) -> DataFrame:
    """Rows and distinct contracts of each table of a release: table_name, engine, row_count, contracts."""
    counted = None
    for table in tables:
        name, engine = table.split("/")
        # Counted by contract first, so that no task holds all ids.
        by_contract = spark.read.parquet(f"{release}/{table}").groupBy("contract_id").agg(F.count("*").alias("n"))
        one = by_contract.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"), F.count("*").alias("contracts"))
        one = one.select(F.lit(name).alias("table_name"), F.lit(engine).alias("engine"), "row_count", "contracts")
        counted = one if counted is None else counted.unionByName(one)
    return counted
