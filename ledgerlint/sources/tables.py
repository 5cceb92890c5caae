"""Readers for the input tables (one Parquet dataset per table in a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """Where a stream finds a table's files, be the table one file or a folder of part files.

    File streams take a single file only as a pattern; this one matches
    nothing but the table.
    """
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def contract_sources(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "contract_sources")


def compiler_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "compiler_outputs")


def sample_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "sample_requests")


def scan_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "scan_requests")


def contract_interfaces(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "contract_interfaces")


def project_files(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "project_files")


def demo_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "demo_samples")


def audit_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "audit_patterns")


def audit_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "audit_keywords")


def severity_weights(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "severity_weights")
