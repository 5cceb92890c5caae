"""Queries with reference SQL against DuckDB over the same tables."""
import os

import duckdb
import pytest

from ledgerlint import oracle, queries

QUERY_FUNCTIONS = {
    "accepted_sources": queries.accepted_sources,
    "submission_rejects": queries.submission_rejects,
    "send_transfer_lines": queries.send_transfer_lines,
    "delegatecall_lines": queries.delegatecall_lines,
    "sample_names": queries.sample_names,
    "pattern_catalog": queries.pattern_catalog,
    "source_lines": queries.source_lines,
}


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_queries_match_reference_sql(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{folder}/{f}')")
    sql = oracle.reference_sql()
    assert set(sql) == set(QUERY_FUNCTIONS)
    for name, fn in QUERY_FUNCTIONS.items():
        want = sorted(tuple(r) for r in con.execute(sql[name]).fetchall())
        got = sorted(tuple(r) for r in fn(spark, folder).collect())
        assert got == want, name
