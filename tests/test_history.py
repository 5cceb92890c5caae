"""Reports over file versions and across engines, and streams over tables of several files, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerlint import queries
from ledgerlint.plans import history, line_audit
from ledgerlint.plans.corpus import Corpus
from ledgerlint.plans.reports import Audits
from ledgerlint.streaming import audit_stream, compiler_stream, sample_stream

CLEAN = "pragma solidity ^0.8.0;\ncontract A is ReentrancyGuard {\n}"
KILLS = "pragma solidity ^0.8.0;\ncontract A is ReentrancyGuard {\n    function kill() public { selfdestruct(payable(owner)); }\n}"
#: Project, path and text of the submissions 1, 2, ... in the order received.
VERSIONS = [
    ("p", "a.sol", KILLS), ("p", "a.sol", KILLS), ("p", "a.sol", CLEAN), ("p", "a.sol", None), ("p", "a.sol", KILLS),
    ("p", "b.sol", KILLS), (None, "b.sol", CLEAN), ("q", "b.sol", KILLS), ("q", "b.sol", CLEAN + "\n\n"),
]


@pytest.fixture(scope="module")
def audits(spark, data_dir):
    begin = dt.datetime(2025, 1, 1)
    rows = [(k, *v, begin, begin + dt.timedelta(days=k)) for k, v in enumerate(VERSIONS, 1)]
    rows.append(rows[0])  # delivered twice
    sources = spark.createDataFrame(
        rows, "contract_id long, project string, path string, code string, submitted_at timestamp_ntz, received_at timestamp_ntz")
    catalog = [spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{n}.parquet")) for n in ("audit_patterns", "severity_weights", "audit_keywords")]
    return Audits(Corpus(sources, *catalog))


def test_numbering_is_gapless_over_partitions(spark):
    rows = history.numbered(spark.range(0, 3000, 3).repartition(7), ["id"], "n").collect()
    assert sorted(r.n for r in rows) == list(range(1000)) and all(r.id == 3 * r.n for r in rows)


def test_lifetimes(audits):
    rows = history.finding_lifetimes(audits).where("engine = 'access' and pattern_id = 'unprotected_selfdestruct'").collect()
    # The rejected version 4 neither fixes nor breaks anything.
    assert {(r.project, r.path, r.opened_id, r.fixed_id, r.versions) for r in rows} == {
        ("p", "a.sol", 1, 3, 2), ("p", "a.sol", 5, None, 1), ("p", "b.sol", 6, None, 1), ("q", "b.sol", 8, 9, 1)}
    assert {r.opened_id: r.fixed_at for r in rows}[1] == dt.datetime(2025, 1, 4)


def test_remediation_covers_current_files_only(audits):
    rows = history.remediation_plan(audits).where("engine = 'access'").collect()
    assert {r.project for r in rows} == {"p"}
    first = min(rows, key=lambda r: r.priority)
    assert (first.pattern_id, first.findings, first.files, first.severity) == ("unprotected_selfdestruct", 2, 2, "critical")
    assert sorted(r.priority for r in rows) == list(range(1, len(rows) + 1))


def test_text_reuse(audits):
    rows = line_audit.text_reuse(audits.corpus).collect()
    assert {(r.first_id, r.ids, r.projects, r.score) for r in rows} == {(1, 5, 2, 100), (3, 3, 2, 100)}


def test_engine_disagreement(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {r.contract_id: r for r in queries.engine_disagreement(spark, folder).collect()}
    line = {r.contract_id: r.risk_label for r in queries.line_scores(spark, folder).collect()}
    dual = {r.contract_id: r.risk_label for r in queries.dual_scores(spark, folder).collect()}
    assert set(got) == {k for k in line if line[k] != dual[k]}
    same = {("raw_call", "raw_call_no_guard"), ("loop_external", "loop_external_call"), ("delegatecall", "delegatecall_usage"),
            ("fallback_logic", "complex_fallback")}
    found = {}
    for engine, rows in (("line", queries.line_audit_findings(spark, folder)), ("dual", queries.dual_audit_findings(spark, folder))):
        for r in rows.select("contract_id", "pattern_id").distinct().collect():
            found.setdefault((engine, r.contract_id), set()).add(r.pattern_id)
    for k, r in got.items():
        a, b = found.get(("line", k), set()), found.get(("dual", k), set())
        assert r.line_only == sorted(x for x in a if not any(x == y or (x, y) in same for y in b))
        assert r.dual_only == sorted(y for y in b if not any(x == y or (x, y) in same for x in a))


def test_streams_read_tables_of_several_files(spark, data_dir, tmp_path):
    for name in os.listdir(os.path.join(data_dir, "odd")):
        if name.startswith(("contract_", "compiler_", "sample_", "demo_", "audit_", "severity_")):
            spark.read.parquet(os.path.join(data_dir, "odd", name)).repartition(3).write.parquet(str(tmp_path / name))
    for stream, batch in ((audit_stream.stream_audit, queries.line_audit_findings), (compiler_stream.stream_compiler_ingest, queries.compiler_ingest),
                          (sample_stream.stream_sample_requests, queries.sample_scan)):
        want = batch(spark, str(tmp_path))
        got = stream(spark, str(tmp_path)).select(want.columns)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).isEmpty(), stream.__name__
