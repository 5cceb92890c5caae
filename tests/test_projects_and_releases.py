"""Risk by function, projects, interfaces, scan requests and releases, on small made-up input worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from ledgerlint.functions.json import json_string, whole_json
from ledgerlint.plans import function_risk, latest, release
from ledgerlint.plans.corpus import Corpus
from ledgerlint.plans.dual_audit import DualAudit
from ledgerlint.plans.projects import ProjectAudit
from ledgerlint.plans.reports import Audits
from ledgerlint.plans.scans import ScanAnswers
from ledgerlint.sources import interfaces
from tests.test_structure import POOL, SOURCES, made_corpus

# The body of 'a' lacks a bracket, so 'b' lies inside it; 'c' never closes.
NESTED = """contract A {
  function a() public { x.send(1);
    if (y) {
  }
  function b() public { x.send(2); } }
  address z; function c() public { x.send(3);
    x.send(4);
"""


def tables(spark, data_dir, *names):
    return [spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{n}.parquet")) for n in names]


def test_weaknesses_belong_to_the_innermost_function(spark, data_dir):
    audits = Audits(made_corpus(spark, data_dir, {1: NESTED, 2: POOL, 3: "contract B {}", 4: "  "}))
    rows = {(r.contract_id, r.fn_no): r for r in function_risk.function_risk(audits).collect()}
    spans = {k[1]: (r.name, r.first_line, r.last_line) for k, r in rows.items() if k[0] == 1}
    assert spans == {0: (None, None, None), 1: ("a", 2, 5), 2: ("b", 5, 5), 3: ("c", 6, 7)}
    positive = ("reentrancy_guard_present", "modifier_present", "openzeppelin_ownable")
    points = {(r.engine, r.severity): r.points for r in audits.corpus.severity_weights.collect()}
    wanted = {}
    for f in audits.findings.where("engine <> 'dual'").collect():
        if f.pattern_id not in positive:
            around = [n for (c, n), r in rows.items() if c == f.contract_id and n and r.first_line <= f.line <= r.last_line]
            wanted.setdefault((f.contract_id, max(around, default=0)), []).append((f.pattern_id, points.get((f.engine, f.severity), 0)))
    assert {k: (r.findings, r.patterns, r.points) for k, r in rows.items()} == {
        k: (len(v), sorted({p for p, _ in v}), sum(n for _, n in v)) for k, v in wanted.items()}


def test_copied_functions_count_current_files_of_several_projects(spark, data_dir):
    weak = 'contract {} {{ uint n; function {}() external {{\n  a.call("");{}n = 1; }} }}'
    made = [("p/x", "a.sol", 1, weak.format("A", "f", "\n")), ("p/y", "b.sol", 1, weak.format("B", "g", "\r\n\t /* made up */\n")),
            ("p/z", "c.sol", 1, weak.format("C", "h", "\n")), ("p/z", "c.sol", 2, "contract C {}"),
            ("p/x", "d.sol", 1, weak.format("D", "f", "\n").replace("n = 1", "N = 1"))]
    rows = [(k, p, path, code, None, dt.datetime(2025, 1, day)) for k, (p, path, day, code) in enumerate(made)]
    corpus = Corpus(spark.createDataFrame(rows, SOURCES), *tables(spark, data_dir, "audit_patterns", "severity_weights"))
    found = function_risk.copied_weak_functions(DualAudit(corpus)).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, "f", 1, 2, 2, 2)]


@pytest.fixture(scope="module")
def project(spark, data_dir):
    files = {
        1: ("p", "contract Top is Middle, Missing { uint n;\n function go() external {\n  helper();\n  n = 1;\n  n = 2; }\n"
                 " function other() external {\n  x.helper();\n  n = 1; } }"),
        2: ("p", "contract Middle is Base {} contract Loop is Ring { uint k; }"),
        3: ("p", "contract Base is ReentrancyGuard, Middle { function helper() internal { deeper (1); }\n"
                 " function deeper(uint a) internal {\n  a.call(\"\"); } } contract Ring is Loop, Ownable { uint k; }"),
        4: ("q", "contract Far is Base { uint n;\n function go() external {\n  helper();\n  n = 1; } }"),
        5: ("p", None)}
    rows = [(k, p, f"{k}.sol", code) for k, (p, code) in files.items()]
    # Contracts without a body are no definitions, so 'Middle' gets a variable.
    rows[1] = (2, "p", "2.sol", rows[1][3].replace("Base {}", "Base { uint m; }"))
    df = spark.createDataFrame(rows, "file_id long, project string, path string, code string")
    return ProjectAudit(df, *tables(spark, data_dir, "audit_patterns", "severity_weights"))


def test_inherited_protection_follows_files_and_cycles(project):
    rows = {r.name: (r.ancestors, r.guard_depth, r.access_depth, r.unresolved) for r in project.inherited_protection().collect()}
    assert rows == {
        "Top": (2, 3, None, ["Missing", "ReentrancyGuard"]), "Middle": (1, 2, None, ["ReentrancyGuard"]),
        "Base": (1, 1, None, ["ReentrancyGuard"]), "Loop": (1, None, 2, ["Ownable"]), "Ring": (1, None, 1, ["Ownable"]),
        "Far": (0, None, None, ["Base"])}


def test_call_chains_reach_inherited_helpers(project):
    assert [tuple(r) for r in project.call_chain_reentrancy().collect()] == [(1, 1, 1, "go", 2, 2, 2)]


def test_interfaces(spark, data_dir):
    pair = [{"type": "uint256"}, {"type": "bool"}]
    deep = {"type": "tuple[]", "components": [{"type": "tuple[2][]", "components": pair}, {"type": "address"}, {"type": "tuple", "components": []}]}
    entries = [{"type": "function", "name": "add", "inputs": [deep, {"type": "bytes"}, *pair], "stateMutability": "view"},
               {"type": "function", "name": "leave", "inputs": []}, {"type": "event", "name": "gone", "inputs": pair}, 5,
               {"type": "function", "name": "none", "stateMutability": "payable"}]
    good = json.dumps(entries)
    rows = [(1, 1, "Pool", good), (2, 1, "Pool", good), (3, 1, "Else", good), (4, 1, "Pool", good + "]"), (5, 1, "Pool", None), (6, 9, "Pool", good), (7, 1, "Pool", "{}")]
    audit = DualAudit(made_corpus(spark, data_dir, {1: POOL}))
    read = interfaces.parsed(spark.createDataFrame(rows, "interface_id long, contract_id long, contract_name string, abi_json string"), audit.corpus.contracts)
    assert {(r.interface_id, r.reason) for r in interfaces.quarantine(read).collect()} == {
        (4, interfaces.UNREADABLE), (5, interfaces.UNREADABLE), (7, interfaces.UNREADABLE), (6, interfaces.ORPHANED)}
    found = interfaces.unseen_entry_points(interfaces.signatures(read), audit.definitions, audit.functions).collect()
    add = "add(((uint256,bool)[2][],address,())[],bytes,uint256,bool)"
    assert sorted(tuple(r) for r in found) == [
        (1, "Else", add, False), (1, "Else", "leave()", False), (1, "Else", "none()", True), (1, "Pool", add, False), (1, "Pool", "none()", True)]


def test_json_texts_hold_one_value(spark):
    texts = {'{"code":"a"}': "a", ' {"x":{"code":1},"code":"\\u0062"}\n': "b", '{"code":"a"} x': None, '{"code":"a"}{}': None, '{"code":"a"}],[1': None,
             '{"code":"a"},2': None, "{'code':'a'}": None, '{"code":5}': None, '[{"code":"a"}]': None, "": None, '{"code":"a","n":NaN}': None, '{"Code":"a"}': None}
    df = spark.createDataFrame([(t, w) for t, w in texts.items()], "body string, wanted string")
    assert [r.body for r in df.select("body", "wanted", json_string(whole_json("body"), "$.code").alias("got")).where("not got <=> wanted").collect()] == []


def test_scan_answers_equal_those_of_submissions(spark, data_dir):
    body = json.dumps({"code": f"\n{POOL} "})
    rows = [(7, "line", body), (7, "line", body), (8, "line", body), (9, "dual", body), (10, "access", body), (11, "line", "contract A {}"),
            (12, "dual", '{"code": " "}'), (13, "access", None)]
    scans = ScanAnswers(spark.createDataFrame(rows, "request_id long, engine string, body string"),
                        *tables(spark, data_dir, "audit_patterns", "severity_weights", "audit_keywords"))
    found = {r.request_id: r for r in scans.answers().collect()}
    audits = Audits(made_corpus(spark, data_dir, {1: POOL}))
    scores = {r.engine: r.score for r in audits.scores.collect()}
    counts = {r.engine: (r.critical, r.high, r.medium, r.low, r.info, r.warning, r.error) for r in audits.severity_summary().collect()}
    for key, engine in ((7, "line"), (8, "line"), (9, "dual"), (10, "access")):
        r = found.pop(key)
        assert (r.status, r.error, r.engine, r.line_count, r.score, tuple(r)[5:12]) == (200, None, engine, POOL.count("\n") + 1, scores[engine], counts[engine])
    assert {k: (r.status, r.error, r.score, r.line_count) for k, r in found.items()} == {
        11: (400, "No code provided", None, None), 12: (400, "Empty contract", None, None), 13: (400, "No code provided", None, None)}
    assert {r.request_id for r in scans.quarantine().collect()} == {11, 12, 13}
    assert {r.request_id for r in scans.findings().collect()} == {7, 8, 9, 10}


def test_a_release_appears_whole_or_not_at_all(spark, tmp_path):
    releases = release.Releases(spark, str(tmp_path))
    assert releases.current() is None
    one = spark.createDataFrame([(1,), (1,), (2,)], "contract_id long")
    broken = one.selectExpr("raise_error('stopped') as contract_id")
    first = releases.publish({"findings/line": one, "scores/line": one.where("false")})
    with pytest.raises(Exception, match="stopped"):
        releases.publish({"findings/line": one.limit(1), "scores/line": broken})
    assert releases.current() == first
    rows = release.contents(spark, first, ["findings/line", "scores/line"]).collect()
    assert [tuple(r) for r in rows] == [("findings", "line", 3, 2), ("scores", "line", 0, 0)]
    second = releases.publish({"findings/line": one})
    assert releases.current() == second != first
    assert spark.read.parquet(f"{first}/findings/line").count() == 3


def test_merging_batches_keeps_the_newest_version(spark, data_dir, tmp_path):
    day = lambda n: dt.datetime(2025, 1, n)
    rows = [(1, "p/x", "a.sol", "contract A {}", None, day(2)), (2, "p/x", "a.sol", POOL, None, day(1)), (3, "p/x", "b.sol", POOL, None, day(1))]
    batch = lambda part: Corpus(spark.createDataFrame(part, SOURCES), *tables(spark, data_dir, "audit_patterns", "severity_weights"))
    whole = latest.upsert(release.Releases(spark, f"{tmp_path}/whole"), batch(rows)).collect()
    parts = release.Releases(spark, f"{tmp_path}/parts")
    for part in (rows[:1], rows[1:], rows[1:]):  # the last batch arrives twice
        found = latest.upsert(parts, batch(part)).collect()
    assert sorted(found) == sorted(whole)
    assert sorted((r.path, r.contract_id, r.versions) for r in found) == [("a.sol", 1, 2), ("b.sol", 3, 1)]
