"""Rules on functions and state, by text and by compiler tree, on small made-up contracts worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest

from ledgerlint.plans.compiled import CompiledAudit
from ledgerlint.plans.corpus import Corpus
from ledgerlint.plans.dual_audit import DualAudit
from ledgerlint.streaming.score_stream import ScoreDropStream, drops_by_file, versions

SOURCES = "contract_id long, project string, path string, code string, submitted_at timestamp_ntz, received_at timestamp_ntz"
POOL = """pragma solidity ^0.8.0;
contract Pool {
    mapping(address => uint) shares;
    uint total = 1; bool same;
    struct Note { uint hidden; }
    function leave() external {
        msg.sender.call{value: 1}("");
        total = total - 1;
        hidden = 2;
        shares[msg.sender] = 0;
    }
    function drain() external nonReentrant {
        msg.sender.call("");
        total -= 1;
    }
    function price() public view returns (uint) { uint same = total; return same; }
    function noted() external view returns (uint) { return hidden + totals; }
    function inner() internal view returns (uint) { return total; }
    function count() external returns (uint) { return total; }
}"""


def made_corpus(spark, data_dir, texts):
    t = dt.datetime(2025, 1, 1)
    rows = [(k, "p/x", f"f{k}.sol", code, t, t) for k, code in texts.items()]
    catalog = [spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{n}.parquet")) for n in ("audit_patterns", "severity_weights", "audit_keywords")]
    return Corpus(spark.createDataFrame(rows, SOURCES), *catalog)


def test_read_only_reentrancy(spark, data_dir):
    audit = DualAudit(made_corpus(spark, data_dir, {1: POOL}))
    found = {(r.name, r.variable, r.line, r.writers) for r in audit.read_only_reentrancy().collect()}
    # 'hidden' is declared inside a struct, 'same' is never updated late, 'inner' and 'count' aren't open view functions.
    assert found == {("price", "total", 16, 2)}


def call(member, options, offset):
    """A made-up syntax tree of an external call."""
    target = {"nodeType": "MemberAccess", "memberName": member}
    if options:
        target = {"nodeType": "FunctionCallOptions", "expression": target}
    return {"nodeType": "ExpressionStatement", "expression": {"nodeType": "FunctionCall", "expression": target, "src": f"{offset}:1:0"}}


def function(name, offset, *statements, kind="function", modifiers=()):
    return {"nodeType": "FunctionDefinition", "name": name, "kind": kind, "visibility": "external", "stateMutability": "payable",
            "modifiers": [{"modifierName": {"name": m}} for m in modifiers], "src": f"{offset}:1:0",
            "body": {"nodeType": "Block", "statements": list(statements)}}


@pytest.fixture(scope="module")
def audit(spark, data_dir):
    code = '\n\ncontract Vault {\n  uint funds;\n  function a() external { x.call{value: funds}(""); }\n  function b() external {\n    y.send(funds); funds = 0; }\n' \
           "  function c() external nonReentrant { z.call(funds); }\n  receive() external payable { x.send(1); }\n}\n"
    at = lambda part: code.index(part)
    late = {"nodeType": "ExpressionStatement", "expression": {"nodeType": "Assignment", "leftHandSide": {"nodeType": "Identifier"}, "src": f"{at('funds = 0')}:1:0"}}
    nodes = [{"nodeType": "VariableDeclaration", "name": "funds"}, *[{"nodeType": "EventDefinition", "name": f"e{k}"} for k in range(9)],
             function("a", at("function a"), call("call", True, at("x.call"))), function("b", at("function b"), call("send", False, at("y.send")), late),
             function("c", at("function c"), call("call", False, at("z.call")), modifiers=["nonReentrant"]),
             function("", at("receive"), call("send", False, at("x.send")), kind="receive"), function("", at("uint"), kind="constructor")]
    tree = {"nodeType": "SourceUnit", "nodes": [{"nodeType": "ContractDefinition", "name": "Vault", "nodes": nodes, "baseContracts": [], "src": f"{at('contract')}:1:0"}]}
    warning = {"severity": "warning", "message": "made up", "sourceLocation": {"start": at("uint")}}
    output = json.dumps({"errors": [warning, warning], "sources": {"v.sol": {"ast": tree}}})
    failed = json.dumps({"errors": [{"severity": "error", "message": "broken"}], "sources": {}})
    t = dt.datetime(2025, 1, 2)
    runs = spark.createDataFrame([(1, 1, "0.8.1", t, output), (2, 3, None, t, failed), (3, 9, "0.8.1", t, output)],
                                 "output_id long, contract_id long, compiler_version string, compiled_at timestamp_ntz, output_json string")
    return CompiledAudit(made_corpus(spark, data_dir, {1: code, 2: POOL, 3: POOL, 4: None}), runs)


def test_cross_function_rule_sees_calls_with_options(audit):
    rows = {(r.name, r.line, r.shared) for r in audit.cross_function().collect()}
    text = "function {}() — shares state with 2 other external-calling function(s)"
    assert rows == {("a", 5, text.format("a")), ("b", 6, text.format("b"))}


def test_structure_comes_from_the_tree_where_there_is_one(audit):
    rows = audit.audit().collect()
    by_tree = {(r.pattern_id, r.line, r.snippet) for r in rows if r.contract_id == 1 and r.source == "ast"}
    # Two leading line feeds are gone from the accepted text.
    assert by_tree == {
        ("ast_cei_violation", 5, "y.send(funds); funds = 0; }"),
        ("send_transfer", 5, "y.send(funds); funds = 0; }"), ("send_transfer", 7, "receive() external payable { x.send(1); }"),
        ("raw_call_no_guard", 7, "receive() external payable { x.send(1); }"),
        ("complex_fallback", 7, "receive() external payable — contains external call"),
        ("cross_function_reentrancy", 3, "function a() — shares state with 2 other external-calling function(s)"),
        ("cross_function_reentrancy", 4, "function b() — shares state with 2 other external-calling function(s)"),
    }
    assert [(r.pattern_id, r.line, r.message) for r in rows if r.contract_id == 1 and r.source == "solc"] == [("compiler_warning", 2, "made up")] * 2
    assert {(r.pattern_id, r.message) for r in rows if r.contract_id == 3 and r.source != "regex"} == {("syntax_error", "broken")}
    by_text = lambda found: sorted(tuple(r)[1:7] for r in found if r.contract_id == 2)
    assert by_text(rows) == by_text(DualAudit(audit.corpus).audit().collect())
    assert {(r.contract_id, r.parser) for r in rows} == {(1, "solc"), (2, "builtin_parser"), (3, "solc")}


def test_results_name_the_parser(audit):
    rows = {r.contract_id: r for r in audit.results().collect()}
    found = {k: (r.parser, r.version, r.ast_available, r.contract_count, r.warning, r.error) for k, r in rows.items()}
    assert found == {1: ("solc", "0.8.1", True, 1, 2, 0), 2: ("builtin_parser", "builtin", False, 1, 0, 0), 3: ("solc", None, True, 0, 0, 1)}


def test_score_drops_hold_for_any_order_and_replay(spark, data_dir, tmp_path):
    safe, weak, worse = "contract A is ReentrancyGuard {}", "contract A {}", 'contract A { function f() public { a.call{value: 1}(""); } }'
    made = [("a", 1, safe), ("a", 2, worse), ("a", 3, weak), ("a", 4, " "), ("a", 5, worse), ("b", 1, weak), ("b", 2, weak), ("b", 2, safe), ("a", 6, worse)]
    rows = [(k, "p/x", path, code, None, dt.datetime(2025, 1, day)) for k, (path, day, code) in enumerate(made)]
    catalog = [spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{n}.parquet")) for n in ("audit_patterns", "severity_weights")]
    whole = drops_by_file(versions(Corpus(spark.createDataFrame(rows, SOURCES), *catalog)))
    wanted = sorted((d.contract_id, d.previous_id, d.score_drop) for r in whole.collect() for d in r.drops)
    assert [w[:2] for w in wanted] == [(1, 0), (4, 2)]
    shuffled = rows + rows[:2]
    random.Random(1).shuffle(shuffled)
    job = ScoreDropStream(spark, str(tmp_path), *catalog)
    batches = [spark.createDataFrame(shuffled[k:k + 4], SOURCES) for k in range(0, len(shuffled), 4)]
    for number, batch in enumerate(batches):
        job.handle(batch, number)
    for _ in range(2):
        assert sorted((r.contract_id, r.previous_id, r.score_drop) for r in job.result().collect()) == wanted
        job.handle(batches[-1], len(batches) - 1)  # the last batch runs again
