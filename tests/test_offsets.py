"""Compiler output: byte offsets to line numbers against a brute-force count, and runs with odd JSON."""

from __future__ import annotations

import datetime as dt

from ledgerlint import session
from ledgerlint.sources import compiler

TEXTS = [
    (1, "pragma solidity ^0.8.0;\ncontract A {\n  // é ü ✓\n  function f() {}\n}\n"),
    (1, "pragma solidity ^0.8.0;\ncontract A {\n  // é ü ✓\n  function f() {}\n}\n"),  # redelivered copy
    (2, "contract B {\r\n  uint x;\r\n\r\n  function g() {}\r\n}"),
    (3, None),
]
OFFSETS = [
    (1, 10, 0), (1, 11, 30), (1, 12, 40), (1, 14, 44), (1, 15, 46), (1, 13, 200),  # 200 lies past the end of the text
    (2, 20, 0), (2, 21, 27), (2, 22, 27),
    (3, 30, 5),  # no stored code
    (4, 40, 3),  # unknown submission
    (2, 23, None),  # no offset
]


def _expected():
    code = {cid: c for cid, c in TEXTS}
    out = {}
    for cid, key, off in OFFSETS:
        text = code.get(cid)
        if off is None or text is None:
            out[key] = 1
        else:
            out[key] = 1 + text.encode("utf-8")[:off].count(b"\n")
    return out


def test_with_lines_matches_brute_force(spark):
    code = spark.createDataFrame(TEXTS, "contract_id bigint, code string")
    rows = spark.createDataFrame(OFFSETS, "contract_id bigint, k int, off bigint")
    got = compiler.with_lines(rows, compiler.stored_code(code), "off")
    assert got.columns == ["contract_id", "k", "off", "line"]
    assert {r["k"]: r["line"] for r in got.collect()} == _expected()
    assert got.count() == len(OFFSETS)


def test_odd_json_ends_no_job(spark):
    session.configure(spark)
    deep = '{"a":' * 2000 + "1" + "}" * 2000
    texts = [deep, '{"a": 1, "a": 2, "errors": 5}', '{"a": 1', "[1]", None,
             '{"errors": [{"severity": "Error", "message": "m", "sourceLocation": {"start": 5}}]}']
    runs = spark.createDataFrame([(k, k, "v", dt.datetime(2025, 1, 1), t) for k, t in enumerate(texts)],
                                 "output_id long, contract_id long, compiler_version string, compiled_at timestamp_ntz, output_json string")
    code = spark.createDataFrame([(k, "a\néé\nb") for k in range(len(texts))], "contract_id long, code string")
    assert {r.output_id for r in compiler.quarantine(runs, code).collect()} == {2, 3, 4}
    latest = compiler.latest_runs(runs, code)
    assert {r.output_id for r in latest.collect()} == {0, 1, 5}
    assert [(r.output_id, r.severity, r.message, r.line) for r in compiler.issues(latest, code).collect()] == [(5, "error", "m", 2)]
