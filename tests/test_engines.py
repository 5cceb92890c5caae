"""The rule engines on small made-up texts, with findings worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from ledgerlint.functions.text import rx
from ledgerlint.operators.access import ACCESS_CONTROL, OWNABLE
from ledgerlint.operators.dual import BODY_UPDATE
from ledgerlint.operators.lines import UPDATE_V1, UPDATE_V2
from ledgerlint.plans import line_audit
from ledgerlint.plans.access_audit import AccessAudit
from ledgerlint.plans.corpus import Corpus

TEXTS = {
    1: """pragma solidity ^0.8.0;
contract Bank {
    function withdraw(uint amount) public {
        (bool ok, ) = msg.sender.call{value: amount}("");
        balances[msg.sender] -= amount;
    }
    function pay(address payable to) public {
        to.transfer(1);
    }
}""",
    2: """pragma solidity ^0.8.0;
contract Safe is ReentrancyGuard {
    function read() external view returns (uint) { return total; }
}""",
    3: """pragma solidity ^0.8.0;
contract Owned {
    address public owner;
    function kill() public { selfdestruct(payable(owner)); }
    function check() public { require(tx.origin == owner); }
}""",
    4: " \t\r\n",
    5: None,
}


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    t = dt.datetime(2025, 1, 1)
    rows = [(k, "p/x", f"f{k}.sol", code, t, t) for k, code in TEXTS.items()]
    rows.append(rows[0])  # delivered twice
    sources = spark.createDataFrame(
        rows, "contract_id long, project string, path string, code string, submitted_at timestamp_ntz, received_at timestamp_ntz")
    catalog = [spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{n}.parquet")) for n in ("audit_patterns", "severity_weights", "audit_keywords")]
    return Corpus(sources, *catalog)


def test_blank_and_missing_texts_are_rejected(corpus):
    assert {r.contract_id for r in corpus.accepted.collect()} == {1, 2, 3}
    assert {r.contract_id for r in corpus.rejects.collect()} == {4, 5}


def test_line_engine(corpus):
    found = {(r.contract_id, r.pattern_id, r.line) for r in line_audit.audit(corpus).collect()}
    # '] -=' is no update to the line rules, so the value call counts as a raw one.
    assert found == {(1, "missing_nonreentrant", 1), (1, "raw_call", 4), (1, "send_transfer", 8), (2, "reentrancy_guard_present", 2),
                     (3, "missing_nonreentrant", 1)}
    # 15 points for each high and 8 for each medium finding.
    assert {r.contract_id: r.score for r in line_audit.scores(corpus).collect()} == {1: 62, 2: 100, 3: 85}


def test_access_engine(corpus):
    audit = AccessAudit(corpus)
    assert {(r.contract_id, r.pattern_id, r.line) for r in audit.findings.collect()} == {
        (1, "unprotected_sensitive_function", 3), (3, "tx_origin_auth", 5), (3, "unprotected_selfdestruct", 4), (3, "unprotected_sensitive_function", 4)}
    assert {r.contract_id: r.score for r in audit.scores.collect()} == {1: 82, 2: 100, 3: 22}


def test_update_patterns(spark):
    lines = {"x = 1;": (1, 1, 1), "a[i] -= 1;": (0, 0, 1), "a == b": (1, 0, 0), "x.y += 2": (1, 1, 1), "x => y": (1, 1, 1), "call(a)": (0, 0, 0)}
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = frame.select("line", *[F.col("line").rlike(rx(p)).cast("int").alias(f"p{k}") for k, p in enumerate((UPDATE_V1, UPDATE_V2, BODY_UPDATE))]).collect()
    assert {r.line: tuple(r)[1:] for r in rows} == lines


def test_update_patterns_stay_fast_on_long_bytecode(spark):
    line = 'f(a) == hex"' + "6a" * 50_000 + '"'
    frame = spark.createDataFrame([(line,)], "line string")
    begun = time.time()
    frame.select(*[F.col("line").rlike(rx(p)) for p in (UPDATE_V1, UPDATE_V2, BODY_UPDATE)]).collect()
    assert time.time() - begun < 10


def test_base_patterns_match_plain_ones_and_stay_fast(spark):
    texts = ['import "a/Ownable.sol";', 'import "a/Ownable";', "x import {Ownable} from 'ownable'; y", 'import "a";\n"Ownable"', "contract A is B, Ownable {",
             "contract A is\nOwnable", "contract A {} // Ownable", "import './AccessControl.sol';", "AccessControl import", "contract A is X,\nAccessControl"]
    plain = (r"import.*[\"'].*[Oo]wnable[\"']|contract\s+\w+\s+is\s+.*[Oo]wnable", r"import.*AccessControl|contract\s+\w+\s+is\s+.*AccessControl")
    for text, *found in spark.createDataFrame([(t,) for t in texts], "t string").select("t", *[F.col("t").rlike(rx(p)) for p in (OWNABLE, ACCESS_CONTROL)]).collect():
        assert found == [bool(re.search(p, text)) for p in plain], text
    frame = spark.createDataFrame([('Ownable AccessControl ' + 'import "a";' * 90_000,)], "t string")
    begun = time.time()
    assert frame.select(*[F.col("t").rlike(rx(p)) for p in (OWNABLE, ACCESS_CONTROL)]).first() == (False, False)
    assert time.time() - begun < 20
