"""Code blocks found in one scan agree with those looked up by joins, on small made-up texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlint.operators import access, dual
from ledgerlint.operators.matching import brace_table

# Stray and missing braces, names that begin alike, and letters beyond ASCII on both sides of words.
TEXTS = [
    "contract C { function get() public { a = 1; } }",
    "} { function ab() { x } function a() { y }\nfunction b()\n{ z",
    "interface I { function pay() external; }\ncontract C { function pay() public { function inner() { b = 2; } } }",
    "éfunction no() { } function été(uint a) view { s = 'ñ'; } function éa() { }́function no() { }",
    "function x²() { } function Ⓐb(\x1c)\x1f{ } function\x85ok()　{ } function \U00010400() { '\U0001f600' } function last() { }",
    "function function f() { } contract function g() { }",
    "no block at all", "",
]


def test_scanned_functions_agree_with_joins(spark):
    texts = spark.createDataFrame(list(enumerate(TEXTS)), "contract_id long, clean string")
    sensitive = spark.createDataFrame([("pay",)], "name_lower string")
    plain = access.functions(texts, brace_table(texts, ["contract_id"], "clean"), sensitive)
    found = access.scanned_functions(texts, sensitive).select(plain.columns)
    rows = lambda df: df.orderBy("contract_id", "fn_no").collect()
    assert rows(found) == rows(plain) and found.count() > 10


def test_no_text_is_sorted_or_joined_for_its_blocks(spark):
    texts = spark.createDataFrame(list(enumerate(TEXTS)), "contract_id long, clean string")
    for found in (dual.functions(dual.contract_definitions(texts)), access.modifiers(texts)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert not [step for step in ("Sort", "Join", "Exchange", "Window") if step in plan]


def test_definitions_and_their_functions(spark):
    """Empty definitions are left out of the numbering; lines count from the start of the text."""
    text = "contract Empty {}\ncontract A is B, C {\n  uint a;\n  function f() public payable only { g(); }\n  receive() external { }\n}"
    defs = dual.contract_definitions(spark.createDataFrame([(1, text)], "contract_id long, clean string"))
    assert [(r.def_no, r.name, r.line, r.inherits, r.state_vars) for r in defs.collect()] == [(1, "A", 2, ["B", "C"], ["a"])]
    found = dual.functions(defs).orderBy("fn_no")
    assert [(r.fn_no, r.name, r.line, r.payable, r.modifiers, r.fbody) for r in found.collect()] == [
        (1, "f", 4, True, ["only"], " g(); "), (2, "receive", 5, False, [], " ")]


def test_line_counts_do_not_move_texts(spark):
    from ledgerlint.sources import submissions
    columns = "contract_id long, project string, path string, code string, submitted_at timestamp, received_at timestamp"
    sources = spark.createDataFrame([(1, "p", "f", "\n a\n\nb\n", None, None)], columns)
    counts = submissions.accepted(submissions.validate(sources)).drop("code")
    assert counts.first().line_count == 3
    exchange = counts._jdf.queryExecution().sparkPlan().toString()
    assert "first(code" not in exchange
