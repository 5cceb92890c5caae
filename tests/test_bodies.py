"""Brace blocks and lines cut out of texts, on small made-up contracts worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlint.operators import access, line_rules, lines
from ledgerlint.operators.matching import brace_table, from_texts

TEXT = """interface I { function pay() external; }
contract C {
    function get() public { a = 1; }
    function pay() public { function inner() { b = 2; } c = 3; }
    function open() public { d = 4;"""


def one_text(spark, code):
    return spark.createDataFrame([(1, code, code)], "contract_id long, code string, clean string")


def test_bodies_across_matches(spark):
    texts = one_text(spark, TEXT)
    none = spark.createDataFrame([], "name_lower string")
    found = access.functions(texts, brace_table(texts, ["contract_id"], "clean"), none).orderBy("fn_no").collect()
    assert [(r.name, r.body, r.prefix_body) for r in found] == [
        # The first 'function pay' has no block of its own, so that of the contract after it counts; it never closes.
        ("get", " a = 1; ", " a = 1; "),
        ("pay", " function inner() { b = 2; } c = 3; ", TEXT.split("contract C {")[1]),
        ("inner", " b = 2; ", " b = 2; "),
        ("open", " d = 4;", " d = 4;"),
    ]


def test_a_text_meets_its_rows_once(spark):
    """A text with many rows isn't copied for each of them."""
    texts = one_text(spark, "x\n" * 1000).select("contract_id", "code")
    rows = spark.range(500).select(F.lit(1).cast("long").alias("contract_id"), "id")
    joined = from_texts(rows, texts, size=lambda row: F.length("code") + row["id"])
    assert {r.id: r.size for r in joined.collect()} == {k: 2000 + k for k in range(500)}
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join") < plan.index("Aggregate")


def test_rules_look_at_few_lines(spark):
    """Lines that no rule needs are left out before the windows, and gaps don't stretch the look-ahead."""
    call = 'x.call{value: 1}("");'
    code = "\n".join([call, *["// note"] * 9, "a = 1;", call, *["// note"] * 10, "b = 2;"])
    kept = line_rules.relevant(lines.classify(lines.explode_lines(one_text(spark, code))))
    assert sorted(r.line_no for r in kept.collect()) == [1, 11, 12, 23]
    ahead = {r.line_no: r.update_v1_ahead for r in line_rules.windowed(kept).where("call_with_value").collect()}
    assert ahead == {1: True, 12: False}
