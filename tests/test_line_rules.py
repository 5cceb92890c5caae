"""The line rules on small made-up texts: what is looked up ahead of a call, and which lines are sorted."""

from __future__ import annotations

import re

import pytest

from ledgerlint.operators import line_rules, lines

CALL = 'a.call{value: 1}("");'
TEXTS = {
    "update on the tenth line after the call": ("\n".join([CALL, *["x"] * 9, "n = 1;"]), {("external_call_before_update", 1)}),
    "update on the eleventh line": ("\n".join([CALL, *["x"] * 10, "n = 1;"]), {("raw_call", 1)}),
    "name and sign on two lines": (f"{CALL}\nn\n= 1;", {("raw_call", 1)}),
    "an excluded word stands only for its own line": (f"{CALL}\nreturn a = b;\nn = 1;", {("external_call_before_update", 1)}),
    "every update has an excluded word": (f"{CALL}\nreturn a = b;\n  bool c = d;", {("raw_call", 1)}),
    "call in a loop and after it": ("for (;;) {\na.send(1);\n}\na.send(2);", {("send_transfer", 2), ("loop_external", 2), ("send_transfer", 4)}),
    "call after a loop without calls": ("for (;;) {\nx;\n}\na.send(1);", {("send_transfer", 4)}),
    "second of two loops calls": ("while (a) {\nfor (;;) {\na.send(1);\n}\na.send(2);\n}", {
        ("send_transfer", 3), ("loop_external", 3), ("send_transfer", 5)}),
    "fallback head on two lines": ("receive()\nexternal {\nif (a) {}", set()),
    "fallback with logic": ("x\nfallback () external {\nif (a) {}", {("fallback_logic", 2)}),
}


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(k, code) for k, (code, _) in enumerate(TEXTS.values())], "contract_id long, code string")


def test_findings(texts):
    rows = line_rules.findings(texts).where("engine = 'line' and rule_no > 1").collect()
    for k, (name, (_, expected)) in enumerate(TEXTS.items()):
        assert {(r.pattern_id, r.line) for r in rows if r.contract_id == k} == expected, name


def test_look_ahead_agrees_with_sorted_lines(texts):
    both = texts.selectExpr("contract_id", "code", "code as clean")
    plain = line_rules.windowed(line_rules.relevant(lines.classify(lines.explode_lines(both)))).where("call_with_value").collect()
    hits = {(r.engine, r.contract_id, r.line) for r in line_rules.call_hits(texts).where("rule_no = 2").collect()}
    assert hits == {(e, r.contract_id, r.line_no) for r in plain for e, found in (("line", r.update_v1_ahead), ("dual", r.update_v2_ahead)) if found}


def test_only_loops_sort_lines(texts):
    """The other rules need no window, which would sort every line of the corpus."""
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "Window" in plan(line_rules.loop_hits(texts))
    assert "Window" not in plan(line_rules.text_hits(texts).unionByName(line_rules.call_hits(texts)))


def test_no_row_carries_its_whole_text(texts):
    """Lines leave their text with the few lines they need; a copy of all of them for each would take most of the time."""
    for hits in (line_rules.call_hits(texts), line_rules.loop_hits(texts)):
        plan = hits._jdf.queryExecution().executedPlan().toString()
        carried = re.findall(r"Generate .*\), \[([^\]]*)\], (?:false|true), \[", plan)
        assert carried and not any("lines#" in columns for columns in carried)
