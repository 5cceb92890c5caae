"""Line-regex reentrancy rules of the line engine and of the dual engine's line layer.

Findings stand on few lines, so a text is split once and only the lines that
call, send, transfer or delegate go on, each with the ten lines after it. What
holds for a whole text (its first guard name, its first fallback head) is
looked up in the text and comes with its first line. Only loops with a call
need a window: it replays the brace-counting loop state machine over their
brace and call lines. Patterns are tried on single lines that have a word they
need, which is much faster than on whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import count_char, count_lf, search_having, strip
from . import lines as ln

# Rule order of the line rule set (also its de-duplication order):
# rule number -> (pattern id in the line engine, pattern id in the dual line layer)
RULES = {
    1: ("reentrancy_guard_present|missing_nonreentrant", "reentrancy_guard_present|missing_nonreentrant"),
    2: ("external_call_before_update", "external_call_before_update"),
    3: ("raw_call", "raw_call_no_guard"),
    4: ("send_transfer", "send_transfer"),
    5: ("loop_external", "loop_external_call"),
    6: ("delegatecall", "delegatecall_usage"),
    7: ("fallback_logic", "complex_fallback"),
}
NO_GUARD_SNIPPET = "// No ReentrancyGuard found in contract"


#: An update line of each engine: what it matches, and the words, with their pattern, that rule it out.
UPDATES = {"line": (ln.UPDATE_V1, ln.EXCLUDE_WORDS_V1, ln.UPDATE_V1_EXCLUDE), "dual": (ln.UPDATE_V2, ln.EXCLUDE_WORDS_V2, ln.UPDATE_V2_EXCLUDE)}


def _call_with_value(raw: Column) -> Column:
    return search_having(raw, [".call"], ln.CALL_WITH_VALUE)


def _send_transfer(raw: Column) -> Column:
    return search_having(raw, [".send", ".transfer"], ln.SEND_TRANSFER)


def _may_call(text: Column) -> Column:
    return text.contains(".call") | text.contains(".send") | text.contains(".transfer")


def _row(engine: str, pattern_id: str, line, snippet, rule_no: int):
    return F.struct(
        F.lit(engine).alias("engine"), F.lit(pattern_id).alias("pattern_id"),
        line.cast("int").alias("line"), snippet.alias("snippet"), F.lit(rule_no).alias("rule_no"),
    )


def _rows(df: DataFrame, hits: list[Column]) -> DataFrame:
    return df.select("contract_id", F.explode(F.array(*hits)).alias("h")).where("h is not null").select("contract_id", "h.*")


def _ahead(line_no: Column, n: int) -> Column:
    """The ``n`` lines after a line."""
    return F.slice("lines", line_no + 1, n)


def _updates(engine: str):
    """What tells whether a single line looks like a state update to ``engine``."""
    pattern, words, exclude = UPDATES[engine]
    return lambda line: search_having(line, ["="], pattern) & ~search_having(line, words, exclude)


def text_hits(texts: DataFrame) -> DataFrame:
    """Rules 1 (guard present / missing) and 7 (fallback logic), which look at a whole text."""
    c, code = F.col, F.col("code")

    def first_line(word: str) -> Column:
        return F.when(code.contains(word), count_lf(F.substring_index(code, word, 1)) + 1)

    heads = F.transform("lines", lambda line: search_having(line, ["receive", "fallback"], ln.FALLBACK_HEAD))
    x = texts.select(
        "contract_id", F.split(code, "\n", -1).alias("lines"), (code.contains("receive") | code.contains("fallback")).alias("may_fall"),
        first_line("ReentrancyGuard").alias("rg"), first_line("nonReentrant").alias("nr"),
    )
    x = x.withColumn("fb", F.when(c("may_fall"), F.nullif(F.array_position(heads, True), F.lit(0))))

    def quote(line: Column) -> Column:
        return strip(F.get("lines", line - 1))

    def logic(words: list[str], pattern: str) -> Column:
        return F.when(c("fb").isNotNull(), F.exists(_ahead(c("fb").cast("int"), 15), lambda line: search_having(line, words, pattern)))

    x = x.select(
        "contract_id", F.coalesce("rg", "nr").alias("guard"), F.least("rg", "nr").alias("either"), "fb",
        quote(F.coalesce("rg", "nr")).alias("guard_snippet"), quote(F.coalesce(F.least("rg", "nr"), F.lit(1))).alias("either_snippet"),
        quote(c("fb").cast("int")).alias("fb_snippet"),
        logic(ln.LOGIC_WORDS_V1, ln.FALLBACK_LOGIC_V1).alias("logic_v1"), logic(ln.LOGIC_WORDS_V2, ln.FALLBACK_LOGIC_V2).alias("logic_v2"),
    )
    return _rows(x, [
        F.when(c("guard").isNotNull(), _row("line", "reentrancy_guard_present", c("guard"), c("guard_snippet"), 1))
        .otherwise(_row("line", "missing_nonreentrant", F.lit(1), F.lit(NO_GUARD_SNIPPET), 1)),
        F.when(c("either").isNotNull(), _row("dual", "reentrancy_guard_present", c("either"), c("either_snippet"), 1))
        .otherwise(_row("dual", "missing_nonreentrant", F.lit(1), c("either_snippet"), 1)),
        F.when(c("logic_v1"), _row("line", RULES[7][0], c("fb"), c("fb_snippet"), 7)),
        F.when(c("logic_v2"), _row("dual", RULES[7][1], c("fb"), c("fb_snippet"), 7)),
    ])


def call_hits(texts: DataFrame) -> DataFrame:
    """Rules 2, 3, 4 and 6: lines that call with value, send, transfer or delegate."""
    c, code, raw = F.col, F.col("code"), F.col("raw")
    guarded = code.contains("ReentrancyGuard") | code.contains("nonReentrant")
    x = texts.select("contract_id", guarded.alias("guarded"), F.split(code, "\n", -1).alias("lines"))

    def with_next(line: Column, i: Column) -> Column:
        """A line that may call, with those after it, so that no row needs the whole text."""
        ahead = F.when(line.contains(".call"), _ahead(i + 1, 10)).alias("ahead")
        return F.when(_may_call(line) | line.contains(".delegatecall"), F.struct((i + 1).alias("line_no"), line.alias("raw"), ahead))

    x = x.select("contract_id", "guarded", F.inline(F.filter(F.transform("lines", with_next), lambda found: found.isNotNull())))
    x = x.select(
        "contract_id", "guarded", "line_no", "ahead", strip(raw).alias("snippet"), _call_with_value(raw).alias("cwv"),
        _send_transfer(raw).alias("st"), search_having(raw, [".delegatecall"], ln.DELEGATECALL).alias("delegatecall"),
    ).where("cwv or st or delegatecall")
    hits = []
    for i, engine in enumerate(("line", "dual")):
        def row(rule_no):
            return _row(engine, RULES[rule_no][i], c("line_no"), c("snippet"), rule_no)

        updated = F.exists("ahead", _updates(engine))
        hits += [F.when(c("cwv"), F.when(updated, row(2)).when(~c("guarded"), row(3))), F.when(c("st"), row(4)), F.when(c("delegatecall"), row(6))]
    return _rows(x, hits)


def loop_hits(texts: DataFrame) -> DataFrame:
    """Rule 5: calls and transfers inside a loop, by the brace depth since the last line that starts one."""
    c, code, raw = F.col, F.col("code"), F.col("raw")
    x = texts.where(_may_call(code) & (code.contains("for") | code.contains("while"))).select("contract_id", F.split(code, "\n", -1).alias("lines"))
    starts = F.transform("lines", lambda line, i: F.when(search_having(line, ["for", "while"], ln.LOOP_START), i + 1))
    x = x.select("contract_id", "lines", F.filter(starts, lambda i: i.isNotNull()).alias("starts"))

    def stretch(start: Column, k: Column) -> Column:
        """The lines from one loop start to the next, where the state machine stays in the loop while every running depth is > 0."""
        until = F.coalesce(F.get("starts", k + 1), F.size("lines") + 1)
        return F.struct(start.alias("start"), F.slice("lines", start, until - start).alias("stretch"))

    # Only stretches that call matter.
    x = x.select("contract_id", F.inline(F.filter(F.transform("starts", stretch), lambda s: F.exists(s["stretch"], _may_call))))
    x = x.select("contract_id", "start", F.posexplode("stretch").alias("pos", "raw"))
    # Exploding a single struct computes the classes before the filter, once.
    x = x.select("contract_id", "start", F.inline(F.array(F.struct(
        (c("start") + c("pos")).alias("line_no"), (count_char(raw, "{") - count_char(raw, "}")).alias("brace_delta"),
        F.when(_call_with_value(raw) | _send_transfer(raw), strip(raw)).alias("snippet"),
    )))).where("line_no = start or brace_delta <> 0 or snippet is not null")
    running = Window.partitionBy("contract_id", "start").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("loop_depth", F.sum("brace_delta").over(running))
    x = x.withColumn("least_depth", F.min("loop_depth").over(running)).where("least_depth > 0 and snippet is not null")
    return _rows(x, [_row(engine, RULES[5][i], c("line_no"), c("snippet"), 5) for i, engine in enumerate(("line", "dual"))])


def relevant(classified: DataFrame) -> DataFrame:
    """The classified lines that any rule looks at, with the snippets of those that a rule may quote."""
    c = F.col
    # Exploding a single struct computes the classes before the filter, once.
    x = classified.select("contract_id", F.inline(F.array(F.struct(*[k for k in classified.columns if k not in ("contract_id", "raw", "clean")]))))
    quoted = c("call_with_value") | c("send_transfer") | c("delegatecall") | c("has_rg") | c("has_nr") | c("fallback_head") | (c("line_no") == 1)
    context = c("loop_start") | (c("brace_delta") != 0) | c("update_v1") | c("update_v2") | c("logic_v1") | c("logic_v2")
    return x.where(quoted | context).withColumn("snippet", F.when(quoted, c("snippet")))


def windowed(classified: DataFrame) -> DataFrame:
    """Add the look-ahead columns to the ``relevant`` lines.

    This sorts the lines of every text, which the rules avoid; it is the plain
    form that ``call_hits`` must agree with.
    """
    w = Window.partitionBy("contract_id").orderBy("line_no")

    def ahead(flag: str, n: int) -> Column:
        return F.coalesce(F.max(flag).over(w.rangeBetween(1, n)), F.lit(False)).alias(f"{flag}_ahead")

    return classified.select("*", ahead("update_v1", 10), ahead("update_v2", 10), ahead("logic_v1", 15), ahead("logic_v2", 15))


def findings(texts: DataFrame) -> DataFrame:
    """All line-layer findings of both engines: contract_id, engine, pattern_id, line, snippet, rule_no.

    Each rule emits at most one row per line and the rules have distinct
    pattern ids, so (contract_id, engine, pattern_id, line) is already unique:
    de-duplication in rule order keeps every row.
    """
    return text_hits(texts).unionByName(call_hits(texts)).unionByName(loop_hits(texts))


def guard_flags(texts: DataFrame) -> DataFrame:
    """contract_id, guarded: the text names ReentrancyGuard or nonReentrant."""
    code = F.col("code")
    return texts.select("contract_id", (code.contains("ReentrancyGuard") | code.contains("nonReentrant")).alias("guarded"))
