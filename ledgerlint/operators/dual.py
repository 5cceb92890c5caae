"""Dual engine, structural layer: contract definitions, functions, call lines and rules.

The text parser finds contract definitions on the comment-free text, then
functions inside each definition body, then call and update lines inside each
function body. Everything is a head with the brace block that follows it
(``blocks``) or an LF-split of a body; rules are filters, aggregates and
windows over those tables, partitioned on contract_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import count_char, count_lf, rx, search, search_having, strip
from .blocks import blocks
from .matching import from_texts

# Patterns begin with what is cheap to look for; word boundaries are not.
CONTRACT_HEAD = r"contract(?<=\bcontract)\s+(\w+)(?:\s+is\s+([^{]+))?\s*\{"
STATE_VAR = r"(?=[muiabs])\b(?:mapping\s*\([^)]+\)|uint\d*|int\d*|address|bool|bytes\d*|string)\s*(?:\[\])?\s+(\w+)\s*;"
FUNCTION_HEAD = r"(?=[fr])\b(function\s+(\w+)|receive\s*\(\s*\)|fallback\s*\(\s*\))([^{]*)\{"
CALL = r"\.(call|send|transfer|delegatecall)\s*[\({]"
VALUE_CALL = r"\.call\s*\{[^}]*value|\.(send|transfer)\s*\("
SEND_TRANSFER = r"\.(send|transfer)\s*\("
BODY_UPDATE = r"\w[\[\]\.]*\s*[-+*/]?=(?!=)"
BODY_UPDATE_EXCLUDE = r"\b(require|bool|address|return|emit|if|while|for)\b"
# Literal words the patterns above need.
CALL_WORDS = [".call", ".send", ".transfer", ".delegatecall"]
EXCLUDE_WORDS = ["require", "bool", "address", "return", "emit", "if", "while", "for"]
# Words of a signature that are not taken as modifiers.
SIGNATURE_KEYWORDS = ["external", "public", "internal", "private", "payable", "view", "pure", "virtual", "override", "returns"]
VISIBILITY_ORDER = ["external", "public", "internal", "private"]

# Position of each structural rule (report order) and generation phase within a definition.
RULE_NO = {"guard": 1, "cei": 2, "send_transfer": 3, "cross_function": 4, "fallback": 5}


def contract_definitions(texts: DataFrame) -> DataFrame:
    """Kept definitions (non-empty body): contract_id, def_no, name, line, inherits, state_vars, body."""
    kept = F.filter(blocks("clean", CONTRACT_HEAD), lambda b: b["body"] != "")
    m = texts.select("contract_id", F.posexplode(kept).alias("i", "b")).select("contract_id", "i", "b.*")
    m = m.select("contract_id", "i", F.get("groups", F.lit(0)).alias("name"), F.col("m_line").alias("line"),
                 F.get("groups", F.lit(1)).alias("bases"), "body")
    inherits = F.filter(F.transform(F.split("bases", ",", -1), lambda b: strip(b)), lambda b: b != "")
    return m.select(
        "contract_id",
        (F.col("i") + 1).cast("int").alias("def_no"),
        "name", "line",
        inherits.alias("inherits"),
        F.regexp_extract_all("body", F.lit(rx(STATE_VAR)), 1).alias("state_vars"),
        "body",
    )


def functions(defs: DataFrame) -> DataFrame:
    """Functions inside each definition body, with their own body text ``fbody``."""
    m = defs.select("contract_id", "def_no", F.col("line").alias("def_line"), F.inline(blocks("body", FUNCTION_HEAD)))
    kind, inner_name, sig = [F.get("groups", F.lit(i)) for i in range(3)]
    name = F.when(kind.contains("receive"), "receive").when(kind.contains("fallback"), "fallback").otherwise(inner_name)
    vis = F.lit("internal")
    for v in reversed(VISIBILITY_ORDER):
        vis = F.when(sig.contains(v), F.lit(v)).otherwise(vis)
    words = F.regexp_extract_all(sig, F.lit(rx(r"\b(\w+)\b")), 1)
    mods = F.filter(
        words,
        lambda w: ~w.isin(SIGNATURE_KEYWORDS) & ~w.startswith("uint") & (F.length(w) > 2) & w.rlike(r"^[a-z][a-zA-Z]+$"),
    )
    return m.select(
        "contract_id", "def_no",
        F.col("m_no").alias("fn_no"),
        name.alias("name"),
        (F.col("def_line") + F.col("m_line") - 1).cast("int").alias("line"),
        vis.alias("visibility"),
        sig.contains("payable").alias("payable"),
        mods.alias("modifiers"),
        search(sig, r"\bview\b").alias("is_view"),
        F.col("body").alias("fbody"),
    )


def body_lines(fns: DataFrame) -> DataFrame:
    """LF pieces of each function body with call / value / update flags, their first word and the last call piece."""
    x = fns.select("contract_id", "def_no", "fn_no", "line", F.posexplode(F.split("fbody", "\n", -1)).alias("i", "piece"))
    x = x.select(
        "contract_id", "def_no", "fn_no", "line", "i",
        search_having("piece", CALL_WORDS, CALL).alias("is_call"),
        search_having("piece", CALL_WORDS, VALUE_CALL).alias("has_value"),
        (search_having("piece", ["="], BODY_UPDATE) & ~search_having("piece", EXCLUDE_WORDS, BODY_UPDATE_EXCLUDE)).alias("is_update"),
        F.regexp_extract("piece", rx(r"\w+"), 0).alias("word"),
    ).where("is_call or is_update")
    w = Window.partitionBy("contract_id", "def_no", "fn_no")
    return x.withColumn("last_call", F.max(F.when(F.col("is_call"), F.col("i"))).over(w)).withColumn(
        "fn_value", F.coalesce(F.max(F.col("has_value") & F.col("is_call")).over(w), F.lit(False))
    )


def call_lines(pieces: DataFrame) -> DataFrame:
    """One row per call piece: call_line = function line + piece index + 1."""
    return pieces.where("is_call").select(
        "contract_id", "def_no", "fn_no",
        (F.col("line") + F.col("i") + 1).cast("int").alias("call_line"),
        "has_value", "fn_value", F.col("i").alias("piece_no"),
    )


def updates_after_call(pieces: DataFrame) -> DataFrame:
    return pieces.where(F.col("is_update") & (F.col("i") > F.col("last_call"))).select(
        "contract_id", "def_no", "fn_no", (F.col("line") + F.col("i") + 1).cast("int").alias("update_line"),
    )


def _finding(pattern_id, line, snippet, phase: int, fn_no, sub):
    return F.struct(
        F.lit(pattern_id).alias("pattern_id") if isinstance(pattern_id, str) else pattern_id.alias("pattern_id"),
        line.cast("int").alias("line"), snippet.alias("snippet"),
        F.lit(phase).alias("phase"), fn_no.cast("int").alias("fn_no"), sub.cast("int").alias("sub"),
    )


def function_facts(defs: DataFrame, fns: DataFrame, calls: DataFrame, updates: DataFrame) -> DataFrame:
    """Per function of the text parser: its calls, updates and guards, as the structural rules read them.

    Columns: contract_id, def_no, fn_no, name, line, modifiers, first_call,
    fn_value, n_calls, n_updates, def_guard, has_calls, has_updates, nr.
    """
    c = F.col
    per_fn = calls.groupBy("contract_id", "def_no", "fn_no").agg(
        F.min("call_line").alias("first_call"), F.max("fn_value").alias("fn_value"), F.count("*").alias("n_calls")
    )
    upd = updates.groupBy("contract_id", "def_no", "fn_no").agg(F.count("*").alias("n_updates"))
    dg = defs.select("contract_id", "def_no", F.array_contains("inherits", "ReentrancyGuard").alias("def_guard"))
    f = (
        fns.select("contract_id", "def_no", "fn_no", "name", "line", "modifiers")
        .join(per_fn, ["contract_id", "def_no", "fn_no"], "left")
        .join(upd, ["contract_id", "def_no", "fn_no"], "left")
        .join(dg, ["contract_id", "def_no"], "left")
    )
    return f.withColumn("has_calls", F.coalesce(c("n_calls"), F.lit(0)) > 0).withColumn(
        "has_updates", F.coalesce(c("n_updates"), F.lit(0)) > 0
    ).withColumn("fn_value", F.coalesce(c("fn_value"), F.lit(False))).withColumn(
        "nr", F.array_contains("modifiers", "nonReentrant")
    )


def snippet_lookup(fns: DataFrame, calls: DataFrame, texts: DataFrame) -> DataFrame:
    """Stripped raw lines at every function head line and every (shifted) call line.

    These are the only lines the structural rules quote, so the texts
    are split once for all of them. Columns: contract_id, _l (line number),
    _s (stripped raw line).
    """
    wanted = fns.select("contract_id", F.col("line").alias("_l")).unionByName(
        calls.select("contract_id", F.col("call_line").alias("_l"))
    ).distinct()
    lines = texts.select("contract_id", F.split("code", "\n", -1).alias("_lines"))
    return from_texts(wanted, lines, _s=lambda row: strip(F.get("_lines", row["_l"] - 1))).where("_s is not null")


def sharing_functions(callers: DataFrame, quotes: DataFrame, state_vars: DataFrame, definition: list[str], function: str) -> DataFrame:
    """Functions open to re-entry through another one that shares a state variable with them.

    ``callers`` are the functions with external calls, ``quotes`` the lines
    (``_s``) that speak for each: its own and those of its calls. A function
    shares state when one of its lines holds the name of a variable in
    ``state_vars``. The result has the sharing functions without a guard of
    definitions with two sharing functions or more, and ``shared``, which says how many others there are.
    """
    per_fn = quotes.groupBy(*definition, function).agg(F.collect_list("_s").alias("snips"))
    f = callers.join(per_fn, [*definition, function]).join(state_vars, definition)
    f = f.where(F.exists("state_vars", lambda v: F.exists("snips", lambda s: s.contains(v))))
    f = f.withColumn("n_sharing", F.count("*").over(Window.partitionBy(*definition)))
    return f.where((F.col("n_sharing") >= 2) & ~F.col("nr")).withColumn("shared", F.concat(
        F.lit("function "), F.col("name"), F.lit("() — shares state with "), (F.col("n_sharing") - 1).cast("string"),
        F.lit(" other external-calling function(s)")))


def declared_variables(defs: DataFrame) -> DataFrame:
    """State variables of each definition: names before a ``;`` or ``=`` outside all inner braces.

    Columns: contract_id, def_no, variable. Names inside functions, structs
    and other blocks don't count, whatever they are called.
    """
    x = defs.select("contract_id", "def_no", F.split("body", "[{}]", -1).alias("pieces"),
                    F.regexp_extract_all("body", F.lit("[{}]"), 0).alias("braces"))
    steps = F.concat(F.array(F.lit(0)), F.transform("braces", lambda b: F.when(b == "{", 1).otherwise(-1)))
    x = x.select("contract_id", "def_no", F.posexplode(F.arrays_zip("pieces", steps.alias("step"))).alias("i", "z"))
    so_far = Window.partitionBy("contract_id", "def_no").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside = x.withColumn("depth", F.sum("z.step").over(so_far)).where("depth = 0")
    names = F.regexp_extract_all("z.pieces", F.lit(rx(r"\b(\w++)\s*+(?:;|=(?![=>]))")), 1)
    return outside.select("contract_id", "def_no", F.explode(names).alias("variable")).distinct()


def read_only_reentrancy(defs: DataFrame, fns: DataFrame, pieces: DataFrame) -> DataFrame:
    """View functions that may read a state variable before another function has updated it.

    The update comes after an external call, so whoever is called sees the old
    value, a guard on the writer notwithstanding. Columns: contract_id,
    def_no, fn_no, variable, name and line of the view function, and writers,
    the number of functions that update the variable late.
    """
    written = pieces.where(F.col("is_update") & (F.col("i") > F.col("last_call"))).select(
        "contract_id", "def_no", "fn_no", F.col("word").alias("variable")).distinct()
    key = ["contract_id", "def_no", "variable"]
    late = written.join(declared_variables(defs), key).groupBy(*key).agg(F.count("*").alias("writers"))
    views = fns.where(F.col("is_view") & F.col("visibility").isin("public", "external"))
    words = F.array_distinct(F.regexp_extract_all("fbody", F.lit(rx(r"\w+")), 0))
    read = views.select("contract_id", "def_no", "fn_no", "name", "line", F.explode(words).alias("variable"))
    return read.join(late, key).select("contract_id", "def_no", "fn_no", "variable", "name", "line", "writers")


def structural_findings(defs: DataFrame, f: DataFrame, calls: DataFrame, snippets: DataFrame) -> DataFrame:
    """Structural findings before de-duplication.

    ``f`` is the ``function_facts`` table and ``snippets`` the
    ``snippet_lookup`` table. Columns: contract_id, def_no, pattern_id, line,
    snippet, phase (rule number), fn_no, sub.
    """
    c = F.col
    dg = defs.select("contract_id", "def_no", F.array_contains("inherits", "ReentrancyGuard").alias("def_guard"))

    def raw_snippet(df, line_col):
        j = df.join(snippets.withColumnRenamed("_l", line_col), ["contract_id", line_col], "left")
        return j.withColumn("_s", F.coalesce(c("_s"), F.lit("")))

    # Guard per definition; the file guard also counts nonReentrant modifiers.
    file_guard = (
        dg.groupBy("contract_id").agg(F.max("def_guard").alias("g1"))
        .join(f.groupBy("contract_id").agg(F.max("nr").alias("g2")), "contract_id", "left")
        .select("contract_id", (c("g1") | F.coalesce(c("g2"), F.lit(False))).alias("file_guard"))
    )
    g = defs.join(file_guard, "contract_id").select(
        "contract_id", "def_no",
        F.when(
            F.array_contains("inherits", "ReentrancyGuard"),
            _finding("reentrancy_guard_present", c("line"),
                     F.concat(F.lit("contract "), c("name"), F.lit(" is "), F.array_join("inherits", ", ")),
                     RULE_NO["guard"], F.lit(0), F.lit(0)),
        ).when(
            ~c("file_guard"),
            _finding("missing_nonreentrant", c("line"),
                     F.concat(F.lit("contract "), c("name"), F.lit(" — no ReentrancyGuard inheritance")),
                     RULE_NO["guard"], F.lit(0), F.lit(0)),
        ).alias("h"),
    ).where(c("h").isNotNull())

    # Call-before-update / unguarded value call, at the first call line.
    cei_cond = c("has_updates")
    raw_cond = ~c("has_updates") & c("has_calls") & c("fn_value") & ~c("nr") & ~F.coalesce(c("def_guard"), F.lit(False))
    cei = f.where(cei_cond | raw_cond).withColumn("_cl", F.coalesce(c("first_call"), c("line")))
    cei = raw_snippet(cei, "_cl").select(
        "contract_id", "def_no",
        _finding(
            F.when(cei_cond & c("fn_value"), F.lit("ast_cei_violation"))
            .when(cei_cond, F.lit("external_call_before_update"))
            .otherwise(F.lit("raw_call_no_guard")),
            c("_cl"), c("_s"), RULE_NO["cei"], c("fn_no"), F.lit(0),
        ).alias("h"),
    )

    # send/transfer seen at the (shifted) call line.
    st = raw_snippet(calls, "call_line").where(search("_s", SEND_TRANSFER)).select(
        "contract_id", "def_no",
        _finding("send_transfer", c("call_line"), c("_s"), RULE_NO["send_transfer"], c("fn_no"), c("piece_no") + 1).alias("h"),
    )

    # Cross-function: calling functions whose call-line or own-line snippets name a state variable.
    callers = f.where("has_calls")
    quotes = raw_snippet(calls, "call_line").select("contract_id", "def_no", "fn_no", "_s").unionByName(
        raw_snippet(callers.select("contract_id", "def_no", "fn_no", "line"), "line").select("contract_id", "def_no", "fn_no", "_s"))
    sharing = sharing_functions(callers, quotes, defs.select("contract_id", "def_no", "state_vars"), ["contract_id", "def_no"], "fn_no")
    cf = sharing.select(
        "contract_id", "def_no",
        _finding("cross_function_reentrancy", c("line"), c("shared"), RULE_NO["cross_function"], c("fn_no"), F.lit(0)).alias("h"),
    )

    fb = f.where(c("name").isin("receive", "fallback") & c("has_calls")).select(
        "contract_id", "def_no",
        _finding("complex_fallback", c("line"), F.concat(c("name"), F.lit("() external payable — contains external call")),
                 RULE_NO["fallback"], c("fn_no"), F.lit(0)).alias("h"),
    )
    out = g
    for part in (cei, st, cf, fb):
        out = out.unionByName(part)
    return out.select("contract_id", "def_no", "h.*")


def syntax_checks(texts: DataFrame) -> DataFrame:
    """Text-level issues: unbalanced braces, missing pragma, old compiler version (all severity 'error')."""
    c = F.col
    t = texts.select(
        "contract_id",
        count_char("code", "{").alias("n_open"),
        count_char("code", "}").alias("n_close"),
        search("code", r"pragma\s+solidity").alias("has_pragma"),
        strip(F.regexp_extract("code", rx(r"pragma\s+solidity\s+([^;]+);"), 1)).alias("expr"),
        F.when(c("code").contains("pragma"), count_lf(F.substring_index("code", "pragma", 1)) + 1).alias("pl"),
    )
    issues = F.array(
        F.when(c("n_open") != c("n_close"), F.struct(
            F.concat(F.lit("Unbalanced braces: "), c("n_open").cast("string"), F.lit(" opening vs "),
                     c("n_close").cast("string"), F.lit(" closing")).alias("message"),
            F.lit(1).alias("line"))),
        F.when(~c("has_pragma"), F.struct(F.lit("Missing pragma solidity declaration").alias("message"), F.lit(1).alias("line"))),
        F.when(search("expr", r"0\.[1-5]\."), F.struct(
            F.concat(F.lit("Old Solidity version '"), c("expr"),
                     F.lit("' — consider upgrading to 0.8.x for built-in overflow protection")).alias("message"),
            F.coalesce(c("pl"), F.lit(1)).cast("int").alias("line"))),
    )
    x = t.select("contract_id", F.posexplode(F.filter(issues, lambda i: i.isNotNull())).alias("k", "i"))
    return x.select(
        "contract_id", (c("k") + 1).cast("int").alias("check_no"), F.lit("error").alias("severity"),
        c("i.message").alias("message"), c("i.line").cast("int").alias("line"),
    )
