"""Access-control auditor: structure extraction and its 13 rules.

Functions and modifiers are heads on the comment-free text with the brace
block that follows (``blocks``), role variables regex matches with their lines
(``match_all``). All contracts of a file are audited as one unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import count_lf, rx, search, search_having, snippet120
from .blocks import blocks
from .matching import block_text, from_texts, match_all

# A pattern that starts with a plain word is searched for much faster than one that starts with a word boundary.
FUNCTION_HEAD = r"function(?<=\bfunction)\s+(\w+)\s*\([^)]*+\)\s*+([^{;]*+)\{"
MODIFIER_HEAD = r"modifier(?<=\bmodifier)\s+(\w+)\s*\([^)]*\)\s*\{"
OWNER_VAR = r"address(?<=\baddress)\s+(?:public|private|internal)?\s*(\w*[Oo]wner\w*)\s*[;=]"
ROLE_CONSTANT = r"bytes32\s+(?:public|private)?\s*constant\s+(\w+_ROLE)\s*="
ROLE_MAPPING = r"mapping\s*\(\s*address\s*=>\s*bool\s*\)\s*(?:public|private)?\s*(\w+)\s*;"
CONTRACT_NAME = r"contract(?<=\bcontract)\s+(\w+)"
# A line's first import and the first quote after it decide for all later ones, so each line is read once.
OWNABLE = r"(?m)^(?>[^\n]*?import)(?>[^\n\"']*[\"'])[^\n]*[Oo]wnable[\"']|contract\s+\w+\s+is\s+.*[Oo]wnable"
ACCESS_CONTROL = r"(?m)^(?>[^\n]*?import)[^\n]*AccessControl|contract\s+\w+\s+is\s+.*AccessControl"
TX_ORIGIN = r"\btx\.origin\b"
HEX_ADDRESS = r"0x[0-9a-fA-F]{10,}"
HEX_AUTH = r"\b(require|if)\b.*0x[0-9a-fA-F]{10,}"

# Words after a function's parameter list that are not modifiers.
SIGNATURE_KEYWORDS = [
    "external", "public", "private", "internal", "payable", "view", "pure",
    "virtual", "override", "returns", "memory", "storage", "calldata",
]
VISIBILITY_ORDER = ["external", "public", "private", "internal"]
# Name fragments: access-like modifiers (modifier_present also accepts 'guard').
ACCESS_WORDS = ["owner", "admin", "auth", "role", "only"]
ROLE_MAPPING_WORDS = ["admin", "owner", "auth", "white", "black", "allow", "role", "minter"]
SINGLE_STEP_NAMES = ["transferownership", "setowner", "changeowner"]

# Position of each rule in the audit's rule list (dedupe and report order).
RULE_NO = {
    "openzeppelin_ownable": 1,
    "modifier_present": 2,
    "weak_modifier": 3,
    "tx_origin_auth": 4,
    "unprotected_selfdestruct": 5,
    "unprotected_initializer": 6,
    "unprotected_sensitive_function": 7,
    "public_state_changing_function": 8,
    "missing_zero_address_check": 9,
    "missing_event_on_ownership_change": 9,
    "hardcoded_address_auth": 10,
    "single_step_ownership_transfer": 11,
    "renounce_ownership_present": 12,
}


def _contains_any(c, words):
    out = F.lit(False)
    for w in words:
        out = out | c.contains(w)
    return out


def with_ends(rows: DataFrame, open_col: str, braces: DataFrame, close_col: str) -> DataFrame:
    """Add where the brace block that opens at ``open_col`` closes."""
    b = braces.select("contract_id", F.col("open_pos").alias(open_col), F.col("close_pos").alias(close_col))
    return rows.join(b, ["contract_id", open_col], "left")


def body_of(open_col: str, close_col: str, after: str):
    """What cuts a row's brace block out, for ``from_texts``.

    Most blocks end within ``after``, the text that follows their '{'. Others
    are cut from the whole text ``clean``, where finding the place takes time.
    """
    def body(row):
        length = row[close_col] - row[open_col] - 1
        return F.when(row[open_col].isNull(), F.lit("")).when(
            length <= F.length(row[after]), row[after].substr(F.lit(1), length)).otherwise(block_text("clean", row[open_col], row[close_col]))
    return body


def _first_blocks(texts: DataFrame) -> DataFrame:
    """For each text, what follows every 'function ' in order: ``word``, and ``block``, the next '{' with the text after it."""
    m = match_all(texts, ["contract_id"], "clean", "function ")
    at = F.instr("m_after", "{")
    block = F.when(at > 0, F.struct((F.col("m_end") + at - 1).alias("open"), F.expr("substr(m_after, instr(m_after, '{') + 1)").alias("after")))
    backwards = Window.partitionBy("contract_id").orderBy(F.desc("m_no")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = m.select("contract_id", "m_no", F.regexp_extract("m_after", rx(r"^\w*"), 0).alias("word"), F.last(block, ignorenulls=True).over(backwards).alias("block"))
    return m.groupBy("contract_id").agg(F.array_sort(F.collect_list(F.struct("m_no", "word", "block"))).alias("_heads"))


def _heads(found: DataFrame, *more) -> DataFrame:
    """What the head of each function says: ``g1`` is its name and ``g2`` what stands between its parameters and its '{'."""
    rest = F.col("g2")
    vis = F.lit("internal")
    for v in reversed(VISIBILITY_ORDER):
        vis = F.when(search(rest, rf"\b{v}\b"), F.lit(v)).otherwise(vis)
    words = F.regexp_extract_all(rest, F.lit(rx(r"\b([a-zA-Z_]\w*)\b")), 1)
    mods = F.filter(
        words,
        lambda w: ~w.isin(SIGNATURE_KEYWORDS) & (F.length(w) > 2) & w.rlike(r"^[a-z][a-zA-Z_]+$"),
    )
    return found.select(
        "contract_id",
        F.col("m_no").alias("fn_no"),
        F.col("g1").alias("name"),
        F.col("m_line").alias("line"),
        F.col("g2").alias("rest"),
        vis.alias("visibility"),
        search(rest, r"\bpayable\b").alias("payable"),
        mods.alias("modifiers"),
        *more,
    )


def _flagged(f: DataFrame, sensitive: DataFrame, *more: str) -> DataFrame:
    """What the rules ask about each function's own body and prefix body."""
    body, pb = F.col("body"), F.col("prefix_body")
    sens = sensitive.select(F.col("name_lower").alias("_lname"), F.lit(True).alias("sensitive"))
    f = f.withColumn("_lname", F.lower("name")).join(sens, "_lname", "left").drop("_lname")
    return f.select(
        "contract_id", "fn_no", "name", "line", "own_open", "visibility", "payable", "modifiers",
        (search_having(body, ["="], r"\w\s*[-+*/]?=(?!=)") & ~search("rest", r"\b(view|pure)\b")).alias("writes"),
        search_having(body, ["selfdestruct"], r"\bselfdestruct\s*\(").alias("selfdestructs"),
        search_having(body, [".transfer", ".send", ".call"], r"\.(transfer|send)\s*\(|\.call\s*\{[^}]*value").alias("transfers"),
        search_having(body, ["require", "revert", "assert"], r"\b(require|revert|assert)\b").alias("has_require"),
        F.coalesce(F.col("sensitive"), F.lit(False)).alias("sensitive"),
        "body", "prefix_body", *more,
        (F.col("prefix_body") == F.col("body")).alias("own"),
        pb.contains("initialized").alias("pb_initialized"),
        search_having(pb, ["msg.sender"], r"require\s*\(\s*msg\.sender\s*==").alias("pb_sender_check"),
        pb.contains("msg.sender").alias("pb_sender"),
        search(pb, r"address\s*\(\s*0\s*\)").alias("pb_zero_check"),
        search_having(pb, ["emit"], r"\bemit\b").alias("pb_emit"),
        search_having(pb, ["pending"], r"\bpending\w*\s*=").alias("pb_pending"),
    )


def scanned_functions(texts: DataFrame, sensitive: DataFrame) -> DataFrame:
    """Functions of each file (all contracts together) with flags, own body and prefix body.

    The name-based rules test the prefix body: the block at the first '{'
    after the first textual occurrence of 'function NAME' ('' when there is none).
    """
    m = texts.select("contract_id", F.inline(blocks("clean", FUNCTION_HEAD, named=True)))
    m = m.select("*", F.get("groups", F.lit(0)).alias("g1"), F.get("groups", F.lit(1)).alias("g2"))
    f = _heads(m, F.col("open_pos").alias("own_open"), "close_line", "body", F.coalesce("named_body", "body").alias("prefix_body"))
    return _flagged(f, sensitive, "close_line")


def functions(texts: DataFrame, braces: DataFrame, sensitive: DataFrame) -> DataFrame:
    """The same by joins with the brace table: the plain form that ``scanned_functions`` must agree with."""
    m = match_all(texts, ["contract_id"], "clean", FUNCTION_HEAD, groups=(1, 2))
    f = _heads(m, (F.col("m_end") - 1).alias("own_open"), F.col("m_after").alias("own_after"))
    # Body the name-based rules test: the block at the first '{' after the
    # first textual occurrence of 'function NAME' ('' when there is none).
    f = from_texts(f, _first_blocks(texts), "left", prefix=lambda row: F.get(F.filter("_heads", lambda h: h["word"].startswith(row["name"])), F.lit(0))["block"])
    f = f.select("*", F.col("prefix.open").cast("int").alias("prefix_open"), F.col("prefix.after").alias("prefix_after")).drop("prefix")
    f = with_ends(with_ends(f, "own_open", braces, "own_close"), "prefix_open", braces, "prefix_close")
    f = from_texts(f, texts.select("contract_id", "clean"), body=body_of("own_open", "own_close", "own_after"),
                   prefix_body=body_of("prefix_open", "prefix_close", "prefix_after"))
    return _flagged(f, sensitive)


def modifiers(texts: DataFrame) -> DataFrame:
    m = texts.select("contract_id", F.inline(blocks("clean", MODIFIER_HEAD)))
    return m.select(
        "contract_id", F.col("m_no").alias("mod_no"), F.get("groups", F.lit(0)).alias("name"), F.col("m_line").alias("line"),
        search("body", r"\b(require|revert|assert)\b").alias("has_require"),
    )


def roles(texts: DataFrame) -> DataFrame:
    """Owner variables, role constants and role mappings (kind order, then text order)."""
    parts = []
    for kind_no, (kind, pattern) in enumerate(
        [("owner", OWNER_VAR), ("role_constant", ROLE_CONSTANT), ("mapping", ROLE_MAPPING)]
    ):
        m = match_all(texts, ["contract_id"], "clean", pattern, groups=(1,))
        m = m.select(
            "contract_id", F.lit(kind).alias("kind"), F.col("g1").alias("name"),
            F.col("m_line").alias("line"), F.lit(kind_no).alias("kind_no"), "m_no",
        )
        if kind == "mapping":
            m = m.where(_contains_any(F.lower("name"), ROLE_MAPPING_WORDS))
        parts.append(m)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contract_names(texts: DataFrame) -> DataFrame:
    name = F.regexp_extract("clean", rx(CONTRACT_NAME), 1)
    return texts.select("contract_id", F.when(name == "", "Unknown").otherwise(name).alias("contract_name"))


def base_flags(texts: DataFrame) -> DataFrame:
    """Per file: ownable / access-control base found on the raw text, and the first comment-free line that names one."""
    first = [F.when(F.col("clean").contains(w), count_lf(F.substring_index("clean", w, 1)) + 1) for w in ("Ownable", "AccessControl")]
    return texts.select(
        "contract_id",
        search_having("code", ["wnable"], OWNABLE).alias("ownable"),
        search_having("code", ["AccessControl"], ACCESS_CONTROL).alias("access_control"),
        F.least(*first).alias("base_line"),
    )


def _finding(pattern_id: str, line, detail, sub):
    return F.struct(
        F.lit(pattern_id).alias("pattern_id"), line.cast("int").alias("line"),
        detail.alias("detail"), F.lit(RULE_NO[pattern_id]).alias("rule_no"), sub.cast("int").alias("sub"),
    )


def flagged_lines(lines: DataFrame) -> DataFrame:
    """The lines that the line-based rules report: contract_id, line_no, tx_origin and hex_auth.

    tx_origin: the comment-free line uses tx.origin; hex_auth: it holds a
    long hex literal and its (120-character) snippet is a require/if check
    against one. ``lines`` holds raw and comment-free lines.
    """
    return lines.select(
        "contract_id", "line_no", search_having("clean", ["tx.origin"], TX_ORIGIN).alias("tx_origin"),
        (search_having("clean", ["0x"], HEX_ADDRESS) & search(snippet120("raw"), HEX_AUTH)).alias("hex_auth"),
    ).where("tx_origin or hex_auth")


def _explode(df: DataFrame, hits) -> DataFrame:
    x = df.select("contract_id", F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull())).alias("h"))
    return x.select("contract_id", "h.*")


def findings(
    fns: DataFrame,
    mods: DataFrame,
    lines: DataFrame,
    flags: DataFrame,
    init_names: DataFrame,
    ownership_names: DataFrame,
) -> DataFrame:
    """Access findings before de-duplication: contract_id, pattern_id, line, detail, rule_no, sub.

    ``lines`` are the ``flagged_lines`` and ``flags`` the ``base_flags``;
    ``sub`` orders rows within a rule (function / modifier number or line).
    """
    c = F.col
    # Line-based rules and the first Ownable/AccessControl line.
    lr = _explode(lines, [
        F.when(c("tx_origin"), _finding("tx_origin_auth", c("line_no"), F.lit(""), c("line_no"))),
        F.when(c("hex_auth"), _finding("hardcoded_address_auth", c("line_no"), F.lit(""), c("line_no"))),
    ])
    br = _explode(flags.where(c("ownable") | c("access_control")), [
        _finding(
            "openzeppelin_ownable", F.coalesce(c("base_line"), F.lit(1)),
            F.when(c("ownable"), F.lit("Ownable detected")).otherwise(F.lit("AccessControl detected")), F.lit(0),
        )
    ])
    # Modifier rules.
    lname = F.lower(c("name"))
    access_like = _contains_any(lname, ACCESS_WORDS + ["guard"])
    present = mods.where(access_like).groupBy("contract_id").agg(
        F.min(F.struct("mod_no", "line")).alias("first"), F.count("*").alias("n")
    )
    pr = _explode(present, [
        _finding("modifier_present", c("first.line"), F.concat(c("n").cast("string"), F.lit(" access modifier(s) defined")), F.lit(0))
    ])
    wr = _explode(mods.where(~c("has_require") & _contains_any(lname, ACCESS_WORDS)), [
        _finding("weak_modifier", c("line"), F.concat(F.lit("modifier "), c("name"), F.lit("() has no require/revert")), c("mod_no"))
    ])
    # Function rules.
    f = fns.join(flags.select("contract_id", "ownable"), "contract_id", "left")
    f = f.withColumn("_lname", lname)
    f = f.join(init_names.select(c("name_lower").alias("_lname"), F.lit(True).alias("_init")), "_lname", "left")
    f = f.join(ownership_names.select(c("name_lower").alias("_lname"), F.lit(True).alias("_own")), "_lname", "left")
    open_vis = c("visibility").isin("public", "external")
    no_mods = F.size("modifiers") == 0
    access_mod = F.exists("modifiers", lambda m: _contains_any(F.lower(m), ACCESS_WORDS))

    def fname(suffix: str):
        return F.concat(F.lit("function "), c("name"), F.lit(suffix))

    hits = [
        F.when(c("selfdestructs") & no_mods & ~c("has_require"),
               _finding("unprotected_selfdestruct", c("line"), fname("() calls selfdestruct with no guard"), c("fn_no"))),
        F.when(c("_init").isNotNull() & open_vis & no_mods & ~c("pb_initialized"),
               _finding("unprotected_initializer", c("line"), fname("() is public/external with no protection"), c("fn_no"))),
        F.when(~F.coalesce(c("ownable"), F.lit(False)) & c("sensitive") & open_vis & ~access_mod & ~c("pb_sender_check"),
               _finding("unprotected_sensitive_function", c("line"), fname("() — no modifier or sender check"), c("fn_no"))),
        F.when(~c("sensitive") & open_vis & c("writes") & no_mods & ~c("pb_sender"),
               _finding("public_state_changing_function", c("line"), fname("() modifies state with no restriction"), c("fn_no"))),
        F.when(c("_own").isNotNull() & ~c("pb_zero_check"),
               _finding("missing_zero_address_check", c("line"), fname("() has no address(0) check"), c("fn_no"))),
        F.when(c("_own").isNotNull() & ~c("pb_emit"),
               _finding("missing_event_on_ownership_change", c("line"), fname("() changes ownership silently"), c("fn_no"))),
        F.when(c("_lname").isin(SINGLE_STEP_NAMES) & ~c("pb_pending"),
               _finding("single_step_ownership_transfer", c("line"), fname("() transfers immediately, no confirmation step"), c("fn_no"))),
        F.when(c("_lname") == "renounceownership",
               _finding("renounce_ownership_present", c("line"), F.lit(""), c("fn_no"))),
    ]
    fr = _explode(f, hits)
    out = br
    for part in (pr, wr, lr, fr):
        out = out.unionByName(part)
    return out
