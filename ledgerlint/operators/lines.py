"""Line tables: numbered raw and comment-free lines, and the line classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import count_char, search_having, strip, strip_comments

# Line classes of the two line-regex rule sets (searched on raw lines).
CALL_WITH_VALUE = r"\.call\s*\{[^}]*value[^}]*\}\s*\("
SEND_TRANSFER = r"\.(send|transfer)\s*\("
LOOP_START = r"\b(for|while)\s*\("
DELEGATECALL = r"\.delegatecall\s*\("
# Assignment-looking lines: v1 (line engine) also accepts '==' and '=>';
# v2 (dual engine line layer) rejects '==' and adds 'if' to the exclusions.
# One word character before the operator is enough to look for, which keeps the
# search linear on lines with very long words.
UPDATE_V1 = r"\w\s*[-+*/]?="
UPDATE_V1_EXCLUDE = r"\b(require|bool|address|return|emit)\b"
UPDATE_V2 = r"\w\s*[-+*/]?=(?!=)"
UPDATE_V2_EXCLUDE = r"\b(require|bool|address|return|emit|if)\b"
FALLBACK_HEAD = r"(receive|fallback)\s*\(\s*\)\s*external"
FALLBACK_LOGIC_V1 = r"\b(if|for|while|call|transfer|balances|mapping)\b"
FALLBACK_LOGIC_V2 = r"\b(if|for|while|call|transfer|balances)\b"
# Literal words each pattern above needs (cheap prefilters before the regex).
EXCLUDE_WORDS_V1 = ["require", "bool", "address", "return", "emit"]
EXCLUDE_WORDS_V2 = EXCLUDE_WORDS_V1 + ["if"]
LOGIC_WORDS_V1 = ["if", "for", "while", "call", "transfer", "balances", "mapping"]
LOGIC_WORDS_V2 = ["if", "for", "while", "call", "transfer", "balances"]


def texts(accepted: DataFrame) -> DataFrame:
    """contract_id, code (stripped raw text) and clean (comment-free copy)."""
    return accepted.select("contract_id", "code", strip_comments("code").alias("clean"))


def explode_lines(texts_df: DataFrame) -> DataFrame:
    """One row per LF-separated piece: contract_id, line_no (1-based), raw, clean.

    Comment stripping keeps every LF, so raw and clean pieces pair up one to one.
    """
    x = texts_df.select(
        "contract_id",
        F.split("code", "\n", -1).alias("raw"),
        F.split("clean", "\n", -1).alias("clean"),
    )
    x = x.select("contract_id", F.posexplode(F.arrays_zip("raw", "clean")).alias("pos", "z"))
    return x.select(
        "contract_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("z.raw").alias("raw"),
        F.col("z.clean").alias("clean"),
    )


def classify(lines: DataFrame) -> DataFrame:
    """Add the raw-line classes, brace delta, update flags and snippet in one projection."""
    raw = F.col("raw")
    return lines.select(
        "contract_id", "line_no", "raw", "clean",
        strip(raw).alias("snippet"),
        search_having(raw, [".call"], CALL_WITH_VALUE).alias("call_with_value"),
        search_having(raw, [".send", ".transfer"], SEND_TRANSFER).alias("send_transfer"),
        search_having(raw, ["for", "while"], LOOP_START).alias("loop_start"),
        search_having(raw, [".delegatecall"], DELEGATECALL).alias("delegatecall"),
        (count_char(raw, "{") - count_char(raw, "}")).alias("brace_delta"),
        (search_having(raw, ["="], UPDATE_V1) & ~search_having(raw, EXCLUDE_WORDS_V1, UPDATE_V1_EXCLUDE)).alias("update_v1"),
        (search_having(raw, ["="], UPDATE_V2) & ~search_having(raw, EXCLUDE_WORDS_V2, UPDATE_V2_EXCLUDE)).alias("update_v2"),
        raw.contains("ReentrancyGuard").alias("has_rg"),
        raw.contains("nonReentrant").alias("has_nr"),
        search_having(raw, ["receive", "fallback"], FALLBACK_HEAD).alias("fallback_head"),
        search_having(raw, LOGIC_WORDS_V1, FALLBACK_LOGIC_V1).alias("logic_v1"),
        search_having(raw, LOGIC_WORDS_V2, FALLBACK_LOGIC_V2).alias("logic_v2"),
    )
