"""Regex match-all with offsets, and brace-block matching, as DataFrame operators.

Neither needs a UDF or a character-level explode:

* ``match_all`` splits a text on a pattern and extracts the matches with the
  same pattern; both walk the text with the same left-to-right,
  non-overlapping find, so piece *j* precedes match *j*. A running sum of
  piece and match lengths (and LF counts) over the match index gives every
  match's code-point offset and line.
* ``brace_table`` does the same with the pattern ``[{}]``; a running sum of
  +1/-1 gives every brace's depth, and the closing brace of an opening brace
  at depth *d* is the next brace that brings the level back to *d*: the next
  row of the window partitioned by (key, level).

Both windows are partitioned by the caller's key (normally contract_id), which
the inputs are already hash-partitioned on, so neither adds a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import count_lf, rx


def match_all(
    df: DataFrame,
    keys: Sequence[str],
    text: str,
    pattern: str,
    groups: Sequence[int] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """All matches of ``pattern`` in ``text``, one row each.

    Returns ``keys``, ``carry``, ``m_no`` (1-based), ``m_start`` and ``m_end``
    (0-based code-point offsets, end exclusive), ``m_line`` (1 + LF before the
    match), ``m_text``, ``m_after`` (the text up to the next
    match) and ``g<i>`` for each requested group ('' when the
    group did not take part). Groups are read from the matched text alone, so
    ``pattern`` must not depend on what stands around a match.
    """
    p = rx(pattern)
    t = F.col(text)
    gnames = [f"g{g}" for g in groups]
    arrays = [F.split(t, p, -1).alias("_piece"), F.regexp_extract_all(t, F.lit(p), 0).alias("_match")]
    x = df.select(*keys, *carry, *arrays)
    x = x.select(
        *keys, *carry,
        F.posexplode(F.arrays_zip("_piece", "_match", F.slice("_piece", 2, F.size("_piece")).alias("_next"))).alias("_i", "_z"),
    ).where(F.col("_z._match").isNotNull())
    x = x.select(
        *keys, *carry, "_i",
        F.length("_z._piece").alias("_pl"), count_lf("_z._piece").alias("_pf"),
        F.col("_z._match").alias("m_text"), F.col("_z._next").alias("m_after"),
    )
    x = x.withColumn("_ml", F.length("m_text")).withColumn("_mf", count_lf("m_text"))
    w = Window.partitionBy(*keys).orderBy("_i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("_cl", F.sum(F.col("_pl") + F.col("_ml")).over(w)).withColumn(
        "_cf", F.sum(F.col("_pf") + F.col("_mf")).over(w)
    )
    return x.select(
        *keys, *carry,
        (F.col("_i") + 1).cast("int").alias("m_no"),
        (F.col("_cl") - F.col("_ml")).cast("int").alias("m_start"),
        F.col("_cl").cast("int").alias("m_end"),
        (F.col("_cf") - F.col("_mf") + 1).cast("int").alias("m_line"),
        "m_text", "m_after", *[F.regexp_extract("m_text", p, g).alias(n) for g, n in zip(groups, gnames)],
    )


def from_texts(rows: DataFrame, texts: DataFrame, how: str = "inner", **new: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with new columns, each computed from a row (as a struct) and the columns of its text.

    A text meets all its rows at once. Joined row by row it would be copied for
    each of them, which is quadratic in the length of a text.
    """
    names = [c for c in rows.columns if c != "contract_id"]
    held = rows.groupBy("contract_id").agg(F.collect_list(F.struct(*names)).alias("_rows")).join(texts, "contract_id", how)

    def whole(row: Column) -> Column:
        return F.struct(*[row[c].alias(c) for c in names], *[value(row).alias(c) for c, value in new.items()])

    return held.select("contract_id", F.explode(F.transform("_rows", whole)).alias("_row")).select("contract_id", "_row.*")


def brace_table(df: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """Every '{' of ``text`` with its matching '}'.

    Columns: ``keys``, ``open_pos`` (0-based code-point offset), ``close_pos``
    (NULL when the block is never closed), ``depth`` ('{' minus '}' before
    ``open_pos``, negative after stray '}'), ``open_line``, ``close_line``.
    """
    t = F.col(text)
    x = df.select(*keys, F.split(t, "[{}]", -1).alias("_p"), F.regexp_extract_all(t, F.lit("[{}]"), 0).alias("_b"))
    x = x.select(*keys, F.posexplode(F.arrays_zip("_p", "_b")).alias("_i", "_z")).where(F.col("_z._b").isNotNull())
    x = x.select(
        *keys, "_i",
        (F.col("_z._b") == "{").alias("_open"),
        F.length("_z._p").alias("_pl"),
        count_lf("_z._p").alias("_pf"),
    )
    w = Window.partitionBy(*keys).orderBy("_i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    delta = F.when(F.col("_open"), 1).otherwise(-1)
    x = x.select(
        *keys, "_open",
        (F.sum(F.col("_pl") + 1).over(w) - 1).cast("int").alias("pos"),
        (F.sum("_pf").over(w) + 1).cast("int").alias("line"),
        F.sum(delta).over(w).cast("int").alias("_after"),
    )
    x = x.withColumn("_before", F.col("_after") - F.when(F.col("_open"), 1).otherwise(-1))
    x = x.withColumn("_level", F.when(F.col("_open"), F.col("_before")).otherwise(F.col("_after")))
    w2 = Window.partitionBy(*keys, "_level").orderBy("pos")
    nxt_close = F.lead("_open").over(w2) == F.lit(False)
    x = x.select(
        *keys, "_open", "pos", "line", "_before",
        F.when(nxt_close, F.lead("pos").over(w2)).alias("close_pos"),
        F.when(nxt_close, F.lead("line").over(w2)).alias("close_line"),
    )
    return x.where("_open").select(
        *keys,
        F.col("pos").alias("open_pos"),
        F.col("close_pos").cast("int").alias("close_pos"),
        F.col("_before").cast("int").alias("depth"),
        F.col("line").alias("open_line"),
        F.col("close_line").cast("int").alias("close_line"),
    )


def block_text(text: str | Column, open_pos: str | Column, close_pos: str | Column) -> Column:
    """Text after the '{' at ``open_pos`` up to its closing '}' (exclusive), or to the end."""
    t = F.col(text) if isinstance(text, str) else text
    o = F.col(open_pos) if isinstance(open_pos, str) else open_pos
    c = F.col(close_pos) if isinstance(close_pos, str) else close_pos
    length = F.when(c.isNotNull(), c - o - 1).otherwise(F.length(t))
    return t.substr(o + 2, length)
