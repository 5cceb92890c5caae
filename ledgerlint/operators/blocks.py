"""Heads of code blocks, such as functions, each with the brace block that follows it.

Each text is read once, in Arrow batches within the tasks that hold it: one
pass pairs its braces and one finds the heads. So no text is copied for its
matches, and neither sorts nor joins are needed to tell where a block ends.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_left
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE

BRACE = re.compile("[{}]")
BLOCK = "struct<m_no:int,groups:array<string>,m_line:int,open_pos:int,close_line:int,body:string,named_body:string>"
FIELDS = {"m_no": pa.int32(), "groups": pa.list_(pa.string()), "m_line": pa.int32(), "open_pos": pa.int32(),
          "close_line": pa.int32(), "body": pa.string(), "named_body": pa.string()}
#: Letters by property only: the circled ones.
CIRCLED = "Ⓐ-ⓩ\U0001f130-\U0001f149\U0001f150-\U0001f169\U0001f170-\U0001f189"


@lru_cache(None)
def _word_characters() -> str:
    """What ``\\w`` stands for in Spark's Unicode patterns, as the inside of a character class."""
    ranges: list[list[int]] = []
    for c in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(c))
        if kind[0] in "LM" or kind in ("Nd", "Nl", "Pc") or c in (0x200C, 0x200D):
            if ranges and ranges[-1][1] == c - 1:
                ranges[-1][1] = c
            else:
                ranges.append([c, c])
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in ranges) + CIRCLED


@lru_cache(None)
def compiled(pattern: str, ascii_only: bool) -> re.Pattern:
    """``pattern`` with the meaning it has in Spark (see ``functions.text``); in ASCII texts the short classes do."""
    if ascii_only:
        return re.compile(pattern, re.ASCII)
    word = f"[{_word_characters()}]"
    space = "[" + re.sub("[\x1c-\x1f]", "", WHITESPACE) + "]"
    edge = f"(?:(?<!{word})(?={word})|(?<={word})(?!{word}))"
    return re.compile(pattern.replace(r"\w", word).replace(r"\s", space).replace(r"\b", edge))


def _ends(text: str) -> dict[int, int]:
    """The place of each '{' that is closed, and of its '}'."""
    ends, still_open = {}, []
    for brace in BRACE.finditer(text):
        at = brace.start()
        if text[at] == "{":
            still_open.append(at)
        elif still_open:
            ends[still_open.pop()] = at
    return ends


def _first_named(text: str):
    """Returns what finds the first '{' after the first 'function NAME' in ``text`` (-1 without one)."""
    words = sorted((m[1], m.end()) for m in compiled(r"function (?=(\w*))", text.isascii()).finditer(text))

    @lru_cache(None)
    def first(name: str) -> int:
        i, at = bisect_left(words, (name, 0)), len(text)
        while i < len(words) and words[i][0].startswith(name):
            at, i = min(at, words[i][1]), i + 1
        return text.find("{", at)
    return first


def _blocks(text: str, pattern: str, named: bool):
    """One tuple in the order of ``BLOCK`` for each match of ``pattern``, which ends with the block's '{'."""
    heads = list(compiled(pattern, text.isascii()).finditer(text))
    if not heads:
        return
    ends, line, seen = _ends(text), 1, 0
    first = _first_named(text) if named else None
    for n, m in enumerate(heads, 1):
        line, seen = line + text.count("\n", seen, m.start()), m.start()
        at = m.end() - 1
        end = ends.get(at)
        close_line = None if end is None else line + text.count("\n", seen, end)
        other = first(m[1]) if named else at
        # The block of a name is mostly the function's own, which is not sent twice.
        yield (n, [g or "" for g in m.groups()], line, at, close_line, text[at + 1:end],
               None if other == at else "" if other < 0 else text[other + 1:ends.get(other)])


def blocks(text: str, pattern: str, named: bool = False) -> Column:
    """All matches of ``pattern`` in column ``text`` as an array, each with the brace block that it opens.

    ``pattern`` ends with a '{'. Fields: m_no (from 1), groups (their texts,
    '' for those that took no part), m_line, open_pos (where the '{' stands),
    close_line (null when the block is never closed) and body (what the block
    holds; without an end, the rest of the text).

    With ``named``, named_body is the block after the first 'function NAME' in
    the text, where NAME is the match's first group ('' without a block); null
    stands for the match's own block.
    """
    @F.arrow_udf(f"array<{BLOCK}>")
    def scan(texts: pa.Array) -> pa.Array:
        offsets, rows = [0], []
        for t in texts:
            rows.extend(_blocks(t.as_py() or "", pattern, named))
            offsets.append(len(rows))
        columns = zip(*rows) if rows else [[]] * len(FIELDS)
        found = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, FIELDS.values())], list(FIELDS))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)

    return scan(text)
