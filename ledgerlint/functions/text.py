"""Column expressions for text handling shared by every engine.

All regular expressions run on the JVM (java.util.regex). Patterns are
written in the same syntax the audited rules were specified in and are
prefixed with ``(?dU)``: ``U`` makes ``\\w``, ``\\b``, ``\\s`` and ``\\d``
Unicode-aware, ``d`` makes ``.`` stop only at LF (not at CR or other line
separators), which is how the rules treat text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when a text or line is stripped:
# the code points for which Python's str.isspace() is true.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

FLAGS = "(?dU)"


def rx(pattern: str) -> str:
    """Return ``pattern`` with the engine-wide regex flags."""
    return FLAGS + pattern


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (see ``WHITESPACE``)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def snippet120(raw: str | Column) -> Column:
    """Stripped line cut to its first 120 characters."""
    return F.substring(strip(raw), 1, 120)


def count_char(c: str | Column, ch: str) -> Column:
    """Number of occurrences of the single ASCII character ``ch``, which is one byte."""
    c = col(c)
    return (F.octet_length(c) - F.octet_length(F.replace(c, F.lit(ch), F.lit("")))).cast("int")


def count_lf(c: str | Column) -> Column:
    return count_char(c, "\n")


def search(c: str | Column, pattern: str) -> Column:
    """True when ``pattern`` is found anywhere in the string (NULL-safe: NULL -> false)."""
    return F.coalesce(col(c).rlike(rx(pattern)), F.lit(False))


def search_having(c: str | Column, needles: list[str], pattern: str) -> Column:
    """``search`` guarded by a cheap literal test: the regex runs only where one of
    ``needles`` (substrings every match must contain) occurs."""
    c = col(c)
    has = F.lit(False)
    for n in needles:
        has = has | c.contains(n)
    return F.coalesce(has & c.rlike(rx(pattern)), F.lit(False))


def strip_comments(code: str | Column) -> Column:
    """Comment-free copy of a text with every LF kept.

    Block comments go first: each ``/* ... */`` (to the nearest ``*/``) is
    replaced by only the LF characters it contained; then each ``//`` up to
    the end of its line is removed. String literals are not recognised, so a
    ``//`` inside a string also cuts the line and a ``/*`` after ``//`` still
    opens a block. An unterminated ``/*`` stays.
    """
    block = r"(?s)/\*.*?\*/"
    code = col(code)
    pieces = F.split(code, block, -1)
    comments = F.regexp_extract_all(code, F.lit(block), 0)
    newlines = F.transform(comments, lambda c: F.regexp_replace(c, r"[^\n]", ""))
    rebuilt = F.array_join(
        F.zip_with(pieces, newlines, lambda p, n: F.concat(p, F.coalesce(n, F.lit("")))), ""
    )
    return F.regexp_replace(rebuilt, r"//[^\n]*", "")


def utf8_lf_before(code: str | Column, byte_offset: str | Column) -> Column:
    """1 + number of LF bytes among the first ``byte_offset`` UTF-8 bytes of ``code``.

    LF is a single byte that never occurs inside a multi-byte sequence. The
    prefix may be cut inside a character, so each byte is read as one.
    """
    prefix = F.decode(F.substring(F.encode(col(code), "UTF-8"), F.lit(1), col(byte_offset)), "ISO-8859-1")
    return (count_lf(prefix) + 1).cast("int")
