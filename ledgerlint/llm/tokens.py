"""Token ids of whole texts, with a memory of the words seen."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Words a worker remembers at most; it then starts afresh. About 250 MB.
WORDS_KEPT = 1_000_000
#: Letters that a tokenizer prepares one by one, then ASCII marks. Beyond Latin-1 a letter may become a letter and
#: a mark, which ends the piece, or join the letter before it.
LETTERS_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class OddSpaces(Exception):
    """A text has white space other than single spaces and line feeds between its words."""


class _Letters(dict):
    """What a tokenizer's own preparation makes of each letter inside a word, asked once for each letter."""

    def __init__(self, prepare):
        super().__init__()
        self.prepare = prepare

    def __missing__(self, code: int) -> str:
        self[code] = self.prepare("x" + chr(code))[1:]
        return self[code]


class _Words(dict):
    """The ids of each word that follows ``before`` (a space or nothing), found when first asked for.

    A run of letters is one piece to the tokenizer, so it goes straight to the
    merges, and the marks after it are another piece. All other words are
    encoded whole.
    """

    def __init__(self, tokenizer, before: str):
        super().__init__()
        self.tokenizer, self.before = tokenizer, before
        self.before_word = self._prepare("x")[:-1]
        self.letters = _Letters(lambda word: self._prepare(word).removeprefix(self.before_word))
        self.marks = {"": b""}

    def _prepare(self, word: str) -> str:
        """A word of letters as the tokenizer's merges see it."""
        text = self.before + word
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        (piece, _), = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return piece

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = LETTERS_AND_MARKS.fullmatch(word)
        if not plain:
            if not word or word[0].isspace() or word[-1].isspace():
                raise OddSpaces
            ids = self._whole(self.before + word)
        else:
            letters, marks = plain.groups()
            if marks:
                ids = self.marks.get(marks)
                if ids is None:
                    ids = self._whole(marks)
                    if len(marks) < 4:  # few enough to keep them all
                        self.marks[marks] = ids
                ids = self[letters] + ids
            else:
                merged = self.tokenizer.model.tokenize(self.before_word + letters.translate(self.letters))
                ids = array("I", [t.id for t in merged]).tobytes()
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts word by word with a ``tokenizers`` model, each distinct word once.

    Right for tokenizers that never join a word with the white space after it
    or the line feed before it, which holds for byte-level and word-end BPE.
    Words between single spaces and line feeds are looked up; a text with other
    runs of white space is cut before spaces that follow a visible ASCII
    character, which no token spans either. The names of special tokens in a
    text are ordinary text.
    """

    def __init__(self, definition: str, words_kept: int = WORDS_KEPT):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.after_space, self.at_start = _Words(self.tokenizer, " "), _Words(self.tokenizer, "")
        self.pieces: dict[str, bytes] = {}
        self.words_kept = words_kept
        self.cut = re.compile(r"(?<=[!-~])(?= )")
        self.line_feed, = self._encoded(["\n"])

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _line(self, line: str) -> bytes:
        first, *rest = line.split(" ")
        ids = b"".join(map(self.after_space.__getitem__, rest))
        return self.at_start[first] + ids if first else ids

    def _by_pieces(self, text: str) -> bytes:
        pieces = self.cut.split(text)
        new = list({p for p in pieces if p not in self.pieces})
        self.pieces.update(zip(new, self._encoded(new)))
        return b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        for memory in (self.after_space, self.at_start, self.pieces):
            if len(memory) > self.words_kept:
                memory.clear()
        # Line feeds are tokens of their own unless two meet more white space or the end.
        if "\n\n\n" in text or "\n\n " in text or text.endswith("\n\n"):
            return self._by_pieces(text)
        try:
            return self.line_feed.join(map(self._line, text.split("\n")))
        except OddSpaces:
            return self._by_pieces(text)


@lru_cache(maxsize=2)
def _encoder(definition: str, words_kept: int) -> WordEncoder:
    return WordEncoder(definition, words_kept)


def token_lots(texts: pa.Array, definition: str, words_kept: int = WORDS_KEPT):
    """The ids of each text of an Arrow array, in order; null counts as empty.

    A worker keeps the encoder, and up to ``words_kept`` words with it, for later tasks.
    """
    encoder = _encoder(definition, words_kept)
    for text in texts:
        yield encoder.encode(text.as_py() or "")


def tokenizer_definition(spark: SparkSession, path: str):
    """The tokenizer file at ``path`` as a broadcast string (a few MB), so that executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
