"""Which tokens of two tokenizers cover the same bytes, and how often each pair of ids meets in a corpus."""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.shared import ScratchTables, checkpointed
from ledgerlint.llm.tokens import tokenizer_definition

#: A worker remembers this many words, and as many older ones, which it forgets unless they come again. About 160 MB.
WORDS_KEPT = 200_000
#: Texts are aligned in parts of about this many characters, and their pairs of ids looked up in lots of this many.
PART_CHARS, LOT_CHARS = 1_000_000, 5_000_000
#: New words are encoded together in runs of about this many.
RUN_WORDS = 4_000
#: A pair of ids in one number: the first tokenizer's id above these bits, the second's in them.
LOW = (1 << 32) - 1


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 itself, the others from U+0100 on."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or (b >= 0xA1 and b != 0xAD)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches between all token ends of two tokenizations of the same bytes.

    Returns each stretch's end, the token of either side that covers it, and
    whether both sides end there. Each overlapping pair of tokens shares
    exactly one stretch.
    """
    ends = np.union1d(a_ends, b_ends)
    a, b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
    return ends, a, b, (a_ends[a] == ends) & (b_ends[b] == ends)


class Aligner:
    """Aligns whole texts word by word, each distinct word once.

    A text is cut before single spaces that a visible character follows, and
    before longer runs of spaces. No token of either kind spans such a cut: the
    byte-level one splits there, and no piece of the other has a space after
    another character. Names of special tokens in a text are ordinary text.
    """

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.bytes_bpe = Tokenizer.from_str(definition)
        self.bytes_bpe.encode_special_tokens = True
        alphabet = byte_alphabet()
        vocabulary = self.bytes_bpe.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values(), default=0) + 1)
        for name, k in vocabulary.items():
            self.a_bytes[k] = bytes(alphabet.get(c, 0) for c in name)
        self.pieces = SentencePieceProcessor(model_proto=model)
        size = self.pieces.vocab_size()
        self.b_is_byte = np.array([self.pieces.is_byte(k) for k in range(size)])
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b_is_byte[k] else p.replace("▁", " ").encode()
                        for k, p in enumerate(map(self.pieces.id_to_piece, range(size)))]
        self.a_length = np.array([len(b) for b in self.a_bytes])
        self.b_length = np.array([len(b) for b in self.b_bytes])
        # Every id as written in a group: before another of its side, at the end of the first side, and at the group's end.
        self.n_ids = max(len(self.a_bytes), size)
        self.written = [b"%d%c" % (k, mark) for mark in b",|;" for k in range(self.n_ids)]
        self.written_length = np.array([len(w) for w in self.written])
        self.known: dict[str, tuple[int, int, bytes, bytes] | None] = {}
        self.older: dict[str, tuple[int, int, bytes, bytes] | None] = {}
        self.uneven = re.compile(r" (?!\S)")
        self.cut = re.compile(r"(?<=\S)(?= +[^ ])")

    def words(self, text: str) -> list[str]:
        """The words of a text, each without the first space before it."""
        if self.uneven.search(text) or text.startswith(" "):
            return [w[1:] for w in self.cut.split(" " + text)]
        return text.split(" ")

    def _token_ends(self, text: str, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of both kinds of tokens in a text that starts with a space; none if either side changes the text.

        Spans reported by the tokenizers give the cuts. Tokens that end inside a
        character, and the single bytes of characters that the vocabulary
        lacks, are placed by their decoded bytes.
        """
        found = self.bytes_bpe.encode(text, add_special_tokens=False)
        a = np.array(found.ids, np.int64)
        proto = self.pieces.encode(text[1:], return_type="proto").pieces
        b = np.array([p.id for p in proto], np.int64)
        if b"".join(map(self.a_bytes.__getitem__, found.ids)) != data or b"".join(map(self.b_bytes.__getitem__, b.tolist())) != data:
            return None
        spans = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(a)).reshape(-1, 2)
        if len(data) == len(text):
            a_ends = spans[:, 1]
        else:
            inside = np.append(spans[1:, 0] < spans[:-1, 1], False)
            codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
            places = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])
            a_ends = np.where(inside, np.cumsum(self.a_length[a]), places[spans[:, 1]])
        b_ends = np.where(self.b_is_byte[b], np.cumsum(self.b_length[b]), np.array([p.end for p in proto], np.int64) + 1)
        return a, a_ends, b, b_ends

    def _learn(self, words: list[str]) -> None:
        """Align words that may follow each other in a text."""
        if not words:
            return
        text = " " + " ".join(words)
        data = text.encode()
        tokens = self._token_ends(text, data)
        if tokens is None:
            if len(words) == 1:
                self.known[words[0]] = None
            else:  # some word has no tokens: look for it in either half
                self._learn(words[:len(words) // 2])
                self._learn(words[len(words) // 2:])
            return
        a, a_ends, b, b_ends = tokens
        ends, a_at, b_at, both = shared_cuts(a_ends, b_ends)
        links = (a[a_at] << 32 | b[b_at]).astype("<i8").tobytes()
        cuts = np.flatnonzero(both)
        # How many tokens of either side end with each group; the written groups have both sides' tokens in turn.
        a_cuts, b_cuts = a_at[cuts] + 1, b_at[cuts] + 1
        a_place = np.arange(len(a)) + np.repeat(np.append(0, b_cuts[:-1]), np.diff(a_cuts, prepend=0))
        b_place = np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))
        written = np.empty(len(a) + len(b), np.int64)
        written[a_place], written[b_place] = a, b
        written[a_place[a_cuts - 1]] += self.n_ids
        written[b_place[b_cuts - 1]] += 2 * self.n_ids
        groups = b"".join(map(self.written.__getitem__, written.tolist()))
        group_ends = np.cumsum(self.written_length[written])

        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        last = np.searchsorted(ends[cuts], word_ends)
        a_ends, b_ends = a_cuts[last], b_cuts[last]
        bounds = zip(a_ends.tolist(), b_ends.tolist(), group_ends[a_ends + b_ends - 1].tolist(), (8 * np.searchsorted(ends, word_ends) + 8).tolist())
        i = j = g = n = 0
        for word, (p, q, group_end, link_end) in zip(words, bounds):
            self.known[word] = (p - i, q - j, groups[g:group_end - 1], links[n:link_end])
            i, j, g, n = p, q, group_end, link_end

    def align(self, texts: list[str]) -> list[tuple[int, int, bytes, bytes]]:
        """For each text: how many tokens either side has, its groups, and its links as pairs of ids, 8 bytes each."""
        split = [self.words(t) if t else [] for t in texts]
        if len(self.known) > WORDS_KEPT:
            self.known, self.older = {}, self.known
        new = set().union(*split) - self.known.keys()
        again = new & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        new -= again
        plain, others = [], []
        for word in new:
            if word.endswith(" ") or not word:  # the last of a text: nothing may follow
                self._learn([word])
            else:
                (plain if word.isascii() else others).append(word)
        for run in (plain, others):
            for k in range(0, len(run), RUN_WORDS):
                self._learn(run[k:k + RUN_WORDS])
        out = []
        for words in split:
            found = list(map(self.known.__getitem__, words))
            if not found or None in found:
                out.append((0, 0, b"", b""))
                continue
            a, b, groups, links = zip(*found)
            out.append((sum(a), sum(b), b";".join(groups), b"".join(links)))
        return out


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


ALIGNED = ("id long, n_a long, n_b long, n_groups long, n_links long, groups string, places binary, lot long, "
           "pairs array<long>, met array<long>")


def packed_places(places: np.ndarray) -> bytes:
    """32-bit numbers as four planes of bytes, of which the upper ones are mostly zeros and compress well."""
    return places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked_places(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _aligned_lots(batches, aligner: Aligner, digest: bool):
    """Rows of ``ALIGNED``: ``places`` has each link's place in the list of the lot's distinct pairs, which the lot's first row holds."""
    partition, lots = TaskContext.get().partitionId(), 0
    types = [*[pa.int64()] * 5, pa.string(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    names = [c.split()[0] for c in ALIGNED.split(", ")]

    def rows(ids, texts):
        for key, (n_a, n_b, groups, links) in zip(ids, aligner.align(texts)):
            shown = (sha256(groups).hexdigest() if groups else "") if digest else groups.decode()
            yield key, n_a, n_b, groups.count(b";") + 1 if groups else 0, len(links) // 8, shown, links

    def lot(held):
        nonlocal lots
        *columns, links = zip(*held)
        codes = np.frombuffer(b"".join(links), "<i8")
        pairs, place, met = np.unique(codes, return_inverse=True, return_counts=True)
        often = np.argsort(-met, kind="stable")  # frequent pairs first: small numbers pack well
        rank = np.empty(len(often), "<u4")
        rank[often] = np.arange(len(often))
        place, bounds = rank[place], np.cumsum((0, *columns[4])).tolist()
        first = [None] * (len(held) - 1)
        columns += [[packed_places(place[i:j]) for i, j in zip(bounds, bounds[1:])], [partition << 32 | lots] * len(held),
                    [pairs[often], *first], [met[often], *first]]
        lots += 1
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    held, ids, texts, chars, so_far = [], [], [], 0, 0
    for batch in batches:
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            ids.append(key)
            texts.append(text)
            chars += len(text)
            if chars >= min(PART_CHARS, LOT_CHARS):
                held += rows(ids, texts)
                ids, texts, so_far, chars = [], [], so_far + chars, 0
                if so_far >= LOT_CHARS:
                    yield lot(held)
                    held, so_far = [], 0
    held += rows(ids, texts)
    if held:
        yield lot(held)


def _count_links(rows: pa.Table, pairs: pa.Table) -> pa.Table:
    """How often the links of a lot's documents are met in the corpus."""
    place = pairs.column("place").to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), bool)
    count[place], best[place] = pairs.column("count").to_numpy(), pairs.column("best").to_numpy()
    n_best, count_sum = [], []
    for places in rows.column("places"):
        at = unpacked_places(places.as_py())
        n_best.append(int(best[at].sum()))
        count_sum.append(int(count[at].sum()))
    rows = rows.drop_columns(["places", "lot"])
    return rows.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))


def align_tokenizers(docs: DataFrame, byte_level_path: str, piece_path: str, id_column: str = "doc_id",
                     text_column: str = "text", digest: bool = False) -> DataFrame:
    """Align the tokens of a byte-level BPE and of a sentencepiece model over each whole text.

    Both see the text after a space. ``byte_level_path`` names a ``tokenizers``
    file, ``piece_path`` a sentencepiece model. A group is what lies between
    two places where tokens of both end; a link is a pair of tokens, one of
    either side, that share a byte. The count of a pair of ids is the number of
    links with it in all of ``docs``.

    Returns a row for each input row: ``id`` (long), ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups`` (like ``a1,a2|b1;a3|b2,b3``; its SHA-256 if ``digest``),
    ``n_best`` (links whose count is the highest of their second id) and
    ``count_sum`` (counts of all links). Null and empty texts, and those that
    either tokenizer changes, have no tokens: zeros and an empty ``groups``.
    Repeated and null ids are rows like others; other columns are not read.

    Each lot of texts has a list of its distinct pairs. Only these lists are
    counted and joined, so a pair that every text holds is one row a lot.
    """
    spark = docs.sparkSession
    definition = tokenizer_definition(spark, byte_level_path)
    with open(piece_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    tables = ScratchTables(spark, "aligned-tokens")
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = tables.keep(source.mapInArrow(lambda b: _aligned_lots(b, _aligner(definition.value, model.value), digest), ALIGNED))

    lists = rows.where("pairs is not null").select("lot", F.posexplode(F.arrays_zip("pairs", "met")).alias("place", "z"))
    lists = lists.select("lot", "place", F.col("z.pairs").alias("pair"), F.col("z.met").alias("met"))
    counts = tables.keep(lists.groupBy("pair").agg(F.sum("met").alias("count")))
    second = F.col("pair").bitwiseAND(F.lit(LOW)).alias("second")
    # One row for each id of the second vocabulary.
    highest = F.broadcast(counts.groupBy(second).agg(F.max("count").alias("highest")))
    judged = counts.select("pair", "count", second).join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    looked_up = lists.select("lot", "place", "pair").join(judged, "pair").select(F.col("lot").alias("of_lot"), "place", "count", "best")

    kept = "id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    result = rows.drop("pairs", "met").groupBy("lot").cogroup(looked_up.groupBy("of_lot")).applyInArrow(_count_links, kept)
    result = checkpointed(result)
    tables.close()
    return result
