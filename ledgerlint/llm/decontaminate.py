"""Benchmark passages in documents, by a prefix-filtered join on the rarest word of each window."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.shared import map_texts

#: Words of items that are looked for in one pass over the documents; about 1 GB of index at most.
BLOCK_WORDS = 1_000_000
#: A-Z as a-z; everything else that is neither a digit, a letter a-z nor part of a non-ASCII character as a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-case words of a UTF-8 text: runs of digits, a-z and non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


def item_windows(items, size: int) -> dict[tuple, set[str]]:
    """Each run of ``size`` consecutive words, with the ids of the items that have it; a shorter item is one run."""
    windows = defaultdict(set)
    for name, text in items:
        words = tuple(words_of(text))
        for k in range(max(1, len(words) - size + 1) if words else 0):
            windows[words[k:k + size]].update(() if name is None else (str(name),))
    return dict(windows)


def rarest_word_index(windows: dict[tuple, set[str]], frequency: dict[bytes, int]) -> dict[bytes, dict]:
    """Windows by their rarest word, then by its place and the window's length.

    A document has a window only if it has all its words, so the rarest one is
    all of the prefix that a join needs. Windows with a word that no document
    has are left out.
    """
    index = defaultdict(lambda: defaultdict(dict))
    for window, names in windows.items():
        place = min(range(len(window)), key=lambda k: (frequency.get(window[k], 0), window[k]))
        if frequency.get(window[place]):
            index[window[place]][place, len(window)][window] = names
    return {word: list(places.items()) for word, places in
            ((w, {k: dict(t) for k, t in p.items()}) for w, p in index.items())}


def occurrences(words: list[bytes], index: dict[bytes, dict]) -> tuple[list[list[int]], set[str]]:
    """Merged spans (first word, end) that windows of the index cover in ``words``, and the ids of their items."""
    spans, names = [], set()
    if index.keys().isdisjoint(words):
        return spans, names
    found = []
    for at, word in enumerate(words):
        for (place, length), windows in index.get(word, ()):
            first = at - place
            # Positional and length bounds before the words are compared.
            if first >= 0 and first + length <= len(words) and (own := windows.get(tuple(words[first:first + length]))) is not None:
                found.append((first, first + length))
                names |= own
    for first, end in sorted(found):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([first, end])
    return spans, names


def _document_frequency(docs: DataFrame, text_column: str, vocabulary) -> dict[bytes, int]:
    """In how many documents each word of ``vocabulary`` (a broadcast set) occurs."""
    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                seen.update(vocabulary.value.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

    counts = docs.select(F.col(f"`{text_column}`").alias("text")).mapInArrow(count, "word binary, n long")
    return {bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator()}


def _blocks(benchmark: DataFrame):
    """The items in blocks of about ``BLOCK_WORDS`` words, so that one block fits any task."""
    block, size = [], 0
    for name, text in benchmark.toLocalIterator():
        block.append((name, bytes(text or b"")))
        size += len(words_of(block[-1][1]))
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int, text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with the passages they share with benchmark items.

    An item's windows are its runs of ``window`` consecutive words, or all its
    words if it has fewer. New columns: ``n_words``; ``spans``, the runs of
    words covered by occurring windows (``first``, ``end``); ``n_hit``, the
    words in them; ``items``, the ids of the items with occurring windows as
    sorted strings. The documents are not shuffled; the benchmark goes to the
    tasks in blocks of bounded size, with one more pass over the documents for
    each block after the first.

    A null text has no words; an item without words or a benchmark without
    rows hits nothing; an item without an id counts for hits and is not named.
    Rows are treated one by one, repeated ones too. ``carry`` names the columns
    to return beside the new ones (default all); those with a new column's name
    are replaced.
    """
    spark = docs.sparkSession
    new = ["n_words", "spans", "n_hit", "items"]
    names = [c for c in (docs.columns if carry is None else carry) if c not in new]
    items = benchmark.select(F.col(item_column), F.col(item_text_column).cast("binary"))
    blocks = []
    for block in _blocks(items):
        windows = item_windows(block, window)
        vocabulary = spark.sparkContext.broadcast({w for run in windows for w in run})
        index = rarest_word_index(windows, _document_frequency(docs, text_column, vocabulary))
        vocabulary.unpersist()
        blocks.append(spark.sparkContext.broadcast(index))

    def search(index):
        def start():
            def compute(texts):
                sizes, spans, items = [], [], []
                for text in texts.cast(pa.binary()):
                    words = words_of(text.as_py())
                    found, own = occurrences(words, index.value if index else {})
                    sizes.append(len(words))
                    spans.append([{"first": a, "end": b} for a, b in found])
                    items.append(sorted(own))
                span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
                return [pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))]
            return compute
        return start

    columns = "`found n_words` long, `found spans {0}` array<struct<first: long, end: long>>, `found items {0}` array<string>"
    source = docs.select(*[F.col(f"`{c}`") for c in names], F.col(f"`{text_column}`").alias("text searched"))
    for k, index in enumerate(blocks or [None]):
        last = k + 1 >= len(blocks)
        source = map_texts(source, "text searched", columns.format(k), search(index),
                           [c for c in source.columns if not (last and c == "text searched")])
    n = range(len(blocks) or 1)
    spans = F.concat(*[F.col(f"found spans {k}") for k in n])
    items = F.array_sort(F.array_distinct(F.concat(*[F.col(f"found items {k}") for k in n])))
    if len(n) == 1:
        hit = F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    else:  # spans of several blocks may overlap
        hit = F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["end"] - 1))))).cast("long")
    return source.select(*[F.col(f"`{c}`") for c in names], F.col("found n_words").alias("n_words"), spans.alias("spans"),
                         hit.alias("n_hit"), items.alias("items"))
