"""Near duplicates by SimHash, with pigeonring filtering of the candidates."""

from __future__ import annotations

from itertools import chain as chain_of
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.components import component_roots
from ledgerlint.llm.shared import checkpointed, join_hot, map_texts

SEED = 42
#: A bucket with more fingerprints is compared in parts of this size, two at a time.
PART = 2048
#: Up to this size, buckets are compared many at once.
SMALL = 16
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text over runs of ``shingle`` words.

    A-Z count as a-z, words stand between ASCII white space. A bit is set if it
    is in over half of the XXH64 hashes of all runs, repeats included. A text
    with fewer words is one run; one without words has fingerprint 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1:]
    first = np.concatenate([[0], ends[:len(last) - 1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())), "<u8", len(last))
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int, text_column: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with the SimHash of each whole text as the signed long ``fingerprint``; a null text counts as empty."""
    def start():
        def compute(texts):
            prints = [fingerprint(t.as_py() or b"", shingle) for t in texts.cast(pa.binary())]
            return [pa.array(np.array(prints, np.uint64).view(np.int64))]
        return compute

    return map_texts(docs, text_column, "fingerprint long", start, carry)


def within(difference: np.ndarray, max_bits: int, chain: int = 4) -> np.ndarray:
    """Which of the differences (xor of two fingerprints) have at most ``max_bits`` bits.

    Pigeonring filter: on the ring of the eight bytes, some byte must start a
    chain whose first ``n`` bytes differ in no more than their share
    ``n * max_bits / 8``, for each ``n`` up to ``chain``. Only the rest get the
    full count.
    """
    bits = np.bitwise_count(difference.view(np.uint8).reshape(-1, 8))
    ring = np.concatenate([bits, bits[:, :chain]], axis=1).cumsum(axis=1, dtype=np.int16)
    ring = np.concatenate([np.zeros((len(bits), 1), np.int16), ring], axis=1)
    alive = np.ones((len(bits), 8), bool)
    for n in range(1, chain + 1):
        alive &= ring[:, n:n + 8] - ring[:, :8] <= n * max_bits // 8
    near = alive.any(axis=1)
    near[near] = np.bitwise_count(difference[near]) <= max_bits
    return near


def _tree_links(prints: np.ndarray, max_bits: int):
    """Links that connect all of ``prints`` which chains of near pairs connect: one fewer than the members of each group."""
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = within(rest ^ at, max_bits)
            found, rest = rest[near], rest[~near]
            yield np.full(len(found), at), found
            reached.extend(found)


def _bucket_links(batches, max_bits: int):
    """Links within the buckets of Arrow batches that are sorted by bucket: columns of the bucket, then ``fingerprint``."""
    held = None
    for batch in chain_of(batches, [None]):
        table = held if batch is None else np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
        if batch is not None and held is not None:
            table = np.concatenate([held, table])
        if table is None or not len(table):
            continue
        starts = np.flatnonzero(np.concatenate([[True], (table[1:, :-1] != table[:-1, :-1]).any(axis=1)]))
        whole = len(table) if batch is None else starts[-1]  # the last bucket may go on in the next batch
        held = table[whole:]
        starts = starts[starts < whole]
        if not len(starts):
            continue
        sizes = np.diff(np.append(starts, whole))
        prints = np.ascontiguousarray(table[:whole, -1]).view(np.uint64)
        bucket = np.repeat(np.arange(len(sizes)), sizes)
        small = np.flatnonzero(np.repeat(sizes <= SMALL, sizes))
        found = []
        for step in range(1, SMALL):
            one = small[small + step < whole]
            one = one[bucket[one] == bucket[one + step]]
            if not len(one):
                break
            near = one[within(prints[one] ^ prints[one + step], max_bits)]
            found.append((prints[near], prints[near + step]))
        for k in np.flatnonzero(sizes > SMALL):
            found.extend(_tree_links(prints[starts[k]:starts[k] + sizes[k]], max_bits))
        a, b = (np.concatenate([f[side] for f in found] or [np.empty(0, np.uint64)]).view(np.int64) for side in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that connect all which differ in ``max_bits`` bits or fewer.

    With ``max_bits + 3`` blocks of bits, two near fingerprints agree in at
    least three whole blocks, so they meet in the bucket of such a triple. Large
    buckets are compared in parts, two at a time, so that no task holds more
    than two parts of a bucket, and a bucket gives links that connect its
    groups, not all pairs.
    """
    blocks = max_bits + 3
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in triple) for triple in combinations(range(blocks), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = prints.select("fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("triple", "mask"))
    keys = keys.select(F.col("triple").cast("long").alias("triple"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"), "fingerprint")
    crowded = checkpointed(keys.groupBy("triple", "bits").agg(F.count("*").alias("n")).where("n > 1"))
    sized = keys.join(crowded, ["triple", "bits"])
    parts = F.ceil(F.col("n") / PART)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    dealt = sized.select("triple", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"), "fingerprint")
    bucket = ["triple", "bits", "low", "high"]
    dealt = dealt.select("triple", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    return (dealt.repartition(*bucket).sortWithinPartitions(*bucket)
            .mapInArrow(lambda batches: _bucket_links(batches, max_bits), "a long, b long").distinct())


def near_groups(docs: DataFrame, shingle: int, max_bits: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints chains of near pairs connect.

    Returns a row for each input row: ``id``, ``fingerprint`` (signed long) and
    ``component_id``, the least id of its group. Fingerprints are near if they
    differ in ``max_bits`` bits or fewer. Equal fingerprints are compared once.
    Texts without words, nulls included, have fingerprint 0 and are linked
    like others. Null ids name no group while it has another id. Other columns
    are not read; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = checkpointed(fingerprints(source, shingle, carry=["id"]))
    distinct = checkpointed(rows.groupBy("fingerprint").agg(F.min("id").alias("least_id")))
    roots = component_roots(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = join_hot(rooted.select("fingerprint", "root"), groups, ["root"]).select("fingerprint", "component_id")
    return join_hot(rows, named, ["fingerprint"]).select("id", "fingerprint", "component_id")
