"""Vector best-fit packing of token pieces into training sequences."""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlint.llm.shared import checkpointed, map_texts
from ledgerlint.llm.tokens import WORDS_KEPT, token_lots, tokenizer_definition

#: Pieces packed together. More would save at most one sequence for each lot.
LOT_PIECES = 100_000


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most, and how much each limit counts when a sequence is chosen.

    Attention costs the square of a piece's length. The defaults beside
    ``tokens`` bind nothing: so many pieces and so much attention fit anyway.
    """

    tokens: int
    pieces: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)


def best_fit(lengths: list[int], limits: Limits) -> tuple[list[int], list[int]]:
    """Sequence and offset of each piece; ``lengths`` come in descending order.

    A piece goes where the weighted norm of what is left of tokens, pieces and
    attention is least afterwards, among the open sequences that have room for
    it under all three limits; it opens a new one where none has. Open
    sequences are kept by tokens left, and of those with the same number the
    one with the least sufficient attention left is looked at.
    """
    tokens, pieces = limits.tokens, limits.pieces or limits.tokens
    attention = limits.attention or tokens * tokens
    by_tokens, by_pieces, by_attention = (w / m**2 for w, m in zip(limits.weights, (tokens, pieces, attention)))
    left: list[list[tuple[int, int, int]]] = [[] for _ in range(tokens + 1)]  # by tokens left: attention, pieces left, sequence
    some = 0  # bit r is set if sequences with r tokens left are open
    sequence, offset, opened = [], [], 0
    for n in lengths:
        cost = n * n
        if n > tokens or cost > attention:
            raise ValueError(f"a piece of {n} tokens fits no sequence")
        best, at = None, None
        rooms = some >> n << n
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            rooms &= rooms - 1
            norm = by_tokens * (room - n) ** 2
            if best is not None and norm >= best:
                break
            k = bisect_left(left[room], (cost, 0, 0))
            if k < len(left[room]):
                spare, more, _ = left[room][k]
                norm += by_pieces * (more - 1) ** 2 + by_attention * (spare - cost) ** 2
                if best is None or norm < best:
                    best, at = norm, (room, k)
        if at is None:
            room, spare, more, own = tokens, attention, pieces, opened
            opened += 1
        else:
            room, (spare, more, own) = at[0], left[at[0]].pop(at[1])
            if not left[room]:
                some &= ~(1 << room)
        sequence.append(own)
        offset.append(tokens - room)
        if room > n and more > 1:
            insort(left[room - n], (spare - cost, more - 1, own))
            some |= 1 << (room - n)
    return sequence, offset


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, length: int, text_column: str = "text",
               carry: list[str] | None = None, words_kept: int = WORDS_KEPT) -> DataFrame:
    """Documents as token pieces of at most ``length``: ``piece``, ``start`` and ``ids`` beside the carried columns.

    ``end_id`` ends each document; a null text is empty. Only longer documents
    are cut, and all their pieces but the first are full. ``words_kept`` bounds
    the words that a worker remembers: fewer take less memory and more time.
    """
    definition = tokenizer_definition(docs.sparkSession, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def start():
        def pieces(texts):
            out = []
            for ids in token_lots(texts, definition.value, words_kept):
                ids += end
                first = (len(ids) // 4 - 1) % length + 1
                cuts = [0, *range(4 * first, len(ids) + 1, 4 * length)]
                out.append([{"start": a // 4, "ids": ids[a:b]} for a, b in zip(cuts, cuts[1:])])
            return [pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("ids", pa.binary())])))]
        return pieces

    cut = map_texts(docs, text_column, "pieces array<struct<start: long, ids: binary>>", start, carry)
    others = [F.col(f"`{c}`") for c in cut.columns if c not in ("pieces", "piece", "start", "ids")]
    return cut.select(*others, F.posexplode("pieces").alias("piece", "cut")).select(*others, "piece", "cut.start", "cut.ids")


def pack(pieces: DataFrame, limits: Limits, length_column: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: packed into few sequences under ``limits``.

    The rows are dealt at random into lots of about ``LOT_PIECES``, and each
    lot is packed by vector best-fit, longest first. A lot leaves little room
    unused, so lots cost next to no sequences and no task gets more than one
    lot at a time. Pieces lie in a sequence without gaps. An empty table gives
    an empty result; a piece beyond the limits is an error.
    """
    rows = checkpointed(pieces.drop("sequence_id", "offset"))
    lots = -(-rows.count() // LOT_PIECES) or 1
    names = rows.columns
    dealt = rows.withColumn("packing lot", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in names]), F.lit(lots)))
    schema = StructType([*rows.schema]).add("sequence_id", "long").add("offset", "long")

    def one_lot(lot: pa.Table) -> pa.Table:
        number = lot.column("packing lot")[0].as_py()
        lot = lot.select(names).sort_by([(length_column, "descending")])
        sequence, offset = best_fit(lot.column(length_column).to_pylist(), limits)
        sequence = np.array(sequence, np.int64) + (number << 32)
        return lot.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset, pa.int64()))

    return dealt.groupBy("packing lot").applyInArrow(one_lot, schema)
