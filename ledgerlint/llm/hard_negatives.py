"""Hard negatives for embedding training: close rows of another label, found in packed R-trees."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.llm.shared import ScratchTables, checkpointed, filesystem

#: Rows of a leaf, and children of an inner node.
LEAF_ROWS, FAN_OUT = 1024, 32
#: Most rows that one tree indexes: about 130 MB at 64 components.
TREE_ROWS = 250_000
#: Queries that a task reads at a time.
QUERY_ROWS = 1024


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as the rows of a matrix; short ones end in zeros, components beyond ``width`` are left out."""
    sizes = np.asarray(pc.list_value_length(vectors), np.int64)
    values = np.asarray(pc.list_flatten(vectors), np.float64)
    width = int(sizes.max(initial=0)) if width is None else width
    row, column = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[row[column < width], column[column < width]] = values[column < width]
    return out


def tile_order(vectors: np.ndarray, leaf: int) -> np.ndarray:
    """The order in which sort-tile-recursive packing puts rows into leaves.

    Rows are sorted along the widest component and cut into slabs of whole
    leaves, each slab likewise along the next widest, until a slab is one leaf.
    """
    axes = np.argsort(-vectors.std(axis=0), kind="stable") if len(vectors) else np.empty(0, int)
    slabs, order = [(np.arange(len(vectors)), 0)], []
    while slabs:
        rows, depth = slabs.pop()
        pages = -(-len(rows) // leaf)
        if pages <= 1 or depth == len(axes):
            order.append(rows)
            continue
        cuts = int(np.ceil(pages ** (1 / (len(axes) - depth)) - 1e-9))
        size = -(-pages // cuts) * leaf
        rows = rows[np.argsort(vectors[rows, axes[depth]], kind="stable")]
        slabs += [(rows[k:k + size], depth + 1) for k in range(0, len(rows), size)][::-1]
    return np.concatenate(order) if order else np.empty(0, int)


class PackedTree:
    """An R-tree over vectors, packed bottom-up; every node has the least and greatest value of each component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = tile_order(vectors, LEAF_ROWS)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(order), LEAF_ROWS)
        self.levels = [(np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts))] if len(order) else []
        while self.levels and len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FAN_OUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, own: int, label: int, vector: np.ndarray, same: bool, lows: np.ndarray, highs: np.ndarray,
               k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each score window, the best ``k`` rows that share ``label`` or (``same`` false) don't: ids and scores.

        The box of a node bounds the inner products of its rows. The node with
        the highest bound is opened first. A node is left out if its bounds lie
        outside all windows, or strictly below the kth score found in each.
        The row with the id ``own`` is no result.
        """
        best = [(np.empty(0, np.int64), np.empty(0))] * len(lows)
        floor = lows.copy()
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        queue: list[tuple[float, int, int]] = []

        def push(level: int, first: int, last: int) -> None:
            low, high = (side[first:last] for side in self.levels[level])
            most, least = high @ up + low @ down, low @ up + high @ down
            open_ = ((most[:, None] >= floor) & (least[:, None] <= highs)).any(axis=1)
            for node in np.flatnonzero(open_).tolist():
                heapq.heappush(queue, (-most[node], level, first + node))

        if self.levels and len(lows):
            push(len(self.levels) - 1, 0, 1)
        while queue:
            bound, level, node = heapq.heappop(queue)
            if -bound < floor.min():
                break
            if level:
                push(level - 1, node * FAN_OUT, (node + 1) * FAN_OUT)
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            scores = self.vectors[rows] @ vector
            near = np.flatnonzero((scores >= floor.min()) & (scores <= highs.max()) & ((self.labels[rows] == label) == same)
                                  & (self.ids[rows] != own))
            if not len(near):
                continue
            scores, ids = scores[near], self.ids[rows][near]
            for w in range(len(lows)):
                fit = (scores >= floor[w]) & (scores <= highs[w])
                if fit.any():
                    all_ids, all_scores = np.concatenate([best[w][0], ids[fit]]), np.concatenate([best[w][1], scores[fit]])
                    first = np.lexsort((all_ids, -all_scores))[:k]
                    best[w] = all_ids[first], all_scores[first]
                    if len(first) == k:
                        floor[w] = max(floor[w], best[w][1][-1])
        return best


def _best_rows(trees: DataFrame, queries: DataFrame, tables: ScratchTables, same: bool, k: int) -> DataFrame:
    """The best ``k`` rows for each query and window: ``query``, ``window``, ``id``, ``score``, ``rank`` from 1.

    ``queries`` (``id``, ``label``, ``vector``, ``lows``, ``highs``) are written
    to the shared folder. Each task packs its rows into a tree and reads all
    queries past it, block by block; ties go to the lesser id.
    """
    tables.keep(queries)
    folder = tables.paths[-1]

    def search(batches):
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        held = pa.Table.from_batches(parts).combine_chunks()
        vectors = matrix(held.column("vector").combine_chunks())
        tree = PackedTree(held.column("id").to_numpy(), held.column("label").to_numpy(), vectors)
        store, root = filesystem(folder)
        from pyarrow import fs

        for info in store.get_file_info(fs.FileSelector(root)):
            if not info.path.endswith(".parquet"):
                continue
            with store.open_input_file(info.path) as file:
                for block in pq.ParquetFile(file).iter_batches(QUERY_ROWS):
                    yield from answer(tree, block, vectors.shape[1])

    def answer(tree, block, width):
        asked, window, ids, scores = [], [], [], []
        vectors = matrix(block.column("vector"), width)
        for row, vector in zip(block.select(["id", "label", "lows", "highs"]).to_pylist(), vectors):
            found = tree.search(row["id"], row["label"], vector, same, np.array(row["lows"]), np.array(row["highs"]), k)
            for w, (near, score) in enumerate(found):
                asked.append(np.full(len(near), row["id"]))
                window.append(np.full(len(near), w))
                ids.append(near)
                scores.append(score)
        if asked:
            columns = [np.concatenate(c) for c in (asked, window, ids, scores)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.float64()])],
                                             names=["query", "window", "id", "score"])

    found = trees.mapInArrow(search, "query long, window int, id long, score double")
    order = Window.partitionBy("query", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label within a score window.

    ``rows`` has ``id``, ``label`` and ``vector``, whose components are whole
    numbers, so that scores (inner products with the anchor) are exact.
    ``anchors`` tells which rows are anchors. The positives of an anchor are its
    first other rows with the same label. A negative's score is from
    ``window[0]`` to ``window[1]`` percent of the positive's. Higher scores come
    first, and lesser ids where they tie.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. An anchor without positives, or a
    positive without negatives in its window, has no row. Rows with a null id,
    label or vector, or a null or non-finite component, take no part. Vectors of unequal length are compared as if the
    shorter ended in zeros. Rows with an anchor's id are that anchor. Of equal
    rows that aren't anchors each counts. Other columns are not read.

    The rows are dealt to trees by their first component, so that a tree's boxes
    are small; equal vectors are told apart by id. Every query meets every tree.
    """
    tables = ScratchTables(rows.sparkSession, "hard-negatives")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                        F.col("vector").cast("array<double>").alias("vector")).dropna().where(~bad)
    whole = tables.keep(whole.withColumn("_anchor", F.coalesce(anchors, F.lit(False))))
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-whole.count() // TREE_ROWS))
    trees = tables.keep(whole.drop("_anchor").repartitionByRange(parts, F.get("vector", F.lit(0)), "id"))
    asked = whole.where("_anchor").drop("_anchor").dropDuplicates(["id"])

    everything = asked.withColumns({"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))})
    close = tables.keep(_best_rows(trees, everything, tables, True, positives))
    # Whole scores within the percentages of each positive's, in the order of the positives.
    listed = close.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    windows = listed.select(
        F.col("query").alias("id"),
        F.transform("found", lambda p: F.ceil(p.score * window[0] / 100).cast("double")).alias("lows"),
        F.transform("found", lambda p: F.floor(p.score * window[1] / 100).cast("double")).alias("highs"))
    far = _best_rows(trees, asked.join(windows, "id"), tables, False, negatives)
    named = close.select("query", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    result = checkpointed(far.join(named, ["query", "window"]).select(
        F.col("query").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score")))
    tables.close()
    return result
