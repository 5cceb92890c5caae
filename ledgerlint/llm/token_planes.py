"""Token files of byte planes: fixed blocks of ids, transposed and compressed plane by plane.

A file holds, one after the other:

* blocks of ``BLOCK_IDS`` token ids (the last may be shorter). The four bytes
  of each id go to four planes, and each plane is compressed with zstandard;
* the documents, as an Arrow stream of ``id`` and ``n_tokens``;
* the block index, ``<i8`` rows of offset, ids and the four plane lengths;
* the trailer: offsets of the documents and of the index, ids in the file,
  and the mark ``TOKPLN01``.

Block ``k`` starts at id ``k * BLOCK_IDS``, so a reader gets any span of ids
from the index and the blocks that it lies in.
"""

from __future__ import annotations

import io
import struct
import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlint.llm.shared import checkpointed, filesystem
from ledgerlint.llm.tokens import token_lots, tokenizer_definition

BLOCK_IDS = 1 << 16
MARK = b"TOKPLN01"
TRAILER = struct.Struct("<qqq8s")


class PlaneWriter:
    """Writes one token file to a binary stream."""

    def __init__(self, out):
        self.out, self.at, self.n_ids = out, 0, 0
        self.waiting, self.index, self.packer = bytearray(), [], zstandard.ZstdCompressor(level=1)

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def _block(self, ids: bytes) -> None:
        planes = np.frombuffer(ids, np.uint8).reshape(-1, 4).T
        packed = [self.packer.compress(np.ascontiguousarray(p)) for p in planes]
        self.index.append([self.at, len(ids) // 4, *map(len, packed)])
        for p in packed:
            self._put(p)

    def add(self, ids: bytes) -> None:
        self.waiting += ids
        self.n_ids += len(ids) // 4
        size = 4 * BLOCK_IDS
        full = len(self.waiting) // size * size
        for k in range(0, full, size):
            self._block(bytes(self.waiting[k:k + size]))
        del self.waiting[:full]

    def finish(self, documents: pa.Table) -> None:
        if self.waiting:
            self._block(bytes(self.waiting))
        documents_at, sink = self.at, io.BytesIO()
        with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(documents)
        self._put(sink.getvalue())
        index_at = self.at
        self._put(np.array(self.index, "<i8").tobytes())
        self._put(TRAILER.pack(documents_at, index_at, self.n_ids, MARK))


class PlaneReader:
    """Reads a token file from a seekable binary stream, a block at a time."""

    def __init__(self, source):
        self.source, size = source, source.seek(0, 2)
        documents_at, index_at, self.n_ids, mark = TRAILER.unpack(self._get(size - TRAILER.size, TRAILER.size))
        if mark != MARK:
            raise ValueError("not a token plane file")
        self.documents = pa.ipc.open_stream(self._get(documents_at, index_at - documents_at)).read_all()
        self.index = np.frombuffer(self._get(index_at, size - TRAILER.size - index_at), "<i8").reshape(-1, 6)

    def _get(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def block(self, k: int) -> bytes:
        at, n, *sizes = self.index[k].tolist()
        data, unpack = memoryview(self._get(at, sum(sizes))), zstandard.ZstdDecompressor().decompress
        planes = np.empty((n, 4), np.uint8)
        for j, size in enumerate(sizes):
            planes[:, j] = np.frombuffer(unpack(data[:size], max_output_size=n), np.uint8)
            data = data[size:]
        return planes.tobytes()

    def texts(self):
        """The ids of each document, in file order."""
        held, k = bytearray(), 0
        for n in self.documents.column("n_tokens").to_pylist():
            while len(held) < 4 * n:
                held += self.block(k)
                k += 1
            yield bytes(held[:4 * n])
            del held[:4 * n]


def write_token_planes(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts and write them to ``folder`` as token plane files, in ascending order of the ids.

    ``end_id`` follows each document; a null text is an empty document. The
    documents are dealt out by ranges of the id, one file for each range, so
    file order is id order; null ids come first and rows with the same id lie
    side by side. A file appears under its name only when it is whole, and a
    task that runs again writes the same file.

    Returns a row for each file: ``path``, ``shard`` (its place in the order),
    ``n_docs``, ``n_tokens`` and ``start``, the tokens in all files before it.
    An empty table gives no files.
    """
    definition = tokenizer_definition(docs.sparkSession, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")

    def write(batches):
        store, root = filesystem(folder)
        shard, ids, sizes, writer, part = TaskContext.get().partitionId(), [], [], None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                store.create_dir(root, recursive=True)
                part = f"{root}/.{uuid.uuid4().hex}"
                out = store.open_output_stream(part)
                writer = PlaneWriter(out)
            ids.append(batch.column("id"))
            for tokens in token_lots(batch.column("text"), definition.value):
                writer.add(tokens + end)
                sizes.append(len(tokens) // 4 + 1)
        if writer is not None:
            writer.finish(pa.table({"id": pa.chunked_array(ids), "n_tokens": pa.array(sizes, pa.int64())}))
            out.close()
            store.move(part, f"{root}/{shard:08d}.planes")
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{shard:08d}.planes"], "shard": [shard],
                                              "n_docs": [len(sizes)], "n_tokens": [writer.n_ids]})

    files = checkpointed(ordered.mapInArrow(write, "path string, shard long, n_docs long, n_tokens long"))
    # One row for each file, so this window stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_planes(files: DataFrame, id_type=LongType()) -> DataFrame:
    """The documents in token plane files: ``id``, ``start`` (tokens before it in all files), ``n_tokens`` and
    ``ids`` (binary, little-endian unsigned 32-bit)."""
    schema = StructType([StructField("id", id_type), StructField("start", LongType())]
                        ).add("n_tokens", "long").add("ids", "binary")

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = filesystem(row["path"])
                with store.open_input_file(path) as source:
                    reader, at, done = PlaneReader(source), row["start"], 0
                    names, texts = reader.documents.column("id").combine_chunks(), []

                    def made(texts=texts):
                        nonlocal at, done
                        sizes = np.array([len(t) // 4 for t in texts], np.int64)
                        starts = at + np.cumsum(sizes) - sizes
                        out = pa.RecordBatch.from_arrays(
                            [names[done:done + len(texts)], pa.array(starts), pa.array(sizes), pa.array(texts, pa.binary())],
                            names=schema.names)
                        at, done = at + int(sizes.sum()), done + len(texts)
                        texts.clear()
                        return out

                    held = 0
                    for ids in reader.texts():
                        texts.append(ids)
                        held += len(ids)
                        if held >= 8 << 20:
                            yield made()
                            held = 0
                    if texts:
                        yield made()

    n = max(1, files.count())
    return files.select("path", "start").repartition(n, "path").mapInArrow(read, schema)
