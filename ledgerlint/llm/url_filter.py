"""Allow and block rules for URLs in a sorted digest array."""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlint.llm.shared import filesystem, new_folder

#: The verdict on a URL that no rule fits.
DEFAULT = "allow"


def write_rule_file(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> str:
    """Write ``(host, path, verdict)`` rules as a sorted digest array, hand it to all executors, return its name.

    The file has the number of rules, their sorted 64-bit xxhash keys, the ends
    of their strings, and the strings: host and path, a line feed, the verdict.
    Where a rule is given twice with both verdicts, ``block`` holds.
    """
    verdicts: dict[str, str] = {}
    for host, path, verdict in rules:
        verdicts[host + path] = "block" if "block" in (verdict, verdicts.get(host + path)) else verdict
    rows = sorted((xxhash.xxh64_intdigest(rule), rule) for rule in verdicts)
    texts = [f"{rule}\n{verdicts[rule]}".encode() for _, rule in rows]
    folder = new_folder(spark, "url-rules")
    store, root = filesystem(folder)
    store.create_dir(root, recursive=True)
    name = os.path.basename(folder)
    with store.open_output_stream(f"{root}/{name}") as out:
        out.write(np.array([len(rows)], "<u8").tobytes())
        out.write(np.array([d for d, _ in rows], "<u8").tobytes())
        out.write(np.cumsum([0] + [len(t) for t in texts]).astype("<u8").tobytes())
        out.write(b"".join(texts))
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


class DigestRules:
    """The rule file, mapped into memory and probed by binary search."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view("<u8")[0])
        self.digests = data[8:8 + 8 * n].view("<u8")
        self.ends = data[8 + 8 * n:16 + 16 * n].view("<u8")
        self.texts = data[16 + 16 * n:]
        #: Labels of the host and length of the path that rules have: only such keys need a look.
        self.shapes = sorted({(host.count(".") + 1, len(path) + 1)
                              for host, _, path in (self.rule(k)[0].partition("/") for k in range(n))})

    def rule(self, k: int) -> list[str]:
        return self.texts[int(self.ends[k]):int(self.ends[k + 1])].tobytes().decode().split("\n")

    def verdicts(self, hosts: list[str], paths: list[str]) -> tuple[list, list]:
        """The longest rule that fits each URL and its verdict; of two as long, the one with the longer host."""
        rules, verdicts, best = [None] * len(hosts), [DEFAULT] * len(hosts), [(0, 0)] * len(hosts)
        labels = [h.split(".") for h in hosts]
        for count, length in self.shapes:
            fit = [k for k, own in enumerate(labels) if len(own) >= count and len(paths[k]) >= length]
            keys = [".".join(labels[k][-count:]) + paths[k][:length] for k in fit]
            digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
            at = np.searchsorted(self.digests, digests)
            hit = np.flatnonzero((at < len(self.digests)) & (self.digests[np.minimum(at, len(self.digests) - 1)] == digests))
            for j in hit.tolist():
                row = int(at[j])
                while row < len(self.digests) and self.digests[row] == digests[j]:  # several strings may share a digest
                    rule, verdict = self.rule(row)
                    size = (len(rule), len(rule) - length)
                    if rule == keys[j] and size > best[fit[j]]:
                        rules[fit[j]], verdicts[fit[j]], best[fit[j]] = rule, verdict, size
                    row += 1
        return rules, verdicts


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    A rule fits its host and all subdomains, if the URL's path starts with the
    rule's, which begins with ``/``. The host is what stands between ``://``
    and the next ``/``, ``?`` or ``#``, with A-Z as a-z; the path follows, up
    to ``?`` or ``#``. A null URL or one without ``://`` has neither, fits no
    rule and gets ``DEFAULT``.

    Returns the id column, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``, a row for each input row. Other columns are not read.
    """
    spark = pages.sparkSession
    name = write_rule_file(spark, rules)
    url = F.coalesce(F.col(url_column), F.lit(""))
    part = lambda pattern: F.regexp_extract(url, pattern, 1)
    split = pages.select(
        F.col(id_column).alias("id"),
        F.translate(part(r"(?s)^.*?://([^/?#]*)"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        part(r"(?s)^.*?://[^/?#]*([^?#]*)").alias("path"))

    def judge(batches):
        table = DigestRules(SparkFiles.get(name))
        for batch in batches:
            found = table.verdicts(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.string()) for c in found)], names=schema.names)

    schema = StructType([*split.schema]).add("rule", "string").add("verdict", "string")
    return split.mapInArrow(judge, schema).withColumnRenamed("id", id_column)
