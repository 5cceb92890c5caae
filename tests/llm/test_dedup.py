"""Exact, line and near de-duplication against brute force on small made-up rows."""
import hashlib
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlint.llm import queries
from ledgerlint.llm.components import component_roots
from ledgerlint.llm.exact_dedup import exact_groups
from ledgerlint.llm.line_dedup import drop_repeated_lines
from ledgerlint.llm.simhash import fingerprint, near_groups, near_links, within

LONG = "word " * 30_000
TEXTS = [(1, "same text"), (2, "same text"), (3, "Same text"), (4, ""), (5, None), (6, LONG), (7, LONG), (8, LONG + "x"), (8, "again"), (8, "again"),
         (None, "lost"), (None, "lost"), (9, "samE text")]


def test_exact_groups_match_equal_texts(spark):
    rows = exact_groups(spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn("keep_id", F.lit("clash")), every_digest=True).collect()
    groups = {}
    for i, text in TEXTS:
        groups.setdefault(text or "", []).append(i)
    expected = sorted(
        ((i, max((x for x in groups[t or ""] if x is not None), default=None), len(groups[t or ""]), hashlib.sha256((t or "").encode()).digest())
         for i, t in TEXTS), key=str)
    assert sorted(((r.id, r.keep_id, r.group_size, bytes(r.digest)) for r in rows), key=str) == expected
    assert all(r.kept == (r.id == r.keep_id) for r in rows)


def test_exact_groups_read_only_shared_texts_in_full(spark):
    rows = exact_groups(spark.createDataFrame([(1, "a"), (2, "bb"), (3, "bb")], "doc_id long, text string")).collect()
    assert {r.id: r.digest is None for r in rows} == {1: True, 2: False, 3: False}
    assert exact_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_exact_duplicates_match_reference_sql(spark, data_dir):
    db = duckdb.connect()
    db.execute(f"create view documents as select * from '{data_dir}/sf0.001/documents.parquet'")
    expected = sorted(db.execute(queries.EXACT_GROUPS_SQL).fetchall())
    assert sorted(map(tuple, queries.exact_duplicates(spark, os.path.join(data_dir, "sf0.001")).collect())) == expected


def _word_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_repeated_lines_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = [" ".join(draw.choice(["red", "blue", "green", "grey"], n)) for n in (9, 10, 11, 12, 14, 14)]
    lines = []
    for _ in range(120):
        words = base[draw.integers(len(base))].split(" ")
        for _ in range(draw.integers(3)):
            at = draw.integers(len(words))
            words[at:at + draw.integers(2)] = list(draw.choice(["red", "new"], draw.integers(1, 2)))
        lines.append(" ".join(words))
    docs = [(k, "\n".join(lines[4 * k:4 * k + 3] + ["", lines[4 * k + 3]])) for k in range(30)]
    docs += [(100, None), (101, ""), (102, "short one"), (103, "short two"), (104, "short one"), (104, "short one"), (None, "short two")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("gone", F.lit(1)).withColumn("lines", F.lit("x"))
    order = sorted({(-1 if i is None else i, k, line) for i, t in docs for k, line in enumerate((t or "").split("\n"))})

    def stays(i, k, line):
        words = line.split(" ")
        return not line.strip() or not any(
            other == line or min(len(words), len(other.split(" "))) >= 10 and _word_distance(words, other.split(" ")) <= 1
            for j, at, other in order if (j, at) < (-1 if i is None else i, k))

    expected = sorted(((i, None if t is None else "\n".join(line for k, line in enumerate(t.split("\n")) if stays(i, k, line))) for i, t in docs), key=str)
    found = drop_repeated_lines(frame)
    assert found.columns == ["doc_id", "text", "gone", "lines", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == expected
    assert drop_repeated_lines(frame.limit(0)).count() == 0


def _least_reachable(ids, near):
    label = dict(zip(range(len(ids)), ids))
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return list(label.values())


def test_near_groups_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    words = np.array(["w%d" % k for k in range(400)])
    base = [draw.choice(words, 300) for _ in range(6)]
    texts = [None, "", "  ", "one two", "One TWO"]
    for _ in range(150):
        text = base[draw.integers(6)].copy()
        text[draw.integers(300, size=draw.integers(5))] = "changed"
        texts.append(" ".join(text))
    docs = list(enumerate(texts)) + [(7, texts[7])]
    rows = near_groups(spark.createDataFrame(docs, "doc_id long, text string"), 4, 4).collect()
    prints = np.array([fingerprint((t or "").encode(), 4) for t in texts], np.uint64)
    near = [(a, b) for a in range(len(texts)) for b in range(a) if np.bitwise_count(prints[a] ^ prints[b]) <= 4]
    expected = _least_reachable(range(len(texts)), near)
    assert len(rows) == len(docs) and len(set(expected)) < len(expected)
    assert {r.id: r.component_id for r in rows} == dict(enumerate(expected))


def test_large_buckets_keep_every_connection(spark, monkeypatch):
    from ledgerlint.llm import simhash

    monkeypatch.setattr(simhash, "PART", 32)
    draw = np.random.default_rng(9)
    prints = np.unique(np.uint64(77) ^ np.left_shift(np.uint64(1), draw.integers(0, 64, (300, 3)).astype(np.uint64)).sum(axis=1, dtype=np.uint64))
    links = near_links(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long"), 4)
    near = [(a, b) for a in range(len(prints)) for b in range(a) if np.bitwise_count(prints[a] ^ prints[b]) <= 4]
    signed = prints.view(np.int64).tolist()
    roots = {r.node: r.root for r in component_roots(links).collect()}
    assert [roots.get(p, p) for p in signed] == _least_reachable(signed, near)


def test_pigeonring_filter_loses_no_near_pair():
    draw = np.random.default_rng(1)
    bits = np.array([sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 9), replace=False)) for _ in range(5000)], np.uint64)
    assert (within(bits, 4) == (np.bitwise_count(bits) <= 4)).all()


@pytest.mark.parametrize("links", [[], [(k, k + 1) for k in range(40)], [(0, k) for k in range(1, 50)], [(3, 2), (2, 3), (5, 5)]])
def test_component_roots(spark, links):
    found = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == ({k: 2 for k in [3]} if links[:1] == [(3, 2)] else {b: 0 for _, b in links})
