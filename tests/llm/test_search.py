"""Hard negatives and secrets against plain Python on small made-up rows."""
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlint.llm import hard_negatives, queries, secret_scan
from ledgerlint.llm.hard_negatives import mine_hard_negatives


def nearest(rows, anchors, positives, negatives, window):
    rows = [(k, label, v) for k, label, v in rows if None not in (k, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, own, vector in {r[0]: r for r in rows if r[0] in anchors}.values():
        score = lambda v: int(sum(x * y for x, y in zip(vector, v)))
        order = sorted(((-score(v), k, label) for k, label, v in rows if k != a))
        for s, p, _ in [o for o in order if o[2] == own][:positives]:
            fit = [o for o in order if o[2] != own and window[0] * -s <= 100 * -o[0] <= window[1] * -s][:negatives]
            out |= {(a, p, rank, k, -s, -t) for rank, (t, k, _) in enumerate(fit, 1)}
    return out


def test_hard_negatives_match_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [(k, int(draw.integers(3)), draw.integers(-3, 9, 5).astype(float).tolist()) for k in range(300)]
    rows += [(k, k % 2, [4.0, 4.0, 4.0, 4.0, 4.0]) for k in range(300, 360)]  # one vector many times
    rows += [(400, None, [1.0]), (401, 1, None), (402, 1, [1.0, None]), (403, 1, [float("nan")]), (404, 1, [float("inf"), 1.0]),
             (None, 1, [9.0]), (405, 1, []), (406, 1, [5.0, 5.0]), (407, 2, [0.0] * 5), (408, 1, [1.0] * 7)]
    anchors = {0, 7, 300, 301, 405, 406, 407, 408}
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<double>, score string")
    mine = lambda t: {tuple(r) for r in mine_hard_negatives(t, F.col("id").isin(*anchors), 4, 6, (20, 95)).collect()}
    assert mine(table) == nearest(rows, anchors, 4, 6, (20, 95))
    assert mine(table.limit(0)) == set()


def test_small_nodes_find_the_same_rows(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 4)
    monkeypatch.setattr(hard_negatives, "FAN_OUT", 3)
    draw = np.random.default_rng(4)
    labels, vectors = draw.integers(0, 3, 300), draw.integers(-3, 9, (300, 5)).astype(float)
    vectors[250:] = 4.0
    tree = hard_negatives.PackedTree(np.arange(300), labels, vectors)
    assert sorted(tree.ids.tolist()) == list(range(300))
    for a in (0, 7, 299):
        found = tree.search(a, labels[a], vectors[a], False, np.array([-9.0, 10.0]), np.array([30.0, 60.0]), 5)
        scored = sorted((-float(vectors[k] @ vectors[a]), k) for k in np.flatnonzero(labels != labels[a]).tolist())
        for (ids, scores), low, high in zip(found, (-9, 10), (30, 60)):
            assert list(zip((-scores).tolist(), ids.tolist())) == [s for s in scored if low <= -s[0] <= high][:5]


def test_hard_negative_query_matches_its_sql(spark, data_dir):
    found = {tuple(r) for r in queries.hard_negatives(spark, f"{data_dir}/sf0.01").collect()}
    db = duckdb.connect()
    db.execute(f"create view embeddings as select * from '{data_dir}/sf0.01/embeddings.parquet'")
    assert found == set(db.execute(queries.HARD_NEGATIVES_SQL).fetchall())


# Made-up texts; none of the credentials is real.
TEXTS = [
    'password = "hunter22x" and Token:abc, API_KEY = \'qwerty-12345\'', "token=token: abcdefgh secret==x.y/z12", None, "", "é🙂 passwd:      äbc secret: 1234567",
    "AKIA" + "Q7" * 8 + " AKIAAKIA1 xAKIA" + "Z9Y8X7W6" * 3, "0123456789abcdef01234567 ABCdeadbeefdeadbeefdeadbeef00 " + "f" * 23,
    "see quarterly_report_final_version and getUserAccountSettings in src/main/resources/templates 4425414259157784",
    "🙂 k3Jx9QpLw2Vn8RtZb7Yc left in a note", "plain words only " * 40, "a" * 5000 + " " + "0a" * 4000, "token" * 3000 + " " * 5000, "secret: " * 500 + "abcdef1",
]
RULES = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[1]) >= 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
}


@pytest.fixture(scope="module")
def ratios(spark, data_dir):
    return secret_scan.fit_markov(secret_scan.labelled_strings(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")))


def test_rule_spans_match_plain_regexes(spark, ratios):
    docs = spark.createDataFrame([(k % 11, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    rows = secret_scan.find_secrets(docs, ratios).collect()
    assert rows[0].spans == "x" and len(rows) == len(TEXTS)
    kinds, random = list(RULES), {}
    for r in rows:
        text = r.text or ""
        wanted = sorted((m.start(), kinds.index(k), m.end()) for k, (p, fits) in RULES.items() for m in p.finditer(text) if fits(m))
        assert [(s.start, s.end, s.kind) for s in r.secrets if s.kind != "random"] == [(a, b, kinds[k]) for a, k, b in wanted]
        random[r.text] = [text[s.start:s.end] for s in r.secrets if s.kind == "random"]
    assert random[TEXTS[8]] == ["k3Jx9QpLw2Vn8RtZb7Yc"]
    assert random[TEXTS[7]] == random[TEXTS[9]] == []
    assert secret_scan.find_secrets(docs.limit(0), ratios).count() == 0


def test_models_tell_unseen_strings_apart(spark, ratios):
    draw = np.random.default_rng(5)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    noise = ["".join(draw.choice(letters, 24)) for _ in range(400)]
    words = "the that with from this have there which their about would other into could after these being over where under between through".split()
    names = [draw.choice(["_", "-", "/"]).join(draw.choice(words, 4)) for _ in range(400)]
    rows = spark.createDataFrame([(s, True) for s in noise] + [(s, False) for s in names], "s string, random boolean")
    hit = (secret_scan.randomness(F.col("s"), ratios) >= secret_scan.THRESHOLD) == F.col("random")
    shares = {r.random: r.share for r in rows.groupBy("random").agg(F.avg(hit.cast("int")).alias("share")).collect()}
    assert shares[True] >= 0.98 and shares[False] >= 0.98


def test_fit_on_nothing_finds_rule_spans_only(spark):
    none = secret_scan.fit_markov(spark.createDataFrame([], "string string, random boolean"))
    docs = spark.createDataFrame([(1, TEXTS[8])], "doc_id long, text string")
    assert [r.secrets for r in secret_scan.find_secrets(docs, none).collect()] == [[]]
