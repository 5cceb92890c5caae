"""Benchmark passages, toxicity, main text and URL rules on small made-up rows."""
import time

import numpy as np
from pyspark.sql import functions as F

from ledgerlint.llm import decontaminate
from ledgerlint.llm.decontaminate import benchmark_overlap, words_of
from ledgerlint.llm.dom_blocks import blocks
from ledgerlint.llm.labelled_pages import labelled_pages
from ledgerlint.llm.main_text import extract_main_text, fit_main_text
from ledgerlint.llm.queries import URL_RULES
from ledgerlint.llm.toxicity import fit_toxicity, score_toxicity
from ledgerlint.llm.url_filter import judge_urls


def test_benchmark_overlap_matches_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(6)
    text = lambda n: " ".join(draw.choice(["a", "b", "C", "é"], n))
    items = [(1, text(12)), (2, text(5)), (3, "A-b"), (4, ""), (5, None), (None, text(6)), (6, "zz yy xx ww vv")]
    docs = [(k, text(draw.integers(0, 60))) for k in range(40)] + [(40, None), (41, ""), (42, "ZZ yy,xx ww vv!"), (42, "b")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("clash")).withColumn("a.b", F.lit(1))
    expected = []
    for i, t in docs:
        words, hit, names = words_of((t or "").encode()), set(), set()
        for name, own in items:
            own = words_of((own or "").encode())
            for k in range(max(1, len(own) - 4) if own else 0):
                run = own[k:k + 5]
                for at in range(len(words) - len(run) + 1):
                    if words[at:at + len(run)] == run:
                        hit.update(range(at, at + len(run)))
                        names.update([str(name)] if name else [])
        expected.append((i, len(words), len(hit), sorted(names)))
    for size in (1_000_000, 10):  # one block of items, then several
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", size)
        found = benchmark_overlap(frame, spark.createDataFrame(items, "item_id long, text string"), 5)
        assert found.columns == ["doc_id", "text", "a.b", "n_words", "spans", "n_hit", "items"]
        assert sorted((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in found.collect()) == sorted(expected)
    none = benchmark_overlap(frame, spark.createDataFrame([], "item_id long, text string"), 5)
    assert none.where("n_hit > 0").count() == 0 and none.count() == len(docs)


def test_toxicity_on_held_out_rows(spark):
    draw = np.random.default_rng(8)
    common, bad = ["w%d" % k for k in range(300)], ["grobl", "snarkle", "vexo"]  # invented insults
    docs, labels = [(-1, None), (-2, "")], [(-1, 0), (-3, 1), (-2, None)]
    for k in range(900):
        toxic = k % 6 == 0
        docs.append((k, " ".join([*draw.choice(common, 40), *([draw.choice(bad) + draw.choice(["", "a", "en"])] if toxic else [])])))
        labels.append((k, int(toxic)))
    frame, known = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(frame, known.where("doc_id < 600"))
    scores = {r.doc_id: r.toxicity for r in score_toxicity(frame, model).collect()}
    held = [(scores[k] >= 0.5) == (k % 6 == 0) for k in range(600, 900)]
    assert np.mean(held) > 0.97 and scores[-1] == scores[-2] < 0.5
    assert score_toxicity(frame, fit_toxicity(frame, known.limit(0))).agg(F.max("toxicity")).first()[0] < 0.01


def test_blocks_read_broken_markup():
    page = """<title>x</title><script>var a="</p>";</script><p>one&nbsp;&amp; <b>t</b>wo<br>three<p>a < b <!-- <p>no --><ul><li>i<li>j</ul>
    <div title="a > b">last"""
    assert [b.text for b in blocks(page)] == ["one & two three", "a < b", "i", "j", "last"]
    assert blocks("") == [] and blocks("<<<>>>")[0].text


def test_main_text_on_held_out_pages(spark):
    model = fit_main_text(labelled_pages(300, seed=1), rounds=80)
    right = [(b.label == "main") == bool(y) for page in map(blocks, labelled_pages(100, seed=2)) for b, y in zip(page, model.labels(page))]
    assert np.mean(right) > 0.98
    page = ("<body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>A first line of text.</p><p>And\n a second  one.</p></article>"
            "<div class=comments><p>Nice words, thanks for them.</p></div><footer>All rights.</footer>")
    rows = extract_main_text(spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string"), model, carry=["page_id"]).collect()
    assert {r.page_id: r.main_text for r in rows} == {1: "Title\nA first line of text.\nAnd a second one.", 2: "", 3: ""}


def test_url_rules(spark):
    cases = [("http://a.com/x", "com/", "allow"), ("https://Example.COM/en/x?q", "example.com/en/", "block"), ("http://www.example.com/en/", "www.example.com/en/", "allow"),
             ("http://m.example.com/en", "com/", "allow"), ("http://notexample.com/en/", "com/", "allow"), ("x://a.net/es/b#c", "net/es/", "block"),
             ("http://a.net/de/", None, "allow"), ("http://a.com", None, "allow"), ("a.com/", None, "allow"), (None, None, "allow"), ("", None, "allow"),
             ("http://a.com?u=/en/", None, "allow"), ("http://" + "a." * 5000 + "com/", "com/", "allow")]
    rows = judge_urls(spark.createDataFrame([(k, u) for k, (u, _, _) in enumerate(cases)], "page_id long, url string"), URL_RULES).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in rows} == {k: (rule, verdict) for k, (_, rule, verdict) in enumerate(cases)}
    assert (rows[1].host, rows[1].path) == ("example.com", "/en/x")
    assert all(r.rule is None for r in judge_urls(spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string"), []).collect())


def test_blocks_of_malformed_pages_take_linear_time():
    begun = time.time()
    assert [b.text[:4] for b in blocks("<a" * 500_000)] == ["<a<a"]
    assert len(blocks("<div>x" * 100_000)) == 100_000
    assert len(blocks("<table><p>" + "<div>" * 100_000 + "</b>" * 100_000 + "x")) == 1
    assert time.time() - begun < 60
    assert [b.text for b in blocks("<p>a</p> b <!-- c <i>d</i>")] == ["a", "b"]
