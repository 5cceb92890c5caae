"""Each stage from raw documents to training sequences, on rows made up for the tests, and all stages in a row."""
import numpy as np

import corpus_pipeline

COLUMNS = "doc_id long, text string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, None if t is None else len(t)) for i, t in rows], COLUMNS)


def _words(seed, n):
    return " ".join("w%d" % k for k in np.random.default_rng(seed).integers(0, 5000, n))


def _left(result):
    assert result.columns == ["doc_id", "text", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in result.collect()), key=str)


def test_toxic_documents_go_and_others_stay(spark, tmp_path):
    rows = [(k, _words(k, 40) + (" you vile worthless fool" if k % 4 == 0 else "")) for k in range(600)]
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(500)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = _left(corpus_pipeline.drop_toxic(spark, _docs(spark, [*rows, (1000, None), (1001, "")]), str(tmp_path)))
    assert left == sorted([*(r for r in rows if r[0] % 4), (1000, None), (1001, "")], key=str)


def test_repeated_lines_go_and_lengths_follow(spark):
    notice = "All rights reserved."
    result = corpus_pipeline.drop_repeated_lines(spark, _docs(spark, [(1, f"one\n{notice}"), (2, f"{notice}\ntwo"), (3, notice), (4, None)]), "")
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in result.collect())
    assert _left(result) == [(1, f"one\n{notice}"), (2, "two"), (3, ""), (4, None)]


def test_one_document_of_each_near_group_stays(spark):
    text, other = _words(1, 2000), _words(2, 2000)
    rows = [(5, text), (3, text + " end"), (9, text), (9, other), (4, None), (6, ""), (7, "short"), (7, "short")]
    assert _left(corpus_pipeline.drop_near_duplicates(spark, _docs(spark, rows), "")) == sorted(
        [(3, text + " end"), (9, other), (4, None), (7, "short"), (7, "short")], key=str)
    rows = [(None, text), (1, text), (None, other)]
    assert _left(corpus_pipeline.drop_near_duplicates(spark, _docs(spark, rows), "")) == sorted([(None, text), (None, other)], key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, _docs(spark, []), "").count() == 0


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    item = "What is the capital of the country that lies north of Spain?"
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"{_words(1, 50)} {item.upper()} {_words(2, 50)}"), (2, "What is the capital of the country?"), (3, None), (4, "")]
    assert _left(corpus_pipeline.drop_benchmark_passages(spark, _docs(spark, rows), str(tmp_path))) == rows[1:]


def test_all_stages_in_a_row(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = corpus_pipeline.run(spark, folder).select("doc_id", "piece", "start", "length", "sequence_id", "offset").collect()
    ids = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    found = {r.doc_id for r in rows}
    assert found <= ids and len(found) > len(ids) / 2
    ends = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == ends.get(r.doc_id, 0)
        ends[r.doc_id] = r.start + r.length
    places = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 1024
