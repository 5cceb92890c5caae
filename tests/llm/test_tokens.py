"""Token files, packing and separator scans: exact round trips against whole-text encoding."""
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlint.llm.packing import Limits, best_fit, cut_pieces, pack
from ledgerlint.llm.separator_scan import count_tokens
from ledgerlint.llm.token_planes import BLOCK_IDS, read_token_planes, write_token_planes
from ledgerlint.llm.tokens import WordEncoder

ODD = ["", " ", "  ", "a ", " a  b", "a\n \nb", "\n\n a b", "İstanbul ΑΣ ΑΣ.", "don't it's 12,5 a1 ²x", "tab\t tab", "a <|endoftext|>b", "日本語 テスト。",
       "ß ẞ, ﬁ ǅ", "a\x1cb \x1c c", "\u0301a b\u0301 \u0301", "end. . ... ?! hi?! ", "a\x85b \x85 c\xa0 d", "नमस्ते, x",
       "in \u0130stanbul", "\u092f\u0939 \u0938\u095c\u0915.", "a \u1112\u1161\u11ab\u1100\u116e\u11a8 b", "ΑΣ ΟΔΟΣ Москва café",
       "a.\nB", "a\n\nb", "a\n\n b", "a\n\n\nb c", "\na", "\n\na", "a\n", "a\n\n", "\n", "\n\n", "a\n b", "a \nb", "a\n  b", "a\t\nb", "a\n\tb", "a\r\nb\r\n",
       "\u03a3\n\u03a3 A.\u03a3", "a\n\u0301b", "x_y_ z__ w'' v's's u'S. \n\u0130b", "caf\u00e9!? \u00aa\u00b5\u00ba. (a) a-b",
       " ".join(f"x{chr(c)}y {chr(c)}" for c in range(0x80, 0x250))]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(name, texts, end):
    whole = Tokenizer.from_file(_path(name))
    whole.encode_special_tokens = True
    return [np.array(whole.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_encoding_equals_whole_texts(name, spark, data_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    with open(_path(name), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    expected = [ids[:-1].tobytes() for ids in _ids(name, texts, 0)]
    assert [encoder.encode(t) for t in texts] == expected


def test_encoder_forgets_words_beyond_its_bound():
    texts = [" ".join(f"w{chr(97 + k % 26)}{chr(97 + k // 26)}x" for k in range(n, n + 40)) for n in range(0, 600, 40)]
    with open(_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = WordEncoder(f.read(), words_kept=50)
    for text, ids in zip(texts, _ids("byte_bpe_50k.json", texts, 0)):
        assert encoder.encode(text) == ids[:-1].tobytes()
        assert len(encoder.after_space) <= 50 + 2 * 40


def test_token_planes_round_trip(spark, tmp_path):
    docs = [(k, t) for k, t in enumerate([*ODD, None, "long word " * BLOCK_IDS])] + [(3, "twice")]
    files = write_token_planes(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), f"file://{tmp_path}/planes", _path("word_bpe_49k.json"), 1)
    rows = sorted(read_token_planes(files).collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == sorted(i for i, _ in docs)
    expected = {}
    for (i, _), ids in zip(docs, _ids("word_bpe_49k.json", [t for _, t in docs], 1)):
        expected.setdefault(i, []).append(ids.tobytes())
    at = 0
    for r in rows:
        assert r.start == at and bytes(r.ids) in expected[r.id]
        at += r.n_tokens


def test_packing_keeps_every_token_within_limits(spark):
    docs = [(k, t) for k, t in enumerate([*ODD, None, "word " * 700, *["few words here"] * 40])]
    pieces = cut_pieces(spark.createDataFrame(docs, "doc_id long, text string"), _path("byte_bpe_50k.json"), 2, 64, carry=["doc_id"])
    rows = pack(pieces.withColumn("length", (F.octet_length("ids") / 4).cast("int")), Limits(64)).collect()
    ids = {i: b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)) for i, _ in docs}
    assert list(ids.values()) == [x.tobytes() for x in _ids("byte_bpe_50k.json", [t for _, t in docs], 2)]
    assert all(r.length == 64 for r in rows if r.piece > 0)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 64


def test_packed_sequences_hold_the_tokens_of_the_texts(spark):
    docs = list(enumerate([*ODD, None, "word " * 3000]))
    rows = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(docs, "doc_id long, text string"), "").collect()
    sequences, texts = {}, {}
    for r in sorted(rows, key=lambda r: r.offset):
        sequences[r.sequence_id] = sequences.get(r.sequence_id, b"") + bytes(r.ids)
    for r in sorted(rows, key=lambda r: r.piece):
        texts[r.doc_id] = texts.get(r.doc_id, b"") + sequences[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)]
    assert [texts[i] for i, _ in docs] == [x.tobytes() for x in _ids("byte_bpe_50k.json", [t for _, t in docs], 2)]


def test_best_fit_holds_all_three_limits():
    draw = np.random.default_rng(2)
    lengths = sorted(draw.integers(1, 100, 2000).tolist(), reverse=True)
    sequence, _ = best_fit(lengths, Limits(100))
    assert max(sequence) + 1 <= 1.02 * sum(lengths) / 100
    sequence, _ = best_fit(lengths, Limits(100, pieces=3, attention=9900))
    for k in range(max(sequence) + 1):
        own = [n for n, s in zip(lengths, sequence) if s == k]
        assert sum(own) <= 100 and len(own) <= 3 and sum(n * n for n in own) <= 9900
    with pytest.raises(ValueError):
        best_fit([101], Limits(100))


def test_separator_scan_across_blocks(spark, tmp_path):
    draw = np.random.default_rng(4)
    expected = []
    for name, tail in (("a", 5), ("b", 0), ("c", 0)):
        sizes = draw.integers(1, 40, 30).tolist() if name != "c" else []
        ids = np.concatenate([np.r_[np.full(n - 1, 9), 1] for n in sizes] + [np.full(tail, 9)]).astype("<u2")
        ids.tofile(tmp_path / name)
        for k, n in enumerate([*sizes, *[tail] * (tail > 0)]):
            expected.append((name, k, sum(sizes[:k]), n, k < len(sizes)))
    for block in (7, 64, 1 << 20):
        rows = count_tokens(spark, f"file://{tmp_path}", 1, block_ids=block).collect()
        assert sorted((r.file[-1], r.document, r.start, r.n_tokens, r.ended) for r in rows) == expected
