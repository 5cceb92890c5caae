"""Token alignment against a plain look at every pair of tokens."""
import os
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlint.llm import cross_tokenizer
from ledgerlint.llm.cross_tokenizer import align_tokenizers

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts: runs of spaces, control characters, names of special tokens, characters outside the vocabularies.
TEXTS = [
    "the cat  sat on\n\n the mat ", "the cat sat", "the cat sat", " ", "   ", "", None, "\n", " led", "trail  ",
    "é中🙂 <s> <0x41> <|endoftext|> </s>", "a\tb\r\nc", "x\x00y \x1c z", "a▁b", "ends ▁", "ﬁ ½ 🤖ꙮz 𓀀 ཀྵ", "don't 'sa  's   b",
    "no spaces" * 50, "ß" * 300, "a  b 　c d ​ e", "1234567 89,10.11",
]


def decoded(tokens, table):
    ends, spans = 0, []
    for t in tokens:
        spans.append((ends, ends + len(table(t))))
        ends += len(table(t))
    return spans, b"".join(map(table, tokens))


def brute_force(texts):
    one, two = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    one.encode_special_tokens = True
    # The printable bytes stand for themselves; the others follow from U+0100 on, in order.
    itself = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters = {chr(b): b for b in itself} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - itself))}
    a_bytes = lambda k: bytes(letters[c] for c in one.id_to_token(k))
    b_bytes = lambda k: bytes([int(two.id_to_piece(k)[3:5], 16)]) if two.is_byte(k) else two.id_to_piece(k).replace("▁", " ").encode()
    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = one.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        (a_spans, a_all), (b_spans, b_all) = decoded(a, a_bytes), decoded(b, b_bytes)
        if a_all != whole or b_all != whole:
            rows.append((0, 0, [], []))
            continue
        links = [(a[i], b[j]) for i, (s, e) in enumerate(a_spans) for j, (u, v) in enumerate(b_spans) if s < v and u < e]
        cuts = [0, *sorted({e for _, e in a_spans} & {e for _, e in b_spans})]
        groups = [",".join(str(k) for k, (s, e) in zip(a, a_spans) if lo <= s and e <= hi) + "|"
                  + ",".join(str(k) for k, (s, e) in zip(b, b_spans) if lo <= s and e <= hi) for lo, hi in zip(cuts, cuts[1:])]
        rows.append((len(a), len(b), groups, links))
    met = Counter(pair for *_, links in rows for pair in links)
    best = {}
    for (_, b), n in met.items():
        best[b] = max(n, best.get(b, 0))
    return [(a, b, len(groups), len(links), ";".join(groups), sum(met[p] == best[p[1]] for p in links), sum(met[p] for p in links))
            for a, b, groups, links in rows]


@pytest.mark.parametrize("lot_chars", [1, 16_000_000])
def test_alignment_matches_brute_force(spark, monkeypatch, lot_chars):
    monkeypatch.setattr(cross_tokenizer, "LOT_CHARS", lot_chars)
    rows = [(k, t, "other", 7) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, n_a long").repartition(3)
    found = {r.id: tuple(r)[1:] for r in align_tokenizers(docs, BYTE_LEVEL, PIECES).collect()}
    assert found == dict(enumerate(brute_force(TEXTS)))


def test_digest_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, None)], "doc_id long, text string")
    rows = align_tokenizers(docs, BYTE_LEVEL, PIECES, digest=True).collect()
    groups = brute_force(["a b"])[0][4]
    assert sorted((r.id or 0, r.groups, r.count_sum) for r in rows) == sorted(
        [(k, sha256(groups.encode()).hexdigest(), 6) for k in (0, 1, 1)] + [(2, "", 0)])
    assert align_tokenizers(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0
