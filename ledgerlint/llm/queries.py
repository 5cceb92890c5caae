"""The corpus jobs: each takes a session and the folder of the tables and returns its whole result."""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm import exact_dedup, line_dedup, packing, secret_scan, simhash, token_planes, toxicity, url_filter
from ledgerlint.llm.cross_tokenizer import align_tokenizers
from ledgerlint.llm.decontaminate import benchmark_overlap
from ledgerlint.llm.hard_negatives import mine_hard_negatives
from ledgerlint.llm.labelled_pages import labelled_pages
from ledgerlint.llm.main_text import MainTextModel, extract_main_text, fit_main_text
from ledgerlint.llm.shared import checkpointed, new_folder
from ledgerlint.llm.tokens import WORDS_KEPT

#: Which of a group of equal texts stays, and the digest of each text (DuckDB).
EXACT_GROUPS_SQL = """
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept, sha256(coalesce(text, '')) as text_sha256
from documents
window same as (partition by coalesce(text, ''))
"""

SEQUENCE_TOKENS = 1024
WINDOW_WORDS = 10
#: Words a worker remembers when packing follows other stages, whose models and indexes it may still hold.
WORDS_BESIDE_OTHERS = 100_000
SHINGLE_WORDS, MAX_BITS = 4, 4
#: Host, path and verdict of each rule.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: the one that stays of those with the same text, their number, and the text's SHA-256."""
    groups = exact_dedup.exact_groups(_table(spark, folder, "documents"), every_digest=True)
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that an earlier line equals or comes within one word of."""
    cleaned = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token plane files; return place, size and checksum of each as read back from them."""
    files = token_planes.write_token_planes(_table(spark, folder, "documents"), new_folder(spark, "token-planes"),
                                            tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_planes.read_token_planes(files).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _measured_pieces(docs: DataFrame, words_kept: int = WORDS_KEPT) -> DataFrame:
    """Documents cut into token pieces for sequences of ``SEQUENCE_TOKENS``, with the length of each."""
    pieces = packing.cut_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, length=SEQUENCE_TOKENS, carry=["doc_id"],
                                words_kept=words_kept)
    return pieces.select("doc_id", F.col("piece").cast("int").alias("piece"), "start",
                         (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Documents cut into token pieces and packed into sequences; ``ids`` has the tokens, 4 bytes each.

    Only the lengths are packed, so that no task holds the tokens of a whole lot.
    """
    pieces = checkpointed(_measured_pieces(docs, WORDS_BESIDE_OTHERS).withColumn("row", F.monotonically_increasing_id()))
    places = packing.pack(pieces.select("row", "length"), packing.Limits(SEQUENCE_TOKENS))
    return pieces.join(places.drop("length"), "row").drop("row")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, and the checksum of its tokens."""
    pieces = _measured_pieces(_table(spark, folder, "documents"))
    measured = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(measured, packing.Limits(SEQUENCE_TOKENS))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), WINDOW_WORDS, carry=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


@lru_cache(maxsize=1)
def main_text_model() -> MainTextModel:
    """The main-text model, trained on the labelled example pages."""
    return fit_main_text(labelled_pages())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article on each web page."""
    pages = extract_main_text(_table(spark, folder, "pages"), main_text_model(), carry=["page_id", "url"])
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity``, by a model fitted on labelled documents that are not held out."""
    model = toxicity.fit_toxicity(docs, labels.where(~held_out()))
    return toxicity.score_toxicity(docs, model, carry=carry)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    scored = toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), carry=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document and the least doc_id of its group of near duplicates."""
    groups = simhash.near_groups(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual their pairings are in the corpus."""
    aligned = align_tokenizers(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                               tokenizer_file("piece_bpe_32k.model"), digest=True)
    return aligned.withColumnsRenamed({"id": "doc_id", "groups": "groups_sha256"})


#: Each anchor's hard negatives (DuckDB), by comparing all rows.
HARD_NEGATIVES_SQL = """
with whole as (
  select vec_id as id, case when vec_id % 7 = 0 then (label + 1) % 10 else label end as label,
         list_transform(embedding, lambda x: floor(256 * x::double)) as vector
  from embeddings
  where label is not null and embedding is not null and list_aggregate(list_transform(embedding, lambda x: isfinite(x) is true), 'bool_and')
), scored as (
  select a.id as anchor_id, b.id, a.label = b.label as same, list_inner_product(a.vector, b.vector)::bigint as score
  from whole a join whole b on a.id % 100 = 0 and a.id <> b.id
), positives as (
  select anchor_id, id as positive_id, score as positive_score from scored where same
  qualify row_number() over (partition by anchor_id order by score desc, id) <= 5
)
select anchor_id, positive_id, row_number() over nearest as rank, id as negative_id, positive_score, score as negative_score
from positives join scored using (anchor_id)
where not same and 30 * positive_score <= 100 * score and 100 * score <= 90 * positive_score
window nearest as (partition by anchor_id, positive_id order by score desc, id)
qualify rank <= 10
"""


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For one embedding in a hundred: its closest rows of the same label, and for each the closest others within a score window.

    Components are scaled to whole numbers. One row in seven takes the next
    label, which stands for the noise of real labels.
    """
    rows = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        # Not rounded to a whole number type, so that null and non-finite components stay what they are.
        F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256))).alias("vector"))
    return mine_hard_negatives(rows, F.col("id") % 100 == 0)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other random strings in each document: how many of each kind, and where."""
    docs = _table(spark, folder, "documents")
    ratios = secret_scan.fit_markov(secret_scan.labelled_strings(docs))
    found = secret_scan.find_secrets(docs, ratios, carry=["doc_id"])
    by_rule = F.filter("secrets", lambda s: s.kind != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
                        F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
