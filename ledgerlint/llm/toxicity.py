"""Toxicity scores by weak supervision: many lexicon and pattern voters, a label model, a linear classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.decontaminate import words_of
from ledgerlint.llm.shared import ScratchTables, map_texts

#: Labelled texts that a model is fitted on at most, taken by the hash of their text.
SAMPLE_ROWS = 10_000
#: Word beginnings that pattern voters look at, in bytes.
BEGINNINGS = (4, 5, 6)
#: Fewest sample texts that a voter or a feature must occur in.
SUPPORT = 3
#: Standard deviations from chance at which a term tells the classes apart.
TELLING = 5.0
VOTERS = 400
#: How often a given label is taken to be right at first, and at most.
LABEL_ACCURACY, LABEL_CEILING = 0.9, 0.99
FEATURES = 3000


def terms(words: set[bytes]) -> set[bytes]:
    """What voters and the classifier see of a text: its distinct words, and their beginnings marked by ``*``."""
    return words.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in BEGINNINGS))


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability of label 1 for each row of a generative model of the votes.

    Each voter votes on a row of either class with a rate of its own, and
    abstains from the others, which says nothing about them. The
    rates and the share of the class are estimated by expectation-maximisation.
    The given label is a voter too. It starts with the accuracy ``LABEL_ACCURACY``,
    which ties the two classes to its meaning; how often it is right in each class is then estimated like the rates. Voters that agree beyond what their rates
    explain (a word and its beginning, say) share one voice: each counts for one over
    the sum of its correlations, taken within the classes.
    """
    belief = np.where(labels == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    for _ in range(rounds):
        share = belief.mean().clip(1e-3, 1 - 1e-3)
        rates = [((votes * w[:, None]).sum(axis=0) + 0.1) / (w.sum() + 1) for w in (belief, 1 - belief)]
        # How often rows of either class carry the label 1.
        told = [np.clip(((labels == 1) * w).sum() / (w.sum() + 1e-9), 1 - LABEL_CEILING, LABEL_CEILING) for w in (belief, 1 - belief)]
        label = np.where(labels == 1, np.log(told[0] / told[1]), np.log((1 - told[0]) / (1 - told[1])))
        rest = votes - belief[:, None] * rates[0] - (1 - belief)[:, None] * rates[1]
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        voices = 1 / np.abs((rest.T @ rest) / spread / spread[:, None]).clip(0.05, 1).sum(axis=0).clip(1)
        for_one = np.log(rates[0] / rates[1]) * voices
        odds = label + np.log(share / (1 - share)) + votes @ for_one
        new = 1 / (1 + np.exp(-odds.clip(-30, 30)))
        if np.abs(new - belief).max() < 1e-4:
            return new
        belief = new
    return belief


def _fit_linear(rows: np.ndarray, columns: np.ndarray, n: int, width: int, target: np.ndarray,
                rounds: int = 300, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 features against soft targets, by Adam; both classes count alike in sum."""
    share = target.mean().clip(1e-3, 1 - 1e-3)
    counts = 0.5 * (target / share + (1 - target) / (1 - share))
    weights = np.zeros(width + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, rounds + 1):
        odds = np.bincount(rows, weights[columns], n) + weights[-1]
        error = 1 / (1 + np.exp(-odds.clip(-30, 30))) - target
        error *= counts
        slope = np.append(np.bincount(columns, error[rows], width), error.sum()) / n + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return weights[:-1], float(weights[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of a logistic model over the terms of a text."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: bytes | None) -> float:
        found = terms(set(words_of(text))) & self.weights.keys()
        odds = self.bias + sum(map(self.weights.__getitem__, sorted(found)))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def fit_sample(names: list[bytes], found: list[np.ndarray], labels: np.ndarray, voters: int) -> ToxicityModel:
    """Fit a model on texts, each given as the places in ``names`` of the terms it has; the first ``voters`` names vote."""
    if not len(found):
        return ToxicityModel({}, -30.0)
    text, term = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found).astype(np.int64)
    votes = np.zeros((len(found), voters), np.float32)
    votes[text[term < voters], term[term < voters]] = 1
    belief = posterior_labels(votes, labels)
    weights, bias = _fit_linear(text, term, len(found), len(names), belief)
    return ToxicityModel(dict(zip(names, weights.tolist())), bias)


def telling_terms(sample: DataFrame) -> tuple[list[bytes], int]:
    """The terms that tell the classes of ``sample`` (``label``, ``terms``) apart best, and how many of them vote for class 1.

    They are counted in Spark. At most ``FEATURES`` reach the driver, the voters first.
    """
    size = sample.agg(F.count("*").alias("n"), F.avg("label").alias("rate")).first()
    rate = size.rate or 0.0
    counts = sample.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("seen"), F.sum("label").alias("ones"))
    # How far a term's count among the texts labelled 1 lies from chance, in standard deviations.
    gain = (F.col("ones") - rate * F.col("seen")) / F.sqrt(F.col("seen") * (rate * (1 - rate)) + 1e-9)
    best = counts.where(F.col("seen") >= SUPPORT).select("term", gain.alias("gain")).where(F.abs("gain") >= TELLING)
    rows = best.orderBy(F.desc(F.abs("gain")), "term").limit(FEATURES).collect()
    voters = [bytes(r.term) for r in rows if r.gain > 0][:VOTERS]
    chosen = set(voters)
    return voters + [t for t in (bytes(r.term) for r in rows) if t not in chosen], len(voters)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on documents that ``labels`` marks 0 or 1.

    At most ``sample_rows`` labels are used, in the order of a hash of their
    ids, and only those documents are read. Voters are words (a lexicon) and beginnings of
    words (patterns) that occur mostly in texts labelled 1. The label model
    weighs their votes, and the classifier learns its posterior labels from the
    terms that tell the classes apart. The driver gets those terms, and for each
    text which of them it has, so its memory has a bound however many different words
    the texts hold. Null labels and ids are left out; without
    any labelled text, every score is close to 0. An id that several documents
    or labels have counts once for each pair of them.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")

    def start():
        return lambda found: [pa.array([list(terms(set(words_of(t.as_py())))) for t in found.cast(pa.binary())], pa.list_(pa.binary()))]

    tables = ScratchTables(docs.sparkSession, "toxicity-sample")
    sample = tables.keep(map_texts(texts, "text", "terms array<binary>", start, ["label"]))
    names, voters = telling_terms(sample)
    place = {name: k for k, name in enumerate(names)}

    def look_up(batches):
        for batch in batches:
            found = [sorted(place[t] for t in row if t in place) for row in batch.column("terms").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.int32()))], names=["label", "found"])

    rows = sample.select("label", "terms").mapInArrow(look_up, "label int, found array<int>").toArrow().to_pydict()
    tables.close()
    return fit_sample(names, [np.array(f, np.int64) for f in rows["found"]], np.array(rows["label"]), voters)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity``, the probability from 0 to 1 that a text is toxic.

    Whole texts are read and nothing else; a null text counts as empty and
    gets the score of a text without any known term. ``carry`` names the
    columns to return beside it (default all but an old ``toxicity``).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda texts: [pa.array([shared.value.score(t.as_py()) for t in texts.cast(pa.binary())], pa.float64())]

    return map_texts(docs, text_column, "toxicity double", start, carry)
