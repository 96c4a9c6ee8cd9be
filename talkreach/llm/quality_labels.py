"""Quality scores learned without labels.

Simple heuristics vote on each document: good, bad or no opinion. None is
right always, and how often each one errs is unknown, but where they overlap
their agreements tell: expectation-maximisation estimates the share of good
documents, and how often each heuristic is right, from the number of documents
with each pattern of votes. The posterior of a pattern is a soft label for its documents. Those
labels train a linear scorer on hashed byte trigrams and repetition, which
then judges all documents, also where the heuristics have no opinion.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.llm.storage import documents, table
from talkreach.llm.text import (
    U64, WHITE_SPACE, byte_values, free_name, row_slices, shingle_hashes, text_buffer, with_measure, word_hashes,
)
from talkreach.llm.toxicity import toxic_words, with_toxicity

BUCKETS = 1 << 10
GOOD, BAD, SILENT = 2, 1, 0
HEURISTICS = ("letter case", "symbols", "letters", "marked words", "repeated words", "repeated phrases", "few words")
SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = True


def _per_row(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[cuts[1:]] - total[cuts[:-1]]


def _seen_before(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The share of each row's hashes that came before in the row; rows number under 4096."""
    both = np.sort((rows.astype(U64) << U64(52)) | (hashes >> U64(12)))
    again = both[1:][both[1:] == both[:-1]] >> U64(52)
    return np.bincount(again.astype(np.int64), minlength=n) / np.maximum(np.bincount(rows, minlength=n), 1)


class Texts:
    """Measures of some rows of text."""

    def __init__(self, data, offsets, values):
        self.part, self.cuts = data[int(offsets[0]):int(offsets[-1])], offsets - offsets[0]
        words, first = word_hashes(data, offsets, values)
        self.n_words = np.diff(first)
        n, many = len(self.n_words), np.maximum(self.n_words, 1)
        same = np.zeros(len(words), bool)
        same[1:] = words[1:] == words[:-1]
        same[first[:-1][self.n_words > 0]] = False
        self.repeated = _per_row(same, first) / many
        self.familiar = _seen_before(*shingle_hashes(words, first, 3), n)
        self.variety = 1 - _seen_before(words, np.repeat(np.arange(n), self.n_words), n)

    def votes(self) -> np.ndarray:
        """One column of votes for each heuristic."""
        capitals = _per_row((self.part >= 65) & (self.part <= 90), self.cuts)
        small = _per_row((self.part >= 97) & (self.part <= 122), self.cuts)
        symbols = _per_row(SYMBOL[self.part], self.cuts) / np.maximum(np.diff(self.cuts), 1)
        wide = _per_row(self.part >= 128, self.cuts)
        solid = _per_row(self.part > 32, self.cuts)
        ends = np.zeros(len(self.part), bool)  # the last sign of a word
        ends[:-1] = (self.part[:-1] > 32) & (self.part[1:] <= 32)
        marked = _per_row(ends & SYMBOL[self.part], self.cuts) / np.maximum(self.n_words, 1)
        loud, lettered = capitals / np.maximum(capitals + small, 1), (capitals + small + wide) / np.maximum(solid, 1)

        def vote(bad, good, enough):
            return np.where(enough & bad, BAD, np.where(enough & good, GOOD, SILENT))

        some, long = self.n_words >= 3, self.n_words >= 20
        return np.stack([
            vote(loud > 0.3, loud < 0.15, capitals + small >= 10),
            vote(symbols > 0.04, symbols < 0.01, some),
            vote(lettered < 0.85, lettered > 0.93, some),
            vote(marked > 0.2, marked < 0.05, some),
            vote(self.repeated > 0.2, self.repeated < 0.05, some),
            vote(self.familiar > 0.4, self.familiar < 0.2, long),
            vote(self.variety < 0.15, self.variety > 0.25, long & (self.n_words < 2000)),
        ], axis=1)

    def trigrams(self) -> np.ndarray:
        """Bucket of the trigram at each byte; the last two of a row reach into nothing."""
        wide = np.concatenate([self.part, [0, 0]]).astype(np.uint32)
        code = wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]
        ends = self.cuts[1:][np.diff(self.cuts) > 0]
        code[ends - 1] &= 0xFF0000
        two = ends[ends >= 2] - 2
        code[two] &= 0xFFFF00
        return ((code * np.uint32(0x9E3779B1)) >> np.uint32(22)).astype(np.int64)

    def features(self) -> np.ndarray:
        """Shares of trigram buckets, then of repeated words and phrases."""
        n, sizes = len(self.n_words), np.diff(self.cuts)
        at = np.repeat(np.arange(n), sizes) * BUCKETS + self.trigrams()
        shares = np.bincount(at, minlength=n * BUCKETS).reshape(n, BUCKETS) / np.maximum(sizes, 1)[:, None]
        return np.column_stack([shares, self.repeated, self.familiar]).astype(np.float32)

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Chance that each row is good, without making its features one by one."""
        sums = _per_row(weights[:BUCKETS][self.trigrams()], self.cuts) / np.maximum(np.diff(self.cuts), 1)
        return 1 / (1 + np.exp(-np.clip(sums + self.repeated * weights[-2] + self.familiar * weights[-1] + bias, -50, 50)))


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 200):
    """Chance that each pattern of votes is good, and each heuristic's rates of
    calling bad documents bad and good documents bad.

    ``votes`` has one row for each pattern, ``counts`` its documents. Starts from
    heuristics that are mostly right, so good keeps its meaning.
    """
    bad, said = votes == BAD, votes != SILENT
    caught, blamed, good = np.full(votes.shape[1], 0.5), np.full(votes.shape[1], 0.05), 0.9
    for _ in range(rounds):
        def likely(rate):
            return np.where(bad, np.log(rate), np.where(said, np.log(1 - rate), 0)).sum(axis=1)

        gap = likely(caught) + np.log(1 - good) - likely(blamed) - np.log(good)
        chance = 1 / (1 + np.exp(np.clip(gap, -50, 50)))
        for_good, for_bad = counts * chance, counts * (1 - chance)
        caught = np.clip((for_bad @ bad + 1) / (for_bad @ said + 2), 0.05, 0.99)
        blamed = np.clip((for_good @ bad + 0.05) / (for_good @ said + 1), 0.001, 0.3)
        good = np.clip((for_good.sum() + 1) / (counts.sum() + 2), 0.01, 0.99)
    return chance, caught, blamed


def linear_scorer(features: np.ndarray, labels: np.ndarray, rounds: int = 400):
    """Weights and bias of a logistic regression on soft labels, both classes weighing the same."""
    labels = labels.astype(np.float32)  # as wide as the features, which would be converted in every round
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-4
    x = (features - mean) / spread
    weight = labels / max(labels.sum(), 1e-9) + (1 - labels) / max((1 - labels).sum(), 1e-9)
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    speed, fast = np.zeros_like(w), 0.0
    for _ in range(rounds):
        off = weight * (1 / (1 + np.exp(-np.clip(x @ w + b, -50, 50))) - labels)
        speed, fast = 0.9 * speed - 0.05 * (x.T @ off + 1e-3 * w), 0.9 * fast - 0.05 * off.sum()
        w, b = w + speed, b + fast
    return w / spread, float(b - (mean / spread) @ w)


def with_quality(docs: DataFrame, name: str = "score", training_rows: int = 6000) -> DataFrame:
    """``docs`` with a column for the chance that each is good.

    Votes are counted over all documents; the scorer is fitted on about
    ``training_rows`` of them, dealt by a hash of their id. A null or empty text
    scores 0. If no document has a bad or none a good label, all others score by
    the share of good documents alone. Every row is scored by its own text,
    also where its doc_id is null or repeated.
    """
    spark, values = docs.sparkSession, byte_values(WHITE_SPACE)
    texts = docs.select("doc_id", "text")
    powers = 3 ** np.arange(len(HEURISTICS))

    def vote(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for a, b in row_slices(offsets):
                found, n = np.unique(Texts(data, offsets[a:b + 1], values).votes() @ powers, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["pattern", "n"])

    given = texts.where("length(text) > 0")
    # At most 3 ** 7 patterns, whatever the corpus holds.
    patterns = given.select("text").mapInArrow(vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    codes, counts = (np.array([r[k] for r in patterns], np.int64) for k in range(2))
    chance = label_model(codes[:, None] // powers % 3, counts)[0] if len(codes) else np.empty(0)
    labels = dict(zip(codes.tolist(), chance.tolist()))

    def example(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for a, b in row_slices(offsets):
                seen = Texts(data, offsets[a:b + 1], values)
                yield pa.RecordBatch.from_arrays([pa.array(seen.votes() @ powers), pa.array([f.tobytes() for f in seen.features()], pa.binary())], ["pattern", "features"])

    total = int(counts.sum())
    share = min(1.0, training_rows / max(1, total))
    picked = given.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("text")
    rows = picked.mapInArrow(example, "pattern long, features binary").collect() if total else []
    soft = np.array([labels[r[0]] for r in rows])
    if len(soft) and soft.min() < 0.5 < soft.max():
        weights, bias = linear_scorer(np.stack([np.frombuffer(r[1], np.float32) for r in rows]), soft)
    else:
        mean = float(np.clip(soft.mean(), 0.01, 0.99)) if len(soft) else 0.5
        weights, bias = np.zeros(BUCKETS + 2), float(np.log(mean / (1 - mean)))
    scorer = spark.sparkContext.broadcast((weights, bias))

    def score(data, offsets):
        found = Texts(data, offsets, values).scores(*scorer.value)
        found[np.diff(offsets) == 0] = 0
        return found

    return with_measure(docs, name, score)


def quality_scores(docs: DataFrame, training_rows: int = 6000, threshold: float = 0.5) -> DataFrame:
    """(doc_id, score, kept) for every document; ``kept`` is ``score >= threshold``."""
    rated = with_quality(docs.select("doc_id", "text"), "score", training_rows)
    return rated.select("doc_id", "score", (F.col("score") >= threshold).alias("kept"))


def good_documents(docs: DataFrame, training_rows: int = 6000, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score below ``threshold``."""
    name = free_name(docs, "quality")
    return with_quality(docs, name, training_rows).where(F.col(name) >= threshold).drop(name)


def run_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality, whether that is enough, and whether the document is toxic."""
    docs = documents(spark, tables).select("doc_id", "text")
    rated = with_toxicity(with_quality(docs), toxic_words(docs, table(spark, tables, "labels")))
    return rated.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"), "toxic")
