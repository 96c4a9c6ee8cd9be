"""Finds toxic documents by words that labelled documents teach.

A word tells by how much more often it stands in toxic documents than in
others, whatever the language. Words seen in few documents say little, and only
words with strong evidence count, each once a document, so a long document
does not become toxic by its length. Quality is judged apart: well-written
documents can be toxic.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkreach.llm.text import ASCII_NON_WORD, U64, byte_values, free_name, row_slices, text_buffer, with_measure, word_hashes

CLASS_ROWS = 5000
CAUTION = 5
WORD_EVIDENCE = 2.0
EVIDENCE = 3.0
FILTER_BITS = 20


class ToxicWords(NamedTuple):
    """Hashes of words in ascending order, and the log odds that each adds."""

    hashes: np.ndarray
    weights: np.ndarray


def _distinct_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The words of each row without repeats, one row after another."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((words, row))
    words, row = words[order], row[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (row[1:] != row[:-1])
    return np.stack([words[new], row[new].astype(U64)])


def toxic_words(docs: DataFrame, labels: DataFrame) -> ToxicWords:
    """Words that tell toxic documents, learned from the ``docs`` that ``labels`` (doc_id, toxic 0/1) covers.

    Learns from about 5,000 documents of each kind at most, dealt by a hash of
    their id, so rare toxic documents are all used. A document with several
    labels is toxic if one says so; null labels are ignored. Without documents
    of both kinds no word is toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    sizes = dict(known.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return ToxicWords(np.empty(0, U64), np.empty(0))
    limit = {k: int(min(1, CLASS_ROWS / n) * (1 << 20)) + 1 for k, n in sizes.items()}
    dealt = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    # Small whatever the labels hold, so the texts stay where they are.
    picked = F.broadcast(known.where(dealt < F.when(F.col("toxic"), limit[True]).otherwise(limit[False])))
    values = byte_values(ASCII_NON_WORD)

    def count(batches):
        for batch in batches:
            (data, offsets), toxic = text_buffer(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
            for a, b in row_slices(offsets):
                words, row = _distinct_words(*word_hashes(data, offsets[a:b + 1], values))
                found, at = np.unique(words, return_inverse=True)
                bad = np.bincount(at, toxic[a:b][row.astype(np.int64)], minlength=len(found)).astype(np.int64)
                n = np.bincount(at, minlength=len(found))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(bad), pa.array(n - bad)], ["word", "bad", "good"])

    examples = docs.select("doc_id", "text").join(picked, "doc_id").select("text", "toxic")
    counts = examples.mapInArrow(count, "word long, bad long, good long").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    bad, good = (min(sizes[k], CLASS_ROWS) for k in (True, False))
    share = bad / (bad + good)
    odds = F.log((F.col("bad") + CAUTION * share) / (F.col("good") + CAUTION * (1 - share))) - float(np.log(bad / good))
    rows = counts.select("word", odds.alias("odds")).where(F.col("odds") > WORD_EVIDENCE).collect()
    hashes, weights = np.array([r[0] for r in rows], np.int64).view(U64), np.array([r[1] for r in rows], float)
    order = np.argsort(hashes)
    return ToxicWords(hashes[order], weights[order])


def with_toxicity(docs: DataFrame, words: ToxicWords, name: str = "toxic") -> DataFrame:
    """``docs`` with a column that tells whether each text is toxic; null and empty texts are not."""
    values, known = byte_values(ASCII_NON_WORD), docs.sparkSession.sparkContext.broadcast(tuple(words))

    def evidence(data, offsets):
        hashes, weights = known.value
        found, first = word_hashes(data, offsets, values)
        if not len(hashes):
            return np.zeros(len(offsets) - 1)
        present = np.zeros(1 << FILTER_BITS, bool)
        present[hashes >> U64(64 - FILTER_BITS)] = True
        likely = np.flatnonzero(present[found >> U64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(hashes, found[likely]), len(hashes) - 1)
        same = hashes[at] == found[likely]
        row = np.searchsorted(first, likely[same], "right") - 1
        once = np.unique(row * len(hashes) + at[same])
        return np.bincount(once // len(hashes), weights[once % len(hashes)], minlength=len(offsets) - 1)

    return with_measure(docs, name, evidence).withColumn(name, F.col(name) > EVIDENCE)


def without_toxic(docs: DataFrame, words: ToxicWords) -> DataFrame:
    """``docs`` without the toxic ones."""
    name = free_name(docs, "toxic")
    return with_toxicity(docs, words, name).where(~F.col(name)).drop(name)
