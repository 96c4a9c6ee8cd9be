"""Finds passages of benchmark items in documents, substituted words included.

Spaced seeds find them: a mask picks some words of a short window and ignores
the rest, so a window still hits when an ignored word was replaced. The hashes
of all windows of the benchmark are looked up for every window of every
document. Each hit lines the document up with the item, and the whole item is
compared along that line: the best stretch gains a point for each equal word
and loses some for each different one. Where most of the item is equal, the
whole item is the passage, so words replaced near its ends cost nothing.

Benchmarks are small beside a corpus. They go to the tasks in blocks of a
bounded number of bytes, one pass over the documents for each block, so a
benchmark of any size works in the same memory.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.llm.storage import documents, table
from talkreach.llm.text import (
    ASCII_NON_WORD, U64, byte_values, mix, ragged, row_slices, text_buffer, word_hashes,
)

MASKS = ("1111111", "110110111", "1010110111", "11101001101")
# With these as well, an item of 8 words or more is hit wherever one word is replaced, one of 12 or more wherever two are.
SHORT_MASKS = ("111111", "11101011", "11010111")
SHORT_ITEM = 15
BLOCK_BYTES = 8_000_000
MISMATCH = 3
ITEM_SHARE = 0.75
ITEM_WORDS = 7
FILTER_BITS = 22
SCHEMA = "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_equal long"


def seeds(words: np.ndarray, first: np.ndarray, mask: str):
    """The hash of the masked words of every window, and where the window begins."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.empty(0, U64), np.empty(0, np.int64)
    acc = np.full(n, int(mask, 2), U64)
    for j in (j for j, bit in enumerate(mask) if bit == "1"):
        acc = acc * U64(0xD6E8FEB86659FD93) + words[j:j + n]
    row_end = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + len(mask) <= row_end)
    return mix(acc[at]), at


class _Index:
    """Seeds of a block of benchmark items."""

    def __init__(self, ids, texts, values):
        self.ids = np.asarray(ids, np.int64)
        self.words, self.first = word_hashes(*text_buffer(pc.utf8_lower(pa.array(texts, pa.string()))), values)
        found = [seeds(self.words, self.first, m) for m in MASKS]
        short = np.repeat(np.diff(self.first) < SHORT_ITEM, np.diff(self.first))
        self.masks = MASKS + SHORT_MASKS if short.any() else MASKS
        for hashes, at in (seeds(self.words, self.first, m) for m in self.masks[len(MASKS):]):
            found.append((hashes[short[at]], at[short[at]]))
        hashes, at = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.at = hashes[order], at[order]
        self.present = np.zeros(1 << FILTER_BITS, bool)
        self.present[self.hashes >> U64(64 - FILTER_BITS)] = True

    def hits(self, words, first):
        """Distinct (document, item, word of the document where the item would begin)."""
        found = []
        for mask in self.masks:
            hashes, at = seeds(words, first, mask)
            likely = np.flatnonzero(self.present[hashes >> U64(64 - FILTER_BITS)])
            low, high = (np.searchsorted(self.hashes, hashes[likely], side) for side in ("left", "right"))
            place = np.repeat(at[likely], high - low)
            there = self.at[ragged(low, high - low)]
            item = np.searchsorted(self.first, there, "right") - 1
            doc = np.searchsorted(first, place, "right") - 1
            found.append(np.stack([doc, item, place - (there - self.first[item])]))
        return np.unique(np.concatenate(found, axis=1), axis=1)

    def overlaps(self, words, first, min_words: int):
        """The whole item of every hit that has most of it, else the best stretch if it has enough equal words."""
        doc, item, begin = self.hits(words, first)
        low = np.maximum(begin, first[doc])
        high = np.minimum(begin + np.diff(self.first)[item], first[doc + 1])
        size = high - low
        if not len(doc):
            return [np.empty(0, np.int64)] * 6
        hit = np.repeat(np.arange(len(doc)), size)
        place = ragged(low, size)
        equal = words[place] == self.words[self.first[item][hit] + place - begin[hit]]
        score = np.cumsum(np.where(equal, 1, -MISMATCH))
        # Scores before each word, falling from hit to hit, so that the lowest so far is the hit's own.
        drop = hit * (2 * (MISMATCH + 1) * int(size.max() + 1))
        opens = np.concatenate([[0], np.cumsum(size)[:-1]])
        level = score - np.repeat(score[opens] - np.where(equal[opens], 1, -MISMATCH), size)
        before = np.where(np.arange(len(hit)) == opens[hit], 0, np.concatenate([[0], level[:-1]]))
        lowest = np.minimum.accumulate(before - drop)
        gain = level - drop - lowest
        best = np.maximum.reduceat(gain, opens)
        last = np.minimum.reduceat(np.where(gain == best[hit], np.arange(len(hit)), len(hit)), opens)
        start = np.maximum.accumulate(np.where(before - drop == lowest, np.arange(len(hit)), 0))[last]
        right = np.concatenate([[0], np.cumsum(equal)])
        closes = opens + size
        in_all = right[closes] - right[opens]
        whole = in_all >= np.maximum(ITEM_WORDS, ITEM_SHARE * np.diff(self.first)[item])
        same = np.flatnonzero(equal)
        start = np.where(whole, same[right[opens]], start)
        last = np.where(whole, same[right[closes] - 1], last)
        n_equal = right[last + 1] - right[start]
        keep = whole | (n_equal >= min_words)
        return [x[keep] for x in (doc, self.ids[item], place[start] - first[doc], place[start] - begin, last - start + 1, n_equal)]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 12) -> DataFrame:
    """One row for each passage that a document shares with a benchmark item.

    A passage is a whole item of which at least three quarters, and seven words,
    are equal, or a part of one with at least ``min_words`` equal words; of the
    words between its ends at most about one in four differs. ``doc_word`` and
    ``item_word`` are the positions of its first word, ``n_words`` its length.
    Case and punctuation do not count. Null texts and those under seven words,
    on either side, match nothing; a repeated row gives its passages again.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    values, found = byte_values(ASCII_NON_WORD), None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        index = spark.sparkContext.broadcast(_Index([r[0] for r in rows], [r[1] for r in rows], values))

        def run(batches, index=index):
            for batch in batches:
                names, (data, offsets) = batch.column(0), text_buffer(pc.utf8_lower(batch.column(1)))
                for a, b in row_slices(offsets):
                    row, *rest = index.value.overlaps(*word_hashes(data, offsets[a:b + 1], values), min_words)
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(row + a)), *map(pa.array, rest)],
                                                     ["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_equal"])

        part = docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_words: int = 12) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    tainted = benchmark_overlaps(docs, benchmark, min_words).select("doc_id").distinct()
    return docs.join(tainted, docs["doc_id"] == tainted["doc_id"], "left_anti")


def run_benchmark_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    return benchmark_overlaps(documents(spark, tables), table(spark, tables, "benchmark"))
