"""Languages of a document, as a mixture.

Labelled documents give each language a model of letter trigrams, hashed into
a fixed number of buckets. Every word of a text then has a likelihood under
each language, and expectation-maximisation finds the shares of languages that
explain the words best: it deals each word out to the languages by their
present shares and takes the new shares from that. The more languages, the
better any text is explained, so each further one has to earn a penalty that
grows with the logarithm of the text's length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.llm.storage import documents
from talkreach.llm.text import row_slices, text_buffer

BUCKETS = 1 << 14
ROUNDS = 12
LETTER = np.zeros(256, bool)
LETTER[97:123] = LETTER[128:] = True
UNKNOWN = "und"


def letter_trigrams(data: np.ndarray, offsets: np.ndarray):
    """Bucket of the trigram around each letter byte, whether a word opens there, and its row.

    Texts are lower case; anything that isn't a letter counts as one same sign.
    """
    part = data[int(offsets[0]):int(offsets[-1])]
    signs = np.where(LETTER[part], part, 0).astype(np.uint32)
    cuts = (offsets - offsets[0])[:-1][np.diff(offsets) > 0]
    before, after = np.roll(signs, 1), np.roll(signs, -1)
    before[cuts] = 0
    after[np.append(cuts[1:], len(signs))[:len(cuts)] - 1] = 0
    at = np.flatnonzero(signs)
    code = (before[at] << 16 | signs[at] << 8 | after[at]) * np.uint32(0x9E3779B1)
    row = np.searchsorted(offsets - offsets[0], at, "right") - 1
    return (code >> np.uint32(32 - 14)).astype(np.int64), before[at] == 0, row


def trigram_counts(docs: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all texts with a language."""

    def run(batches):
        counts = {}
        for batch in batches:
            data, offsets = text_buffer(pc.utf8_lower(batch.column(0)))
            names = batch.column(1).dictionary_encode()
            index = names.indices.to_numpy(zero_copy_only=False)
            labels = names.dictionary.to_pylist()
            for a, b in row_slices(offsets):
                buckets, _, row = letter_trigrams(data, offsets[a:b + 1])
                found = np.bincount(index[a:b][row] * BUCKETS + buckets, minlength=len(labels) * BUCKETS)
                for label, own in zip(labels, found.reshape(-1, BUCKETS)):
                    counts[label] = counts.get(label, 0) + own
        for label, own in counts.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(some), pa.string()), pa.array(some), pa.array(own[some])], ["lang", "bucket", "n"])

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    return known.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class Languages:
    """Log-likelihoods of trigram buckets, one column for each language."""

    def __init__(self, rows):
        self.names = sorted({r["lang"] for r in rows})
        counts = np.full((BUCKETS, len(self.names)), 0.5)
        place = {name: k for k, name in enumerate(self.names)}
        for r in rows:
            counts[r["bucket"], place[r["lang"]]] += r["n"]
        self.logs = np.log(counts / counts.sum(axis=0)).astype(np.float32) if self.names else None

    def mixtures(self, data, offsets, penalty: float):
        """Share of every language in each row, 0 for those not selected, and the number of words."""
        n, size = len(offsets) - 1, len(self.names)
        shares, words = np.zeros((n, size)), np.zeros(n, np.int64)
        buckets, opens, row = letter_trigrams(data, offsets)
        if not len(buckets) or not size:
            return shares, words
        starts = np.flatnonzero(opens)
        each = np.add.reduceat(self.logs[buckets], starts, axis=0)
        each -= each.max(axis=1, keepdims=True)
        chance, owner = np.maximum(np.exp(each), 1e-30), row[starts]  # no word is impossible in a language
        some, first = np.unique(owner, return_index=True)
        counts = np.diff(np.append(first, len(owner)))
        nth = np.repeat(np.arange(len(some)), counts)

        def fitted(share, rounds):
            for _ in range(rounds):
                dealt = chance * share[nth]
                dealt /= dealt.sum(axis=1, keepdims=True)
                share = np.add.reduceat(dealt, first, axis=0) / counts[:, None]
            return share

        full = fitted(np.full((len(some), size), 1 / size, np.float32), ROUNDS)
        order = np.argsort(-full, axis=1, kind="stable")
        best, chosen = np.full(len(some), -np.inf), np.zeros_like(full)
        for k in range(1, size + 1):
            inside = np.zeros(full.shape, bool)
            np.put_along_axis(inside, order[:, :k], True, axis=1)
            share = np.where(inside, full + 1e-6, 0)
            share = fitted((share / share.sum(axis=1, keepdims=True)).astype(np.float32), 3 if k > 1 else 0)
            likely = np.add.reduceat(np.log((chance * share[nth]).sum(axis=1) + 1e-30), first)
            value = likely - penalty * k * np.log(counts + 1)
            better = value > best
            best, chosen = np.where(better, value, best), np.where(better[:, None], share, chosen)
        shares[some], words[some] = chosen, counts
        return shares, words


def document_languages(docs: DataFrame, training: DataFrame, penalty: float = 2.0) -> DataFrame:
    """(doc_id, lang, score, languages) for every document.

    ``training`` has texts and their ``lang``; only these teach the models.
    ``languages`` lists the selected languages with their shares, largest first;
    ``lang`` is the first of them and ``score`` its share, drawn towards an even
    split in short texts. Texts that are null or hold no letter, and all texts
    if nothing is labelled, are ``und`` with score 0. Ties go to the first
    language by name. Other columns are ignored.
    """
    # One row for each language and bucket: its size doesn't depend on the corpus.
    models = docs.sparkSession.sparkContext.broadcast(Languages(trigram_counts(training).collect()))

    def run(batches):
        known = models.value
        for batch in batches:
            texts = batch.column(1)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            data, offsets = text_buffer(pc.utf8_lower(texts))
            for a, b in row_slices(offsets, 8_000_000 // max(4, len(known.names))):
                shares, words = known.mixtures(data, offsets[a:b + 1], penalty)
                clear = lettered[a:b] & (words > 0)
                order = np.argsort(-shares, axis=1, kind="stable")
                top = np.take_along_axis(shares, order[:, :1], axis=1)[:, 0] if known.names else np.zeros(b - a)
                score = np.where(clear, (top * words + 1 / max(1, len(known.names))) / (words + 1), 0)
                mixed = [[{"lang": known.names[k], "share": float(s[k])} for k in o if s[k] > 0] if ok else [] for s, o, ok in zip(shares, order, clear)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array([m[0]["lang"] if m else UNKNOWN for m in mixed]), pa.array(score),
                    pa.array(mixed, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                    names=["doc_id", "lang", "score", "languages"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang string, score double, languages array<struct<lang: string, share: double>>")


def run_document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them by a hash of their id."""
    docs = documents(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = document_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "languages")
