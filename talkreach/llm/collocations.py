"""Phrases whose words stand together more often than by chance.

Only the longest windows are counted: each word with those that follow it in
its piece of text, padded where the piece ends. A phrase's count is the sum
over the windows that begin with it, so ROLLUP over the window's columns gives
the counts of all shorter phrases and no text is cut into n-grams twice.

Most windows are rare and matter to shorter phrases alone. Tasks count their
own windows and send them, as compressed blocks, to where all windows with the
same first two words meet. There rare ones give up the words that no frequent
phrase needs, so few rows reach the ROLLUP and no count changes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkreach.llm.storage import documents, written
from talkreach.llm.text import U64, byte_values, mix, row_slices, text_buffer, word_hashes

SLICE_TEXT = 2_000_000  # bytes of text whose windows are counted at once
BUCKET_TEXT = 4_000_000  # windows of so much text meet in one bucket

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[list(PIECE_ENDS)] = True
IN_WORD = ~ENDS_PIECE
IN_WORD[list(b" \t")] = False
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32


def _words(data: np.ndarray, cuts: np.ndarray):
    """All words of some rows, A-Z lower-cased, the row of each, and its piece's number."""
    inside = np.concatenate([[False], IN_WORD[data], [False]])
    edge = inside[1:] != inside[:-1]
    heads = cuts[1:-1]
    edge[heads] |= inside[heads] & inside[heads + 1]  # words never reach into the next row
    at = np.flatnonzero(edge)
    both = at[np.isin(at, heads) & inside[at] & inside[at + 1]]
    at = np.sort(np.concatenate([at, both]))
    starts, lengths = at[::2], at[1::2] - at[::2]
    text = SMALL[data[IN_WORD[data]]]
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(text))
    row = np.searchsorted(cuts, starts, "right") - 1
    return words, row, np.searchsorted(np.flatnonzero(ENDS_PIECE[data]), starts) + row


def _combined(code: np.ndarray, columns: list, values: int) -> np.ndarray:
    """One number for each row's ``code`` and columns, whose entries are below ``values``."""
    span = int(code.max()) + 1 if len(code) else 1
    for column in columns:
        if span * values >= 1 << 62:
            seen, code = np.unique(code, return_inverse=True)
            span = len(seen)
        code, span = code * values + column, span * values
    return code


def window_counts(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray, length: int):
    """Distinct windows of ``length`` words of some rows, counted for each kind of row.

    Returns a list of words, '' first, and for each window its kind, its words as
    places in that list, '' behind the end of a piece, and how often it occurs.
    """
    cuts = offsets - offsets[0]
    words, row, piece = _words(data[int(offsets[0]):int(offsets[-1])], cuts)
    coded = words.dictionary_encode()
    known = pa.concat_arrays([pa.array([""]), coded.dictionary])
    first = coded.indices.to_numpy().astype(np.int64) + 1
    columns = [first]
    for k in range(1, length):
        follows = np.zeros(len(first), np.int64)
        if k < len(first):
            follows[:-k] = np.where(piece[k:] == piece[:-k], first[k:], 0)
        columns.append(follows)
    _, at, n = np.unique(_combined(kinds[row], columns, len(known)), return_index=True, return_counts=True)
    return known, kinds[row[at]], [c[at] for c in columns], n


def without_rare_ends(kinds: np.ndarray, columns: list, n: np.ndarray, values: int, least: int):
    """Windows without the last words that only phrases rarer than ``least`` have, equal ones added up."""
    code, kept = _combined(kinds, columns[:1], values), columns[:1]
    for column in columns[1:]:
        seen, code = np.unique(_combined(code, [column], values), return_inverse=True)
        frequent = np.bincount(code, n, len(seen)) >= least
        kept.append(np.where(frequent[code], column, 0))
    _, at, same = np.unique(_combined(kinds, kept, values), return_index=True, return_inverse=True)
    total = np.zeros(len(at), np.int64)
    np.add.at(total, same, n)
    return kinds[at], [c[at] for c in kept], total


def _frequent_windows(docs: DataFrame, length: int, least: int) -> DataFrame:
    """(lang, w0, w1, ..., n): windows that add up to the exact count of every phrase with at least ``least``."""
    names = ["lang", *(f"w{k}" for k in range(length)), "n"]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, values = -(-size // BUCKET_TEXT) or 1, byte_values(b"")

    def block(texts, n):
        """Columns of texts below each other, as one list of words and places in it, and counts beside the first."""
        rows = pa.RecordBatch.from_arrays([pa.concat_arrays(texts).dictionary_encode(), pa.array(np.resize(n, len(n) * len(texts)))], ["text", "n"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 4))) as out:
            out.write_batch(rows)
        return sink.getvalue().to_pybytes()

    def count(batches):
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            kinds = langs.indices.to_numpy().astype(np.int64)
            data, offsets = text_buffer(batch.column(1))
            for a, b in row_slices(offsets, SLICE_TEXT, len(batch)):
                known, kind, columns, n = window_counts(data, offsets[a:b + 1], kinds[a:b], length)
                hashes = np.concatenate([[U64(0)], word_hashes(*text_buffer(known), values)[0]])
                pair = hashes[columns[0]] * U64(3) + hashes[columns[min(1, length - 1)]]
                bucket = (mix(pair) % U64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                texts = [langs.dictionary.take(pa.array(kind[order])), *(known.take(pa.array(c[order])) for c in columns)]
                found, starts = np.unique(bucket[order], return_index=True)
                blocks = [block([t.slice(a, b - a) for t in texts], n[order[a:b]]) for a, b in zip(starts, [*starts[1:], len(order)])]
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(blocks, pa.binary())], ["bucket", "block"])

    def added_up(blocks):
        batches = [pa.ipc.open_stream(b).read_next_batch() for b in blocks]
        texts = pa.chunked_array([b["text"] for b in batches]).unify_dictionaries()
        codes = np.concatenate([c.indices.to_numpy().reshape(length + 1, -1) for c in texts.chunks], axis=1).astype(np.int64) + 1
        n = np.concatenate([b["n"].slice(0, len(b) // (length + 1)).to_numpy() for b in batches])
        known = pa.concat_arrays([pa.array([""]), texts.chunk(0).dictionary])
        codes[codes == pa.compute.index(texts.chunk(0).dictionary, "").as_py() + 1] = 0
        kind, columns, n = without_rare_ends(codes[0], list(codes[1:]), n, len(known), least)
        return pa.RecordBatch.from_arrays([*(known.take(pa.array(c)) for c in (kind, *columns)), pa.array(n)], names)

    def meet(batches):
        held, blocks = None, []
        for batch in batches:
            for bucket, block in zip(batch.column(0).to_pylist(), batch.column(1)):
                if bucket != held and blocks:
                    yield added_up(blocks)
                    blocks = []
                held = bucket
                blocks.append(block.as_buffer())
        if blocks:
            yield added_up(blocks)

    sent = docs.mapInArrow(count, "bucket long, block binary").repartition("bucket").sortWithinPartitions("bucket")
    return sent.mapInArrow(meet, ", ".join(f"{c} string" for c in names[:-1]) + ", n long")


def phrase_counts(docs: DataFrame, length: int = 3, least: int = 10) -> DataFrame:
    """(lang, phrase, size, f): phrases of up to ``length`` words that occur ``least`` times or more.

    A row of size 0 with an empty phrase holds the number of all words of a lang.
    """
    words = [f"w{k}" for k in range(length)]
    sums = _frequent_windows(docs, length, least).rollup("lang", *words).agg(F.sum("n").alias("f"), F.grouping_id().alias("level"))
    size = length - F.length(F.regexp_replace(F.bin("level"), "0", ""))
    phrases = sums.select("lang", F.array(*words).alias("words"), size.alias("size"), "f").where("size >= 0")
    own = F.when(F.col("size") == 0, F.lit(True)).otherwise((F.col("f") >= least) & (F.get("words", F.col("size") - 1) != ""))
    return phrases.where(own).select("lang", F.array_join("words", " ").alias("phrase"), "size", "f")


def score(a, left, right):
    """``floor(1000000 * a * a / (left * right))``, exact for counts below 10 ** 16."""
    a, left, right = (F.col(c).cast("decimal(16,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * a * a, left * right)


def collocations(docs: DataFrame, length: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each lang: (lang, rank, phrase, a, l, r, n, score).

    Texts are cut into pieces at ``.,;:!?`` and line ends, pieces into words at
    spaces and tabs; A-Z are lower-cased. Phrases have 2 to ``length`` words and
    occur ``a >= least`` times within pieces. Of all cuts in two, whose parts occur
    ``l`` and ``r`` times, the one with the lowest score counts, the first of
    equal ones. Phrases are left out if a longer phrase around them reaches
    ``covered`` percent of their count. ``n`` is the number of words of the lang.

    A null lang is ``und``; null and empty texts have no words, repeated rows
    count as often as they come, and an empty table gives no phrases. Ties rank by
    count, then by phrase. Columns other than lang and text are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    known = written(phrase_counts(texts, length, least), "phrase-counts")
    phrases = known.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start, count):
        return F.array_join(F.slice("words", start, count), " ")

    k = F.col("k")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").withColumn("k", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - k + 1)))
    around = inner.groupBy("lang", part(F.col("start"), k).alias("phrase")).agg(F.max("a").alias("longer"))
    free = lowest.join(around, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    words = known.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def run_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The first 2,000 phrases of two or three words of every language."""
    return collocations(documents(spark, tables))
