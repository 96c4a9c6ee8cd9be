"""Concatenate and cut: token sequences of one length without padding between documents.

First pass: each partition encodes its documents and notes where each begins
among the partition's own tokens. Partition totals, one number each, add up to
the place of every partition in the whole corpus. Second pass: every document
then knows its global position and is cut where a multiple of the sequence
length falls into it. One row per piece records the document, the place in
the document and the place in the sequence, so documents and sequences can
both be put together again.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkreach.llm.encoding import encoder, tokenizer_file
from talkreach.llm.storage import documents, written
from talkreach.llm.text import row_slices, text_buffer

ENCODED = "part int, doc_id long, start long, n long, ids binary"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, continued boolean"


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over one buffer; ``offsets`` count items of ``values``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer((offsets * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Token ids of every document and its start among its partition's tokens."""

    def run(batches):
        part, done, known = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            data, offsets = text_buffer(texts)
            for a, b in row_slices(offsets):
                tokens, sizes = known.encode(data, offsets[a:b + 1], end_id)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(b - a, part, np.int32)), ids.slice(a, b - a), pa.array(done + ends[:-1]),
                    pa.array(sizes), _binary(tokens, ends)], names=["part", "doc_id", "start", "n", "ids"])
                done += int(ends[-1])

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens; only the last sequence is shorter.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers.
    A null or empty text counts as its end token alone; a repeated row is a
    document of its own; an empty table gives no pieces. Columns other than
    doc_id and text are ignored.
    """
    encoded = written(encode_documents(docs, tokenizer, end_id), "encoded")
    totals = encoded.groupBy("part").agg(F.sum("n").alias("total"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the first pass, whatever the corpus holds.
    before = totals.select("part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("before"))
    placed = encoded.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("at"), "n", "ids")

    def cut(batches):
        for batch in batches:
            at, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            data, offsets = text_buffer(batch.column(3))
            width = int((offsets[-1] - offsets[0]) // max(1, n.sum()))
            tokens = data[offsets[0]:offsets[-1]].view(f"<u{width}") if len(n) else data.view("<u4")
            pieces = (at + n - 1) // length - at // length + 1
            row = np.repeat(np.arange(len(n)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            low = np.maximum(at[row], (at[row] // length + nth) * length)
            high = np.minimum(at[row] + n[row], (at[row] // length + nth + 1) * length)
            ends = np.concatenate([[0], np.cumsum(high - low)])
            for a in range(0, len(row), 4096):  # pieces are cut from one run of tokens, in order
                b = min(len(row), a + 4096)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row[a:b])), pa.array((low - at[row])[a:b]), pa.array((high - low)[a:b]),
                    _binary(tokens[ends[a]:ends[b]].astype("<u4"), ends[a:b + 1] - ends[a]), pa.array(n[row][a:b]),
                    pa.array((low // length)[a:b]), pa.array((low % length)[a:b]), pa.array(nth[a:b] > 0)],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "continued"])

    return placed.mapInArrow(cut, PIECES)


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of sequences of 2048 tokens with a checksum in place of the ids."""
    pieces = pack(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "continued")


def run_packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    return packed_documents(documents(spark, tables))
