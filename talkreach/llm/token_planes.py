"""Binary files of token ids, stored as shuffled planes.

A file holds documents in ascending id order. Its token ids form blocks of a
fixed size; each block is transposed into planes (byte 0 of every id, then
byte 1, ..., or bit by bit) and each plane is compressed on its own with
zstandard, which finds the little that high planes hold. An index at the
end has the place and sizes of every block and the ids and lengths of the
documents, so one document can be read without the rest.

Layout (little-endian)::

    magic "TPL1" | planes of block 0 | planes of block 1 | ...
    index: zstandard of u64 arrays
    u64 index offset | u64 index length | u64 sequence number | u64 token ids
    magic "TPL1" | line feed

Files are written by Spark's text writer, one record a file, so they can live
wherever Spark writes, and a repeated task leaves no half file.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkreach.llm.encoding import encoder, tokenizer_file
from talkreach.llm.packing import _binary
from talkreach.llm.storage import documents, fresh_folder
from talkreach.llm.text import row_slices, text_buffer

MAGIC = b"TPL1"
TAIL = struct.Struct("<QQQQ4s")
BLOCK_IDS = 1 << 16
FILE_IDS = 4 << 20


def to_planes(ids: np.ndarray, bits: bool) -> np.ndarray:
    """One row for each plane of a block of ids."""
    planes = ids.view(np.uint8).reshape(len(ids), ids.itemsize).T
    if bits:
        return np.stack([np.packbits((planes[b] >> k) & 1) for b in range(ids.itemsize) for k in range(8)])
    return np.ascontiguousarray(planes)


def from_planes(planes: np.ndarray, n: int, width: int) -> np.ndarray:
    """The ids of a block of ``n``, each ``width`` bytes wide."""
    if len(planes) == width * 8:
        bits = np.unpackbits(planes, axis=1, count=n).reshape(width, 8, n)
        planes = (bits << np.arange(8, dtype=np.uint8)[None, :, None]).sum(axis=1, dtype=np.uint8)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").reshape(n)


def write_file(ids: np.ndarray, doc_ids: np.ndarray, sizes: np.ndarray, sequence: int, bits: bool = False) -> bytes:
    """A file of documents whose token ids follow one another in ``ids``."""
    press, parts, at, index = zstandard.ZstdCompressor(level=3), [MAGIC], len(MAGIC), []
    for a in range(0, len(ids), BLOCK_IDS):
        packed = [press.compress(p.tobytes()) for p in to_planes(ids[a:a + BLOCK_IDS], bits)]
        index += [at, *map(len, packed)]
        at += sum(map(len, packed))
        parts += packed
    planes = ids.itemsize * (8 if bits else 1)
    head = np.array([ids.itemsize, planes, len(doc_ids), len(index) // (planes + 1)], "<i8")
    tail = press.compress(b"".join(x.astype("<i8").tobytes() for x in (head, np.array(index, "<i8"), doc_ids, sizes)))
    return b"".join([*parts, tail, TAIL.pack(at, len(tail), sequence, len(ids), MAGIC)])


def read_tail(content: bytes) -> tuple[int, int, int, int]:
    """Index offset, index length, sequence number and number of ids of a file."""
    *found, magic = TAIL.unpack_from(content, len(content) - TAIL.size - 1)
    if magic != MAGIC:
        raise ValueError("not a token plane file, or one that was cut off")
    return tuple(found)


def read_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token ids, document ids and document lengths of a file."""
    at, length, _, total = read_tail(content)
    plain = zstandard.ZstdDecompressor()
    index = np.frombuffer(plain.decompress(content[at:at + length]), "<i8")
    width, planes, docs, blocks = map(int, index[:4])
    places, rest = index[4:4 + blocks * (planes + 1)].reshape(blocks, planes + 1), index[4 + blocks * (planes + 1):]
    ids = np.empty(total, f"<u{width}")
    for k, (start, *sizes) in enumerate(places.tolist()):
        n, rows = min(BLOCK_IDS, total - k * BLOCK_IDS), []
        for size in sizes:
            rows.append(np.frombuffer(plain.decompress(content[start:start + size]), np.uint8))
            start += size
        ids[k * BLOCK_IDS:k * BLOCK_IDS + n] = from_planes(np.stack(rows), n, width)
    return ids, rest[:docs], rest[docs:]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, bits: bool = False) -> None:
    """Encodes all documents and writes them to ``path`` in ascending doc_id order.

    A null or empty text is its end token alone; repeated rows are kept, one
    after the other. ``bits`` stores bit planes instead of byte planes.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches):
        part, known, files = TaskContext.get().partitionId(), encoder(tokenizer), 0
        held, total = [], 0

        def file():
            ids, names, sizes = (np.concatenate(x) for x in zip(*held))
            return pa.RecordBatch.from_arrays([pa.array([write_file(ids, names, sizes, (part << 24) + files, bits)], pa.binary())], ["content"])

        for batch in batches:
            names, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            data, offsets = text_buffer(texts)
            for a, b in row_slices(offsets):
                tokens, sizes = known.encode(data, offsets[a:b + 1], end_id)
                held.append((tokens, names[a:b], sizes))
                total += len(tokens)
                if total >= FILE_IDS:
                    yield file()
                    held, total, files = [], 0, files + 1
        if held:
            yield file()

    files = ordered.mapInArrow(run, "content binary").select(F.col("content").cast("string"))
    files.write.option("maxRecordsPerFile", 1).option("lineSep", "\n").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files under ``path``: doc_id, start (ids of all
    documents before it), n_tokens and ids (little-endian unsigned 32-bit)."""
    files = spark.read.format("binaryFile").load(path).where("length > 1").select("content")

    def sizes(batches):
        for batch in batches:
            tails = [read_tail(c.as_buffer()) for c in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([t[k] for t in tails], pa.int64()) for k in (2, 3)], ["file", "total"])

    def rows(batches):
        for batch in batches:
            for content in batch.column(0):
                content = content.as_buffer().to_pybytes()
                (ids, names, n), file = read_file(content), read_tail(content)[2]
                ends = np.concatenate([[0], np.cumsum(n)])
                for a, b in row_slices(ends, 4_000_000):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(b - a, file)), pa.array(names[a:b]), pa.array(ends[a:b]), pa.array(n[a:b]),
                        _binary(ids[ends[a]:ends[b]].astype("<u4"), ends[a:b + 1] - ends[a])],
                        names=["file", "doc_id", "at", "n_tokens", "ids"])

    order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file of about four million ids.
    before = files.mapInArrow(sizes, "file long, total long").select("file", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("before"))
    found = files.mapInArrow(rows, "file long, doc_id long, at long, n_tokens long, ids binary")
    return found.join(F.broadcast(before), "file").select("doc_id", (F.col("at") + F.col("before")).alias("start"), "n_tokens", "ids")


def run_token_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents as token plane files and reads place, length and checksum back."""
    path = fresh_folder(spark, "token-planes")
    write_token_files(documents(spark, tables), tokenizer_file("word_bpe_49k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
