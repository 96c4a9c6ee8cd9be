"""Vectorised word hashing over Arrow text columns.

Texts are hashed straight from their UTF-8 buffer, so no Python string is
made for a word. A word's 64-bit hash is a polynomial over randomised byte
values; runs of word hashes give shingle hashes.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 250_000
U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
ASCII_NON_WORD = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that sums and remainders spread evenly."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def byte_values(separators: bytes) -> np.ndarray:
    """A random 64-bit value for each byte, 0 for separators; A-Z count as a-z."""
    seed = np.frombuffer(b"".join(hashlib.sha256(bytes([b])).digest()[:8] for b in range(256)), "<u8")
    values = seed.astype(U64) | U64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, U64)
    down = np.ones(1, U64)

    @classmethod
    def of(cls, n: int):
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 65536)
            cls.up = np.cumprod(np.concatenate([[U64(1)], np.full(size - 1, BASE, U64)]), dtype=U64)
            cls.down = np.cumprod(np.concatenate([[U64(1)], np.full(size - 1, pow(BASE, -1, 1 << 64), U64)]), dtype=U64)
        return cls.up[:n], cls.down


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES, rows: int = 4096):
    """Ranges of rows of at most ``limit`` bytes, or one longer row alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(n, max(first + 1, last), first + rows)
        yield first, last
        first = last


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_measure(docs: DataFrame, name: str, measure) -> DataFrame:
    """``docs`` with a column of what ``measure(data, offsets)`` finds for each text, a number."""
    place, names = docs.columns.index("text"), [*docs.columns, name]

    def run(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column(place))
            found = [measure(data, offsets[a:b + 1]) for a, b in row_slices(offsets)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.empty(0), *found]))], names=names)
        pa.default_memory_pool().release_unused()  # the next task of this worker may need it elsewhere

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias(name)).schema)


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray, mark_digits: bool = False):
    """Hashes of all words of some rows, and the first word's index of each row.

    ``offsets`` has one more entry than rows. Words never reach over a row's end.
    With ``mark_digits``, a third array tells which words hold a digit.
    """
    base = int(offsets[0])
    v = values[data[base:int(offsets[-1])]]
    cuts = offsets - base
    if not len(v):
        return (np.empty(0, U64), np.zeros(len(offsets), np.int64), np.empty(0, bool))[:2 + mark_digits]
    inside = v != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    at = cuts[:-1][cuts[:-1] < len(v)]
    opens[at] = inside[at]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    up, down = _Powers.of(len(v) + 1)
    total = np.cumsum(v * up[:-1], dtype=U64)
    before = np.where(starts > 0, total[starts - 1], U64(0))
    hashes = mix((total[ends] - before) * down[starts])
    first = np.searchsorted(starts, cuts)
    if not mark_digits:
        return hashes, first
    digits = np.cumsum((data[base:int(offsets[-1])] - np.uint8(48)) < 10)
    return hashes, first, digits[ends] > np.where(starts > 0, digits[starts - 1], 0)


def stretch_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each stretch ``words[start:end]``; equal stretches have equal hashes."""
    up, down = _Powers.of(len(words) + 1)
    total = np.concatenate([[U64(0)], np.cumsum(words * up[:-1], dtype=U64)])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(U64))


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int):
    """Hashes of all runs of ``size`` words, and the row of each.

    A row with fewer words, but at least one, has its whole sequence as its one
    shingle; rows without words have none.
    """
    counts = np.diff(first)
    n = max(0, len(words) - size + 1)
    acc = np.full(n, size, U64)
    for j in range(size):
        acc = acc * U64(0xD6E8FEB86659FD93) + words[j:j + n]
    row = np.repeat(np.arange(len(counts)), counts)
    whole = row[:n] == row[size - 1:size - 1 + n] if n else np.empty(0, bool)
    hashes, rows = acc[whole], row[:n][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = counts[short].astype(U64)
        for j in range(size - 1):
            more = counts[short] > j
            step = words[np.minimum(first[short] + j, len(words) - 1)]
            extra = np.where(more, extra * U64(0xD6E8FEB86659FD93) + step, extra)
        hashes, rows = np.concatenate([hashes, extra]), np.concatenate([rows, short])
    return mix(hashes), rows


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... of each range, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
