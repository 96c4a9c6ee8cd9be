"""Exact similarity join of documents on their sets of word shingles.

Two sets whose Jaccard similarity reaches the threshold differ in at most H
shingles, and H follows from their sizes. So sizes are cut into bands, and for
each band shingles are hashed into H + 1 segments: of any two similar sets at
least one segment is equal. Every set indexes the segments of its own band and
looks up those of its own and the next smaller band.

A look-up need not ask for all segments. Each has a cost, the rows its key is
likely to share with strangers, which falls quickly with the segment's size;
only as many segments as the pair's own H demands are asked for, largest
first. For a share of the segments the sets with one shingle left out are
indexed too. Asking for such a segment also finds partners that differ there
by one shingle and so counts twice, which lets the costliest look-ups go. Those
are for empty segments, which strangers share by chance: their number would grow
with the square of the corpus.

Equal sets are one class from the start. Keys that meet give candidate pairs
of classes, which are verified on the whole sets. In a first turn only pairs
with the most connected class of each key are tried: most groups hang together
after that. Where a key still has classes in different components, the second
turn compares all of its sets at once, together with those of other keys around
the same class, so no link between components is left untested. Long sets pass through such a comparison in parts, and it reports a
spanning forest of its links, so no table of all pairs is made.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.llm.forest import forest
from talkreach.llm.storage import documents, written
from talkreach.llm.text import (
    U64, WHITE_SPACE, byte_values, mix, row_slices, shingle_hashes, text_buffer, word_hashes,
)
from talkreach.operators.components import connected_components

ALL_IDS = 1 << 52
ID_BITS = U64(12)  # a shingle's id is the upper 52 bits of its hash; the lower bits hold its row meanwhile
GROUP_SETS = 1024  # of one key, so many sets are compared at once
PART_SHINGLES = 512  # sets with more shingles are compared in parts of about this size
NEIGHBOURHOODS = 8  # of so many segments at most, one also indexes its one-deletion neighbourhood


def size_bands(threshold: int) -> np.ndarray:
    """Smallest set size of each band; similar sets lie in one band or in two next to each other."""
    low = [1]
    while low[-1] < 1 << 40:
        low.append(max(low[-1] + 1, -(-low[-1] * 100 // threshold)))
    return np.array(low)


def most_different(a, b, threshold: int):
    """The most shingles in which similar sets of sizes ``a`` and ``b`` can differ."""
    return (a + b) * (100 - threshold) // (100 + threshold)


def shingle_sets(data, offsets, size: int, values):
    """Distinct shingle ids of some rows, row by row in ascending order, and the row of each."""
    hashes, rows = shingle_hashes(*word_hashes(data, offsets, values), size)
    both = np.sort((rows.astype(U64) << U64(52)) | (hashes >> ID_BITS))
    both = both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both
    return both & U64((1 << 52) - 1), (both >> U64(52)).astype(np.int64)


def set_names(ids: np.ndarray, rows: np.ndarray, n: int):
    """Size and a 61-bit name of each row's set; equal sets have equal names."""
    sizes, total = np.bincount(rows, minlength=n), np.zeros(n, U64)
    np.add.at(total, rows, mix(ids))
    return sizes, (mix(total + sizes.astype(U64)) >> U64(3)).astype(np.int64)


def segment_keys(ids, rows, sizes, names, threshold: int, bands: np.ndarray):
    """(key, entry) pairs of sets; an entry is 4 * name + 1 (indexed) + 2 (asked for)."""
    keys, entries = [], []
    mixed = mix(ids)
    home = np.searchsorted(bands, sizes, "right") - 1
    for back in (0, 1):
        band = home - back
        top = bands[np.maximum(band, 0) + 1] - 1  # largest size of the band
        segments = most_different(top, top * 100 // threshold, threshold) + 1
        fits = (sizes > 0) & (band >= 0) & ((back == 0) | (top * 100 >= sizes * threshold))
        segments = np.where(fits, segments, 0)
        first = np.cumsum(segments) - segments
        own = fits[rows]
        row, value = rows[own], mixed[own]
        segment = ((value >> U64(32)) * segments[row].astype(U64)) >> U64(32)
        at = first[row] + segment.astype(np.int64)
        count, total = np.bincount(at, minlength=int(segments.sum())), np.zeros(int(segments.sum()), U64)
        np.add.at(total, at, value)
        holder = np.repeat(np.arange(len(sizes)), segments)
        nth = np.arange(len(holder)) - first[holder]
        place = mix((band[holder].astype(U64) << U64(40)) + nth.astype(U64))

        # Ask for the largest segments, as many as the sizes demand.
        need = most_different(sizes, np.minimum(sizes, top), threshold) + 1
        order = np.lexsort((-count, holder))
        asked = np.zeros(len(holder), bool)
        asked[order] = nth < need[holder]
        apart = np.clip(segments // 4, 1, NEIGHBOURHOODS)  # small sets need some, too
        near = (nth % apart[holder] == 0) & (segments[holder] > 1)
        costly, able = asked & (count <= 1), asked & near & (count >= 3)
        swaps = np.minimum(np.bincount(holder[costly], minlength=len(sizes)), np.bincount(holder[able], minlength=len(sizes)))
        rank = np.zeros(len(holder), np.int64)
        for chosen in (costly, able):
            picked = np.flatnonzero(chosen)
            picked = picked[np.lexsort((np.where(costly, count, 0)[picked], holder[picked]))]  # empty segments go first
            held = holder[picked]
            rank[picked] = np.arange(len(held)) - np.searchsorted(held, held)
        asked &= ~(costly & (rank < swaps[holder]))
        doubled = able & (rank < swaps[holder])

        indexed = back == 0
        keep = asked | indexed
        keys.append(mix(total + place)[keep])
        entries.append((names[holder] * 4 + indexed + 2 * asked)[keep])
        spread = (near if indexed else doubled)[at]
        keys.append(mix(total[at] - value + place[at])[spread])
        entries.append((names[row] * 4 + indexed + 2 * doubled[at])[spread])
    return np.concatenate(keys).view(np.int64), np.concatenate(entries)


def _set_classes(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, name) of every document."""
    values = byte_values(WHITE_SPACE)

    def run(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for a, b in row_slices(offsets):
                n, names = set_names(*shingle_sets(data, offsets[a:b + 1], size, values), b - a)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(n), pa.array(names)], ["doc_id", "n_shingles", "name"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, name long")


def _segment_index(docs: DataFrame, size: int, threshold: int) -> DataFrame:
    values, bands = byte_values(WHITE_SPACE), size_bands(threshold)

    def run(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for a, b in row_slices(offsets):
                ids, rows = shingle_sets(data, offsets[a:b + 1], size, values)
                sizes, names = set_names(ids, rows, b - a)
                once = np.zeros(b - a, bool)  # of equal sets in a slice, one is enough
                once[np.unique(names, return_index=True)[1]] = True
                own = once[rows]
                keys, entries = segment_keys(ids[own], rows[own], np.where(once, sizes, 0), names, threshold, bands)
                for k in range(0, len(keys), 1 << 18):
                    yield pa.RecordBatch.from_arrays([pa.array(keys[k:k + (1 << 18)]), pa.array(entries[k:k + (1 << 18)])], ["key", "entry"])

    return docs.select("text").mapInArrow(run, "key long, entry long")


def _runs(batches, columns: int, keys: int = 1):
    """Sorted batches as arrays that never cut a run of equal values in the first ``keys`` columns."""
    held = None
    for batch in batches:
        new = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(columns)]
        held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
        cut = 0
        for column in held[:keys] if len(held[0]) else ():
            cut += np.searchsorted(column[cut:], column[-1])
        if cut:
            yield [x[:cut] for x in held]
            held = [x[cut:] for x in held]
    if held is not None and len(held[0]):
        yield held


def _shared_keys(index: DataFrame) -> DataFrame:
    """(key, name, others) where a class asks for a key that another one indexed."""

    def run(batches):
        for key, entry in _runs(batches, 2):
            opens = np.concatenate([[True], key[1:] != key[:-1]])
            run_of = np.cumsum(opens) - 1
            starts = np.flatnonzero(opens)
            name = entry >> 2
            flags = np.bitwise_or.reduceat(entry & 3, starts)
            mixed = np.minimum.reduceat(name, starts) != np.maximum.reduceat(name, starts)
            live = (mixed & (flags == 3))[run_of]
            k, n = key[live], name[live]
            first = np.concatenate([[True], (k[1:] != k[:-1]) | (n[1:] != n[:-1])]) if len(k) else np.empty(0, bool)
            k, n = k[first], n[first]
            width = np.searchsorted(k, k, "right") - np.searchsorted(k, k, "left")
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(n), pa.array(width - 1)], ["key", "name", "others"])

    return index.repartition("key").sortWithinPartitions("key", "entry").mapInArrow(run, "key long, name long, others long")


def _live_sets(shared: DataFrame, classes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """(name, ids) of every class that shares a key, its shingle ids in ascending order."""
    values = byte_values(WHITE_SPACE)
    wanted = shared.select("name").distinct().join(classes, "name").select("name", F.col("first").alias("doc_id"))

    def run(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for a, b in row_slices(offsets):
                ids, rows = shingle_sets(data, offsets[a:b + 1], size, values)
                ends = np.searchsorted(rows, np.arange(b - a + 1)) * 8
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.Array.from_buffers(
                    pa.binary(), b - a, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])], ["name", "ids"])

    texts = docs.select("doc_id", "text").join(wanted, "doc_id").select("name", "text")
    return texts.mapInArrow(run, "name long, ids binary").dropDuplicates(["name"])


def _similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs of classes whose whole sets are similar."""

    def run(batches):
        for batch in batches:
            alike = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), U64) for v in (x, y))
                shared = len(x) + len(y) - len(np.union1d(x, y))
                alike.append(100 * shared >= threshold * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    both = pairs.join(sets.toDF("a", "ids_a"), "a").join(sets.toDF("b", "ids_b"), "b")
    return both.select("a", "b", "ids_a", "ids_b").mapInArrow(run, "a long, b long")


def set_parts(ids: np.ndarray):
    """(start, ids) for equal ranges of all possible ids, as many as leave about ``PART_SHINGLES`` in each."""
    ranges = 1 << max(0, int(np.ceil(np.log2(max(1, len(ids)) / PART_SHINGLES))))
    starts = np.arange(ranges, dtype=np.int64) * (ALL_IDS // ranges)
    return zip(starts.tolist(), np.split(ids, np.searchsorted(ids, starts[1:].astype(U64))))


class Comparison:
    """The shingles that sets share, counted for all pairs of them part by part.

    The first part of every set comes first, the others in ascending order; what
    has been counted is forgotten.
    """

    def __init__(self, names: np.ndarray, parts: np.ndarray, sizes: np.ndarray, ids: list):
        order = np.argsort(names)
        self.names, self.parts, self.sizes = names[order], parts[order], sizes[order]
        self.ids = [np.frombuffer(ids[k], U64) for k in order]
        self.shared = np.zeros((len(order), len(order)), np.int32)

    def add(self, names: np.ndarray, ids: list):
        for k, more in zip(np.searchsorted(self.names, names), ids):
            self.ids[k] = np.concatenate([self.ids[k], np.frombuffer(more, U64)])

    def count(self, bound: int):
        """Counts shared ids below ``bound``, as a product of the matrix of sets and ids with itself."""
        ends = [np.searchsorted(x, U64(bound)) for x in self.ids]
        ids = np.concatenate([x[:end] for x, end in zip(self.ids, ends)])
        row = np.repeat(np.arange(len(ends)), ends)
        self.ids = [x[end:] for x, end in zip(self.ids, ends)]
        column, n = np.unique(ids, return_inverse=True, return_counts=True)[1:]
        common = n[column] > 1  # shingles of one set alone don't matter
        row, column = row[common], column[common]
        order = np.argsort(column, kind="stable")
        row, column = row[order], np.unique(column[order], return_inverse=True)[1]
        for k in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
            a, b = np.searchsorted(column, [k, k + 1024])
            some = np.zeros((len(ends), int(column[b - 1]) + 1 - k), np.float32)
            some[row[a:b], column[a:b] - k] = 1
            np.add(self.shared, some @ some.T, out=self.shared, casting="unsafe")

    def links(self, threshold: int):
        """Links (node, root) that join what the similar sets of different parts join."""
        self.count(ALL_IDS)
        found = []
        for k in range(0, len(self.names), 128):  # a matrix of all pairs at once would need much memory
            own = slice(k, k + 128)
            near = (100 + threshold) * self.shared[own].astype(np.int64) >= threshold * (self.sizes[own, None] + self.sizes)
            left, right = np.nonzero(near & (self.parts[own, None] < self.parts))
            found.append(forest(self.names[left + k], self.names[right]))
        return forest(*map(np.concatenate, zip(*found)))


def _links_of_open_keys(members: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Links between classes that share a key and are still in different components.

    A class shares most of its keys with the same others, so all keys with one hub
    are compared at once, and a set is sent once for a hub instead of once for a key.
    The sets of a hub meet in one task if they are few. More are dealt to blocks,
    and every two blocks meet in a task of their own.
    """
    still_open = members.groupBy("key").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.count(F.lit(1)).alias("n")).where("low != high and n > 2")
    members = members.join(still_open.select("key"), "key").select("hub", "name", "part").distinct()
    groups = members.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("name")).alias("same"))
    # Hubs with the same classes need one comparison, not one each.
    groups = groups.groupBy("same", "n").agg(F.min("hub").alias("hub")).select("hub", F.ceil(F.col("n") / GROUP_SETS).alias("blocks"))
    own = F.pmod(F.xxhash64("name"), F.col("blocks"))
    cells = members.join(groups, "hub").select("hub", "name", "part", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    cells = cells.select(F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "name", "part")

    def cut(batches):
        for batch in batches:
            rows = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(ids.as_buffer(), U64)
                rows += [(name, len(ids), start, part.tobytes()) for start, part in set_parts(ids)]
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["name", "whole", "start", "ids"])

    def run(batches):
        cell, held = None, None
        for own, start, name, part, whole, ids in _runs(batches, 6, 2):
            cuts = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (start[1:] != start[:-1]), [True]]))
            for a, b in zip(cuts[:-1], cuts[1:]):
                if own[a] == cell:
                    held.count(int(start[a]))
                    held.add(name[a:b], ids[a:b])
                    continue
                if held:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, held.links(threshold))), ["a", "b"])
                cell, held = own[a], Comparison(name[a:b], part[a:b], whole[a:b], ids[a:b])
        if held:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, held.links(threshold))), ["a", "b"])

    placed = cells.join(sets.mapInArrow(cut, "name long, whole long, start long, ids binary"), "name").select("cell", "start", "name", "part", "whole", "ids")
    return placed.repartition("cell").sortWithinPartitions("cell", "start").mapInArrow(run, "a long, b long").where("a != b")


def similar_documents(docs: DataFrame, shingle_words: int = 5, threshold: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents link when ``100 * shared >= threshold * union`` of their distinct
    shingles of ``shingle_words`` words; words are runs without white space,
    A-Z lower-cased. ``component_id`` is the smallest doc_id reachable by
    links. A text of fewer words is one shingle; without words, or null, it has
    none and links with nothing. A repeated row is returned as often as it
    comes. Columns other than doc_id and text are ignored.
    """
    sets = written(_set_classes(docs, shingle_words), "shingle-sets")
    classes = sets.where("n_shingles > 0").groupBy("name").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles"))
    shared = written(_shared_keys(_segment_index(docs, shingle_words, threshold)), "shared-keys")

    sets_of = written(_live_sets(shared, classes, docs, shingle_words), "live-sets")
    weight = shared.groupBy("name").agg(F.sum("others").alias("weight"))
    hub = shared.join(weight, "name").groupBy("key").agg(F.max(F.struct("weight", "name"))["name"].alias("hub"))
    shared = written(shared.join(hub, "key").select("key", "name", "hub"), "hubs")
    spokes = shared.where("name != hub")
    first = spokes.select(F.least("name", "hub").alias("a"), F.greatest("name", "hub").alias("b")).distinct()
    links = written(_similar_pairs(first, sets_of, threshold), "links")
    parts = connected_components(links)

    members = shared.join(parts.withColumnRenamed("node", "name"), "name", "left").select(
        "key", "hub", "name", F.coalesce("component", "name").alias("part"))
    more = written(_links_of_open_keys(members, sets_of, threshold), "more-links")
    if not more.isEmpty():
        parts = connected_components(links.unionByName(more))

    smallest = classes.join(parts.withColumnRenamed("node", "name"), "name", "left").withColumn("component", F.coalesce("component", "name"))
    groups = smallest.groupBy("component").agg(F.min("first").alias("component_id"))
    named = smallest.join(groups, "component").select("name", "component_id")
    return sets.join(named, "name", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def run_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that share 85 % of their four-word shingles, as components."""
    return similar_documents(documents(spark, tables), 4, 85)


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, threshold: int = 80) -> DataFrame:
    """``docs`` with only the smallest doc_id of every group of similar documents, once.

    Null and empty texts are like nothing and stay. Rows that share a doc_id and a
    text count once. Rows without a doc_id have nothing to choose by and stay.
    """
    groups = similar_documents(docs, shingle_words, threshold)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    once = docs.join(kept, docs["doc_id"] == kept["doc_id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(docs.where("doc_id is null"))
