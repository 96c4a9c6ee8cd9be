"""The trie of conversations that begin alike.

Each beginning of a conversation is known by a digest of its turns. Most belong
to one conversation alone. A count-min sketch of all digests never counts too
little, so an estimate of one proves it: such a node is written where it is,
with no shuffle. Only beginnings that may be shared are grouped, exactly, and
those whose estimate was too high turn out single there.

Sums over subtrees need no walk through the trie. Every node belongs to its
smallest conversation, whose beginnings are all the nodes above it, so what a
conversation's own nodes add up to is added to each of its beginnings.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkreach.llm.storage import written
from talkreach.llm.text import U64, mix

SKETCH_ROWS = 4
MOST_CELLS = 1 << 22  # in each row of the sketch, of four bytes each: 64 MB in all
BLOCK_CELLS = 1 << 12
GROUP_ROWS = 4096  # a node is looked up by so many conversations at once
CHUNK_BITS = 8  # ids that differ in their last bits only are joined into one text
NOTHING = hashlib.sha256(b"").hexdigest()


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every beginning of every conversation, the empty one included.

    ``a`` and ``b`` are its digest, ``up_a`` and ``up_b`` that of the beginning
    before it, ``bytes`` the size of its last text and ``last`` tells whether the
    conversation ends there.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("said"), F.col("turn").cast("long").alias("turn"), F.xxhash64(F.lit(1), role, text).alias("x"),
        F.xxhash64(F.lit(2), text, role).alias("y"), F.octet_length(text).cast("long").alias("bytes"))
    start = ids.where("conv_id is not null").distinct().selectExpr("conv_id", "0 said", "cast(null as long) turn", "0L x", "0L y", "0L bytes")
    order = Window.partitionBy("conv_id").orderBy("said", F.asc_nulls_first("turn"), "x", "y")
    placed = start.unionByName(said).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    digests = placed.select(
        "*", F.bit_xor(F.xxhash64(F.lit(3), "depth", "x", "y")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(4), "y", "x", "depth")).over(so_far).alias("b"))
    return digests.select(
        "conv_id", "depth", "a", "b", F.lag("a").over(order).alias("up_a"), F.lag("b").over(order).alias("up_b"),
        "bytes", F.lead("depth").over(order).isNull().alias("last"))


def _cells(digests: np.ndarray, width: int):
    """The cell of each digest in every row of the sketch."""
    for row in range(SKETCH_ROWS):
        yield row * width + (mix(digests.view(U64) + U64(row)) >> U64(64 - width.bit_length() + 1)).astype(np.int64)


def sketch(rows: DataFrame, most_cells: int = MOST_CELLS) -> np.ndarray:
    """Count-min sketch of the digests in column ``a``, with about two cells a row for each."""
    width = min(most_cells, max(BLOCK_CELLS, 1 << int(2 * rows.count()).bit_length()))

    def count(batches):
        cells = np.zeros(SKETCH_ROWS * width, np.uint32)
        for batch in batches:
            for at in _cells(batch.column(0).to_numpy(), width):
                np.add.at(cells, at, 1)
        blocks = cells.reshape(-1, BLOCK_CELLS)
        some = np.flatnonzero(blocks.any(axis=1))
        for k in range(0, len(some), 256):
            yield pa.RecordBatch.from_arrays([pa.array(some[k:k + 256]), pa.array([b.tobytes() for b in blocks[some[k:k + 256]]], pa.binary())], ["block", "cells"])

    def add(batches):
        held, total = None, None
        for batch in batches:
            for block, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                cells = np.frombuffer(cells.as_buffer(), np.uint32)
                if block != held:
                    if held is not None:
                        yield pa.RecordBatch.from_arrays([pa.array([held]), pa.array([total.tobytes()], pa.binary())], ["block", "cells"])
                    held, total = block, np.zeros(BLOCK_CELLS, np.uint32)
                total += np.minimum(cells, ~total)  # stays at the highest number instead of starting over
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array([held]), pa.array([total.tobytes()], pa.binary())], ["block", "cells"])

    form = "block long, cells binary"
    blocks = rows.select("a").mapInArrow(count, form).repartition("block").sortWithinPartitions("block").mapInArrow(add, form)
    cells = np.zeros((SKETCH_ROWS * width // BLOCK_CELLS, BLOCK_CELLS), np.uint32)
    for block, found in blocks.toLocalIterator():  # of bounded size, whatever the rows are
        cells[block] = np.frombuffer(found, np.uint32)
    return cells.ravel()


def _estimated(rows: DataFrame, most_cells: int) -> DataFrame:
    """``rows`` with ``seen`` and ``up_seen``: at least how often the beginning and the one before it occur."""
    known = rows.sparkSession.sparkContext.broadcast(sketch(rows, most_cells))
    names = [*rows.columns, "seen", "up_seen"]
    own, up = rows.columns.index("a"), rows.columns.index("up_a")

    def run(batches):
        cells = known.value
        for batch in batches:
            seen = [np.min([cells[at] for at in _cells(batch.column(k).fill_null(0).to_numpy(), len(cells) // SKETCH_ROWS)], axis=0).astype(np.int64)
                    for k in (own, up)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, seen)], names=names)

    return rows.mapInArrow(run, rows.selectExpr("*", "0L seen", "0L up_seen").schema)


def _digests_of_ids(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256) of the ids of each node, in ascending order and with commas between.

    Ids are joined in short texts first, which then pass through the hash one by one.
    """
    texts = ends.groupBy("a", "b", F.shiftright("conv_id", CHUNK_BITS).alias("chunk")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def run(batches):
        held, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3))):
                if (a, b) == held:
                    digest.update(b",")
                else:
                    if held:
                        done.append((*held, digest.hexdigest()))
                    held, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), d)) for d in done], form)
        if held:
            yield pa.RecordBatch.from_pylist([{"a": held[0], "b": held[1], "ends_sha256": digest.hexdigest()}], form)

    form = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "chunk").mapInArrow(run, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = MOST_CELLS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the number
    of turns, 0 for the root; together they name a node. ``parent_conv_id`` is the
    parent's ``conv_id``, ``n_convs`` the number of conversations that begin so,
    ``n_children`` and ``n_leaves`` count children and the childless nodes below or
    here. ``saved_tokens`` is what sharing saves in the subtree: the bytes of each
    node's last text once for every conversation but one. ``ends_sha256`` is a
    digest of the ids of conversations that end here.

    Turns come in the order of ``turn``, null first; turns of one number in an
    order of their content. Null roles and texts are empty, repeated rows are turns of
    their own and rows without a conv_id are left out. ``conversations`` (conv_id)
    may name some without turns, which end at the root. An empty table gives
    no nodes. Other columns are ignored.
    """
    rows = written(_estimated(written(beginnings(turns, conversations), "beginnings"), most_cells), "screened")
    single, shared = rows.where("seen = 1"), rows.where("seen > 1")
    nodes = written(shared.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("last").cast("long")).alias("ends"),
        F.max("bytes").alias("bytes"), F.max("seen").alias("seen"), F.max("up_seen").alias("up_seen"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b")), "shared-nodes")

    # What the nodes of a conversation save, from each node downwards and in all.
    saves, own = (F.col("n_convs") - 1) * F.col("bytes"), Window.partitionBy("conv_id")
    nodes = nodes.withColumn("below", F.sum(saves).over(own.orderBy(F.desc("depth")))).withColumn("all", F.sum(saves).over(own))
    owners = nodes.groupBy("conv_id").agg(F.max("all").alias("saved"), F.max((F.col("n_convs") == F.col("ends")).cast("long")).alias("leaf"))
    owners = owners.unionByName(single.where("last").selectExpr("conv_id", "0L saved", "1L leaf"))
    owners = owners.groupBy("conv_id").agg(F.max("saved").alias("saved"), F.max("leaf").alias("leaf"))
    sums = shared.join(owners, "conv_id").select("a", "b", "saved", "leaf", F.lit(0).alias("child"))
    children = nodes.select("up_a", "up_b").unionByName(single.where("up_seen > 1").select("up_a", "up_b")).where("up_a is not null")
    sums = sums.unionByName(children.selectExpr("up_a a", "up_b b", "0L saved", "0L leaf", "1 child"))
    sums = sums.groupBy("a", "b").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("n_leaves"), F.sum("child").alias("n_children"))

    # A node with very many children is copied, and its children are dealt to the copies.
    copies = F.ceil(F.col("seen") / GROUP_ROWS)
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent"),
                           F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)).alias("copy"))

    def with_parent(found):
        dealt = found.withColumn("copy", F.pmod(F.xxhash64("conv_id"), F.ceil(F.greatest("up_seen", F.lit(1)) / GROUP_ROWS)))
        # A parent that isn't shared is the same conversation's.
        alone = F.when(F.col("up_a").isNotNull(), F.coalesce("parent", "conv_id"))
        return dealt.join(parents, ["up_a", "up_b", "copy"], "left").withColumn("parent_conv_id", alone)

    ended = _digests_of_ids(shared.where("last").select("a", "b", "conv_id"))
    grouped = with_parent(nodes).join(sums, ["a", "b"]).join(ended, ["a", "b"], "left")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    grouped = grouped.withColumn("saved_tokens", F.col("saved") - F.col("all") + F.col("below")).withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING)))
    alone = with_parent(single.where("up_seen > 1")).unionByName(single.where("up_seen <= 1 or up_a is null").withColumn(
        "parent_conv_id", F.when(F.col("up_a").isNotNull(), F.col("conv_id"))), allowMissingColumns=True)
    alone = alone.selectExpr(
        "conv_id", "depth", "parent_conv_id", "1L n_convs", "if(last, 0L, 1L) n_children", "1L n_leaves", "0L saved_tokens",
        f"if(last, sha2(cast(conv_id as string), 256), '{NOTHING}') ends_sha256")
    return grouped.select(names).unionByName(alone)
