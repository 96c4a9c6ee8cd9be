"""Mixes sources to target weights without repeating any document too often.

The mix is divided by weight, like water poured into vessels: a source that
would be repeated more often than allowed is full at that mark, and what it
can't take is shared by weight among the others, until none overflows.

A source then gives all its documents as often as they fit into its target
whole, and a part of them once more. That part is the beginning of the source
in a seeded random order. Where it ends is found from the sizes of ranges of that
order, so no task needs a whole source, and the document there is cut: every
source gives exactly its target, in whole words.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkreach.llm.storage import documents, written

WORD, SPACE = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]+"
RANGE_DOCS = 5_000  # about so many documents of a source lie in one range of its order


def filled(sources: DataFrame, total: float, epochs: float = 3.0) -> DataFrame:
    """``sources`` (size, weight, ...) with ``target``: each one's share of ``total``.

    No target exceeds ``epochs`` times the source's size. If all are full the
    targets add up to less than ``total``. Null and negative weights count as 0.
    """
    weight, most = F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double"), F.col("size") * F.lit(float(epochs))
    level = 0.0
    while True:
        # Water stands at ``level`` for each unit of weight; it rises as sources fill up.
        full = (most <= weight * level) & (level > 0)
        held, open_weight = sources.agg(F.sum(F.when(full, most).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(weight))).first()
        rest = total - (held or 0.0)
        if not open_weight or rest / open_weight <= level * (1 + 1e-12):
            break
        level = rest / open_weight
    return sources.withColumn("target", F.least(most, weight * level))


def mixed(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.0, epochs: float = 3.0, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, repeats, part, taken).

    The mix has ``share`` times the words of ``docs``, dealt to sources by
    ``weights`` (source, weight), or evenly; a source without a weight gives
    nothing. A document is taken ``repeats`` times whole, and its first ``part``
    words once more; ``taken`` counts its words. No document is taken more often than
    ``epochs``, rounded up.
    ``target`` is what its source gives in all, up to rounding.

    Words are runs without white space; a null or empty text has none. A null source
    is a source like any other. Repeated rows are documents of their own, and
    one seed always gives the same mix. Other columns are ignored.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = written(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), order.alias("place")), "sized")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs"))
    if weights is None:
        sources = sources.withColumn("weight", F.lit(1.0))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    sources = written(sources, "sources")
    total = sources.agg(F.sum("size")).first()[0] or 0
    shares = filled(sources, share * total, epochs).select(
        F.col("source").alias("named"), F.col("size").alias("source_size"), "target", F.ceil(F.col("docs") / RANGE_DOCS).alias("ranges"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0).cast("long")
    shares = shares.withColumn("repeats", whole).withColumn("rest", F.round("target").cast("long") - F.col("repeats") * F.col("source_size"))

    placed = sized.join(shares, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    # Ranges of equal width over all places, in ascending order.
    placed = placed.withColumn("range", F.floor((F.col("place") / 2.0**64 + 0.5) * F.col("ranges")))
    ranges = placed.groupBy("source", "range").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("source").alias("named"), F.col("range").alias("own"), F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "range").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(ranges, F.col("source").eqNullSafe(F.col("named")) & (F.col("range") == F.col("own")))
    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before") - F.col("ahead")))
    return placed.withColumn("part", part).select(
        "doc_id", "source", "size", "source_size", "target", "repeats", "part", (F.col("repeats") * F.col("size") + F.col("part")).alias("taken"))


def mixed_texts(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.0, epochs: float = 3.0, seed: int = 7) -> DataFrame:
    """The texts of the mix: (doc_id, source, repetition, text), one row for each time a document is taken.

    ``doc_id`` must be unique. The last repetition may be the beginning of a text.
    """
    taken = mixed(docs, weights, share, epochs, seed).where("taken > 0").select("doc_id", "size", "repeats", "part")
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats") + (F.col("part") > 0).cast("long")))
    rows = docs.select("doc_id", "source", "text").join(taken, "doc_id").withColumn("repetition", times)
    # White space before the first word makes an empty word of its own.
    parts = F.split("text", SPACE, (F.col("part") + F.col("text").rlike("^" + SPACE).cast("int") + 1).cast("int"))
    beginning = F.substring("text", F.lit(1), F.length("text") - F.length(F.element_at(parts, -1)))
    cut = (F.col("repetition") > F.col("repeats")) & (F.col("part") < F.col("size"))
    return rows.select("doc_id", "source", "repetition", F.when(cut, beginning).otherwise(F.col("text")).alias("text"))


def run_source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """All documents mixed, with weights 1, 2 and 3 in turn for the sources in the order of their names."""
    docs = documents(spark, tables)
    names = docs.select("source").distinct()
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row for each source
    return mixed(docs, names.select("source", (turn % 3 + 1).alias("weight"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats", "part")
