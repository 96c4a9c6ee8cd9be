"""Connected components of a graph given as a table of links.

Links are turned into stars by two alternating steps: every node hands its
larger neighbours to its smallest one, then every node hands its smaller
neighbours to the smallest of them. Chains shrink by a factor in each round,
so even a chain of thousands of links needs few rounds. Smallest neighbours
are map-side-combined ``min`` aggregations, and the join back on a node with
very many links is an ordinary equi-join that adaptive execution can split.
Rounds end only when the links no longer change; each round's links go to the
session's checkpoint folder, so a lost executor repeats one round at most.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkreach.sources.shared import shared_dir


def _handed_to_smallest(links: DataFrame) -> DataFrame:
    """(node, other) links replaced by a link from each other node to the node's smallest."""
    smallest = links.groupBy("node").agg(F.min("other").alias("smallest"))
    return links.join(smallest, "node").select("node", "other", F.least("node", "smallest").alias("smallest"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``, the component being its smallest node.

    ``a`` and ``b`` name the linked columns, of one type. Links to oneself,
    repeated links and links with a null end are allowed and change nothing.
    """
    shared_dir(links.sparkSession)
    low, high = F.least(a, b), F.greatest(a, b)
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    stars = ends.where(F.col(a) != F.col(b)).select(high.alias("node"), low.alias("other")).distinct().checkpoint()
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _handed_to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("smallest").alias("other"))
        small = _handed_to_smallest(large.distinct())
        stars = (
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("smallest").alias("other"))
            .where("node != other").distinct().checkpoint()
        )
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == state:
            break
        state = now
    roots = stars.select(F.col("other").alias("node")).distinct()
    return stars.select("node", F.col("other").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))


def components_by_shared_keys(records: DataFrame, id_col: str, key_cols) -> DataFrame:
    """(``id_col``, component) of records that link when they share any key.

    ``key_cols`` are columns whose non-null values link records; each record
    appears once in ``records``. All records of a key link to its smallest, so
    a key shared by very many records makes no more links than records.
    """
    ids = records.select(F.col(id_col).alias("node"), *key_cols)
    links = None
    for k in key_cols:
        held = ids.where(F.col(k).isNotNull()).select("node", F.col(k).alias("key"))
        first = held.groupBy("key").agg(F.min("node").alias("first"))
        own = held.join(first, "key").where("node != first").select("node", "first")
        links = own if links is None else links.unionByName(own)
    found = connected_components(links, "node", "first")
    return ids.join(found, "node", "left").select(
        F.col("node").alias(id_col), F.coalesce("component", "node").alias("component"))
