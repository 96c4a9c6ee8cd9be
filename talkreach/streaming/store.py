"""A registrations table kept current by upserts, without a table format.

The table is a list of commits. A commit is a folder with the registrations
that an upsert changed, and for each view of the table the signed change that
they make to its groups: what their old versions counted is taken away, what
the new ones count is added. Nothing that was written before is touched.

A commit counts once a small manifest names it, which is written last. A stop
at any point leaves the last manifest and all it names as they were, and the
next run starts from there. Applying the same records again changes no
registration and so commits nothing. When commits become many, the next one
folds them into a single folder.

Registrations lie in folders by blocks of their ids, so an upsert reads only the
blocks that it has records for. Files of the registrations and feed tables are
logged once they are merged, and later runs read only new ones.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.operators.versions import latest_versions
from talkreach.plans.feed import as_versions, version_order
from talkreach.sources.feed import REGISTRATION_COLUMNS, feed_records
from talkreach.sources.input_files import FileLog
from talkreach.sources.tables import SCHEMAS
from talkreach.streaming.manifests import last_manifest, publish_manifest

MOST_COMMITS = 40
BLOCK_BITS = 20  # registrations lie in folders by blocks of 2 ** 20 ids
BLOCK_FILES = 16  # of at most so many files, written at once

STORE_SCHEMA = (
    "registration_id bigint, constituent_id bigint, event_name string, event_start_date string, "
    "number_of_guests bigint, address_line1 string, address_city string, address_state string, "
    "address_zip string, address_country string, registered_at timestamp, modified_at timestamp, "
    "_from_feed boolean, fetched_at timestamp, response_id bigint, record_index int"
)


class View:
    """Sums over the table's registrations, kept by signed changes.

    ``parts(rows)`` groups registrations by ``keys`` with additive columns
    ``sums``; ``finish(groups)`` makes the result of the added-up groups.
    ``sums[0]`` counts rows: a group that has none left disappears.
    """

    def __init__(self, name, keys, sums, parts, finish):
        self.name = name
        self.keys = list(keys)
        self.sums = list(sums)
        self.parts = parts
        self.finish = finish

    def signed(self, rows: DataFrame, sign: int) -> DataFrame:
        return self.parts(rows).select(
            *self.keys, *[(F.coalesce(F.col(c), F.lit(0)) * sign).cast("bigint").alias(c) for c in self.sums])

    def added_up(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy(*self.keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in self.sums])


class RegistrationStore:
    """Registrations table under ``folder`` with upserts and views."""

    def __init__(self, spark: SparkSession, folder: str, views=(), block_bits: int = BLOCK_BITS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.views = list(views)
        self.block = F.coalesce(F.shiftright("registration_id", block_bits), F.lit(-1)).cast("bigint")

    def commits(self) -> list:
        """Names of the commits that make up the table, by the last manifest."""
        return (last_manifest(self.spark, self.folder) or {"commits": []})["commits"]

    def view_part(self, commits: list, name: str) -> DataFrame:
        """The changes that the given commits make to a view."""
        return self.spark.read.parquet(*[f"{self.folder}/commits/{c}/{name}" for c in commits])

    def _rows(self, commits: list) -> DataFrame:
        """The registrations of the given commits together, with their block."""
        rows = self.spark.read.schema(f"{STORE_SCHEMA}, commit string, id_block bigint").option("basePath", f"{self.folder}/rows")
        return rows.parquet(*[f"{self.folder}/rows/commit={c}" for c in commits]).drop("commit")

    def _write_rows(self, rows: DataFrame, name: str) -> None:
        dealt = rows.withColumn("id_block", self.block).repartition("id_block", F.pmod("registration_id", F.lit(BLOCK_FILES)))
        dealt.write.partitionBy("id_block").parquet(f"{self.folder}/rows/commit={name}")

    def _publish(self, commits: list, number: int) -> None:
        publish_manifest(self.spark, self.folder, number, commits=commits)

    def apply(self, versions: DataFrame) -> bool:
        """Merges registration versions (see ``as_versions``) and says whether that changed anything."""
        last = last_manifest(self.spark, self.folder) or {"number": 0, "commits": []}
        commits, name, held = last["commits"], uuid.uuid4().hex, None
        path = f"{self.folder}/commits/{name}"
        new = latest_versions(versions, "registration_id", version_order())
        if commits:
            new.write.parquet(f"{path}/incoming")
            new = self.spark.read.schema(new.schema).parquet(f"{path}/incoming")
            blocks = [r[0] for r in new.select(self.block).distinct().collect()]  # at most as many as the table has folders
            stored = self._rows(commits).where(F.col("id_block").isin(blocks)).drop("id_block")
            stored = stored.join(new.select("registration_id"), "registration_id", "left_semi")
            held = latest_versions(stored, "registration_id", version_order())
            # Of equal versions the stored one stays, so applying records again changes nothing.
            both = held.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
            best = latest_versions(both, "registration_id", [*version_order(), F.col("_new").asc()])
            new = best.where("_new").drop("_new")
        self._write_rows(new, name)
        changed = self._rows([name]).drop("id_block")
        if commits and changed.isEmpty():
            return False
        for view in self.views:
            change = view.signed(changed, 1)
            if held is not None:
                change = change.unionByName(view.signed(held.join(changed.select("registration_id"), "registration_id", "left_semi"), -1))
            nothing = " and ".join(f"{c} = 0" for c in view.sums)
            view.added_up(change).where(f"not ({nothing})").write.parquet(f"{path}/{view.name}")
        commits = [*commits, name]
        if len(commits) > MOST_COMMITS:
            commits = [self._folded(commits)]
        self._publish(commits, last["number"] + 1)
        return True

    def _folded(self, commits: list) -> str:
        """A new folder with what all the commits hold together."""
        name = uuid.uuid4().hex
        self._write_rows(latest_versions(self._rows(commits).drop("id_block"), "registration_id", version_order()), name)
        for view in self.views:
            view.added_up(self.view_part(commits, view.name)).write.parquet(f"{self.folder}/commits/{name}/{view.name}")
        return name

    def load(self, registrations: DataFrame) -> bool:
        """Merges the rows of the registrations table; those the store has already change nothing."""
        return self.apply(as_versions(registrations, False))

    def upsert(self, records: DataFrame) -> bool:
        """Merges feed records."""
        return self.apply(as_versions(records, True))

    def merge_files(self, registrations: str | None = None, feed: str | None = None) -> None:
        """Merges what no earlier call has read of the tables at these paths."""
        for name, path, merge in (("registrations", registrations, self.load), ("registration_feed", feed, lambda pages: self.upsert(feed_records(pages)))):
            log = FileLog(self.spark, f"{self.folder}/merged/{name}", path)
            new = log.new_files() if path else []
            if new:
                merge(self.spark.read.schema(SCHEMAS[name]).parquet(*[f["path"] for f in new]))
                log.add(new)

    def read(self) -> DataFrame:
        """Current registrations (one row per registration_id)."""
        rows = self._rows(self.commits())
        return latest_versions(rows, "registration_id", version_order()).select(*REGISTRATION_COLUMNS)

    def result(self, name: str) -> DataFrame:
        """The present result of a view."""
        view = next(v for v in self.views if v.name == name)
        groups = view.added_up(self.view_part(self.commits(), name))
        return view.finish(groups.where(F.col(view.sums[0]) > 0))
