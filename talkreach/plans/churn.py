"""Registrations that moved from one talk to another, from the change log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkreach.sources.shared import output_dir
from talkreach.sources.sinks import write_report
from talkreach.sources.tables import Tables


def talk_moves(history: DataFrame) -> DataFrame:
    """(registration_id, version, left, joined) for each version whose talk differs from the one before.

    Versions may have gaps; rows with equal registration and version are copies.
    """
    versions = history.select("registration_id", "version", "event_name").dropDuplicates(["registration_id", "version"])
    before = F.lag("event_name").over(Window.partitionBy("registration_id").orderBy("version"))
    return versions.select("registration_id", "version", before.alias("left"), F.col("event_name").alias("joined")).where("left != joined")


def registration_churn_by_event(history: DataFrame, moves: DataFrame) -> DataFrame:
    """Per talk, the distinct registrations that ever moved to it and away from it."""
    sides = moves.select(F.col("joined").alias("event_name"), F.col("registration_id").alias("in"), F.lit(None).cast("bigint").alias("out"))
    sides = sides.unionByName(moves.select(F.col("left").alias("event_name"), F.lit(None).cast("bigint").alias("in"), F.col("registration_id").alias("out")))
    talks = history.select("event_name", F.lit(None).cast("bigint").alias("in"), F.lit(None).cast("bigint").alias("out")).distinct()
    return talks.unionByName(sides).groupBy("event_name").agg(F.count_distinct("in").alias("moved_in"), F.count_distinct("out").alias("moved_out"))


def run_registration_churn_by_event(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Also writes the list of moves."""
    history = Tables(spark, tables).registration_history
    moves = write_report(talk_moves(history), f"{output_dir(spark, 'registration_churn_by_event', out, tables)}/moves")
    return registration_churn_by_event(history, moves)


# Reference SQL (DuckDB) for the tests: pairs of versions with none between them.
REGISTRATION_CHURN_BY_EVENT_SQL = """WITH v AS (SELECT DISTINCT registration_id AS id, version, event_name FROM registration_history),
m AS (SELECT a.id, a.event_name AS gone, b.event_name AS joined FROM v a JOIN v b ON a.id = b.id AND a.version < b.version
  WHERE a.event_name <> b.event_name
    AND NOT EXISTS (SELECT 1 FROM v c WHERE c.id = a.id AND c.version > a.version AND c.version < b.version))
SELECT e.event_name, (SELECT count(DISTINCT id) FROM m WHERE joined = e.event_name) AS moved_in,
  (SELECT count(DISTINCT id) FROM m WHERE gone = e.event_name) AS moved_out
FROM (SELECT DISTINCT event_name FROM v) e"""
