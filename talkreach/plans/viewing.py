"""Viewing figures per talk and platform, for the participation chart."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkreach.functions import join_lines, month_start, na_text, utc_date
from talkreach.settings import METRICS_CUTOFF, PLATFORMS
from talkreach.plans.sql_fragments import CURRENT as _CURRENT
from talkreach.plans.sql_fragments import iso_date as _iso
from talkreach.sources.tables import Tables


def talks_since(viewing_metrics: DataFrame, cutoff=METRICS_CUTOFF) -> DataFrame:
    """Sheet rows (repeats kept) dated on or after ``cutoff``, with ``date``."""
    return viewing_metrics.withColumn("date", utc_date("event_date")).where(
        F.col("date") >= F.lit(cutoff)
    )


def views_by_platform(viewing_metrics: DataFrame, cutoff=METRICS_CUTOFF,
                      platforms=PLATFORMS) -> DataFrame:
    """One row per talk row and platform; missing views become 0.

    The unpivot is a generator over each row, so it needs no shuffle.
    """
    rows = talks_since(viewing_metrics, cutoff)
    cells = F.array(*[
        F.struct(
            F.lit(label).alias("platform"),
            F.lit(rank).cast("int").alias("platform_rank"),
            F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias("views"),
        )
        for rank, (label, column) in enumerate(platforms, start=1)
    ])
    return rows.select(
        "date",
        F.col("event_name").alias("name"),
        "registered",
        F.inline(cells),
    )


def participation_series(views: DataFrame) -> DataFrame:
    """Stacked band edges per talk (highest rank at the bottom) and labels."""
    w = (
        Window.partitionBy("date", "name")
        .orderBy(F.desc("platform_rank"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    day = F.date_format("date", "yyyy-MM-dd")
    return (
        views.withColumn("ymax", F.sum("views").over(w).cast("bigint"))
        .withColumn("ymin", (F.col("ymax") - F.col("views")).cast("bigint"))
        .select(
            "date", "name", "registered", "platform", "platform_rank", "views", "ymin", "ymax",
            join_lines("name", day, F.concat(F.col("platform"), F.lit(" Views: "), F.col("views").cast("string")))
            .alias("views_label"),
            join_lines("name", day, F.concat(F.lit("Registrants: "), na_text("registered")))
            .alias("registered_label"),
        )
    )


def platform_monthly_views(views: DataFrame) -> DataFrame:
    """Views per platform and month, with talks and the platform's share."""
    monthly = views.groupBy(month_start("date").alias("month"), "platform").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.count_distinct(F.struct("date", "name")).alias("talks"),
    )
    total = F.sum("views").over(Window.partitionBy("month"))
    return monthly.withColumn(
        "share", F.when(total != 0, F.col("views") / total).cast("double")
    )


def run_views_by_platform(spark: SparkSession, tables: str) -> DataFrame:
    return views_by_platform(Tables(spark, tables).viewing_metrics)


def run_participation_series(spark: SparkSession, tables: str) -> DataFrame:
    return participation_series(views_by_platform(Tables(spark, tables).viewing_metrics))


def run_platform_monthly_views(spark: SparkSession, tables: str) -> DataFrame:
    return platform_monthly_views(views_by_platform(Tables(spark, tables).viewing_metrics))


def registrations_vs_metrics(viewing_metrics: DataFrame, registrations: DataFrame) -> DataFrame:
    """Sheet's registered figure against current feed rows, per talk (all dates)."""
    from talkreach.functions import iso_event_date
    from talkreach.operators.versions import current_registrations

    sheet = viewing_metrics.groupBy(
        utc_date("event_date").alias("date"), F.col("event_name").alias("name")
    ).agg(F.max("registered").alias("registered"))
    counted = (
        current_registrations(registrations)
        .groupBy(
            iso_event_date("event_start_date").alias("date"), F.col("event_name").alias("name")
        )
        .agg(F.count(F.lit(1)).alias("registrations"))
        .where(F.col("date").isNotNull())
    )
    rows = sheet.join(counted, ["date", "name"], "left")
    regs = F.coalesce(F.col("registrations"), F.lit(0)).cast("bigint")
    return rows.select(
        "date", "name", "registered", regs.alias("registrations"),
        (regs - F.col("registered")).alias("difference"),
    )


def run_registrations_vs_metrics(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return registrations_vs_metrics(t.viewing_metrics, t.registrations)


# Reference SQL (DuckDB) for the tests: the same rules stated independently.
_VIEWS = """views AS (
  SELECT d AS date, event_name AS name, registered, p.platform, p.platform_rank, p.views
  FROM (SELECT *, CAST(timezone('UTC', event_date) AS DATE) AS d FROM viewing_metrics) m,
  LATERAL (VALUES ('Facebook', 1, coalesce(m.facebook_views, 0)), ('Youtube', 2, coalesce(m.youtube_views, 0)),
                  ('Zoom', 3, coalesce(m.zoom_unique_viewers, 0))) p(platform, platform_rank, views)
  WHERE d >= DATE '2020-04-01')"""

VIEWS_BY_PLATFORM_SQL = f"""WITH {_VIEWS}
SELECT date, name, registered, platform, CAST(platform_rank AS INTEGER) AS platform_rank,
  CAST(views AS BIGINT) AS views FROM views"""

PLATFORM_MONTHLY_VIEWS_SQL = f"""WITH {_VIEWS}, monthly AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, platform, CAST(sum(views) AS BIGINT) AS views,
    count(DISTINCT (date, name)) AS talks FROM views GROUP BY ALL)
SELECT *, CASE WHEN sum(views) OVER (PARTITION BY month) <> 0
  THEN views / sum(views) OVER (PARTITION BY month) END AS share FROM monthly"""

REGISTRATIONS_VS_METRICS_SQL = f"""WITH {_CURRENT},
sheet AS (SELECT CAST(timezone('UTC', event_date) AS DATE) AS date, event_name AS name,
  max(registered) AS registered FROM viewing_metrics GROUP BY ALL),
counted AS (SELECT {_iso('event_start_date')} AS date, event_name AS name, count(*) AS n FROM cur GROUP BY ALL)
SELECT s.date, s.name, s.registered, coalesce(c.n, 0) AS registrations,
  coalesce(c.n, 0) - s.registered AS difference
FROM sheet s LEFT JOIN counted c ON c.date = s.date AND c.name = s.name"""
