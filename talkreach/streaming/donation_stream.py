"""Donation totals per talk date, kept current as gift lines stream in.

A streaming aggregation keeps one state row per gift date (no watermark, so
late gifts still update their date; the state grows with the number of
dates only). Each batch writes the complete result through ``foreachBatch``
with overwrite, so a replayed batch rewrites the same table.

A stream knows files by name alone. If one that it has read was replaced or
removed, the state starts over (see ``sources.input_files``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.functions import utc_date
from talkreach.sources.input_files import state_folder
from talkreach.sources.shared import output_dir
from talkreach.sources.tables import table_path, table_stream


def running_totals(gifts: DataFrame) -> DataFrame:
    """Per gift date (null a date): total (0 when all amounts are null), rows."""
    return gifts.groupBy(utc_date("event_date").alias("gift_date")).agg(
        F.sum("donation_amount").alias("total"), F.count(F.lit(1)).alias("gifts")
    )


def stream_donation_totals(spark: SparkSession, tables: str, state_dir: str,
                           gifts: str | None = None) -> DataFrame:
    """Runs the stream over all landed gift files; returns the totals table.

    ``gifts`` is the file or folder where gift lines land, by default the donations table.
    """
    gifts = gifts or table_path(tables, "donations")
    state_dir = state_folder(spark, state_dir, {"donations": gifts})
    landed = table_stream(spark, gifts, "donations")
    out = f"{state_dir}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "gift_date",
            F.coalesce(F.col("total"), F.lit(0)).cast("decimal(18,2)").alias("total"),
            F.col("gifts").cast("bigint").alias("gifts"),
        ).write.mode("overwrite").parquet(out)

    query = (
        running_totals(landed)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)


def run_stream_donation_totals(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return stream_donation_totals(spark, tables, output_dir(spark, "stream_donation_totals", out, tables))
