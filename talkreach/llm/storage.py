"""Tables the operators read, and intermediate tables in the shared folder."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from talkreach.sources.shared import shared_dir


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "documents")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, which all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: later steps neither repeat its work nor
    depend on the executors that did it, and Spark knows its size."""
    path = fresh_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
