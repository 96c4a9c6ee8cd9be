"""Which files of a table a job has taken in already, told by path, size and time.

Files that are added later can be read on their own. A file that was replaced or
removed can't: what came from it is part of the job's state already. The job
then starts over in a new state folder, so its result is always that of the
files which are there now. Old state folders stay and can be removed by hand.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE = ["path", "length", "modified"]
FILE_SCHEMA = "path string, length long, modified timestamp"


def input_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, length, modified) of the Parquet files of a table, which may be one file or a folder. Reads none of them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(path)
    return files.select("path", "length", F.col("modificationTime").alias("modified"))


def read_log(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The Parquet log at ``folder``, empty if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class FileLog:
    """Files of one table that a job has finished with, logged under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, table: str):
        self.spark, self.folder, self.table = spark, folder, table

    def new_files(self) -> list:
        """Files that aren't in the log, as rows."""
        return input_files(self.spark, self.table).join(read_log(self.spark, self.folder, FILE_SCHEMA), FILE, "left_anti").collect()

    def add(self, files: list) -> None:
        self.spark.createDataFrame(files, FILE_SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)


def state_folder(spark: SparkSession, folder: str, tables: dict) -> str:
    """The folder under ``folder`` for the state of a job that reads ``tables`` (name to path).

    It is the one of the last run, unless a file that run knew was replaced or
    removed. Files are noted before they are read, so a stop hides no change.
    """
    log, schema = f"{folder}/inputs", f"state int, name string, {FILE_SCHEMA}"
    noted = read_log(spark, log, schema)
    last = noted.agg(F.max("state")).first()[0]
    present = reduce(DataFrame.unionByName, [input_files(spark, path).withColumn("name", F.lit(name)) for name, path in tables.items()]).persist()
    try:
        known = noted.where(F.col("state") == F.lit(last or 0)).drop("state")
        if last is None or not known.join(present, ["name", *FILE], "left_anti").isEmpty():
            last, new = (last or 0) + 1, present
        else:
            new = present.join(known, ["name", *FILE], "left_anti")
        rows = new.select(F.lit(last).alias("state"), "name", *FILE)
        if not rows.isEmpty():
            rows.coalesce(1).write.mode("append").parquet(log)
    finally:
        present.unpersist()
    return f"{folder}/state-{last}"
