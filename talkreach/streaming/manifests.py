"""Small files that name the parts of a stored table. The last one counts, and it is written last."""

import json
import uuid

from pyspark.sql import SparkSession


def last_manifest(spark: SparkSession, folder: str) -> dict | None:
    try:
        rows = spark.read.text(f"{folder}/manifests/*").collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return max((json.loads(r[0]) for r in rows), key=lambda m: m["number"], default=None)


def publish_manifest(spark: SparkSession, folder: str, number: int, **content) -> None:
    text = json.dumps({"number": number, **content})
    state = spark.createDataFrame([(text,)], "state string")
    state.coalesce(1).write.text(f"{folder}/manifests/{number:09d}-{uuid.uuid4().hex}")
