"""Where jobs keep their outputs and lineage cuts.

On a cluster every executor must see these files, so the folder comes from
the session's ``spark.checkpoint.dir`` (a shared file system or object
store), never from a machine-local temporary folder. Only a local-mode
session, where driver and executors share one machine, falls back to a
fresh temporary folder when the setting is absent.
"""

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if folder and not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can read and write"
            )
        folder = tempfile.mkdtemp(prefix="talkreach-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_dir(spark: SparkSession, job: str, folder: str | None = None,
               inputs: str | None = None) -> str:
    """Output folder of a job: ``folder`` if given, else a folder under the
    shared folder named by the job and a digest of its input folder, so runs
    over different inputs never share state and a rerun over the same input
    resumes where it stopped."""
    if folder:
        return folder.rstrip("/")
    base = f"{shared_dir(spark)}/talkreach/{job}"
    if inputs:
        base += "/" + hashlib.sha256(inputs.rstrip("/").encode()).hexdigest()[:16]
    return base
