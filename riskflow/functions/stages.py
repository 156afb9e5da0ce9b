"""Stored stages: intermediate tables written once as Parquet and read back.

A stage that several later steps read is written to a new folder under the one the session
names in ``spark.checkpoint.dir``, which driver and executors share. Reading it back keeps
column pruning and filter push-down, and a lost executor costs no recomputation from the raw
input. Folders are never reused or overwritten.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for stored stages.

    On a local session without a configured folder, a new scratch folder is made; on a cluster
    that is an error, because executors would not see each other's files.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    folder = context.getConf().get("spark.checkpoint.dir", None)
    if folder is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="riskflow-stages-")
    context.setCheckpointDir(folder)
    return context.getCheckpointDir().rstrip("/")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it as read from there."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
