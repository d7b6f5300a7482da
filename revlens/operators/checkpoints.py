"""Cutting lineage in the shared checkpoint folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode, a fresh temporary
    folder is created and set as the checkpoint folder; on a cluster the
    setting is required, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(named)
    folder = named or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    import tempfile

    folder = tempfile.mkdtemp(prefix="revlens-")
    sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as Parquet to the shared folder and read it back.

    Used where an expensive intermediate (such as a table of text chunks) feeds
    several branches of a plan. The files survive the loss of an executor, and
    each branch reads only the columns it needs.
    """
    path = f"{scratch_folder(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
