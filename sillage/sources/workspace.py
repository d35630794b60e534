"""Where jobs that write tables put them when the caller names no folder.

Jobs that materialise tables (partitioned copies, snapshots, graph tables,
stream sinks) accept an explicit output folder.  Without one they write under
a fresh, uniquely named folder inside the shared folder the cluster names in
``spark.checkpoint.dir``; if that is unset, the SparkContext's checkpoint
folder, and finally the session's warehouse folder.  Nothing here ever
deletes a stored table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Removes a query's shuffle files as soon as the query has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs may write into, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write into the shared folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = f"{shared_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a new unique folder for one run of ``job``."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_root(spark)}/sillage-{job}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, leaving no shuffle files behind.

    Spark keeps the shuffle files of a query until its plan is garbage; jobs
    of many steps would fill the disks with them.
    """
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path`` with ``schema``; empty when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
