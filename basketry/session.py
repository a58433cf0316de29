"""Session-level helpers: materialising levels and finding shared scratch space.

Mining is iterative, so each level is materialised before the next one reads
it.  When the cluster names a checkpoint directory (``spark.checkpoint.dir``),
levels are written there with a reliable checkpoint, which cuts the lineage
and survives the loss of executors.  Without one they are persisted to
memory and disk, which keeps the lineage so that lost blocks are recomputed.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint directory of the session, or None when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame reading the stored result.

    With a checkpoint directory this is a reliable checkpoint, which cuts the
    lineage; without one the rows are cached, memory first.
    """
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint_dir(df.sparkSession):
        # Writing a reliable checkpoint runs a second job over the plan; the
        # cache makes that job read the rows instead of computing them again.
        saved = stored.checkpoint(eager=True)
        stored.unpersist()
        return saved
    stored.count()
    return stored


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for job output when the caller names none.

    It lies under the shared checkpoint directory, or else under the
    session's warehouse directory, the two locations a cluster session names
    for shared storage.
    """
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/basketry/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once as Parquet in a fresh work folder and return a DataFrame reading it.

    For large results: the compressed columns take a fraction of the disk that a checkpoint needs.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def check_output(spark: SparkSession, path: str, mode: str) -> None:
    """Refuse to write over an existing output unless ``mode`` is 'overwrite'."""
    if mode not in ("error", "errorifexists", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}")
    if mode != "overwrite" and path_exists(spark, path):
        raise FileExistsError(f"output path {path} exists; pass mode='overwrite' to replace it")
