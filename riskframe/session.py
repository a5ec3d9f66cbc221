"""Session helpers: checkpoint location and sensible defaults for the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    A cluster names it in ``spark.checkpoint.dir``; only when that setting is
    unset (local runs and tests) is a fresh scratch folder created and set.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="riskframe-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder.

    Each call names a new folder, so written tables never overwrite output
    of another run.
    """
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


#: Rows that a task takes at most on average from a table that models are trained on.  Training
#: holds and reads again all rows of a task, each with a few thousand bytes of features.
TRAINING_ROWS_PER_TASK = 100_000


def staged(df: DataFrame, name: str, rows_per_task: int | None = None) -> DataFrame:
    """Write a table once under the shared checkpoint folder and read it back.

    Later jobs start from files that every executor can read, and the planner
    knows their size when it chooses a join.  Files are dealt to tasks by their bytes,
    and wide rows that compress well can be too many for one task; with
    ``rows_per_task`` a large table is read by as many tasks as its rows need.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if rows_per_task is None:
        df.write.parquet(path)
    else:
        df.write.option("maxRecordsPerFile", rows_per_task).parquet(path)
        tasks = -(-spark.read.schema(df.schema).parquet(path).count() // rows_per_task)
        if tasks > spark.sparkContext.defaultParallelism:
            spark = finer_session(spark, tasks)
    return spark.read.schema(df.schema).parquet(path)


def finer_session(spark: SparkSession, tasks: int) -> SparkSession:
    """A session with the same settings that reads a table in at least about ``tasks`` tasks."""
    finer = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            finer.conf.set(key, value)
    finer.conf.set("spark.sql.files.minPartitionNum", tasks)
    return finer


def local_session(app: str = "riskframe", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session for development and tests (UI off, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
