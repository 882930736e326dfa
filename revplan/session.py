"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "revplan") -> SparkSession:
    """A session with the settings the jobs assume: ANSI on, AQE on, UTC, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_base(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and stored tables.

    It comes from the session's ``spark.checkpoint.dir``; when that is unset a
    local session uses a folder beside the warehouse and records it, and any
    other session fails, because executors don't share local folders.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = os.path.join(os.path.abspath(spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").replace("file:", "")), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared one, where every executor can read what another wrote."""
    return f"{shared_base(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps know its size and never compute it again."""
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lasting_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder of tables kept from run to run for one input file or folder.

    A replaced input gets a folder of its own, so that rows of the old one don't linger.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    state = f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"
    return f"{shared_base(spark)}/{name}-{hashlib.sha256(state.encode()).hexdigest()[:16]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, using the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        shared_base(spark)


def ship_by_value(*modules) -> None:
    """Serialize functions of these modules with their code, so Python workers need not import the package.

    Grouped pandas functions are pickled on the driver; registering their
    modules by value makes tasks self-contained on any executor image that has
    only pyspark, numpy and pandas installed.
    """
    from pyspark import cloudpickle

    for m in modules:
        try:
            cloudpickle.register_pickle_by_value(m)
        except ValueError:
            pass
