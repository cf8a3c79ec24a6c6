"""Spark session defaults and the shared work folder used for lineage cuts and stream state."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"

_made: list[str] = []


def build_session(master: str | None = None, app_name: str = "headway",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session tuned for the jobs: adaptive execution, UTC session time, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. A session without one uses a
    folder below its warehouse, which all executors share as well.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        spark.conf.set(CHECKPOINT_KEY, configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """The path of a fresh, uniquely named folder below the work root; the first writer creates it."""
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet to a fresh folder below the work root and reads it back.

    This cuts the lineage of a large intermediate result that several later
    steps read: it is computed once, survives the loss of the executors that
    computed it, and later plans start from a scan instead of repeating its plan.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Marks a narrow, already written table for broadcast if it has at most ``max_rows`` rows.

    The count reads file footers only. A larger table comes back unmarked, and
    the join shuffles instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Removes the intermediate folders made inside the block when it ends.

    For jobs that write their result themselves: nothing may read the
    intermediate tables afterwards.
    """
    before = len(_made)
    try:
        yield
    finally:
        jvm = spark.sparkContext._jvm
        for path in _made[before:]:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        del _made[before:]
