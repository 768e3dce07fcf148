"""Session helpers: building a session and locating the shared work folder.

Jobs that persist state (streaming checkpoints, stored tables, lineage cuts)
put it under the folder the cluster names in ``spark.checkpoint.dir``. Only
when that setting is absent, as in a local run, does a job pick a fresh
scratch folder of its own and register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.devicetrends.workDir"


def build_session(
    master: str | None = "local[*]", app_name: str = "devicetrends", shuffle_partitions: int | None = 8
) -> SparkSession:
    """A session configured for these jobs: AQE on, UTC, no web UI.

    Pass ``master=None`` and ``shuffle_partitions=None`` on a cluster to keep
    the values the cluster configuration gives.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder already set or named by ``spark.checkpoint.dir``. Only a
    local-mode session without one gets a fresh scratch folder; on a cluster a
    folder on the driver's disk would be unreachable for executors, so the
    setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="devicetrends-ckpt-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = sc.getCheckpointDir()
    return current


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for stored tables and stream state of one job.

    ``spark.devicetrends.workDir`` names it when set; otherwise it lies in the
    folder that ``spark.checkpoint.dir`` names, beside the sessions' own
    checkpoint folders, so the next session finds it again.
    """
    base = spark.conf.get(WORK_DIR_CONF, None) or os.path.join(os.path.dirname(checkpoint_root(spark)), "devicetrends")
    return os.path.join(base, *parts)


_passing: ContextVar[tuple[list, ...]] = ContextVar("passing_tables", default=())


@contextmanager
def passing_tables() -> Iterator[None]:
    """Delete the tables that ``settled`` writes inside, at the end, unless they are written with ``keep``.

    For steps whose result is written before they end, so that a long run
    needs no more room than its largest step. They may be nested.
    """
    tables: list[tuple[SparkSession, str]] = []
    token = _passing.set((*_passing.get(), tables))
    try:
        yield
    finally:
        _passing.reset(token)
        for spark, table in tables:
            path = spark._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def settled(df: DataFrame, keep: bool = False) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read back.

    Later jobs start from the written files, so nothing upstream runs twice,
    and a lost executor costs at most a reread. Readers get plain Parquet
    scans, which adaptive execution can size, broadcast or split when skewed.
    ``keep`` exempts the table from the innermost ``passing_tables``, for a
    step's result; one that surrounds it deletes the table at its own end.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), f"table-{uuid.uuid4().hex}")
    if around := _passing.get()[: -1 if keep else None]:
        around[-1].append((spark, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
