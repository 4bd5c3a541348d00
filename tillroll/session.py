"""Where jobs may write: the cluster's shared folder.

Jobs that store tables, stream state or CSV exports write below the folder
that spark.checkpoint.dir names, or that was given to setCheckpointDir. Every
executor must reach it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_blocks: list[list] = []  # for each open block of `only_last_stored` the folders written in it


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    path = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(f"set {_CONF} to a folder that all executors share, e.g. with SparkSession.builder.config")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/tillroll/{job}/{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Within this block the session's setting `key` is `value`; afterwards it is as before."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def early_cleanup(spark: SparkSession):
    """Within this block shuffle files are deleted as soon as the write they serve is done.

    Else they stay until the driver happens to collect its garbage.
    """
    return setting(spark, _CLEANUP, "true")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a fresh folder below the shared folder and read it back.

    Used where several branches of one plan read the same intermediate
    result: they read the written files instead of recomputing it, and the
    lineage is cut, so a lost executor never replays the work before it.
    Shuffle files are deleted as soon as the table is written, the folder when
    the session's JVM ends or as `only_last_stored` says.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    with early_cleanup(spark):
        df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.deleteOnExit(folder)
    if _blocks:
        _blocks[-1].append((files, folder))
    return spark.read.parquet(path)


@contextmanager
def only_last_stored() -> Iterator[None]:
    """Of the tables that `stored` writes in this block, all but the last are deleted at its end.

    So what leaves the block may read the last one alone.
    """
    _blocks.append([])
    try:
        yield
    finally:
        *done, last = _blocks.pop() or [None]
        for files, folder in done:
            files.delete(folder, True)
        if last and _blocks:
            _blocks[-1].append(last)
