"""Session-level helpers: where shared scratch output goes, and lineage cuts."""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# Tables written by this process, with their folders.
_WRITTEN: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_RECORDS: list[list[DataFrame]] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep stream checkpoints, materialised intermediates and default
    report folders there, so that every executor can reach them and they
    survive the loss of any one machine.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/reelstats/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the checkpoint root and read it back.

    Later actions scan the written files instead of recomputing the plan, a
    lost executor does not force a re-read of the sources, and the new plan
    is a plain file scan: nothing of the old plan (not even its inferred
    constraints, which ``checkpoint()`` keeps) grows across iterations.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    for record in _RECORDS:
        record.append(table)
    return table


@contextmanager
def tables_written() -> Iterator[list[DataFrame]]:
    """A list of the tables that :func:`materialize` returns meanwhile, to discard once their readers are done."""
    record: list[DataFrame] = []
    _RECORDS.append(record)
    try:
        yield record
    finally:
        _RECORDS.remove(record)


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`materialize` returned in this process.

    For intermediates that nothing reads any more; other tables are left alone.
    """
    for table in tables:
        path = _WRITTEN.pop(table, None)
        if path:
            spark = table.sparkSession
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
