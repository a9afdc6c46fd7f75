"""Tables replaced atomically by writing numbered snapshots.

Plain Parquet folders have no transactions, so a table that is rewritten
(a merged catalog, a running aggregate, committed offsets) is kept as a
series of complete snapshots ``<path>/version=<n>``. A snapshot counts once
Spark's commit marker ``_SUCCESS`` is in it; a stopped write leaves no marker
and is overwritten by the rerun. Readers always take the highest complete
version. Where Delta Lake or Iceberg is installed, ``MERGE INTO`` on such a
table does the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the snapshots under ``path`` whose write committed, ascending."""
    return complete_folders(spark, path, "version")


def complete_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers n of the ``<prefix>=n`` folders under ``path`` whose write committed, ascending."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{prefix}="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def latest_version(spark: SparkSession, path: str) -> int | None:
    versions = complete_versions(spark, path)
    return versions[-1] if versions else None


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The given (or latest complete) snapshot; an empty frame when there is none."""
    v = latest_version(spark, path) if version is None else version
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version={v}")


def write_snapshot(df: DataFrame, path: str, version: int) -> None:
    """Write snapshot ``version``; rewriting a version replaces a stopped attempt."""
    df.write.mode("overwrite").parquet(f"{path}/version={version}")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)
