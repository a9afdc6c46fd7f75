"""CSV drops in and CSV reports out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_drop(
    spark: SparkSession, path: str, columns: tuple[str, ...], multiline: bool = False
) -> DataFrame:
    """Read a header CSV export with every cell as a string; nothing is inferred.

    Quotes inside cells are doubled, as Python's ``csv`` module and most
    exporters write them. An empty cell reads as NULL.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", str(multiline).lower())
        .option("enforceSchema", "false")
        .csv(path)
    )


def write_csv_report(df: DataFrame, path: str, single_file: bool = True, replace: bool = True) -> None:
    """Write a header CSV of ``df`` to ``path``, which must be new unless ``replace`` is set.

    ``single_file`` gathers the rows into one file, which suits small reports;
    pass ``False`` for outputs that grow with the data.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite" if replace else "error")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def all_strings(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Project ``columns`` as strings, for drops stored in a typed format."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])
