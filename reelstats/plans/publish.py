"""Turning CSV rows into keyed JSON messages.

Each row becomes one message: the value is a JSON object with every column
as a JSON string holding the cell text unchanged (an empty or NULL cell is
the empty string), the key is the movieId cell as UTF-8. Nothing is typed,
checked or dropped, so publishing a file twice sends every row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.schemas import TableSpec


def encode_messages(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """``(key string, value string)`` per CSV row, fields in the table's column order."""
    cells = [F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f) for f in spec.fields]
    return rows.select(
        F.coalesce(F.col(spec.key_field).cast("string"), F.lit("")).alias("key"),
        F.to_json(F.struct(*cells)).alias("value"),
    )
