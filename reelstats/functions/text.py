"""Tag text normal form: Unicode NFC, default lower-casing, collapsed white space.

Spark has no built-in Unicode normalisation, so this is an Arrow-batched
pandas function. Callers apply it to distinct tag texts only and join the
result back, so the Python work grows with the tag vocabulary, not the rows.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.spread import join_spread


def normal_form(text: str | None) -> str | None:
    """NFC, then default lower-casing, then outer white space removed and inner runs made one space."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


def normalize_tag(column: Column) -> Column:
    """The normal form of a string column, computed in Arrow batches.

    The function is built here rather than at import so that it is shipped
    to executors by value and needs no installed copy of this package there.
    """

    def normalize(texts):
        import unicodedata as ud

        def one(t):
            return " ".join(ud.normalize("NFC", t).lower().split())

        return texts.map(one, na_action="ignore")

    return F.pandas_udf(normalize, "string")(column)


def with_normal_tags(tags: DataFrame, column: str = "tag", out: str = "normalized") -> DataFrame:
    """Add the normal form of ``column`` as ``out``, normalising each distinct text once."""
    vocabulary = tags.select(column).distinct().where(F.col(column).isNotNull())
    mapping = vocabulary.select(column, normalize_tag(F.col(column)).alias(out))
    return join_spread(tags, mapping, [column], "left")
