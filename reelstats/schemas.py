"""Table layouts: the message envelope and the three typed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Columns of a topic read as a batch or stream (the Kafka source's layout).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """One typed table: its payload fields in order, their types and the must-have fields."""

    name: str
    fields: tuple[str, ...]
    types: tuple[T.DataType, ...]
    required: tuple[str, ...]
    key_field: str = "movieId"

    @property
    def typed_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f, t) for f, t in zip(self.fields, self.types)])

    def subset(self, fields=None) -> "TableSpec":
        """The same table limited to ``fields`` plus the required ones, in table order."""
        if not fields:
            return self
        keep = set(fields) | set(self.required)
        unknown = keep - set(self.fields)
        if unknown:
            raise ValueError(f"{self.name} has no fields {sorted(unknown)}")
        pairs = [(f, t) for f, t in zip(self.fields, self.types) if f in keep]
        return TableSpec(self.name, tuple(f for f, _ in pairs), tuple(t for _, t in pairs), self.required,
                         self.key_field)

    @property
    def text_schema(self) -> T.StructType:
        """Every field as a nullable string: the shape of a raw payload or CSV row."""
        return T.StructType([T.StructField(f, T.StringType()) for f in self.fields])


MOVIES = TableSpec(
    "movies",
    ("movieId", "title", "genres"),
    (T.IntegerType(), T.StringType(), T.StringType()),
    ("movieId",),
)
RATINGS = TableSpec(
    "ratings",
    ("userId", "movieId", "rating", "timestamp"),
    (T.IntegerType(), T.IntegerType(), T.DoubleType(), T.LongType()),
    ("movieId", "rating"),
)
TAGS = TableSpec(
    "tags",
    ("userId", "movieId", "tag", "timestamp"),
    (T.IntegerType(), T.IntegerType(), T.StringType(), T.LongType()),
    ("movieId", "tag"),
)

SPECS = {s.name: s for s in (MOVIES, RATINGS, TAGS)}

# Topic names the catalog and activity services publish to.
TOPIC_NAMES = {
    "movies": "catalog.movies.v1",
    "ratings": "activity.ratings.v1",
    "tags": "activity.tags.v1",
}

# Largest epoch second the time-based reports accept (2099-12-31 23:59:59 UTC).
LAST_VALID_SECOND = 4_102_444_799
