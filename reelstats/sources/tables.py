"""The project's raw tables kept side by side in one folder as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.schemas import SPECS, TOPIC_NAMES
from reelstats.sources.csv_drop import all_strings, read_csv_drop
from reelstats.sources.topics import TopicSource

MESSAGE_TABLES = {"movies": "movie_messages", "ratings": "rating_messages", "tags": "tag_messages"}
CSV_TABLES = {"movies": "movies_csv", "ratings": "ratings_csv", "tags": "tags_csv"}


class TableFolder:
    """Three topics and three CSV drops: ``<name>.parquet`` tables in one folder unless given otherwise.

    ``topics`` maps movies, ratings or tags to another :class:`TopicSource`,
    such as a Kafka topic; ``drops`` maps them to CSV files. Jobs take a
    ``TableFolder`` wherever they take a folder's path.
    """

    def __init__(
        self, spark: SparkSession, root: str | TableFolder = "",
        topics: dict[str, TopicSource] | None = None, drops: dict[str, str] | None = None,
    ):
        self.spark = spark
        if isinstance(root, TableFolder):
            self.root, self.topics, self.drops = root.root, root.topics, root.drops
        else:
            self.root, self.topics, self.drops = root.rstrip("/"), topics or {}, drops or {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def topic(self, table: str) -> TopicSource:
        return self.topics.get(table) or TopicSource.parquet(self.path(MESSAGE_TABLES[table]), TOPIC_NAMES[table])

    def messages(self, table: str) -> DataFrame:
        return self.topic(table).read(self.spark)

    def csv_drop(self, table: str) -> DataFrame:
        spec = SPECS[table]
        if table in self.drops:
            return read_csv_drop(self.spark, self.drops[table], spec.fields, multiline=True)
        return all_strings(self.spark.read.schema(spec.text_schema).parquet(self.path(CSV_TABLES[table])), spec.fields)
