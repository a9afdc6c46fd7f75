"""Where data comes from and goes to: topics, CSV drops, table folders."""

from reelstats.sources.csv_drop import read_csv_drop, write_csv_report
from reelstats.sources.tables import TableFolder
from reelstats.sources.topics import TopicSource

__all__ = ["TableFolder", "TopicSource", "read_csv_drop", "write_csv_report"]
