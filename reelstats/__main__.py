"""Run one job from the command line, for spark-submit or ``python -m reelstats``.

    spark-submit --py-files reelstats.zip reelstats/__main__.py top_movies /data/catalog /reports/top
    python -m reelstats --list

The first argument names a job in ``reelstats.jobs``; the second is the
folder of raw tables; an optional third, or ``--out``, is the output folder for
jobs that write. The job's result is shown (up to ``--show`` rows) and, with
``--save PATH``, written as Parquet.

CSV files and topics elsewhere are named one by one; with ``--kafka`` topics are
a broker's, else folders of stored messages:

    python -m reelstats publish_and_report --csv movies=m.csv --csv ratings=r.csv --csv tags=t.csv --out /reports/today
    python -m reelstats worst_tags --kafka broker:9092 --topic ratings=activity.ratings.v1 --topic tags=activity.tags.v1
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from reelstats.jobs import activity, catalog, incremental, ingest, models, reports, streams, tags
from reelstats.schemas import TOPIC_NAMES
from reelstats.sources.tables import TableFolder
from reelstats.sources.topics import TopicSource

TABLES = ("movies", "ratings", "tags")
MODULES = (ingest, reports, catalog, activity, tags, incremental, streams, models)


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _named(value: str) -> tuple[str, str]:
    table, _, place = value.partition("=")
    if table not in TABLES or not place:
        raise argparse.ArgumentTypeError(f"expected one of {', '.join(TABLES)}, then = and a place, not {value!r}")
    return table, place


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="reelstats", description="Run a reelstats job.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--out", help="output folder, where no tables_dir is given")
    parser.add_argument("--csv", type=_named, action="append", default=[], metavar="TABLE=PATH", help="a CSV file of movies, ratings or tags")
    parser.add_argument("--topic", type=_named, action="append", default=[], metavar="TABLE=TOPIC", help="a topic of movies, ratings or tags")
    parser.add_argument("--kafka", metavar="SERVERS", help="the broker that holds the topics")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--save", help="also write the result as Parquet here")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return 0
    if not (args.tables_dir or args.csv or args.topic):
        parser.error("tables_dir, --csv or --topic is required")
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"reelstats-{args.job}").getOrCreate()
    fn = jobs[args.job]
    params = list(inspect.signature(fn).parameters)
    extra = {}
    out_dir = args.out or args.out_dir
    if out_dir:
        target = next((p for p in ("out_dir", "table_path", "base") if p in params), None)
        if target is None:
            parser.error(f"{args.job} writes no output folder")
        extra[target] = out_dir
    topics = {t: TopicSource.kafka(args.kafka, place) if args.kafka else TopicSource.parquet(place, TOPIC_NAMES[t]) for t, place in args.topic}
    result = fn(spark, TableFolder(spark, args.tables_dir or "", topics, dict(args.csv)), **extra)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
