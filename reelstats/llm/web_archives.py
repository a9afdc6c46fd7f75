"""Web pages as WARC archives, and a reader that splits archives of any size among tasks."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.runtime import fresh_dir, materialize

MAGIC = "WARC/1.1\r\n"
RECORD = "record_type string, page_id long, refers_to long, payload_bytes long, payload_digest string"
FIELDS = re.compile(rb"^([A-Za-z-]+): *(.*?)\r?$", re.M)
PAGE = re.compile(rb"<urn:page:(-?\d+)>")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base32: five hexadecimal digits are four base32 digits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html, ...) to WARC files in the new folder ``path``.

    Of the rows whose payloads are equal and have ``least_bytes`` or more, the
    one with the largest page_id is a response and the others revisit it. A
    null html is an empty payload; a null url is left out of its record. A row
    without a page_id is a response with a random record ID, read back as null.
    Rows that repeat a page_id keep their own payloads.
    """
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    digests = materialize(digests, "payload-digests").where(F.col("size") >= least_bytes)
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    revisits = digests.join(shared.where("least < refers_to"), "digest").where("page_id < refers_to")
    # Once written, its size is known: a small table of revisits spares the pages a shuffle.
    revisits = materialize(revisits.select("page_id", "digest", "refers_to").distinct(), "revisits")
    url = F.translate("url", "\r\n", "")
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(payload), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.coalesce("html", F.lit(""))))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:"), F.coalesce(F.concat(F.lit("page:"), F.col("page_id")), F.concat(F.lit("uuid:"), F.uuid())),
        F.lit(">\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), url), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.coalesce(F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
            F.col("refers_to"), F.lit(">"),
        ), F.lit("")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit("\r\n\r\n"), block, F.lit("\r\n\r"),  # the writer ends each record's last line
    )
    told = pages.withColumn("digest", base32_sha1(payload)).join(revisits, ["page_id", "digest"], "left")
    told.select(record.alias("value")).write.text(path)


def parse_record(chunk: bytes) -> tuple[int, tuple]:
    """(bytes from the end of the magic to the next record, fields); 0 where no record begins.

    The digest and size are taken from the payload itself, except for a
    revisit, whose payload is elsewhere. They are null where ``chunk`` ends early.
    """
    head, blank, rest = chunk.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in FIELDS.findall(head)}
    size = fields.get(b"content-length", b"")
    if not blank or not size.isdigit():
        return 0, (None,) * 5
    kind, block = fields.get(b"warc-type", b"").decode("ascii", "replace"), rest[: int(size)]
    own, other = (PAGE.search(fields.get(k, b"")) for k in (b"warc-record-id", b"warc-refers-to"))
    http, _, payload = block.partition(b"\r\n\r\n")
    length = digest = None
    if kind == "revisit":
        told = {k.lower(): v for k, v in FIELDS.findall(http)}
        length, digest = int(told.get(b"content-length", b"0")), fields.get(b"warc-payload-digest", b"").decode("ascii", "replace").removeprefix("sha1:")
    elif len(block) == int(size):
        length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return len(head) + 4 + int(size) + 4, (kind, own and int(own[1]), other and int(other[1]), length, digest)


def next_records(positions: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """The index of each candidate's successor, or the candidate's own where the successor is none of them."""
    at = np.minimum(np.searchsorted(positions, successors), len(positions) - 1)
    return np.where(positions[at] == successors, at, np.arange(len(positions)))


def reachable(jump: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Which candidates chains from those in ``seen`` reach, by pointer jumping: each round doubles the steps."""
    seen = seen.copy()
    for _ in range(len(jump).bit_length() + 1):
        seen[jump[np.flatnonzero(seen)]] = True
        jump = jump[jump]
    return seen


def _exits(found: pd.DataFrame) -> pd.DataFrame:
    """Where the chain from each candidate of one split leads when it leaves the split."""
    found = found.sort_values("position", ignore_index=True)
    jump = next_records(found["position"].to_numpy(), found["successor"].to_numpy())
    for _ in range(len(jump).bit_length()):
        jump = jump[jump]
    return pd.DataFrame({"file": found["file"], "position": found["position"], "exit": found["successor"].to_numpy()[jump]})


def _entries(hops: pd.DataFrame) -> pd.DataFrame:
    """Where the chain from a file's start enters its splits, out of the hops from split to split."""
    hops = hops.sort_values("position", ignore_index=True)
    jump = next_records(hops["position"].to_numpy(), hops["exit"].to_numpy())
    return hops.loc[reachable(jump, np.arange(len(hops)) == 0), ["file", "position"]]


def _records(found: pd.DataFrame) -> pd.DataFrame:
    """The candidates of one split with ``kept``, and in ``record`` the last kept one up to each, if any."""
    found = found.sort_values("position", ignore_index=True)
    jump = next_records(found["position"].to_numpy(), found["successor"].to_numpy())
    kept = reachable(jump, found["entry"].notna().to_numpy())
    record = found["position"].where(kept).astype("Int64").ffill()
    return found.drop(columns=["successor", "entry"]).assign(record=record, kept=kept)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """The bytes between one magic and the next, with the file and split they are read from."""
    lines = spark.read.option("lineSep", MAGIC).text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("value")
    )


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """(file, split, number within the split, bytes) of each chunk."""
    last, number = None, 0
    for batch in batches:
        for file, split, value in zip(*(batch.column(c).to_pylist() for c in ("file", "split", "value"))):
            number = number + 1 if (file, split) == last else 0
            last = (file, split)
            yield file, split, number, value


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["file", "split", "number", "place", "size", "span", *(f.split()[0] for f in RECORD.split(", "))]
    schema = pa.schema([(n, pa.string() if n in ("file", "record_type", "payload_digest") else pa.int64()) for n in names])
    rows, place = [], 0
    for file, split, number, value in _numbered(batches):
        place = place if number else 0
        span, fields = parse_record(value)
        rows.append(dict(zip(names, (file, split, number, place, len(value) + len(MAGIC), span, *fields))))
        place += len(value) + len(MAGIC)
        if len(rows) == 5000:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_type, page_id, refers_to, payload_bytes, payload_digest) of every record below ``path``.

    Tasks take any magic for a record's start and emit where its successor
    would begin. Of these candidates only those that a chain from the start of
    their file reaches are records; a magic inside a payload is not. Chains are
    followed inside each split first, then from split to split, so that no task
    holds more than one split's offsets and fields, or a few hops for each
    split of a file. Payloads are not gathered, except for those of records
    with a magic inside, which are read once more and joined up.
    """
    place = "file string, split long, number long"
    found = _chunks(spark, path).mapInArrow(_candidates, f"{place}, place long, size long, span long, {RECORD}")
    found = materialize(found, "archive-candidates")
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = found.groupBy("file", "split").agg(F.sum("size").alias("length"))
    splits = splits.select("file", "split", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("before"))
    position = F.col("before") + F.col("place")
    successor = F.when(F.col("span") > 0, F.col("position") + F.col("span") + len(MAGIC)).otherwise(-1)
    # What stands before a file's first magic, at position 0, is no record.
    found = found.join(splits, ["file", "split"]).withColumn("position", position).where("position > 0")
    found = found.withColumn("successor", successor).drop("before", "place", "size", "span")
    exits = found.select("file", "split", "position", "successor").groupBy("file", "split")
    exits = materialize(exits.applyInPandas(_exits, "file string, position long, exit long"), "archive-exits")
    firsts = exits.groupBy("file").agg(F.min("position").alias("position"))
    entered = firsts.union(exits.select("file", "exit").distinct()).distinct()
    # Both sides stay where they are hashed to: the written exits look small, but are many times larger in memory.
    entries = exits.join(entered.hint("merge"), ["file", "position"]).groupBy("file").applyInPandas(_entries, "file string, position long")
    verified = (
        found.join(entries.withColumn("entry", F.lit(1)), ["file", "position"], "left")
        .select(*found.columns, "entry").groupBy("file", "split")
        .applyInPandas(_records, f"{place}, {RECORD}, position long, record long, kept boolean")
    )
    verified = materialize(verified, "archive-records")
    columns = [f.split()[0] for f in RECORD.split(", ")]
    whole = verified.where("kept AND payload_digest IS NOT NULL").select(columns)
    broken = verified.where("kept AND payload_digest IS NULL").select("file", "record")
    if broken.isEmpty():
        return whole
    # Chunks before the first record of their split belong to the last one of an earlier split.
    last = verified.groupBy("file", "split").agg(F.max("record").alias("last"))
    last = last.select("file", "split", F.max("last").over(earlier).alias("last"))
    verified = verified.join(last, ["file", "split"]).withColumn("record", F.coalesce("record", "last"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, split, n, value in _numbered(batches):
            yield pa.record_batch({"file": [file], "split": pa.array([split], pa.int64()), "number": pa.array([n], pa.int64()), "value": pa.array([value], pa.binary())})

    def join_up(parts: pd.DataFrame) -> pd.DataFrame:
        value = MAGIC.encode().join(parts.sort_values(["split", "number"])["value"])
        return pd.DataFrame([parse_record(value)[1]], columns=columns)

    wanted = verified.join(broken, ["file", "record"], "left_semi").select("file", "split", "number", "record")
    parts = _chunks(spark, path).mapInArrow(number, f"{place}, value binary").join(wanted, ["file", "split", "number"])
    return whole.union(parts.groupBy("file", "record").applyInPandas(join_up, RECORD))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every crawled page to WARC archives; report each record as read back from them."""
    path = fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
