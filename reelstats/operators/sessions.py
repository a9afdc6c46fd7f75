"""Per-user time analyses that stay exact without sorting a whole user in one task.

A bulk importer can own a large share of all rows, so a window over
``partitionBy(userId)`` would put that user's rows in one task. Both
operators below first collapse rows to distinct (user, second) points with
a multiplicity, then window only over time buckets whose size is bounded
by the bucket width in seconds, and stitch buckets together through small
per-(user, bucket) summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.spread import deal


def _points(events: DataFrame, user: str, ts: str) -> DataFrame:
    """Distinct (user ``u``, second ``t``) with their number of rows ``c``."""
    return deal(events.select(F.col(user).alias("u"), F.col(ts).alias("t")), "u", "t").groupBy("u", "t").agg(
        F.count(F.lit(1)).alias("c")
    )


def sessions(events: DataFrame, gap: int = 1800, user: str = "userId", ts: str = "timestamp",
             bucket: int = 86_400) -> DataFrame:
    """Split each user's activity into sessions: maximal runs in which each time is at
    most ``gap`` seconds after the previous one (equal times stay together).

    Returns ``(user, session_start, session_end, rating_count)``. Windows run
    over (user, bucket) groups of at most ``bucket`` distinct seconds, and
    over each user's bucket summaries, never over a user's raw rows.
    """
    pts = _points(events, user, ts).withColumn("b", F.floor(F.col("t") / bucket))
    in_bucket = Window.partitionBy("u", "b").orderBy("t")
    by_bucket = Window.partitionBy("u").orderBy("b")

    # Within a bucket: a point after a gap starts a session; remember the latest such start.
    pts = pts.withColumn("prev", F.lag("t").over(in_bucket))
    local_start = F.when(F.col("prev").isNotNull() & (F.col("t") - F.col("prev") > gap), F.col("t"))
    pts = pts.withColumn(
        "start_here", F.max(local_start).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    # Per bucket: first and last point, and its last start; then, over the user's
    # buckets, whether the first point starts a session and the start carried in.
    summary = pts.groupBy("u", "b").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.max("start_here").alias("last_here")
    )
    prev_last = F.lag("last_t").over(by_bucket)
    summary = summary.withColumn(
        "first_starts", prev_last.isNull() | (F.col("first_t") - prev_last > gap)
    )
    bucket_last_start = F.coalesce(F.col("last_here"), F.when(F.col("first_starts"), F.col("first_t")))
    summary = summary.withColumn(
        "carried", F.max(bucket_last_start).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    )
    pts = pts.join(summary.select("u", "b", "first_t", "first_starts", "carried"), ["u", "b"])
    start = F.coalesce(
        F.col("start_here"), F.when(F.col("first_starts"), F.col("first_t")), F.col("carried")
    )
    return pts.groupBy(F.col("u").alias(user), start.alias("session_start")).agg(
        F.max("t").alias("session_end"), F.sum("c").alias("rating_count")
    )


def busiest_windows(events: DataFrame, width: int = 3600, user: str = "userId",
                    ts: str = "timestamp") -> DataFrame:
    """Per user, the largest number of rows in any window ``[t, t + width - 1]`` that
    starts at one of the user's times, and the earliest such start.

    A window starting in bucket ``floor(t / width)`` ends in the same or the
    next bucket, so each bucket's points are evaluated together with a copy
    of the next bucket's points: groups hold at most ``2 * width`` distinct
    seconds. Returns ``(user, max_count, window_start)``.
    """
    own = F.floor(F.col("t") / width)
    copies = _points(events, user, ts).select("u", "t", "c", F.explode(F.array(own, own - 1)).alias("b"))
    w = Window.partitionBy("u", "b").orderBy("t").rangeBetween(0, width - 1)
    counted = deal(copies, "u", "b").withColumn("n", F.sum("c").over(w)).where(F.col("b") == own)
    best = counted.groupBy("u").agg(F.max(F.struct(F.col("n"), (-F.col("t")).alias("neg_t"))).alias("m"))
    return best.select(
        F.col("u").alias(user),
        F.col("m.n").alias("max_count"),
        (-F.col("m.neg_t")).alias("window_start"),
    )
