"""The labels that fit each item best by those it has, without a table of all fits.

Every label of an item speaks for the labels linked to it, so the number of
terms is that of the items' labels times the links of each. They are summed
in the task that ranks them and never shuffled: a task holds some of the items
and all links to some of the labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.alike import first_rows, tiles

BLOCK_LINKS = 4_000_000  # links that one task holds
TASK_TERMS = 20_000_000  # terms that one task sums


def best_fits(items: np.ndarray, labels: np.ndarray, links: tuple[np.ndarray, ...], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best new labels of every item; ``links`` are (own label, linked label, weight)."""
    order = np.argsort(links[0], kind="stable")
    own, linked, weights = (x[order] for x in links)
    order = np.argsort(items, kind="stable")
    items, labels = items[order], labels[order]
    names, begins = np.unique(items, return_index=True)
    ends = np.append(begins[1:], len(items))
    met = np.searchsorted(own, labels)
    lengths = np.searchsorted(own, labels, "right") - met
    width = int(max(labels.max(), linked.max())) + 1
    for a, b in tiles(np.add.reduceat(lengths, begins), len(names)):
        part = slice(begins[a], ends[b - 1])
        length, item = lengths[part], np.searchsorted(names, items[part])
        at = np.repeat(met[part] - np.cumsum(length) + length, length) + np.arange(length.sum())
        cells, cell = np.unique(np.repeat(item * width, length) + linked[at], return_inverse=True)
        score = np.round(np.bincount(cell, weights[at], len(cells)), 9)
        new = np.flatnonzero(~np.isin(cells, item * width + labels[part]))
        best = new[np.lexsort((cells[new], -score[new], cells[new] // width))]
        best = best[first_rows(cells[best] // width, k)]
        yield pa.record_batch({
            "item": names[cells[best] // width].astype("int32"), "label": (cells[best] % width).astype("int32"), "score": score[best],
        })


def best_related(carried: DataFrame, links: DataFrame, k: int, most_links: int,
                 block_links: int = BLOCK_LINKS, task_terms: int = TASK_TERMS) -> DataFrame:
    """``(item, label, score)`` with at least the ``k`` labels of each item that it doesn't have and that fit it best.

    ``carried`` (item int, label int) has no row twice and is read twice.
    ``links`` (own int, label int, weight double above 0) has at most
    ``most_links`` rows for every own label. The score sums the weights of the
    links from the item's labels, to nine places; ties go to the smaller label.
    """
    entries, labels = carried.agg(F.count(F.lit(1)), F.countDistinct("label")).first()
    blocks = -(-labels * most_links // block_links) or 1
    shards = -(-entries * most_links // task_terms) or 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[b.column(c).to_numpy() for c in ("x", "label", "weight")] for b in batches if len(b)]
        if held:
            x, label, weight = (np.concatenate(column) for column in zip(*held))
            del held
            link = weight > 0
            if link.any() and not link.all():
                yield from best_fits(x[~link].astype("int64"), label[~link], (x[link], label[link], weight[link]), k)

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    having = carried.select(F.col("item").alias("x"), "label", F.lit(0.0).alias("weight"),
                            F.pmod(F.xxhash64("item"), F.lit(shards)).alias("shard"), each(blocks).alias("block"))
    offered = links.select(F.col("own").alias("x"), "label", "weight", F.pmod("label", F.lit(blocks)).alias("block"))
    offered = offered.withColumn("shard", each(shards))
    met = having.unionByName(offered).select("x", "label", "weight", (F.col("block") * shards + F.col("shard")).cast("int").alias("part"))
    met = met.repartitionById(blocks * shards, F.col("part"))
    return met.mapInArrow(search, "item int, label int, score double")
