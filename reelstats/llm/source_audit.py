"""How far the sources of a language use other words than each other, and which words set each one apart."""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.words import SLICE_BYTES, text_slices
from reelstats.runtime import discard, materialize

# Small letters for capital ones, a blank for every other ASCII character; bytes of longer characters stay.
PLAIN = bytes(c if c > 127 or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32 for c in range(256))
MIN_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 10**9  # shares are counted in billionths
HELD_FIGURES, HELD_TERMS = 1 << 22, 1 << 19  # of documents, and different terms, that a task sums up at a time
SHARD_ROWS = 1 << 17  # (source, term) figures of a language that are compared at a time
SOURCE_BLOCK = 512  # sources that a task compares with each other, or with another block
CELLS = 1 << 20


def text_words(text: bytes) -> Iterator[list[bytes]]:
    """The lower-case words of ``text``, a few megabytes at a time."""
    plain = text.translate(PLAIN)
    first = 0
    while first < len(plain):
        stop = plain.find(b" ", first + SLICE_BYTES)
        stop = len(plain) if stop < 0 else stop
        yield plain[first:stop].split()
        first = stop


class GroupCounts:
    """Term counts of documents, summed up for each (lang, source)."""

    def __init__(self):
        self.groups, self.terms = defaultdict(count().__next__), defaultdict(count().__next__)
        self.group, self.term, self.n = array("q"), array("q"), array("q")

    def add(self, group: tuple[str, str], text: bytes) -> None:
        counts = Counter()
        for words in text_words(text):
            counts.update(words)
        self.group.extend([self.groups[group]] * len(counts))
        self.term.extend(map(self.terms.__getitem__, counts))
        self.n.extend(counts.values())

    def batch(self) -> pa.RecordBatch:
        """(lang, source, term, n, docs); a row without a term stands for each group itself."""
        terms = len(self.terms) + 1
        langs, sources = zip(*self.groups)
        group, term, n = (np.frombuffer(x, np.int64) if x else np.zeros(0, np.int64) for x in (self.group, self.term, self.n))
        keys, which = np.unique(group * terms + term, return_inverse=True)
        sums = np.zeros(len(keys), np.int64)
        np.add.at(sums, which, n)
        docs = np.bincount(which, minlength=len(keys))
        own = np.arange(len(langs))
        of, at = np.concatenate([own, keys // terms]), np.concatenate([np.full(len(own), terms - 1), keys % terms])
        zero = np.zeros(len(own), np.int64)
        words = pa.array([*self.terms, None], pa.binary()).cast(pa.string())
        return pa.record_batch({
            "lang": pa.array(langs, pa.string()).take(pa.array(of)), "source": pa.array(sources, pa.string()).take(pa.array(of)),
            "term": words.take(pa.array(at)), "n": np.concatenate([zero, sums]), "docs": np.concatenate([zero, docs]),
        })


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in a group, and its documents with the term."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = GroupCounts()
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                groups = zip(rows.column("lang").to_pylist(), rows.column("source").to_pylist())
                for group, text in zip(groups, texts.cast(pa.large_binary())):
                    held.add(group, text.as_py())
                if len(held.term) > HELD_FIGURES or len(held.terms) > HELD_TERMS:
                    yield held.batch()
                    held = GroupCounts()
        if held.groups:
            yield held.batch()

    read = docs.select("text", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
    found = read.mapInArrow(tally, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term that occurs ``n`` times among ``total`` occurrences of ``terms`` terms, exactly rounded down."""
    exact = F.lit(UNIT).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)")
    return F.when(terms > 0, 1 + F.call_function("div", exact, (total + terms).cast("decimal(20,0)"))).otherwise(1)


def source_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for all pairs of different sources of a language.

    ``kept`` (lang, source, term, p) has the terms that occur in a group, and
    ``groups`` (lang, source, base, terms) the share of all others. Terms are
    dealt out in shards, each of which sums up its part of every pair; a
    language with very many sources is compared block by block.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            codes = table.column("code").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(codes)) + 1), len(codes)]
            for first, stop in zip(edges[:-2], edges[1:-1]):
                yield compare_sources(table.slice(first, stop - first))
            held = table.slice(edges[-2])
        if held is not None and held.num_rows:
            yield compare_sources(held)

    # Every shard returns a figure for each pair, so there are only as many as the terms need.
    sizes = kept.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("_shards"))
    blocks = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SOURCE_BLOCK).alias("_blocks")).join(sizes, "lang", "left")
    blocks = materialize(blocks.fillna(1, ["_shards"]), "source-blocks")

    def dealt(rows: DataFrame) -> DataFrame:
        """Every row once for each pair of blocks that its source's block belongs to."""
        own = F.pmod(F.xxhash64("source"), F.col("_blocks"))
        rows = rows.join(blocks, "lang").withColumn("block", own)
        rows = rows.withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        return rows.withColumn("low", F.least("block", "_with")).withColumn("high", F.greatest("block", "_with"))

    columns = ["lang", "low", "high", "shard", "term", "source", "block", "p", "terms"]
    bases = dealt(groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("base").alias("p"), "terms"))
    bases = bases.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_shards") - 1)))
    terms = dealt(kept.select("lang", "source", "term", "p", F.lit(None).cast("long").alias("terms")))
    terms = terms.withColumn("shard", F.pmod(F.xxhash64("term"), F.col("_shards")))
    rows = bases.select(columns).union(terms.select(columns)).withColumn("code", F.xxhash64("lang", "low", "high", "shard"))
    rows = rows.repartition("code").sortWithinPartitions("code", "lang", "low", "high", "shard", "term", "source")
    parts = rows.mapInArrow(compare, "lang string, source string, item string, value long, seen long, rest long, terms long")
    value = F.sum("value") + (F.first("terms") - F.sum("seen")) * F.first("rest")
    return parts.groupBy("lang", "source", "item").agg(value.alias("value"))


def compare_sources(rows: pa.Table) -> pa.RecordBatch:
    """Sums over a shard's terms for each pair of sources whose blocks meet here.

    ``value`` sums up the terms that either source has, ``seen`` counts them,
    and ``rest`` is what each of the other ``terms`` adds.
    """
    term = rows.column("term").combine_chunks()
    bare = int(np.asarray(term.is_null()).sum())  # the sources themselves stand first
    sources = rows.column("source").combine_chunks().dictionary_encode()
    names, source = sources.dictionary, np.asarray(sources.indices)[bare:]
    p = rows.column("p").to_numpy()
    base, p = p[:bare], p[bare:]  # dictionary order is the order of the first rows
    at = np.asarray(term.slice(bare).dictionary_encode().indices).astype(np.int64)
    size = len(base)
    value, seen = np.zeros((size, size), np.int64), np.zeros((size, size), np.int64)
    value_of_other, seen_of_other = np.zeros((size, size), np.int64), np.zeros((size, size), np.int64)
    step = max(1, CELLS // size)
    for i in range(0, len(p), step):
        own, mine, t = source[i : i + step], p[i : i + step, None], at[i : i + step]
        low, high = np.searchsorted(at, t[0]), np.searchsorted(at, t[-1], side="right")
        shares, has = np.tile(base, (t[-1] - t[0] + 1, 1)), np.zeros((t[-1] - t[0] + 1, size), bool)
        shares[at[low:high] - t[0], source[low:high]] = p[low:high]
        has[at[low:high] - t[0], source[low:high]] = True
        theirs, lacking = shares[t - t[0]], ~has[t - t[0]]
        np.add.at(value, own, (mine - theirs) ** 2 // theirs)
        np.add.at(seen, own, 1)
        np.add.at(value_of_other, own, (base - mine) ** 2 // mine * lacking)
        np.add.at(seen_of_other, own, lacking)
    block = rows.column("block").to_numpy()[:bare]
    low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
    a, b = np.nonzero((np.minimum.outer(block, block) == low) & (np.maximum.outer(block, block) == high) & ~np.eye(size, dtype=bool))
    return pa.record_batch({
        "lang": pa.repeat(rows.column("lang")[0], len(a)), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)),
        "value": (value + value_of_other.T)[a, b], "seen": (seen + seen_of_other.T)[a, b],
        "rest": (base[a] - base[b]) ** 2 // base[b], "terms": np.full(len(a), rows.column("terms")[0].as_py()),
    })


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) of ``docs`` (text, lang, source, ...).

    Terms are runs of ASCII letters and non-ASCII characters, in lower case
    for A to Z. A language keeps those found in ``min_documents`` of its
    documents or more. The divergence of shares p from q is the sum of
    ``(p - q)**2 / q``, in whole billionths. Part ``pair`` gives the divergence
    of a source from each other source of its language; part ``term`` gives
    the ``top_terms`` terms that a source uses more than its language does, by
    what each adds to its divergence from the language.

    Null texts, languages and sources count as empty ones; repeated rows count
    as often as they occur; a source whose texts are all empty has pairs but no
    terms; an empty table gives no rows.
    """
    counts = materialize(count_terms(docs), "term-counts")
    used = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("_docs"))
    used = materialize(used.where(F.col("_docs") >= min_documents).drop("_docs"), "kept-terms")
    langs = used.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    kept = materialize(counts.drop("docs").join(used, ["lang", "term"]), "source-terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = materialize(groups.fillna(0, ["total", "terms", "lang_total"]), "source-totals")
    discard(counts, used)
    known = kept.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    bases = groups.select("lang", "source", share(F.lit(0), F.col("total"), F.col("terms")).alias("base"), "terms")
    pairs = source_pairs(known.select("lang", "source", "term", "p"), bases)
    known = known.withColumn("q", share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))).where("p > q")
    terms = known.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [found.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part)) for part, found in (("pair", pairs), ("term", terms))]
    both = ranked[0].union(ranked[1].where(F.col("rank") <= top_terms))
    return both.select("lang", "source", "part", "item", "value", "rank")


def document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The divergence audit of all documents."""
    return audit_sources(spark.read.parquet(f"{tables}/documents.parquet"))
