"""Near-duplicate documents by a chosen-path similarity join over minwise tokens."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components, forest_roots
from reelstats.llm.tokens import binary_array
from reelstats.llm.words import split_words, text_slices
from reelstats.operators.spread import join_spread
from reelstats.runtime import discard, materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
TOKENS = 128  # minwise tokens of a document
TREES, LEVELS, BRANCHES = 3, 2, 2
SPLITS = 4  # further levels of nodes that more documents reach than are compared at once
NEIGHBOURS = 64  # of a node's documents, in path order, that each is compared with at first
NEAR_NEIGHBOURS = 4  # of them, those to which every link is reported
BLOCK = 1024  # documents of a node that one task compares with each other, or with another block
CELLS = 1 << 22
MIX = np.uint64(0x9E3779B97F4A7C15)
# Odd multipliers that turn one hash of a shingle into TOKENS orders of all shingles.
ORDERS = np.random.default_rng(20).integers(0, 1 << 32, TOKENS, np.uint32) | np.uint32(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; of all its words where it has fewer."""
    offsets, codes, words = split_words(pc.ascii_lower(pc.ascii_trim_whitespace(texts)))
    hashes = pd.util.hash_array(np.array(words, object), categorize=False) if words else np.zeros(0, np.uint64)
    each = hashes[codes]
    runs = each.copy()
    for k in range(1, size):
        runs[:-k] = _mix(runs[:-k]) + each[k:]
    sets = []
    for a, b in zip(offsets, offsets[1:]):
        if b - a == 1 and not words[codes[a]]:
            sets.append(np.zeros(0, np.uint64))
        elif b - a < size:
            whole = each[a:a + 1].copy()
            for k in range(a + 1, b):
                whole = _mix(whole) + each[k]
            sets.append(whole)
        else:
            sets.append(np.unique(runs[a : b - size + 1]))
    return sets


def minwise_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``TOKENS`` minima for each non-empty set: equal in a column with the sets' Jaccard similarity."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((TOKENS, len(sets)), np.uint32)
    for t, order in enumerate(ORDERS):
        mixed = values * order
        mixed ^= mixed >> np.uint32(15)
        out[t] = np.minimum.reduceat(mixed * np.uint32(0x85EBCA6B), starts)
    return out.T


def chosen_paths(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, orders) of each document: the tree nodes it reaches, and its place among a node's documents.

    At every level a node chooses ``BRANCHES`` of the token columns, and its
    documents go on to one child for each, named by their token there. The
    order follows one path on from the node, so that the documents sharing
    the deepest descendants stand together however many reach the node.
    """
    rows = np.arange(len(tokens))[:, None]
    nodes = np.tile(_mix(np.arange(1, TREES + 1, dtype=np.uint64)), (len(tokens), 1))

    def child(node: np.ndarray, branch: int) -> np.ndarray:
        column = _mix(node + np.uint64(branch)) % np.uint64(TOKENS)
        return _mix(node ^ _mix(tokens[rows, column.astype(np.int64)] + column * MIX))

    for _ in range(LEVELS):
        nodes = np.concatenate([child(nodes, b) for b in range(BRANCHES)], axis=1)
    order, below = np.zeros_like(nodes), nodes
    for _ in range(4):
        below = child(below, 0)
        order = order << np.uint64(16) | below >> np.uint64(48)
    return nodes.view(np.int64), order.view(np.int64)


def set_name(shingles: np.ndarray) -> int | None:
    """A number that tells different sets apart; none for an empty one."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def describe_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, same, bits, tokens, nodes, orders): ``same`` digests the set, ``bits`` sketches it."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                sets = shingle_sets(texts, shingle_words)
                full = [i for i, s in enumerate(sets) if len(s)]
                nodes = orders = np.zeros((0, TREES * BRANCHES**LEVELS), np.int64)
                bits, short = np.zeros((0, TOKENS // 8), np.uint8), np.zeros((0, TOKENS), np.uint16)
                if full:
                    tokens = minwise_tokens([sets[i] for i in full])
                    nodes, orders = chosen_paths(tokens)
                    bits = np.packbits(tokens >> np.uint32(7) & np.uint32(1), axis=1).astype(np.uint8)
                    short = (tokens >> np.uint32(16)).astype(np.uint16)
                at = np.cumsum([0, *(len(s) > 0 for s in sets)]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(at * x.shape[1], x.ravel()) for x in (nodes, orders)]
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "same": pa.array([set_name(s) for s in sets], pa.int64()),
                    "bits": binary_array(at.astype(np.int64) * bits.shape[1], bits.ravel()),
                    "tokens": binary_array(at.astype(np.int64) * TOKENS, short.ravel()),
                    "nodes": lists[0], "orders": lists[1],
                })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles long, same long, bits binary, tokens binary, nodes array<long>, orders array<long>"
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def most_different(percent: int) -> int:
    """Differing sketch bits beyond which two sets hardly ever reach the similarity (3.5 standard errors)."""
    expected = (1 + percent / 100) / 2
    least = expected - 3.5 * (expected * (1 - expected) / TOKENS) ** 0.5
    return int(TOKENS * (1 - least)) + 1


def sketch_words(bits: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(bits.to_pylist()), np.uint64).reshape(-1, TOKENS // 64)


def likeliest_links(leaders: DataFrame, percent: int) -> DataFrame:
    """(a, b) with the most alike ``b`` of a smaller number for each ``a``, among documents close together in a node.

    Sketches must not rule the link out. These links tie most of a group of
    copies together at a cost linear in its size.
    """
    most = most_different(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            table = table.combine_chunks()
            node = table.column("node").to_numpy()
            bits = sketch_words(table.column("bits"))
            forward, backward = np.zeros(len(node), bool), np.zeros(len(node), bool)
            at, found = np.arange(len(node)), []
            for k in range(1, NEIGHBOURS + 1):
                at = at[at + k < len(node)]
                at = at[node[at] == node[at + k]]
                if not len(at):
                    break
                different = np.bitwise_count(bits[at] ^ bits[at + k]).sum(axis=1, dtype=np.int64)
                near = different <= most
                a, b = at[near], at[near] + k
                new = ~forward[a] | ~backward[b] | (k <= NEAR_NEIGHBOURS)
                forward[a], backward[b] = True, True
                found.append((a[new], b[new], different[near][new]))
            # The last documents are seen again with those that follow; a repeated link does no harm.
            held = table.slice(max(0, len(node) - NEIGHBOURS))
            if found:
                a, b, different = (np.concatenate(x) for x in zip(*found))
                ids = table.column("same").combine_chunks()
                yield pa.record_batch({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b)), "alike": pa.array(TOKENS - different, pa.int64())})

    reached = leaders.select("same", "bits", F.explode(F.arrays_zip("nodes", "orders")).alias("p"))
    reached = materialize(reached.select("same", "bits", F.col("p.nodes").alias("node"), F.col("p.orders").alias("order")), "paths")
    # Ranges over (node, order) also split a node that very many documents reach.
    shards = int(leaders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = reached.repartitionByRange(shards, "node", "order", "same").sortWithinPartitions("node", "order", "same")
    links = ordered.mapInArrow(compare, "a long, b long, alike long")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), "alike").where("a <> b")
    links = materialize(links.groupBy("a").agg(F.max_by("b", F.struct("alike", "b")).alias("b")), "candidates")
    discard(reached)
    return links


def grouped(batches: Iterator[pa.RecordBatch], use: Callable[[pa.Table], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """``use`` of all rows of each ``meeting``, for batches in order of that column."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        meeting = table.column("meeting").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(meeting)) + 1)]
        for first, stop in zip(edges[:-1], edges[1:]):
            yield from use(table.slice(first, stop - first))
        held = table.slice(edges[-1])  # may go on in the next batch
    if held is not None and held.num_rows:
        yield from use(held)


def possible_members(group: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """The rows of a meeting whose sketches do not rule out every link to another component."""
    most = most_different(percent)
    root, side, size = (group.column(c).to_numpy() for c in ("root", "side", "n_shingles"))
    bits, found = sketch_words(group.column("bits")), np.zeros(len(root), bool)
    for a in range(len(root) - 1):
        b = np.arange(a + 1, len(root))
        b = b[(root[b] != root[a]) & ((side[b] != side[a]) | (side[b] < 0))]
        b = b[100 * np.minimum(size[b], size[a]) >= percent * np.maximum(size[b], size[a])]
        b = b[np.bitwise_count(bits[b] ^ bits[a]).sum(axis=1, dtype=np.int64) <= most]
        found[b] = True
        found[a] |= len(b) > 0
    if found.any():
        yield from group.select(["meeting", "same", "root", "side"]).filter(pa.array(found)).combine_chunks().to_batches()


def shared_shingles(owners: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of ``n`` sets share, from products of their membership tables."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    column = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[codes]
    order = np.argsort(column, kind="stable")[np.count_nonzero(column < 0):]
    owners, column = owners[order], column[order]
    both = np.zeros((n, n), np.float32)
    width = max(1, CELLS // n)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [first, first + width])
        member = np.zeros((n, min(width, int(column[-1]) + 1 - first)), np.float32)
        member[owners[low:high], column[low:high] - first] = 1
        both += member @ member.T
    return both


def linked_members(group: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """(a, b) for documents of a meeting that lie in different components and whose full sets reach the similarity.

    A document's links to one component are told once.
    """
    same, root, side = (group.column(c).to_numpy() for c in ("same", "root", "side"))
    shingles = group.column("shingles").combine_chunks()
    size = shingles.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    both = shared_shingles(np.repeat(np.arange(len(size)), size), shingles.flatten().to_numpy(), len(size))
    alike = 100 * both.astype(np.float64) >= percent * (size[:, None] + size - both)
    a, b = np.nonzero(np.triu(alike & (root[:, None] != root) & ((side[:, None] != side) | (side < 0)), 1))
    if len(a):
        _, once = np.unique(np.stack([a, root[b]]), axis=1, return_index=True)
        yield pa.record_batch({"a": same[a[once]], "b": same[b[once]]})


def mixed_nodes(paths: DataFrame) -> DataFrame:
    """The (same, root, node) of nodes that documents of different components reach."""
    mixed = paths.groupBy("node").agg(F.min("root").alias("_low"), F.max("root").alias("_high")).where("_low <> _high").select("node")
    return materialize(join_spread(paths, mixed, ["node"], ways=4, broadcast=True), "mixed-nodes")


def leaf_nodes(leaders: DataFrame, labels: DataFrame) -> DataFrame:
    """(same, root, node): documents under the nodes to search for links between components.

    A node goes on branching while more than ``BLOCK`` documents lie outside
    its largest component, at most ``SPLITS`` times.
    """
    named = leaders.join(labels.select(F.col("a").alias("same"), F.col("b").alias("_root")), "same", "left")
    named = named.select("same", F.coalesce("_root", "same").alias("root"), "nodes")
    rows = mixed_nodes(named.select("same", "root", F.explode("nodes").alias("node")))
    leaves = []
    for _ in range(SPLITS):
        sizes = rows.groupBy("node", "root").count().groupBy("node").agg((F.sum("count") - F.max("count")).alias("_others"))
        large = materialize(sizes.where(F.col("_others") > BLOCK).select("node"), "large-nodes")
        if large.isEmpty():
            break
        leaves.append(rows.join(large, "node", "left_anti"))
        reached = join_spread(rows, large, ["node"], broadcast=True).join(leaders.select("same", "tokens"), "same")
        reached = reached.withColumn("_branch", F.explode(F.sequence(F.lit(1), F.lit(BRANCHES))))
        column = F.pmod(F.xxhash64("node", "_branch"), F.lit(TOKENS)).cast("int")
        token = F.substr("tokens", 2 * column + 1, F.lit(2))
        rows = mixed_nodes(reached.select("same", "root", F.xxhash64("node", column, token).alias("node")))
    return reduce(DataFrame.union, leaves, rows)


def crossing_links(leaders: DataFrame, labels: DataFrame, docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(a, b) for documents that meet in a node, lie in different components and reach the similarity.

    ``labels`` (a, b) names the component ``b`` of a document ``a``. Every
    leaf is searched exhaustively, in pairs of blocks where it is large; only
    the blocks of its largest component are not compared with each other.
    Sketches choose the documents whose full sets are then compared.
    """
    rows = materialize(leaf_nodes(leaders, labels), "leaf-nodes")
    sizes = rows.groupBy("node", "root").count().groupBy("node")
    sizes = sizes.agg(F.sum("count").alias("_n"), F.max(F.struct("count", "root")).alias("_top"))
    # Blocks 0, 1, ... of the largest component follow those of the others; a small node is one block.
    sizes = sizes.select(
        "node", F.col("_top.root").alias("_main"), (F.col("_n") <= BLOCK).alias("_small"),
        F.ceil((F.col("_n") - F.col("_top.count")) / BLOCK).alias("_others"), F.ceil(F.col("_top.count") / BLOCK).alias("_mains"),
    )
    dealt = join_spread(rows, sizes, ["node"], ways=4, broadcast=True)
    draw, in_main = F.xxhash64("same"), F.col("root") == F.col("_main")
    block = F.when(in_main, F.col("_others") + F.pmod(draw, F.col("_mains"))).otherwise(F.pmod(draw, F.col("_others")))
    last = F.when(in_main, F.col("_others")).otherwise(F.col("_others") + F.col("_mains")) - 1
    dealt = dealt.withColumn("_block", F.when(F.col("_small"), 0).otherwise(block))
    dealt = dealt.withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("_small"), 0).otherwise(last))))
    meeting = F.xxhash64("node", F.least("_block", "_with"), F.greatest("_block", "_with"))
    alone = F.col("_block") == F.col("_with")
    dealt = dealt.select("same", "root", meeting.alias("meeting"), F.when(alone, -1).otherwise(F.col("_block")).alias("side"))
    dealt = dealt.join(leaders.select("same", "n_shingles", "bits"), "same")
    possible = dealt.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(
        lambda batches: grouped(batches, lambda g: possible_members(g, percent)), "meeting long, same long, root long, side long")
    possible = materialize(possible, "possible-members")
    discard(rows)
    others = full_sets(docs, leaders, possible.select("same").join(sets, "same", "left_anti"), shingle_words)
    met = possible.join(sets.union(others), "same").repartition("meeting").sortWithinPartitions("meeting")
    links = met.mapInArrow(lambda batches: grouped(batches, lambda g: linked_members(g, percent)), "a long, b long")
    links = materialize(links.distinct(), "crossing")
    discard(possible, others)
    return links


def full_sets(docs: DataFrame, leaders: DataFrame, chosen: DataFrame, shingle_words: int) -> DataFrame:
    """(same, shingles) with the whole sets of shingle hashes that ``chosen`` (same) names."""

    def hash_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                sets = shingle_sets(texts, shingle_words)
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), np.concatenate(sets).view(np.int64))
                yield pa.record_batch({"same": pa.array([set_name(s) for s in sets], pa.int64()), "shingles": lists})

    # Written first, so that few ids are broadcast and the texts stay where they are.
    owners = materialize(leaders.join(chosen.distinct(), "same", "left_semi").select("doc_id").distinct(), "set-owners")
    texts = docs.select("doc_id", "text").join(owners, "doc_id", "left_semi").select("text")
    sets = materialize(texts.mapInArrow(hash_sets, "same long, shingles array<long>"), "full-sets")
    if sets.groupBy("same").count().where("count > 1").isEmpty():
        return sets
    once = materialize(sets.dropDuplicates(["same"]), "full-sets")
    discard(sets)
    return once


def confirmed(links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links (a, b) whose documents' full sets reach the similarity."""
    left = sets.select(F.col("same").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("same").alias("b"), F.col("shingles").alias("_b"))
    both = links.join(left, "a").join(right, "b").select("a", "b", F.size("_a").alias("n"), F.size("_b").alias("m"), F.size(F.array_intersect("_a", "_b")).alias("shared"))
    alike = both.where(100 * F.col("shared") >= percent * (F.col("n") + F.col("m") - F.col("shared")))
    return materialize(alike.select("a", "b"), "confirmed")


def between_roots(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The links (a, b) as links between the roots that ``labels`` gives for their ends."""
    of_a, of_b = (labels.select(F.col("a").alias(x), F.col("b").alias(f"_{x}")) for x in ("a", "b"))
    found = links.join(of_a, "a", "left").join(of_b, "b", "left")
    return found.select(F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b"))


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of ``docs`` (doc_id, text, ...).

    Documents are linked when their sets of lower-case ``shingle_words``-word
    shingles have a Jaccard similarity of ``percent`` or more; a component is
    named by its smallest doc_id, the one that is kept. Texts with one set
    are one class from the start, so that copies cost no comparisons. Trees of
    chosen minwise tokens then bring similar classes together, branching on
    where many meet. Each one's likeliest link ties most of a group together;
    after that, each node is searched exhaustively for links between
    components. Full sets confirm every link.

    Null and blank texts have no shingles and are linked with nothing; rows
    without a doc_id likewise, and are kept. Rows that repeat a doc_id and
    text share their fate, and a doc_id with several texts is linked through
    each of them.
    """
    described = materialize(describe_documents(docs, shingle_words), "sketches")
    whole = described.where("same IS NOT NULL AND doc_id IS NOT NULL")
    classes = materialize(whole.groupBy("same").agg(F.min("doc_id").alias("first")), "set-classes")
    leaders = whole.join(classes.select(F.col("first").alias("doc_id"), "same"), ["doc_id", "same"], "left_semi").dropDuplicates(["same"])
    leaders = materialize(leaders, "leaders")
    named_sets = materialize(described.select("doc_id", "n_shingles", "same"), "set-names")
    discard(described)
    likeliest = likeliest_links(leaders, percent)
    sets = full_sets(docs, leaders, likeliest.select(F.explode(F.array("a", "b")).alias("same")), shingle_words)
    sure = confirmed(likeliest, sets, percent)
    labels = forest_roots(sure)
    links = crossing_links(leaders, labels, docs, sets, shingle_words, percent)
    discard(leaders, likeliest, sure, sets)
    joined = connected_components(between_roots(links, labels))
    final = labels.join(joined.select(F.col("a").alias("b"), F.col("b").alias("_root")), "b", "left").select("a", F.coalesce("_root", "b").alias("b"))
    labels = final.union(joined.join(labels, "a", "left_anti"))
    named = classes.join(labels.select(F.col("a").alias("same"), F.col("b").alias("_root")), "same", "left")
    named = named.select("same", "first", F.coalesce("_root", "same").alias("_root"))
    smallest = named.groupBy("_root").agg(F.min("first").alias("_named"))
    named = materialize(named.join(smallest, "_root").select("same", "_named"), "named-classes")
    found = named_sets.join(named, "same", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_named", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to, by two-word shingles."""
    return group_near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=2)
