"""The tag vocabulary: popularity, spelling variants, co-occurrence, and the worst
tags after merging spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import with_normal_tags
from reelstats.operators.pairs import pair_sums
from reelstats.operators.ranking import positions, top_k_per_group
from reelstats.operators.related import best_related
from reelstats.operators.ridge import label_effects
from reelstats.operators.spread import join_spread
from reelstats.plans.reports import ranked_tags
from reelstats.plans.typed import TYPED_TABLES_SQL
from reelstats.runtime import materialize


def tag_counts(tags: DataFrame) -> DataFrame:
    """Per exact tag text: rows, distinct movies, distinct non-NULL users."""
    return tags.groupBy("tag").agg(
        F.count(F.lit(1)).alias("tag_rows"),
        F.countDistinct("movieId").alias("movie_count"),
        F.countDistinct("userId").alias("user_count"),
    )


def tag_variants(tags: DataFrame) -> DataFrame:
    """Normal forms shared by two or more distinct raw spellings, with the spellings
    (sorted by code point) and the rows having any of them.

    Rows are counted per raw text first, so the Python normalisation and
    the grouping both run over the vocabulary, not over the rows.
    """
    per_text = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("rows"))
    normal = with_normal_tags(per_text)
    grouped = normal.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.array_sort(F.collect_list("tag")).alias("variants"),
        F.sum("rows").alias("tag_rows"),
    )
    return grouped.where(F.col("spellings") >= 2).select("normalized", "variants", "tag_rows")


def _no_letters(tag: Column) -> Column:
    return ~tag.rlike(r"\p{L}")


def _repeated(tag: Column, longer_than: int) -> Column:
    """Whether a long text, without its white space, is one shorter text written again and again.

    Such a text occurs in two copies of itself at a place other than their starts.
    """
    solid = F.regexp_replace(tag, r"\p{IsWhite_Space}+", "")
    inner = F.substring(F.concat(solid, solid), F.lit(2), 2 * F.char_length(solid) - 2)
    return (F.char_length(tag) > longer_than) & (solid != "") & F.contains(inner, solid)


def cleanup_candidates(tags: DataFrame, longer_than: int = 100) -> DataFrame:
    """Tag texts without a letter, or with one phrase repeated over more than ``longer_than`` characters."""
    junk = {"no_letters": _no_letters(F.col("tag")), "repeated": _repeated(F.col("tag"), longer_than)}
    counts = tags.where(junk["no_letters"] | junk["repeated"]).groupBy("tag").agg(
        F.count(F.lit(1)).alias("tag_rows"), F.countDistinct("movieId").alias("movie_count"),
    )
    return counts.withColumns(junk).select("tag", "no_letters", "repeated", "tag_rows", "movie_count")


def worst_tags_normalized(ratings: DataFrame, tags: DataFrame, k: int = 5, min_count: int = 10) -> DataFrame:
    """:func:`reelstats.plans.reports.worst_tags` over tag normal forms."""
    return ranked_tags(ratings, with_normal_tags(tags), k, min_count, worst=True, tag_column="normalized")


def tag_cooccurrence(tags: DataFrame, block: int = 256) -> DataFrame:
    """Unordered pairs of different tag texts on a common movie, with the number of
    movies carrying both (``tag_a`` is the smaller text).

    Pairs are formed from distinct (movie, tag) rows; a movie with many
    distinct tags is split into blocks so no task builds all of its pairs.
    """
    distinct = tags.select("movieId", "tag").distinct()
    sums = pair_sums(distinct, row="movieId", col="tag", block=block)
    return sums.select(F.col("a").alias("tag_a"), F.col("b").alias("tag_b"), F.col("n").alias("movie_count"))


def rating_effects(ratings: DataFrame, tags: DataFrame, min_count: int = 10, penalty: float = 10.0) -> DataFrame:
    """Each tag's own effect on the mean rating of movies with more than ``min_count`` ratings in 0.5..5.

    The effects of all tags of a movie and a constant together explain its
    mean, so a tag isn't credited with what the tags beside it do. Spellings
    with one normal form are one tag; how often a movie has it doesn't matter.
    """
    rated = ratings.where(F.col("rating").between(0.5, 5.0)).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean")
    ).where(F.col("n") > min_count)
    carried = with_normal_tags(tags.select("movieId", "tag").distinct()).select("movieId", F.col("normalized").alias("tag"))
    effects = label_effects(carried.where(F.col("tag") != "").distinct(), rated, "movieId", "tag", "mean", penalty)
    return effects.select("tag", F.col("n").alias("movie_count"), "effect")


def tag_suggestions(tags: DataFrame, k: int = 10, nearest: int = 100) -> DataFrame:
    """The ``k`` tags (normal forms) that fit each tagged movie best among those it doesn't have.

    A tag fits by the sum of its cosine similarities, over the movies that
    carry them, to the movie's own tags; each of these speaks for its
    ``nearest`` tags. Equal and unrelated tags follow by their number of rows,
    so that every movie gets ``k`` tags as long as there are enough.
    """
    rows = with_normal_tags(tags.select("movieId", "tag")).where(F.col("normalized") != "")
    counted = materialize(rows.groupBy("movieId", F.col("normalized").alias("tag")).agg(F.count(F.lit(1)).alias("n")), "carried_tags")
    totals = counted.groupBy("tag").agg(F.count(F.lit(1)).alias("movies"), F.sum("n").alias("n"))
    popular = positions(totals, [F.col("n").desc(), F.col("tag")], "place").withColumn("place", F.col("place").cast("int"))
    popular = materialize(popular, "popular_tags")
    # From here on a tag is its place.
    carried = join_spread(counted.select("movieId", "tag"), popular.select("tag", "place"), ["tag"]).select("movieId", "place")
    carried = materialize(carried, "tag_places")

    pairs = pair_sums(carried, row="movieId", col="place").select("a", "b", "n")
    both_ways = pairs.union(pairs.select("b", "a", "n")).toDF("own", "place", "common")
    own_sizes = popular.select(F.col("place").alias("own"), F.col("movies").alias("own_movies"))
    alike = both_ways.join(popular.select("place", "tag", "movies"), "place").join(own_sizes, "own").select(
        "own", "place", "tag", (F.col("common") / F.sqrt(F.col("movies") * F.col("own_movies"))).alias("likeness")
    )
    near = top_k_per_group(alike, ["own"], nearest, [F.col("likeness").desc(), F.col("tag")])
    links = near.select("own", F.col("place").alias("label"), F.col("likeness").alias("weight"))
    related = best_related(carried.toDF("item", "label"), links, k, nearest).toDF("movieId", "place", "score")

    # Of the first k + m places at least k aren't among a movie's m tags.
    reach = F.least(F.col("m") + k, F.lit(popular.count())).cast("int")
    common = carried.groupBy("movieId").agg(F.count(F.lit(1)).alias("m")).select("movieId", F.explode(F.sequence(F.lit(1), reach)).alias("place"))
    unseen = common.join(carried, ["movieId", "place"], "left_anti").withColumn("score", F.lit(0.0))
    scored = related.union(unseen).groupBy("movieId", "place").agg(F.max("score").alias("score"))
    best = top_k_per_group(scored, ["movieId"], k, [F.col("score").desc(), F.col("place")])
    return join_spread(best, popular.select("place", "tag"), ["place"]).select("movieId", "rank", "tag")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

TAG_COUNTS_SQL = f"""WITH {TYPED_TABLES_SQL}
SELECT tag, count(*) AS tag_rows, count(DISTINCT movieId) AS movie_count,
       count(DISTINCT userId) AS user_count
FROM tags GROUP BY tag"""

TAG_COOCCURRENCE_SQL = f"""WITH {TYPED_TABLES_SQL},
d AS (SELECT DISTINCT movieId, tag FROM tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS movie_count
FROM d a JOIN d b ON a.movieId = b.movieId AND a.tag < b.tag
GROUP BY a.tag, b.tag"""

_NORMAL = "trim(regexp_replace(lower(nfc_normalize(tag)), '\\s+', ' ', 'g'))"

TAG_VARIANTS_SQL = f"""WITH {TYPED_TABLES_SQL},
v AS (SELECT tag, {_NORMAL} AS normalized, count(*) AS n FROM tags GROUP BY tag)
SELECT normalized, list_sort(list(tag)) AS variants, sum(n) AS tag_rows
FROM v GROUP BY normalized HAVING count(*) >= 2"""

WORST_TAGS_NORMALIZED_SQL = f"""WITH {TYPED_TABLES_SQL},
t AS (SELECT movieId, {_NORMAL} AS tag FROM tags)
SELECT tag, count(*) AS rating_count, avg(rating) AS avg_rating
FROM ratings JOIN t USING (movieId)
GROUP BY tag HAVING count(*) > 10
ORDER BY avg_rating, tag LIMIT 5"""

TAG_CLEANUP_CANDIDATES_SQL = f"""WITH {TYPED_TABLES_SQL},
c AS (SELECT tag, count(*) AS tag_rows, count(DISTINCT movieId) AS movie_count,
             regexp_replace(tag, '\\s+', '', 'g') AS solid
      FROM tags GROUP BY tag),
f AS (SELECT *, NOT regexp_matches(tag, '\\p{{L}}') AS no_letters,
             length(tag) > 100 AND len(list_filter(range(1, length(solid)), lambda n:
               length(solid) % n = 0 AND repeat(solid[1:n], length(solid) // n) = solid)) > 0 AS repeated
      FROM c)
SELECT tag, no_letters, repeated, tag_rows, movie_count FROM f WHERE no_letters OR repeated"""
