"""Item ratings and titles.

Ratings are aggregated per item before any join, so the join sees one row per
item no matter how skewed the ratings are; Catalyst then picks a broadcast or
a shuffled join for the titles by their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import count_by, mean_and_count_by
from tallyflow.tables import load_table


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rating rows per rating value; null is one value."""
    return count_by(ratings, "rating")


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Non-null rating count and mean per item."""
    return mean_and_count_by(ratings, "item_id", "rating", "avg_rating", "n_ratings")


def item_rating_summary(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Count and mean for every rated item, with its title when known."""
    summary = rating_summary(ratings)
    return summary.join(titles.select("item_id", "title"), "item_id", "left").select(
        "item_id", "title", "n_ratings", "avg_rating"
    )


def top_rated(
    ratings: DataFrame,
    titles: DataFrame,
    count_above: int = 500,
    mean_above: float = 4.5,
) -> DataFrame:
    """Titled items with more than ``count_above`` rating rows and a mean above ``mean_above``."""
    summary = rating_summary(ratings).where(
        (F.col("n_ratings") > count_above) & (F.col("avg_rating") > mean_above)
    )
    return summary.join(titles.select("item_id", "title"), "item_id", "inner").select(
        "item_id", "title", "n_ratings", "avg_rating"
    )


def top_rated_scaled(ratings: DataFrame, titles: DataFrame, one_in: int = 2000, mean_above: float = 4.5) -> DataFrame:
    """Titled items with a mean above ``mean_above`` and more than one in ``one_in`` of all rating rows.

    Null ratings count nowhere. The threshold grows with the table, so the
    result means the same at every size.
    """
    rated = ratings.where(F.col("rating").isNotNull()).agg(F.count(F.lit(1))).scalar()
    often = rating_summary(ratings).where((F.col("n_ratings") * one_in > rated) & (F.col("avg_rating") > mean_above))
    return often.join(titles.select("item_id", "title"), "item_id").select("item_id", "title", "n_ratings", "avg_rating")


def genre_rating_summary(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Rated items, rating rows and mean rating per genre of the titled items.

    Ratings are first summed per item, so the join and the genre explode see
    one row per item however skewed the ratings are; the genre mean is the
    total of ratings over their count, not a mean of item means.
    """
    per_item = ratings.where(F.col("rating").isNotNull()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    genres = titles.select("item_id", F.explode(F.split("genres", r"\|")).alias("genre"))
    joined = per_item.join(genres, "item_id")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("n").alias("n_ratings"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
    )


def approx_distinct_raters(ratings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per item from mergeable HLL sketches.

    Each task keeps one sketch of at most ``2 ** lg_k`` registers per item,
    exact while small; the relative standard error is about
    ``1.04 / sqrt(2 ** lg_k)`` (0.8% at 14).
    """
    return ratings.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("raters")
    )


def rating_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_histogram(load_table(spark, tables_dir, "ratings"))


def item_rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_rating_summary(
        load_table(spark, tables_dir, "ratings"), load_table(spark, tables_dir, "titles")
    )


def top_rated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rated(load_table(spark, tables_dir, "ratings"), load_table(spark, tables_dir, "titles"))


def top_rated_scaled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rated_scaled(load_table(spark, tables_dir, "ratings"), load_table(spark, tables_dir, "titles"))


def genre_rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_rating_summary(load_table(spark, tables_dir, "ratings"), load_table(spark, tables_dir, "titles"))


def approx_distinct_raters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_raters(load_table(spark, tables_dir, "ratings"))


# ------------------------------------- expected results as SQL (DuckDB dialect)

RATING_VALUE_COUNTS_SQL = "SELECT rating, count(*) AS count FROM ratings GROUP BY rating"

ITEM_COUNT_MEAN_TITLE_SQL = """
WITH s AS (SELECT item_id, count(rating) AS n_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY item_id)
SELECT s.item_id, t.title, s.n_ratings, s.avg_rating FROM s LEFT JOIN titles t USING (item_id)
"""

POPULAR_HIGHLY_RATED_TITLES_SQL = """
WITH s AS (SELECT item_id, count(rating) AS n_ratings, avg(rating) AS avg_rating FROM ratings
           WHERE rating IS NOT NULL GROUP BY item_id HAVING count(rating) > 500 AND avg(rating) > 4.5)
SELECT s.item_id, t.title, s.n_ratings, s.avg_rating FROM s JOIN titles t USING (item_id)
"""

OFTEN_AND_HIGHLY_RATED_TITLES_SQL = """
WITH s AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings
           WHERE rating IS NOT NULL GROUP BY item_id)
SELECT s.item_id, t.title, s.n_ratings, s.avg_rating FROM s JOIN titles t USING (item_id)
WHERE s.avg_rating > 4.5 AND s.n_ratings * 2000 > (SELECT count(rating) FROM ratings)
"""

GENRE_COUNT_MEAN_SQL = """
WITH per_item AS (SELECT item_id, count(*) AS n, sum(rating) AS total FROM ratings
                  WHERE rating IS NOT NULL GROUP BY item_id),
g AS (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM titles)
SELECT genre, count(*) AS items, CAST(sum(n) AS BIGINT) AS n_ratings, sum(total) / sum(n) AS avg_rating
FROM per_item JOIN g USING (item_id) GROUP BY genre
"""
