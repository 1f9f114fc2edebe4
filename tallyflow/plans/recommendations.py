"""Titles each user would probably rate highest among those they have not rated.

A rating is modelled as the overall mean, plus how far the item and the user
usually depart from it, plus the product of a user vector and an item vector
that alternating least squares fits to what is left. The best items are found
block by block: every user is held against one bounded block of the catalogue
at a time and keeps only the best of it. Within a block, items that cannot
come among a user's best are left out unscored. How many these are depends on
the ratings: few only where tastes differ far more than the items' means.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.tables import load_table, stored

RESULT = "user_id bigint, rank int, item_id bigint, title string, predicted double"
# Buckets in which ids are numbered; each is ordered by one task.
ID_BUCKETS = 1024
# Scores held at once by a task, as user rows times catalogue columns.
CELLS = 4_000_000
# Users searched together, and the items they are scored against first; each further run of items is twice as long.
USERS_AT_ONCE = 1000
FIRST_ITEMS = 64
# Share by which a computed score may lie above its exact limit.
ROUNDING = 1e-9


def number_ids(df: DataFrame, column: str, out: str) -> DataFrame:
    """The distinct values of ``column``, numbered from 0 without gaps.

    Values are numbered within hash buckets and the buckets are laid end to
    end, so no task orders all of them and a repeated run gives the same numbers.
    """
    ids = df.select(column).distinct().withColumn("bucket", F.pmod(F.xxhash64(column), F.lit(ID_BUCKETS)))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = ids.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).select(
        "bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start")
    )
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(column)) - 1
    placed = ids.withColumn("place", place)
    return placed.join(F.broadcast(starts), "bucket").select(column, (F.col("start") + F.col("place")).cast("int").alias(out))


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """One row per user and item: how often it was rated (0: only with null) and the total."""
    return ratings.groupBy("user_id", "item_id").agg(
        F.count("rating").alias("n"), F.coalesce(F.sum("rating"), F.lit(0.0)).alias("total")
    )


def usual_departures(pairs: DataFrame, key: str, expected: Column, damping: float, out: str) -> DataFrame:
    """How far the ratings of each ``key`` lie from ``expected`` on average, drawn to 0 where there are few."""
    return pairs.groupBy(key).agg(
        (F.sum(F.col("total") - F.col("n") * expected) / (F.sum("n") + damping)).alias(out)
    )


def best_places(top: int) -> Callable[..., tuple[np.ndarray, np.ndarray]]:
    """A search of one catalogue block for the ``top`` best unseen items of some users.

    It gives for each user (row) the places of these items in the block, and their scores. An item cannot
    score above its own base plus the longest user vector times the length of its vector. Items are taken by
    that limit, highest first, and a user is done once ``top`` scores, or ``least``, lie above the limit of
    all that is left. So the result is exact while most items are never scored. Rows with fewer items are
    filled with scores of minus infinity.
    """

    def search(
        base: np.ndarray, features: np.ndarray, seen: list[np.ndarray], least: np.ndarray, block: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        # Defined inside the function so it ships to the workers by value.
        items, item_base, vectors = block
        reach = np.linalg.norm(vectors, axis=1) * np.linalg.norm(features, axis=1).max()
        limit = item_base + reach + ROUNDING * (np.abs(item_base) + reach + np.abs(base).max())
        order = np.flatnonzero(limit >= (least - base).min())
        order = order[np.argsort(-limit[order], kind="stable")]
        limit = limit[order]

        turn = np.full(len(items), len(order))
        turn[order] = np.arange(len(order))
        owner = np.repeat(np.arange(len(base)), [len(s) for s in seen])
        turns = turn[np.concatenate(seen)]
        by_turn = np.argsort(turns, kind="stable")
        owner, turns = owner[by_turn], turns[by_turn]

        places = np.zeros((len(base), top), dtype="int64")
        best = np.full((len(base), top), -np.inf)
        searching = np.arange(len(base))
        start, width = 0, FIRST_ITEMS
        while start < len(order) and len(searching):
            run = order[start:start + width]
            scores = features[searching] @ vectors[run].T
            scores += item_base[run] + base[searching][:, None]
            row = np.full(len(base), -1)
            row[searching] = np.arange(len(searching))
            first, end = np.searchsorted(turns, (start, start + len(run)))
            rows, columns = row[owner[first:end]], turns[first:end] - start
            scores[rows[rows >= 0], columns[rows >= 0]] = -np.inf
            scores = np.hstack([best[searching], scores])
            known = np.hstack([places[searching], np.broadcast_to(run, (len(searching), len(run)))])
            keep = np.argpartition(-scores, top - 1, axis=1)[:, :top]
            best[searching] = np.take_along_axis(scores, keep, axis=1)
            places[searching] = np.take_along_axis(known, keep, axis=1)
            start += len(run)
            width = min(2 * width, max(FIRST_ITEMS, CELLS // len(searching)))
            if start < len(order):
                reached = np.maximum(best[searching].min(axis=1), least[searching])
                searching = searching[reached - base[searching] <= limit[start]]
        return places, best

    return search


def best_of_block(users: DataFrame, block: Broadcast, top: int) -> DataFrame:
    """The ``top`` best unseen items of one catalogue block for each user.

    ``users`` carry ``user_id``, ``base``, ``features``, ``seen``, the places in the block
    of the items they rated, and ``least``, a score that items must reach to be of use (null: any).
    ``block`` is a broadcast ``(item ids, base values, feature rows)``.
    """

    find = best_places(top)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.empty(0, dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            ids, base = batch["user_id"].to_numpy(), batch["base"].to_numpy()
            features = np.stack(batch["features"].to_numpy()).astype("float64")
            least = batch["least"].astype("float64").fillna(-np.inf).to_numpy()
            seen = [none if s is None else np.asarray(s, dtype="int64") for s in batch["seen"]]
            # Users with vectors of like length share a close limit.
            by_length = np.argsort(np.linalg.norm(features, axis=1), kind="stable")
            for at in range(0, len(batch), USERS_AT_ONCE):
                part = by_length[at:at + USERS_AT_ONCE]
                places, best = find(base[part], features[part], [seen[i] for i in part], least[part], block.value)
                useful = (best > -np.inf) & (best >= least[part][:, None])
                yield pd.DataFrame({
                    "user_id": np.repeat(ids[part], useful.sum(axis=1)),
                    "item_id": block.value[0][places[useful]],
                    "predicted": best[useful],
                })

    return users.mapInPandas(search, "user_id bigint, item_id bigint, predicted double")


def _against_block(users: DataFrame, seen: DataFrame, candidates: DataFrame, number: int) -> tuple[DataFrame, Broadcast]:
    """Users with the places of their rated items in block ``number``, and the block sent to the workers."""
    rows = candidates.where(F.col("block") == number).orderBy("place").select("item_id", "item_base", "features").toPandas()
    sent = users.sparkSession.sparkContext.broadcast((
        rows["item_id"].to_numpy(), rows["item_base"].to_numpy(), np.stack(rows["features"].to_numpy()).astype("float64"),
    ))
    here = seen.where(F.col("block") == number).select("user_id", "seen")
    return users.join(here, "user_id", "left").select("user_id", "base", "features", "seen", "least"), sent


def recommended_titles(
    ratings: DataFrame,
    titles: DataFrame,
    top: int = 10,
    rank: int = 10,
    regularisation: float = 0.2,
    iterations: int = 10,
    damping: float = 5.0,
    block_items: int = 100_000,
) -> DataFrame:
    """The ``top`` titled items per user with the highest predicted rating, best first.

    Candidates are items with a title and at least one rating; an item that
    the user has a row for is left out, even if that rating is null. Users
    without any rating get no row. Repeated ratings of an item by one user
    count as one opinion, their mean, when the vectors are fitted.

    ``block_items`` bounds the part of the catalogue that is sent to the
    workers at a time; a larger catalogue takes more passes over the users.
    """
    spark = ratings.sparkSession
    pairs = stored(rated_pairs(ratings), "rated-pairs")
    count, total = pairs.agg(F.sum("n"), F.sum("total")).first()
    if not count:
        return spark.createDataFrame([], RESULT)
    mean = F.lit(total / count)

    opinions = pairs.where(F.col("n") > 0)
    items = stored(
        number_ids(opinions, "item_id", "item").join(
            usual_departures(opinions, "item_id", mean, damping, "item_base"), "item_id"),
        "rated-items",
    )
    known = opinions.join(items, "item_id")
    users = stored(
        number_ids(opinions, "user_id", "user").join(
            usual_departures(known, "user_id", mean + F.col("item_base"), damping, "user_base"), "user_id"),
        "rating-users",
    )
    left_over = known.join(users, "user_id").select(
        "user", "item", (F.col("total") / F.col("n") - mean - F.col("item_base") - F.col("user_base")).alias("rating")
    )
    model = ALS(
        userCol="user", itemCol="item", ratingCol="rating", rank=rank, regParam=regularisation,
        maxIter=iterations, seed=7,
    ).fit(left_over)

    named = titles.groupBy("item_id").agg(F.min("title").alias("title"))
    listed = items.join(named.select("item_id"), "item_id", "left_semi")
    candidates = stored(
        number_ids(listed, "item_id", "place")
        .join(items, "item_id")
        .join(model.itemFactors.withColumnRenamed("id", "item"), "item")
        .select("item_id", (F.col("place") / block_items).cast("int").alias("block"),
                (F.col("place") % block_items).alias("place"), "item_base", "features"),
        "candidate-items",
    )
    scored = stored(
        users.join(model.userFactors.withColumnRenamed("id", "user"), "user").select(
            "user_id", (mean + F.col("user_base")).alias("base"), "features"),
        "user-vectors",
    )
    last = candidates.agg(F.max("block")).first()[0]
    if last is None:
        return spark.createDataFrame([], RESULT)
    seen = pairs.join(candidates.select("item_id", "block", "place"), "item_id").groupBy("user_id", "block").agg(
        F.collect_list("place").alias("seen")
    )
    scored = scored.withColumn("least", F.lit(None).cast("double"))
    if last == 0:
        best = [best_of_block(*_against_block(scored, seen, candidates, 0), top)]
    else:
        # A full list from the first block is what items of the others have to reach.
        seen = stored(seen, "seen-items")
        best = [stored(best_of_block(*_against_block(scored, seen, candidates, 0), top), "best-of-first-block")]
        full = best[0].groupBy("user_id").agg(
            F.min("predicted").alias("least"), F.count(F.lit(1)).alias("n")
        ).where(F.col("n") == top)
        scored = stored(scored.drop("least").join(full.drop("n"), "user_id", "left"), "user-vectors")
        best += [best_of_block(*_against_block(scored, seen, candidates, number), top) for number in range(1, last + 1)]
    order = Window.partitionBy("user_id").orderBy(F.col("predicted").desc(), "item_id")
    ranked = reduce(DataFrame.unionByName, best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(named, "item_id").select("user_id", "rank", "item_id", "title", "predicted")


def recommended_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommended_titles(load_table(spark, tables_dir, "ratings"), load_table(spark, tables_dir, "titles"))
