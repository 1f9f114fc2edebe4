"""Recommended titles: complete lists of unseen, titled items that are rated well above the average."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tallyflow.plans.recommendations import best_places, number_ids, recommended_titles, recommended_titles_job
from tallyflow.tables import load_table

RATINGS = "user_id bigint, item_id bigint, rating double, rated_at timestamp"
TITLES = "item_id bigint, title string, genres string"
AT = dt.datetime(2024, 3, 1)


def lists_of(df) -> dict[int, list]:
    out: dict[int, list] = {}
    for r in sorted(df.collect(), key=lambda r: (r.user_id, r.rank)):
        out.setdefault(r.user_id, []).append(r)
    return out


def check_lists(ratings, titles, lists, top=10):
    """Every promise about the lists that does not depend on the fitted model."""
    rows = [(r.user_id, r.item_id, r.rating) for r in ratings.collect()]
    names = {r.item_id: r.title for r in titles.collect()}
    seen: dict[int, set] = {}
    values: dict[int, list] = {}
    users = set()
    for user, item, rating in rows:
        seen.setdefault(user, set()).add(item)
        if rating is not None:
            users.add(user)
            values.setdefault(item, []).append(rating)
    candidates = set(values) & set(names)
    for user in users:
        got = lists.get(user, [])
        items = [r.item_id for r in got]
        unseen = candidates - seen[user]
        assert len(items) == len(set(items)) == min(top, len(unseen))
        assert set(items) <= unseen
        assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
        assert [r.title for r in got] == [names[i] for i in items]
        predicted = [r.predicted for r in got]
        assert predicted == sorted(predicted, reverse=True)
    assert set(lists) <= users
    return {i: float(np.mean(values[i])) for i in candidates}


@pytest.mark.parametrize("folder", ["tiny", "small"])
def test_lists_are_complete_and_well_rated(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lists = lists_of(recommended_titles_job(spark, tables))
    means = check_lists(load_table(spark, tables, "ratings"), load_table(spark, tables, "titles"), lists)
    listed = [means[r.item_id] for rows in lists.values() for r in rows]
    every = np.array(list(means.values()))
    assert np.mean(listed) >= every.mean() + 0.5 * every.std()


def two_tastes(spark):
    """Even users like even items and odd users odd ones; each left some items unrated."""
    rows = [
        (user, item, 5.0 if user % 2 == item % 2 else 1.0, AT)
        for user in range(40) for item in range(30) if (user * 7 + item * 3) % 5
    ]
    # A user with null ratings alone, an item with null ratings alone, repeated rows, large ids, an untitled item.
    rows += [(900, 1, None, AT), (0, 700, None, AT), (1, 1, 5.0, AT), (1, 1, 5.0, AT), (2**40, 3, 5.0, AT), (3, 800, 5.0, AT)]
    titles = [(item, f"Title {item}", "Drama") for item in [*range(30), 700, 999]]
    return spark.createDataFrame(rows, RATINGS), spark.createDataFrame(titles, TITLES)


@pytest.mark.parametrize("block_items", [100_000, 7])
def test_lists_follow_each_users_taste_in_any_block_size(spark, block_items):
    ratings, titles = two_tastes(spark)
    lists = lists_of(recommended_titles(ratings, titles, top=3, block_items=block_items))
    check_lists(ratings, titles, lists, top=3)
    assert 900 not in lists and 2**40 in lists
    first = [rows[0] for user, rows in lists.items() if user < 40]
    assert np.mean([r.item_id % 2 == r.user_id % 2 for r in first]) > 0.95


def test_no_ratings_give_no_rows(spark):
    ratings, titles = two_tastes(spark)
    assert recommended_titles(ratings.where("false"), titles).count() == 0
    assert recommended_titles(ratings, titles.where("false")).count() == 0


def test_ids_are_numbered_without_gaps(spark):
    ids = spark.range(5000).selectExpr("id * 1000003 AS id").union(spark.range(3))
    numbers = [r.n for r in number_ids(ids, "id", "n").collect()]
    assert sorted(numbers) == list(range(5002))


def brute_force(base, features, seen, block, top):
    _, item_base, vectors = block
    scores = features @ vectors.T + item_base + base[:, None]
    for row, places in enumerate(seen):
        scores[row, places] = -np.inf
    return -np.sort(-scores, axis=1)[:, :top]


@pytest.mark.parametrize("spread", [0.0, 0.1, 3.0])
def test_best_places_equal_a_full_search(spread):
    rng = np.random.default_rng(5)
    users, items, top = 50, 3000, 10
    base, features = rng.normal(size=users), rng.normal(size=(users, 6)) * rng.exponential(size=(users, 1))
    block = np.arange(items), rng.normal(size=items).round(1), spread * rng.normal(size=(items, 6))
    favourites = np.argsort(-block[1])[:200]
    seen = [favourites if i % 3 == 0 else rng.choice(items, i * 60, replace=False) for i in range(users)]
    seen[1] = np.arange(items - 4)
    want = brute_force(base, features, seen, block, top)
    for least in (np.full(users, -np.inf), want[:, top // 2]):
        places, best = best_places(top)(base, features, seen, least, block)
        got = -np.sort(-best, axis=1)
        useful = want >= least[:, None] + 1e-9
        np.testing.assert_allclose(got[useful], want[useful])
        for row in range(users):
            listed = places[row][best[row] > -np.inf]
            assert len(set(listed)) == len(listed) and not set(listed) & set(seen[row])


def test_search_leaves_most_of_a_large_catalogue_unscored():
    class Counted(np.ndarray):
        """Vectors that count how many of them are picked for scoring."""

        picked = 0

        def __getitem__(self, key):
            Counted.picked += np.size(key)
            return np.asarray(self)[key]

    rng = np.random.default_rng(6)
    items = 50_000
    vectors = (0.1 * rng.normal(size=(items, 5))).view(Counted)
    none = [np.empty(0, dtype="int64")] * 20
    block = np.arange(items), rng.normal(size=items), vectors
    best_places(10)(np.zeros(20), 0.5 * rng.normal(size=(20, 5)), none, np.full(20, -np.inf), block)
    assert 0 < Counted.picked < items / 20
