"""Sketch-based jobs checked against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tallyflow.plans import ratings, search, transactions
from tallyflow.tables import load_table


def _within(approx: int, exact: int, rel: float) -> bool:
    return abs(approx - exact) <= rel * exact


def test_distinct_raters_within_bounds(spark, small):
    r = load_table(spark, small, "ratings")
    exact = {x.item_id: x.n for x in r.groupBy("item_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    approx = {x.item_id: x.raters for x in ratings.approx_distinct_raters(r).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k], 0.10) for k in exact)
    assert sum(_within(approx[k], exact[k], 0.04) for k in exact) >= 0.95 * len(exact)


def test_distinct_cards_per_window_within_bounds(spark, small):
    txns, _ = transactions.decode_transactions(load_table(spark, small, "txn_messages"))
    approx = {x.window_start: x.cards for x in transactions.approx_distinct_cards_per_window(txns).collect()}
    timed = txns.where(F.col("card_id").isNotNull() & F.col("transaction_dt").isNotNull())
    exact = {
        x.s: x.n
        for x in timed.groupBy(F.window("transaction_dt", "15 minutes").start.alias("s"))
        .agg(F.countDistinct("card_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k], 0.10) for k in exact)
    assert sum(_within(approx[k], exact[k], 0.04) for k in exact) >= 0.95 * len(exact)


def test_amount_quantiles_are_amounts_at_nearby_ranks(spark, small):
    txns, _ = transactions.decode_transactions(load_table(spark, small, "txn_messages"))
    got = {r.day: r for r in transactions.approx_amount_quantiles(txns).collect()}
    rows = txns.where(F.col("amount").isNotNull() & F.col("transaction_dt").isNotNull()).select(
        F.to_date(F.col("transaction_dt")).alias("day"), "amount").collect()
    per_day: dict = {}
    for r in rows:
        per_day.setdefault(r.day, []).append(r.amount)
    assert got.keys() == per_day.keys()
    for day, amounts in per_day.items():
        amounts.sort()
        n = len(amounts)
        assert got[day].n == n
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_top_search_terms_within_count_error(spark, small):
    lines = search.search_lines(load_table(spark, small, "text_feed")).select("value")
    exact = {r.word: r["count"] for r in search.word_frequency(lines).collect()}
    total = sum(exact.values())
    got = search.approx_top_search_terms(lines).collect()
    assert len(got) == min(20, len(exact))
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    c20 = sorted(exact.values(), reverse=True)[19]
    listed = {r.word for r in got}
    for r in got:
        assert abs(r.approx_count - exact[r.word]) <= 0.001 * total
        assert exact[r.word] >= c20 - 0.002 * total
    assert all(w in listed for w, c in exact.items() if c > c20 + 0.002 * total)
