"""Ordered jobs over sliced groups against plain loops, with one key holding much of the rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from tallyflow.plans.transactions import unusual_card_amounts

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("width", ["1 second", "10 minutes", "30 days"])
def test_unusual_amounts_equal_a_plain_loop(spark, width):
    rng = random.Random(3)
    # Made-up transactions; card 1 holds a third of them and card 2 always spends the same.
    rows = []
    for seq in range(1500):
        card = 1 if seq % 3 == 0 else rng.randrange(2, 12)
        amount = 50 if card == 2 else rng.choice([10, 20, 30, 2_000_000_000 if rng.random() < 0.05 else 40, -5])
        rows.append((seq, card, amount, T0 + dt.timedelta(seconds=rng.randrange(6000))))
    rows += [(2000, None, 5, T0), (2001, 1, None, T0), (2002, 1, 5, None), (2003, 2, 51, T0 + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "msg_seq bigint, card_id bigint, amount int, transaction_dt timestamp")
    want = {}
    history: dict[int, list[int]] = {}
    for seq, card, amount, at in sorted((r for r in rows if None not in r), key=lambda r: (r[1], r[3], r[0])):
        past = history.setdefault(card, [])
        n = len(past)
        if n >= 10:
            limit = (sum(past) + 3 * math.sqrt(n * sum(a * a for a in past) - sum(past) ** 2)) / n
            if amount > limit:
                want[seq] = (card, amount, n, pytest.approx(limit, rel=1e-9))
        past.append(amount)
    got = {r.msg_seq: (r.card_id, r.amount, r.earlier, r.upper_limit) for r in unusual_card_amounts(df, slice_width=width).collect()}
    assert got == want and 2003 in got
