"""Distributed ranks equal SQL rank() computed by brute force."""

from __future__ import annotations

import random

from tierflow.operators.ranking import with_rank


def _brute_rank(values, ascending=True):
    ordered = sorted(v for v in values if v is not None)
    if not ascending:
        ordered = ordered[::-1]
    first = {}
    for i, v in enumerate(ordered):
        first.setdefault(v, i + 1)
    return first


def test_ranks_with_ties_and_nulls(spark):
    rng = random.Random(5)
    # Made-up values: heavy ties, a very common value, and NULLs.
    values = [rng.choice([1, 2, 2, 3, 5, 8, 8, 8, 13]) for _ in range(400)] + [None] * 5 + [7] * 300
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v bigint")
    for asc in (True, False):
        want = _brute_rank(values, asc)
        got = {r.id: r.rk for r in with_rank(df, "v", "rk", ascending=asc).collect()}
        for i, v in enumerate(values):
            assert got[i] == (want[v] if v is not None else None)


def test_ranks_of_many_distinct_doubles(spark):
    rng = random.Random(11)
    values = [round(rng.uniform(-50, 50), 2) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    want = _brute_rank(values)
    got = {r.id: r.rk for r in with_rank(df, "v", "rk").collect()}
    assert all(got[i] == want[v] for i, v in enumerate(values))
