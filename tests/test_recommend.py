"""Suggestions where a few popular products share a receipt with most of the catalog."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tierflow.operators import recommend

DAMPING = 10


def made_up_receipts() -> tuple[dict[str, set[str]], list[set[str]]]:
    """Invented purchases: products P00 and P01 are on every second receipt, the other 38 are rare."""
    draw = random.Random(5)
    owned, receipts = defaultdict(set), []
    for i in range(240):
        receipt = {f"P{draw.randrange(2, 40):02d}" for _ in range(draw.randrange(1, 4))}
        receipt |= {p for p in ("P00", "P01") if draw.random() < 0.5}
        receipts.append(receipt)
        owned[f"C{i % 90}"] |= receipt
    owned["C-only-popular"] = {"P00", "P01"}
    return owned, receipts


def by_hand(owned, both, receipts_with, count):
    rows = set()
    for customer, products in owned.items():
        totals = Counter()
        for (own, other), n in both.items():
            if own in products and other not in products:
                totals[other] += n
        ranked = sorted((-n / (receipts_with[p] + DAMPING), p) for p, n in totals.items())
        rows |= {(customer, p, -score, place) for place, (score, p) in enumerate(ranked[:count], 1)}
    return rows


@pytest.mark.parametrize("many", [0, 20, 1000])
def test_popular_products_change_the_work_and_not_the_suggestions(spark, many):
    owned, receipts = made_up_receipts()
    both = Counter((a, b) for r in receipts for a in r for b in r if a != b)
    receipts_with = Counter(p for r in receipts for p in r)
    pairs = [(a, b, n, receipts_with[a], receipts_with[b]) for (a, b), n in both.items() if a < b]
    table = spark.createDataFrame(pairs, "product_a string, product_b string, receipts_both bigint, receipts_a bigint, receipts_b bigint")
    customers = spark.createDataFrame([(c, p) for c, ps in owned.items() for p in ps], "customer_id string, product_id string")
    found = recommend.recommendations(customers, recommend.partners(table, DAMPING), count=4, many=many)
    got = found.select("customer_id", "product_id", "score", "suggestion_rank").collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == by_hand(owned, both, receipts_with, 4)
