"""Generated sale lines: Spark cleaning and daily aggregates equal a plain-Python brute force."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tierflow.operators.cleaning import as_report, clean_sales
from tierflow.operators.sales import daily_store_sales

from .fixtures import LANDED_DDL

T0 = dt.datetime(2025, 1, 2)

# Made-up dimension rows: a product with two versions (the later one wins) and
# two known stores.
PRODUCTS = [("P1", "Home", 2.55, T0), ("P1", "Home", 9.99, T0 - dt.timedelta(days=1)), ("P2", None, None, T0)]
STORES = [("STR001", "a", "North", "2020-01-01", T0), ("STR002", "b", "South", "2020-01-01", T0)]

line = st.tuples(
    st.sampled_from(["T1", "T2", "T3", "T4", None]),
    st.sampled_from(["STR001", "STR002", "STR999", "str001", None]),
    st.sampled_from(["P1", "P2", "P9", None]),
    st.sampled_from([1, 2, 5, 0, -1, None]),
    st.sampled_from([None, 1.0, 2.55, 0.01, 10.05]),
    st.sampled_from([0, 5, 10, 150, None]),
    st.sampled_from(["2025-01-01T10:00:00", "2025-01-02 23:59:59", "01/01/2025 10:00", "", None]),
    st.sampled_from(["CARD", " cash", None]),
    st.sampled_from(["C1", "C2", "GUEST", "guest", None]),
    st.sampled_from(["f1", "f2"]),
    st.sampled_from([T0, T0 + dt.timedelta(hours=1)]),
)


def _key(row):
    """Version order: latest landing first, then the other columns ascending, NULLs last."""

    def asc(v):
        return (v is None, v if v is not None else 0)

    return (-row[10].timestamp(), *[asc(row[i]) for i in (1, 2, 3, 4, 5, 6, 7, 8, 9)])


def _parse(text):
    for fmt in ("%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(text, fmt)
        except (TypeError, ValueError):
            pass
    return None


def _brute_force(rows):
    price = {"P1": 2.55, "P2": None}
    winners = {}
    for r in rows:
        if r[0] is None:
            continue
        if r[0] not in winners or _key(r) < _key(winners[r[0]]):
            winners[r[0]] = r
    clean = []
    for r in winners.values():
        if r[3] is None or r[3] <= 0 or r[1] is None or r[2] is None:
            continue
        if r[1] not in ("STR001", "STR002"):
            continue
        unit = r[4] if r[4] is not None else price.get(r[2])
        gross = net = None
        if unit is not None:
            gross = Decimal(r[3]) * Decimal(str(unit))
            if r[5] is not None:
                net = (gross * (100 - r[5]) / Decimal(100)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        ts = _parse(r[6])
        clean.append((r[0], r[1], r[3], unit, gross, net, ts.date() if ts else None, r[8] if r[8] is not None else "GUEST"))
    return clean


def _daily(clean):
    groups = {}
    for tid, store, qty, unit, gross, net, day, cust in clean:
        groups.setdefault((day, store), []).append((qty, net, cust))
    out = {}
    for k, items in groups.items():
        nets = [n for _, n, _ in items if n is not None]
        total = sum(nets) if nets else None
        mean = (total / len(nets)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if nets else None
        out[k] = (
            len(items),
            sum(q for q, _, _ in items),
            float(total) if total is not None else None,
            float(mean) if mean is not None else None,
            len({c for _, _, c in items}),
        )
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25))
def test_cleaning_matches_brute_force(spark, rows):
    sales = spark.createDataFrame(rows, LANDED_DDL)
    products = spark.createDataFrame(PRODUCTS, "product_id string, category string, unit_price double, ingestion_ts timestamp")
    stores = spark.createDataFrame(
        STORES, "store_id string, store_name string, region string, opened_date string, ingestion_ts timestamp"
    )
    clean = clean_sales(sales, products, stores).clean
    got = sorted(
        (r.transaction_id, r.store_id, r.quantity, r.unit_price, r.gross_amount, r.net_amount, r.transaction_date, r.customer_id)
        for r in clean.collect()
    )
    want = sorted(_brute_force(rows))
    assert got == want
    daily = {(r.transaction_date, r.store_id): tuple(r)[2:] for r in as_report(daily_store_sales(clean)).collect()}
    assert daily == _daily(want)
