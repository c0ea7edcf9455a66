"""Exact money arithmetic.

Prices arrive as doubles with at most two decimals.  They are cast to
decimals before any arithmetic, so products, sums and rounding are exact to
the cent; results become doubles only as the last step of a report.  Casts rely
on Spark's ANSI mode, in which a value that does not fit is an error.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,2)"
AMOUNT_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(col: Column | str, money_type: str = PRICE_TYPE) -> Column:
    """A price as an exact decimal; a value that does not fit raises an error."""
    return _col(col).cast(money_type)


def gross_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price as decimal(18,2); NULL when either is NULL."""
    return (_col(quantity).cast("decimal(10,0)") * as_money(unit_price)).cast(AMOUNT_TYPE)


def net_amount(gross: Column, discount_pct: Column | str) -> Column:
    """Gross less the percent discount, rounded half-up (away from zero) to cents.

    Computed as gross * (100 - pct) * 0.01 in decimals, so the value before
    rounding is exact.  Discounts above 100 give negative amounts.
    """
    factor = (F.lit(100) - _col(discount_pct)).cast("decimal(10,0)") * F.lit(Decimal("0.01"))
    return F.round(gross * factor, 2).cast(AMOUNT_TYPE)


def mean_to_cents(total: str, n: str) -> Column:
    """Exact mean of ``n`` cent amounts summing to ``total``, rounded half-up to cents.

    ``total`` and ``n`` name columns of an aggregate (a decimal sum and a
    count).  The rounding works in integer cents,
    round_half_up(s / n) = sign(s) * ((2|s| + n) div 2n), so no intermediate
    rounding can move a value across a tie.  NULL when ``n`` is 0.
    """
    cents = f"CAST({total} * 100 AS BIGINT)"
    return F.expr(
        f"CASE WHEN {n} = 0 OR {total} IS NULL THEN NULL "
        f"WHEN {cents} >= 0 THEN CAST((2 * {cents} + {n}) div (2 * {n}) AS DECIMAL(20,0)) * 0.01 "
        f"ELSE -CAST((2 * -{cents} + {n}) div (2 * {n}) AS DECIMAL(20,0)) * 0.01 END"
    ).cast(AMOUNT_TYPE)
