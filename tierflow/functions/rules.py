"""Validity rules for sale lines.

A rule is a name and a predicate that is true when the row breaks the rule.
Every predicate is null-safe (never NULL), so the valid and invalid sets
split the input exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def sale_rules() -> list[tuple[str, Column]]:
    """Rules a sale line must pass: a positive quantity and both keys present."""
    q = F.col("quantity")
    return [
        ("quantity_null", q.isNull()),
        ("quantity_not_positive", q.isNotNull() & (q <= 0)),
        ("store_id_null", F.col("store_id").isNull()),
        ("product_id_null", F.col("product_id").isNull()),
    ]


def any_failed(rules: list[tuple[str, Column]]) -> Column:
    """True when the row breaks at least one rule."""
    out = F.lit(False)
    for _, broken in rules:
        out = out | broken
    return out


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """The names of the broken rules, in rule order; an empty array when none."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))
