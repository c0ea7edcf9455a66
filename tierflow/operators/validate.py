"""Splitting sale lines into valid and invalid by the basic rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import any_failed, failed_rules, sale_rules
from ..schemas import REASON_INVALID


def filter_valid(sales: DataFrame) -> DataFrame:
    """Rows with a positive quantity and both a store and a product id."""
    return sales.filter(~any_failed(sale_rules()))


def quarantine_invalid(sales: DataFrame, with_rules: bool = True) -> DataFrame:
    """Rows that break a basic rule, with ``rejection_reason`` and the list of broken rules."""
    rules = sale_rules()
    out = sales.filter(any_failed(rules)).withColumn("rejection_reason", F.lit(REASON_INVALID))
    if with_rules:
        out = out.withColumn("failed_rules", failed_rules(rules))
    return out
