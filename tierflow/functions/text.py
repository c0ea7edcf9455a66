"""Text clean-up used by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import GUEST

UNKNOWN_PAYMENT = "UNKNOWN"


def default_guest(col: Column | str) -> Column:
    """The customer id, or the guest marker when it is NULL; other text is kept exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(GUEST))


def normalise_payment(col: Column | str) -> Column:
    """Payment method without surrounding white space, upper-cased; NULL or empty is UNKNOWN."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(UNKNOWN_PAYMENT)).otherwise(trimmed)


def path_date(path: Column | str) -> Column:
    """The ``YYYY-MM-DD`` of the ``date=`` segment of a landing path, as text."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"date=(\d{4}-\d{2}-\d{2})", 1)
