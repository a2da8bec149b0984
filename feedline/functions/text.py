"""Small text and value helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_brand(c: Column | str = "Brand") -> Column:
    """Brand for reporting: trimmed and lower-cased; null stays null."""
    cc = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(cc))


def units_value(units: str = "Sale_units", price: str = "Price") -> Column:
    """units x price in 64 bits; null when either is null."""
    return F.col(units).cast("bigint") * F.col(price).cast("bigint")
