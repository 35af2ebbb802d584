"""Helpers for monetary amounts: exact decimals in the source, 32-bit floats in the lake."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(20,2)"


def to_lake_precision(cost: Column) -> Column:
    """Round a cost to the lake's float precision, then widen it to double for arithmetic."""
    return cost.cast("float").cast("double")


def coalesce_to_zero(amount: Column | str) -> Column:
    """Replace null with zero and cast to ``AMOUNT_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(AMOUNT_TYPE)


def exact_sum(cost: Column | str) -> Column:
    """Sum costs as an exact decimal, returning zero if the group has no non-null costs."""
    return coalesce_to_zero(F.sum(cost))
