"""Small plan-shaping helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NULL for NaN, the value otherwise: aggregates then ignore NaN as they ignore NULL."""
    return F.when(~F.isnan(c), c)


def largest_clean(c: Column) -> Column:
    """Aggregate: the largest non-null, non-NaN value; NaN when only NaN is present; else NULL.

    Spark orders NaN above every number, so ``max`` alone would pick NaN over real values.
    """
    return F.coalesce(F.max(nan_to_null(c)), F.max(c))
