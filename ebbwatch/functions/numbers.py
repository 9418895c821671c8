"""Numeric expressions for consistent null and NaN handling across the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of the rating scale.
MIN_STARS = 1
MAX_STARS = 5


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null where the result is undefined."""
    return nan_as_null(F.try_divide(numerator, denominator))


def zero_if_missing(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_missing(F.sum(value))


def is_valid_rating(stars: Column) -> Column:
    """Check whether `stars` is within the rating scale; false for null."""
    return F.coalesce(stars.between(MIN_STARS, MAX_STARS), F.lit(False))
