"""Predicates and rounding helpers for double columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, log, rint, signum, when

from tickloom.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, null for null input. Spark orders NaN above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is finite and greater than zero; null for null input."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    return when(~isnan(value), as_column(value))


def log_ratio(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ln(new / old) of positive inputs; finite even if the ratio overflows or underflows."""
    direct_log = log(as_column(new) / as_column(old))
    return when(direct_log < math.inf, direct_log).otherwise(log(new) - log(old))


def round_exact(value: ColumnOrName, places: int, ties_to_even: bool = True) -> Column:
    """Round a double by its exact binary value, so 2.675 becomes 2.67. Never returns -0.0.

    Spark's `round` and `bround` use the decimal representation instead. Exact ties, such as 0.125,
    round half to even, or half away from zero if `ties_to_even` is false.

    Scaling by a power of ten can turn a near-tie into an exact tie. The sign of the product's
    rounding error then gives the correct direction. That error is recovered exactly by scaling
    the value's high 24 bits and its remaining low bits separately.
    """
    if not 0 <= places <= 10:
        raise ValueError("places must be between 0 and 10")
    value, scale = as_column(value), 10.0**places
    scaled = value * scale
    high_bits = value.cast("float").cast("double")
    direction = signum((high_bits * scale - scaled) + (value - high_bits) * scale)
    if not ties_to_even:
        direction = when(direction == 0, signum(value)).otherwise(direction)
    offset = when(F.abs(scaled - rint(scaled)) == 0.5, direction * 0.5).otherwise(0.0)
    return when(
        F.abs(scaled) < 2.0**53, rint(scaled + offset) / scale + 0.0
    ).otherwise(value)
