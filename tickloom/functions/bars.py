"""Per-bar metrics computed from the avg_price, min_price and max_price columns."""

import sys
from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, log, when

from tickloom.defaults import ALERT_THRESHOLD
from tickloom.functions.columns import ColumnOrName
from tickloom.functions.numbers import is_finite, round_exact

PRICE_COLUMNS = ("avg_price", "min_price", "max_price")


def all_prices(predicate: Callable[[str], Column]) -> Column:
    return reduce(and_, map(predicate, PRICE_COLUMNS))


def any_price(predicate: Callable[[str], Column]) -> Column:
    return reduce(or_, map(predicate, PRICE_COLUMNS))


def range_pct(divisor: str = "avg_price") -> Column:
    """Return the unrounded price range as a percentage of `divisor`, which must be nonzero."""
    return (col("max_price") - col("min_price")) / col(divisor) * 100


def volatility(divisor: str = "avg_price") -> Column:
    """Return `range_pct` to two decimals; 0 for a zero divisor, null if any price is not finite."""
    rounded = when(col(divisor) == 0, 0.0).otherwise(round_exact(range_pct(divisor), 2))
    return when(all_prices(is_finite), rounded)


def is_alert(
    value: ColumnOrName, threshold: float | Column = ALERT_THRESHOLD
) -> Column:
    """Return whether the absolute volatility is strictly above the threshold; never null."""
    return coalesce(F.abs(value) > threshold, lit(False))


def log_range() -> Column:
    """Return the log-scaled range, offset and capped to stay finite for flat and extreme bars."""
    return log(0.01 + least(F.abs(range_pct()), lit(sys.float_info.max)))
