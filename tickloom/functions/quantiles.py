"""Approximate median and tail percentiles from a mergeable sketch of bounded size."""

from pyspark.sql import Column
from pyspark.sql.functions import col, percentile_approx

from tickloom.functions.columns import ColumnOrName

PERCENTILES = (50, 95, 99)

# Each estimate is one of the n input values, with a rank error of at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def quantile_sketch(value: ColumnOrName) -> Column:
    """Aggregate a column into an array of approximate percentiles."""
    return percentile_approx(
        value, [percent / 100 for percent in PERCENTILES], SKETCH_ACCURACY
    )


def quantile_columns(estimates_col: str, suffix: str) -> list[Column]:
    """Expand a `quantile_sketch` array into the columns p50_SUFFIX, p95_SUFFIX and p99_SUFFIX."""
    return [
        col(estimates_col)[index].alias(f"p{percent}_{suffix}")
        for index, percent in enumerate(PERCENTILES)
    ]
