"""As-of join against a single time series of quotes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    last,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from tickloom.functions.times import MICROS_PER_SECOND, micros_between
from tickloom.operators.joins import ROWS_PER_SALT_BUCKET
from tickloom.operators.ordered import with_next_within

# Maximum number of seconds to salt. Any second beyond this cap has under 1/50,000 of the rows.
_MAX_HOT_SECONDS = 50_000


def join_as_of(
    df: DataFrame,
    quotes: DataFrame,
    time_col: str,
    tolerance_seconds: int,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a `quote` struct holding the latest quote at or before each row's timestamp.

    `quote` is null if there is no match within the tolerance. Both inputs must contain `time_col`,
    which must be unique in `quotes`.

    To avoid a range join, rows and quotes are unioned and sorted within one-second partitions, and
    each second's last quote is forward-filled into the later seconds where it still applies. Hot
    seconds are salted, with their quotes replicated to every salt bucket. Pass `sized_by` to count
    rows per second from a DataFrame that is cheaper to compute than `df` and has all its timestamps.
    """
    second = unix_seconds(time_col).alias("_second")
    quote_rows = quotes.select(
        time_col,
        struct(time_col, *quotes.drop(time_col).columns).alias("quote"),
        second,
    )

    last_quotes = quote_rows.groupBy("_second").agg(
        F.max(time_col).alias(time_col), F.max("quote").alias("quote")
    )
    fill_end = least("next._second", col("_second") + tolerance_seconds)
    forward_filled = (
        with_next_within(last_quotes, [], time_col, ["_second"], tolerance_seconds)
        .filter(fill_end > col("_second"))
        .withColumn("_second", explode(sequence(col("_second") + 1, fill_end)))
        .drop("next")
    )

    merged = df.select("*", second, lit(True).alias("_is_row")).unionByName(
        quote_rows.unionByName(forward_filled).withColumn("_is_row", lit(False)),
        allowMissingColumns=True,
    )
    num_salts = ceil(count("*") / rows_per_lane).alias("_lanes")
    hot_seconds = (sized_by or df).groupBy(second).agg(num_salts).filter("_lanes > 1")
    hot_seconds = hot_seconds.orderBy(desc("_lanes")).limit(_MAX_HOT_SECONDS)
    row_salt = array(pmod(xxhash64(*df.columns), "_lanes"))
    all_salts = sequence(lit(0), col("_lanes") - 1)
    salted = (
        merged.join(broadcast(hot_seconds), "_second", "left")
        .fillna({"_lanes": 1})
        .withColumn(
            "_lane", explode(when(col("_is_row"), row_salt).otherwise(all_salts))
        )
    )
    running_window = (
        Window.partitionBy("_second", "_lane")
        .orderBy(time_col, "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_tolerance = (
        micros_between(f"quote.{time_col}", time_col)
        <= tolerance_seconds * MICROS_PER_SECOND
    )
    return (
        salted.withColumn("quote", last("quote", ignorenulls=True).over(running_window))
        .filter("_is_row")
        .select(*df.columns, when(within_tolerance, col("quote")).alias("quote"))
    )
