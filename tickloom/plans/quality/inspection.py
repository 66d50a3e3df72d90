"""Profiling, validation and reconciliation of the stored Bronze, Silver and Gold layers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField

from tickloom.functions.bars import PRICE_COLUMNS, all_prices, any_price
from tickloom.functions.numbers import is_finite
from tickloom.functions.times import HOUR, MINUTE, period_start
from tickloom.operators.ordered import with_global_row_numbers
from tickloom.plans.ingest.messages import parse_messages
from tickloom.plans.inputs import filter_bars_with_coin, filter_timestamped_ticks
from tickloom.plans.layers.silver import TICK_KEY, find_new_ticks
from tickloom.sources.tables import (
    load_bars,
    load_bronze,
    load_coins,
    load_ticks,
    read_table,
    table_path,
)
from tickloom.sources.workspace import checkpoint_df

SAMPLE_ROWS = 20

# Relative tolerance for rounding errors that put a bar's mean outside its min/max range.
_MEAN_TOLERANCE = 1e-9


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, type, and row, null and NaN counts."""

    def profile_field(position: int, field: StructField) -> Column:
        column = df[field.name]
        is_nan = isnan(column) if isinstance(field.dataType, DoubleType) else lit(False)
        return struct(
            lit(position).alias("column_number"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count_if(column.isNull()).alias("null_count"),
            count_if(is_nan).alias("nan_count"),
        )

    profiles = [
        profile_field(position, field)
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(profiles).alias("profiles")).select(inline("profiles"))


def silver_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print sample rows from the stored Silver table and return its column profile."""
    silver = read_table(spark, table_path(data_dir, "silver_ticks"))
    silver.show(SAMPLE_ROWS, truncate=False)
    return profile_columns(silver)


def add_line_numbers(bars: DataFrame) -> DataFrame:
    """Assign each bar a global `line_number`, ordered by minute and coin."""
    report_rows = bars.select("window_start", "window_end", "coin_id", *PRICE_COLUMNS)
    return with_global_row_numbers(
        report_rows, ["window_start", "coin_id"], "line_number"
    )


def gold_verify_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full Gold table with flattened windows, sorted by minute and coin."""
    return add_line_numbers(load_bars(spark, data_dir))


def find_violations(bars: DataFrame, coins: DataFrame) -> DataFrame:
    """Return one row per bar and violated integrity rule."""
    avg_price, min_price, max_price = map(col, PRICE_COLUMNS)
    tolerance = _MEAN_TOLERANCE * F.abs(avg_price)
    out_of_order = (
        (min_price > max_price)
        | (min_price - avg_price > tolerance)
        | (avg_price - max_price > tolerance)
    )
    rules = {
        "null_coin": col("coin_id").isNull(),
        "unlisted_coin": col("coin_id").isNotNull() & col("is_listed").isNull(),
        "null_price": any_price(isnull),
        "not_finite": any_price(lambda price: ~is_finite(price)),
        "not_positive": any_price(lambda price: is_finite(price) & (col(price) <= 0)),
        "bad_order": all_prices(is_finite) & out_of_order,
    }
    violations = array([when(is_violated, name) for name, is_violated in rules.items()])
    return (
        bars.join(
            coins.select("coin_id", lit(True).alias("is_listed")), "coin_id", "left"
        )
        .select("coin_id", "window_start", explode(violations).alias("rule_name"))
        .filter(col("rule_name").isNotNull())
    )


def gold_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every Gold bar and list its rule violations."""
    return find_violations(load_bars(spark, data_dir), load_coins(spark, data_dir))


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, bars: DataFrame
) -> DataFrame:
    """Count each layer's records, and those missing from the next layer, per event-time hour."""
    bronze_ticks = checkpoint_df(
        filter_timestamped_ticks(parse_messages(bronze)).select(*TICK_KEY).distinct()
    )
    minute = period_start("api_timestamp", MINUTE).alias("minute")
    silver_keys = filter_timestamped_ticks(silver).select(
        "coin_id", minute, lit(False).alias("is_bar")
    )
    minute_coverage = (
        silver_keys.union(
            filter_bars_with_coin(bars).select("coin_id", "window_start", lit(True))
        )
        .groupBy("coin_id", "minute")
        .agg(
            bool_or(~col("is_bar")).alias("has_ticks"),
            bool_or("is_bar").alias("has_bar"),
        )
    )

    def count_by_hour(df: DataFrame, time_col: str, **conditions: Column) -> DataFrame:
        counts = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        return df.groupBy(period_start(time_col, HOUR).alias("hour_start")).agg(*counts)

    hourly_counts = count_by_hour(bronze_ticks, "api_timestamp", bronze_ticks=lit(True))
    for layer_counts in (
        count_by_hour(
            find_new_ticks(bronze_ticks, silver),
            "api_timestamp",
            missing_in_silver=lit(True),
        ),
        count_by_hour(
            minute_coverage,
            "minute",
            silver_minutes=col("has_ticks"),
            missing_in_gold=~col("has_bar"),
            gold_bar_count=col("has_bar"),
        ),
    ):
        hourly_counts = hourly_counts.unionByName(
            layer_counts, allowMissingColumns=True
        )
    totals = (
        F.sum(name).alias(name) for name in hourly_counts.drop("hour_start").columns
    )
    return hourly_counts.groupBy("hour_start").agg(*totals).fillna(0)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of Bronze ticks missing from Silver and Silver minutes without a bar."""
    return reconcile_layers(
        load_bronze(spark, data_dir),
        load_ticks(spark, data_dir),
        load_bars(spark, data_dir),
    )
