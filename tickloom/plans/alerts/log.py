"""Idempotent appends, audits and rollups for the log of delivered alerts."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from tickloom.defaults import STALE_AFTER
from tickloom.functions.bars import PRICE_COLUMNS, volatility
from tickloom.functions.numbers import finite_or_null
from tickloom.functions.times import seconds_between, utc_date
from tickloom.operators.crowds import MAX_GROUP_ROWS, max_group_size
from tickloom.operators.ordered import with_balanced_slices, with_previous
from tickloom.plans.alerts.deliveries import is_successful_attempt
from tickloom.sources.publish import BatchId, Table
from tickloom.sources.tables import load_alert_log, load_deliveries
from tickloom.sources.workspace import new_run_dir


def append_new_alerts(
    alerts: DataFrame, table: Table, batch: BatchId | None = None
) -> list[str]:
    """Append alerts whose alert_id is not already in the table, and return the new file names.

    Pass `batch` only if a given alert is always written in the same batch. A batch newer than all
    previous ones is then appended without scanning the table.
    """
    if batch and not table.has(batch):
        return table.append(alerts, batch)
    if table.exists:
        alerts = alerts.join(table.read("alert_id string"), "alert_id", "anti")
    return table.append(alerts)


def get_first_successful_attempts(deliveries: DataFrame) -> DataFrame:
    """Return one log row per delivered alert, from its earliest successful attempt."""
    attempt = struct("sent_at", "coin_id", *PRICE_COLUMNS, "volatility")
    return (
        deliveries.filter(is_successful_attempt())
        .groupBy("alert_id")
        .agg(F.min(attempt).alias("first"))
        .select("alert_id", "first.*")
        .withColumn("logged_at", timestamp_millis(unix_millis("sent_at")))
        .drop("sent_at")
    )


def alert_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append delivered alerts to a copy of the log exactly once, despite retries and reruns."""
    table = Table(spark, new_run_dir(spark, "alert-log"))
    table.append(load_alert_log(spark, data_dir))
    new_files = append_new_alerts(
        get_first_successful_attempts(load_deliveries(spark, data_dir)), table
    )
    return table.read().withColumn(
        "appended", col("_metadata.file_name").isin(new_files)
    )


def audit_alerts(
    alert_log: DataFrame,
    repeat_seconds: int = STALE_AFTER,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Identify each alert's volatility `formula` and link duplicates to the preceding alert.

    Alerts are partitioned by coin and day. One check can log a popular coin for every watchlist
    at the same timestamp, causing skew, so size-balanced slices are used instead if any partition
    exceeds `max_rows`.
    """
    alerts = alert_log.withColumns(
        {"place": struct("logged_at", "alert_id"), "slice": utc_date("logged_at")}
    )
    if max_group_size(alerts, ["coin_id", "slice"]) > max_rows:
        alerts = with_balanced_slices(alerts, ["coin_id", "place"], "slice")
    lagged_alerts = with_previous(
        alerts, ["coin_id"], "place", PRICE_COLUMNS, col("slice")
    )

    logged_volatility = finite_or_null("volatility")
    formula = (
        when(logged_volatility == volatility("avg_price"), "avg")
        .when(logged_volatility == volatility("min_price"), "min")
        .otherwise("other")
    )
    is_duplicate = reduce(
        and_,
        (col(col_name) == col(f"previous.{col_name}") for col_name in PRICE_COLUMNS),
        seconds_between("previous.place.logged_at", "logged_at") <= repeat_seconds,
    )
    duplicate_of_id = when(is_duplicate, col("previous.place.alert_id"))
    return lagged_alerts.select(
        "alert_id",
        "coin_id",
        formula.alias("formula"),
        duplicate_of_id.alias("repeats_alert_id"),
    )


def alert_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged alert's volatility formula and whether it duplicates the previous one."""
    return audit_alerts(load_alert_log(spark, data_dir))


def roll_up_alerts(alert_log: DataFrame) -> DataFrame:
    """Aggregate alerts by day and coin, day, coin and overall, using a cube over daily totals."""
    finite_volatility = finite_or_null("volatility")
    daily_stats = alert_log.groupBy(
        utc_date("logged_at").alias("alert_date"), "coin_id"
    ).agg(
        count("*").alias("alerts"),
        count(finite_volatility).alias("rated"),
        F.sum(finite_volatility).alias("volatility_sum"),
        F.max(finite_volatility).alias("max_volatility"),
        F.max("logged_at").alias("last_logged_at"),
    )
    grain = lit(["day_coin", "day", "coin", "total"])[grouping_id().cast("int")]
    cube = daily_stats.cube("alert_date", "coin_id").agg(
        grain.alias("grain"),
        F.sum("alerts").alias("alert_count"),
        count_distinct("coin_id").alias("coin_count"),
        try_divide(F.sum("volatility_sum"), F.sum("rated")).alias("mean_volatility"),
        F.max("max_volatility").alias("max_volatility"),
        F.max("last_logged_at").alias("last_logged_at"),
    )
    return cube.select("grain", *cube.drop("grain").columns)


def alert_log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the alert history by day and coin, with subtotals and a grand total."""
    return roll_up_alerts(load_alert_log(spark, data_dir))
