"""Webhook alert deliveries: outcome reporting, outage detection and the retry queue."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, least, lit, struct

from tickloom.defaults import CHECK_INTERVAL, WEBHOOK_SUCCESS_STATUS
from tickloom.functions.bars import PRICE_COLUMNS
from tickloom.functions.times import HOUR, MINUTE, period_start, plus_seconds
from tickloom.operators.runs import merge_runs
from tickloom.sources.tables import load_alert_log, load_deliveries


def deduplicate_attempts(deliveries: DataFrame) -> DataFrame:
    """Return distinct delivery attempts by alert_id, sent_at and status_code."""
    return deliveries.select("alert_id", "sent_at", "status_code").distinct()


def is_successful_attempt() -> Column:
    """Return a null-safe predicate for attempts that received the webhook's success status."""
    return col("status_code").eqNullSafe(WEBHOOK_SUCCESS_STATUS)


def summarize_deliveries(deliveries: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Aggregate delivery outcomes by the hour of each alert's first attempt."""
    attempts_by_alert = deduplicate_attempts(deliveries).groupBy("alert_id")
    alerts = attempts_by_alert.agg(
        period_start(F.min("sent_at"), HOUR).alias("hour_start"),
        count("*").alias("attempts"),
        count_if(is_successful_attempt()).alias("successes"),
    )
    success_count = col("successes")
    return (
        alerts.join(
            alert_log.select("alert_id", lit(True).alias("logged")), "alert_id", "left"
        )
        .groupBy("hour_start")
        .agg(
            count("*").alias("alert_count"),
            F.sum("attempts").alias("attempt_count"),
            count_if(success_count > 0).alias("delivered_count"),
            count_if(success_count == 0).alias("lost_count"),
            count_if(success_count > 1).alias("doubled_count"),
            count_if((success_count > 0) & col("logged").isNull()).alias(
                "unlogged_count"
            ),
        )
    )


def delivery_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of delivered, lost, duplicated and delivered-but-unlogged alerts."""
    return summarize_deliveries(
        load_deliveries(spark, data_dir), load_alert_log(spark, data_dir)
    )


def plan_retries(
    deliveries: DataFrame,
    alert_log: DataFrame,
    initial_backoff: int = CHECK_INTERVAL,
    max_backoff: int = HOUR,
) -> DataFrame:
    """Return the latest attempt and `retry_at` for each alert that is neither delivered nor logged.

    Retries use exponential backoff to give a failing webhook time to recover.
    """
    attempts = deliveries.groupBy("alert_id", "sent_at", "status_code").agg(
        F.max(struct("coin_id", *PRICE_COLUMNS, "volatility")).alias("alert")
    )
    undelivered = (
        attempts.groupBy("alert_id")
        .agg(
            bool_or(is_successful_attempt()).alias("is_delivered"),
            count("*").alias("attempt_count"),
            F.max(struct("sent_at", "status_code", "alert")).alias("last"),
        )
        .filter(~col("is_delivered"))
        .join(alert_log, "alert_id", "anti")
    )
    backoff = least(
        initial_backoff * 2.0 ** (col("attempt_count") - 1), lit(max_backoff)
    )
    return undelivered.select(
        "alert_id",
        "last.alert.*",
        "attempt_count",
        col("last.status_code").alias("last_status"),
        plus_seconds("last.sent_at", backoff).alias("retry_at"),
    )


def alert_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undelivered alerts with their next retry time."""
    return plan_retries(
        load_deliveries(spark, data_dir), load_alert_log(spark, data_dir)
    )


def find_webhook_outages(
    deliveries: DataFrame,
    period: int = 15 * MINUTE,
    min_failures: int = 3,
    max_silence: int = 2 * HOUR,
) -> DataFrame:
    """Find runs of periods in which most attempts failed, with at least `min_failures` in total.

    Webhook health is unknown in periods without attempts, so an outage ends only when followed
    by a healthy period or by a gap between periods of more than `max_silence` seconds.
    """

    def is_failing(get_col: Callable[[str], Column]) -> Column:
        return 2 * get_col("failed_count") > get_col("attempt_count")

    def continues_run(prev_col: Callable[[str], Column]) -> Column:
        is_within_max_gap = col("run_start") <= plus_seconds(
            prev_col("run_end"), max_silence
        )
        return is_within_max_gap & (is_failing(prev_col) == is_failing(col))

    periods = (
        deduplicate_attempts(deliveries)
        .groupBy(period_start("sent_at", period).alias("run_start"))
        .agg(
            count("*").alias("attempt_count"),
            count_if(~is_successful_attempt()).alias("failed_count"),
        )
        .withColumn("run_end", plus_seconds("run_start", period))
    )
    outages = merge_runs(
        periods,
        [],
        continues_run,
        folds={"attempt_count": F.sum, "failed_count": F.sum},
        keep=is_failing(col) & (col("failed_count") >= min_failures),
    )
    return outages.withColumnsRenamed(
        {"run_start": "outage_start", "run_end": "outage_end"}
    )


def webhook_outages(
    spark: SparkSession, data_dir: str, max_silence: int = 2 * HOUR
) -> DataFrame:
    """Return the intervals in which most webhook requests were rejected or got no response."""
    return find_webhook_outages(
        load_deliveries(spark, data_dir), max_silence=max_silence
    )
