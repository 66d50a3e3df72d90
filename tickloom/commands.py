"""Jobs that operate on persistent tables, given their paths. All are safe to rerun.

Existing tables keep their format. `table_format` (parquet or delta) applies only to new tables.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import ALERT_THRESHOLD
from tickloom.plans.alerts.log import append_new_alerts, get_first_successful_attempts
from tickloom.plans.alerts.worker import run_cycle
from tickloom.plans.ingest.messages import parse_messages
from tickloom.plans.layers.bronze import TARGET_FILE_BYTES, compact_bronze
from tickloom.plans.layers.gold import backfill_bars, rebuild_layers, write_bars
from tickloom.plans.layers.layout import (
    BAR_DATE,
    CALENDAR_COLUMNS,
    INGESTION_DATE,
    in_no_more_files,
)
from tickloom.plans.layers.quarantine import replay_quarantine
from tickloom.plans.layers.retention import (
    ARCHIVE_DATE,
    RETENTION_DAYS,
    archive_expired,
)
from tickloom.plans.layers.silver import merge_ticks, write_partitioned
from tickloom.sources import schemas
from tickloom.sources.publish import open_table
from tickloom.sources.tables import (
    flatten_windows,
    load_bars,
    load_coins,
    load_watchlists,
    read_gold,
    read_table,
    register_tables,
    spread,
)
from tickloom.streaming.chain import (
    Warehouse,
    process_snapshots,
    run_medallion_pipeline,
    repair_layers,
)
from tickloom.streaming.live import Cadence, LiveSystem, wall_clock


def run_layers(
    spark: SparkSession,
    topic: str,
    warehouse: str,
    table_format: str = "parquet",
    clean: bool = False,
) -> None:
    """Bring the warehouse's Bronze, Silver and Gold layers up to date with the topic."""
    run_medallion_pipeline(spark, topic, Warehouse(warehouse, table_format, clean))


def run_system(
    spark: SparkSession,
    snapshots: str,
    warehouse: str,
    threshold: float = ALERT_THRESHOLD,
    table_format: str = "parquet",
    clean: bool = False,
) -> None:
    """Process new snapshots end to end: topic, Bronze, Silver, Gold and alerts."""
    process_snapshots(
        spark, snapshots, Warehouse(warehouse, table_format, clean), threshold
    )


def run_live(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    topic: str | None = None,
    speed: float = 1.0,
    seconds: float | None = None,
    table_format: str = "parquet",
    clean: bool = False,
) -> None:
    """Run every job on its own schedule until one fails or the given duration elapses."""
    tables = Warehouse(warehouse, table_format, clean)
    cadence = Cadence().faster(speed)
    with LiveSystem(spark, data_dir, tables, cadence, topic=topic) as system:
        system.watch(seconds)


def repair(
    spark: SparkSession,
    warehouse: str,
    ticks: str | None = None,
    table_format: str = "parquet",
) -> None:
    """Compact Bronze, merge missing ticks into Silver and backfill Gold. Stop all streams first."""
    missing_ticks = None if ticks is None else read_table(spark, ticks, schemas.SILVER)
    repair_layers(spark, Warehouse(warehouse, table_format), missing_ticks)


def check_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    check_time: datetime | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Run one alert worker cycle on the warehouse's Gold table, as of now or the given time."""
    tables = Warehouse(warehouse, table_format)
    return run_cycle(
        load_watchlists(spark, data_dir),
        load_bars(spark, warehouse),
        check_time or wall_clock,
        tables.table(spark, "outbox"),
        tables.table(spark, "alert_log"),
        load_coins(spark, data_dir),
    )


def log_deliveries(spark: SparkSession, deliveries: str, alert_log: str) -> None:
    """Append delivered alerts to the alert log, skipping those already logged."""
    delivered = get_first_successful_attempts(
        read_table(spark, deliveries, schemas.DELIVERIES)
    )
    append_new_alerts(delivered, open_table(spark, alert_log))


def store_alerts(
    spark: SparkSession, alerts: str, alert_log: str, table_format: str = "parquet"
) -> None:
    """Copy alerts from another log into the alert log, skipping those already logged."""
    target = open_table(spark, alert_log, (), table_format)
    append_new_alerts(read_table(spark, alerts, schemas.ALERT_LOG), target)


def store_silver(
    spark: SparkSession, ticks: str, silver: str, table_format: str = "parquet"
) -> None:
    """Write ticks to a Silver table, overwriting the affected hourly partitions."""
    target = open_table(spark, silver, CALENDAR_COLUMNS, table_format)
    write_partitioned(read_table(spark, ticks, schemas.SILVER), target)


def store_gold(
    spark: SparkSession, bars: str, gold: str, table_format: str = "parquet"
) -> None:
    """Write bars to a Gold table, overwriting the affected daily partitions."""
    target = open_table(spark, gold, [BAR_DATE], table_format)
    write_bars(flatten_windows(read_gold(spark, bars)), target)


def merge(spark: SparkSession, bronze: str, silver: str) -> None:
    """Merge Bronze ticks into Silver, inserting only the missing ones."""
    messages = spread(read_table(spark, bronze, schemas.BRONZE))
    merge_ticks(parse_messages(messages), open_table(spark, silver))


def backfill(spark: SparkSession, silver: str, gold: str) -> None:
    """Upsert bars for all Silver ticks into a Gold table with no streaming writer; see `repair`."""
    backfill_bars(
        read_table(spark, silver, schemas.SILVER), open_table(spark, gold, [BAR_DATE])
    )


def rebuild(
    spark: SparkSession,
    bronze: str,
    silver: str,
    gold: str,
    table_format: str = "parquet",
) -> None:
    """Rebuild Silver and Gold from Bronze. Neither target table may be used by a stream."""
    rebuild_layers(
        spread(read_table(spark, bronze, schemas.BRONZE)),
        open_table(spark, silver, CALENDAR_COLUMNS, table_format),
        open_table(spark, gold, [BAR_DATE], table_format),
    )


def compact(
    spark: SparkSession,
    bronze: str,
    file_bytes: int = TARGET_FILE_BYTES,
    report: str | None = None,
) -> None:
    """Compact Bronze into evenly sized files per date. Its streaming readers must be caught up."""
    compact_bronze(open_table(spark, bronze, [INGESTION_DATE]), file_bytes, report)


def consolidate(spark: SparkSession, table: str) -> None:
    """Compact the small files of any table. Its streaming readers must be caught up."""
    target = open_table(spark, table)
    target.replace_partitions(in_no_more_files(target, target.read()), unnoticed=True)


def mend(spark: SparkSession, quarantine: str, silver: str) -> DataFrame:
    """Replay quarantined messages into Silver if they have only formatting errors."""
    return replay_quarantine(open_table(spark, quarantine), open_table(spark, silver))


def expire(
    spark: SparkSession,
    silver: str,
    archive: str,
    run_date: datetime | None = None,
    retention_days: int = RETENTION_DAYS,
    table_format: str = "parquet",
) -> None:
    """Roll up expired ticks into an hourly archive and delete them from Silver."""
    as_of_date = (run_date or datetime.now(UTC)).astimezone(UTC).date()
    target = open_table(spark, archive, [ARCHIVE_DATE], table_format)
    archive_expired(open_table(spark, silver), target, as_of_date, retention_days)


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement with each table in the data directory registered as a view."""
    register_tables(spark, data_dir)
    return spark.sql(statement)
