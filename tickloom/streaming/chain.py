"""Medallion pipelines that chain the layer jobs through tables and process all available input."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis

from tickloom.defaults import ALERT_THRESHOLD
from tickloom.plans.layers.bronze import compact_bronze
from tickloom.plans.layers.gold import BAR_PRICES, backfill_bars
from tickloom.plans.layers.layout import BAR_DATE, INGESTION_DATE, with_date_columns
from tickloom.plans.layers.silver import merge_ticks
from tickloom.sources import schemas
from tickloom.sources.publish import Table, open_table
from tickloom.sources.streams import StreamJob
from tickloom.sources.tables import flatten_windows, load_bronze, load_ticks, table_path
from tickloom.sources.workspace import new_run_dir
from tickloom.streaming.alerts import ALERTS_SCHEMA, start_alerts
from tickloom.streaming.cleaning import start_clean_silver, start_measured_gold
from tickloom.streaming.event_time import restore_timestamp
from tickloom.streaming.layers import (
    start_bronze,
    start_gold,
    start_publisher,
    start_silver,
)
from tickloom.streaming.replay import StreamStarter

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD = LAYERS = ("bronze_messages", "silver_ticks", "gold_bars")

_PARTITION_COLUMNS = {
    BRONZE: [INGESTION_DATE],
    SILVER: [INGESTION_DATE],
    GOLD: [BAR_DATE],
}


@dataclass(frozen=True)
class Warehouse:
    """A directory holding each job's table and checkpoint. Queries can use it as a data directory.

    With `clean`, Silver quarantines and deduplicates records, and Gold includes price changes and
    volatility. The settings must not change between runs.
    """

    root: str
    table_format: str = "parquet"
    clean: bool = False
    count_ticks: bool = False

    @property
    def layers(self) -> dict[str, StreamStarter]:
        """Mapping of each layer's table to the function that starts its job, in pipeline order."""
        if self.clean:
            return {
                BRONZE: start_bronze,
                SILVER: start_clean_silver,
                GOLD: start_measured_gold,
            }
        gold_starter = partial(start_gold, count_ticks=self.count_ticks)
        return {BRONZE: start_bronze, SILVER: start_silver, GOLD: gold_starter}

    def path(self, table: str) -> str:
        return table_path(self.root, table)

    def table(self, spark: SparkSession, name: str) -> Table:
        return open_table(
            spark, self.path(name), _PARTITION_COLUMNS.get(name, ()), self.table_format
        )

    def job(
        self, source: str, table: str, every_seconds: float | None = None
    ) -> StreamJob:
        checkpoint = f"{self.root}/checkpoints/{table}"
        return StreamJob(
            source, self.path(table), checkpoint, every_seconds, self.table_format
        )

    def catch_up(self, spark: SparkSession, source: str, *tables: str) -> None:
        """Incrementally update each layer from the previous one, and the first from `source`."""
        for table in tables:
            self.layers[table](spark, self.job(source, table)).awaitTermination()
            source = self.path(table)


def run_medallion_pipeline(
    spark: SparkSession, topic: str, warehouse: Warehouse
) -> DataFrame:
    """Process new topic records through Bronze, Silver and Gold in order, and return all bars."""
    warehouse.catch_up(spark, topic, *LAYERS)
    return flatten_windows(warehouse.table(spark, GOLD).read(schemas.GOLD))


def medallion_chain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through Bronze, Silver and Gold as three jobs chained by their tables."""
    warehouse = Warehouse(new_run_dir(spark, "layers"))
    return run_medallion_pipeline(
        spark, table_path(data_dir, "topic_records"), warehouse
    )


def clean_chain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with quarantine, deduplication, price changes and record audit counts."""
    warehouse = Warehouse(new_run_dir(spark, "clean-layers"), clean=True)
    warehouse.catch_up(spark, table_path(data_dir, "topic_records"), *LAYERS)
    log.info("the records are counted in %s", warehouse.path(f"{SILVER}_counts"))
    return _read_bars_with_tick_counts(spark, warehouse, "previous_avg_price")


def process_snapshots(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Publish new snapshots, process them through all layers, and return all alerts to date."""
    publisher_job = warehouse.job(source, "topic_records")
    start_publisher(spark, publisher_job).awaitTermination()
    warehouse.catch_up(spark, publisher_job.target, *LAYERS)
    alerts_job = warehouse.job(warehouse.path(GOLD), "alerts")
    start_alerts(spark, alerts_job, threshold=threshold).awaitTermination()
    return alerts_job.read_target(spark, ALERTS_SCHEMA)


def snapshots_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from landed snapshots to volatility alerts."""
    warehouse = Warehouse(new_run_dir(spark, "system"))
    alerts = process_snapshots(
        spark, table_path(data_dir, "market_snapshots"), warehouse
    )
    return alerts.drop("alert_id")


def repair_layers(
    spark: SparkSession, warehouse: Warehouse, ticks: DataFrame | None
) -> None:
    """Compact Bronze, merge `ticks` into Silver, and backfill Gold. The pipeline must be stopped.

    Only closed windows are backfilled. Merged ticks in open windows reach Gold through its stream,
    which resumes from its checkpoint like the others. Downstream jobs must have consumed all of
    Gold first. The repair is idempotent, even if it was interrupted.
    """
    if warehouse.clean:
        raise ValueError(
            "a backfill cannot compute price changes; rebuild the layers instead"
        )
    bronze, silver, gold = (warehouse.table(spark, name) for name in LAYERS)
    warehouse.catch_up(spark, bronze.path, SILVER)
    compact_bronze(bronze)
    if ticks is not None:
        merge_ticks(ticks, silver)
    watermark = lit(warehouse.job(silver.path, GOLD).watermark_millis(spark))
    backfill_bars(
        silver.read(schemas.SILVER),
        gold,
        restore_timestamp(timestamp_millis(watermark)),
    )


def chain_repair_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the pipeline, repair its tables, and resume without losing or duplicating rows."""
    warehouse = Warehouse(new_run_dir(spark, "repaired-layers"), count_ticks=True)
    bronze = warehouse.table(spark, BRONZE)
    bronze.append(with_date_columns(load_bronze(spark, data_dir), INGESTION_DATE))
    warehouse.catch_up(spark, bronze.path, SILVER, GOLD)
    repair_layers(spark, warehouse, load_ticks(spark, data_dir))
    warehouse.catch_up(spark, table_path(data_dir, "topic_records"), *LAYERS)
    return _read_bars_with_tick_counts(spark, warehouse)


def stream_market_caps_to_silver(
    spark: SparkSession, source: str, warehouse: Warehouse
) -> None:
    """Stream new snapshots into Silver, evolving its schema to include `market_cap`."""
    publisher_job = warehouse.job(source, "topic_records")
    start_publisher(spark, publisher_job, with_market_cap=True).awaitTermination()
    warehouse.catch_up(spark, publisher_job.target, BRONZE)
    silver_job = warehouse.job(warehouse.path(BRONZE), SILVER)
    start_silver(spark, silver_job, with_market_cap=True).awaitTermination()


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks with market caps into a copy of Silver, leaving existing rows unchanged."""
    warehouse = Warehouse(new_run_dir(spark, "evolved-layers"))
    silver = warehouse.table(spark, SILVER)
    silver.append(with_date_columns(load_ticks(spark, data_dir), INGESTION_DATE))
    stream_market_caps_to_silver(
        spark, table_path(data_dir, "market_snapshots"), warehouse
    )
    columns = "coin_id string, price double, volume_24h double, market_cap double"
    return silver.read(f"{columns}, api_timestamp timestamp")


def _read_bars_with_tick_counts(
    spark: SparkSession, warehouse: Warehouse, *extra_cols: str
) -> DataFrame:
    schema = ", ".join(
        [schemas.GOLD, "tick_count bigint", *(f"{name} double" for name in extra_cols)]
    )
    bars = flatten_windows(warehouse.table(spark, GOLD).read(schema))
    return bars.select(
        "coin_id", "window_start", "tick_count", *BAR_PRICES, *extra_cols
    )
