"""Batch access to stored tables.

A data directory stores each table as `NAME.parquet`: a single file, a directory of files or a Delta
table. Readers detect the format automatically.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from tickloom.functions.bars import PRICE_COLUMNS
from tickloom.sources import schemas
from tickloom.sources.files import Files
from tickloom.sources.publish import open_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Files(spark, data_dir).exists(table_path(data_dir, name))


def read_table(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    return open_table(spark, path).read(schema)


def has_more_splits_than_cores(df: DataFrame) -> bool:
    """Return whether `df` has more input partitions than the cluster has cores."""
    return df.rdd.getNumPartitions() > df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Rebalance a table with few input partitions across more tasks; a large one is not shuffled.

    JSON compresses so well that a small file takes far longer to parse than its size suggests.
    """
    return df if has_more_splits_than_cores(df) else df.hint("rebalance")


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read Gold's window, coin and price columns as stored, even if the table is still empty."""
    try:
        gold = read_table(spark, path)
    except AnalysisException:
        # No files to infer the schema from. Any other error is raised again by this read.
        return read_table(spark, path, schemas.GOLD)
    columns = {
        "window",
        "bar_start",
        "bar_end",
        "window_start",
        "window_end",
        "coin_id",
        *PRICE_COLUMNS,
    }
    return gold.select(*(name for name in gold.columns if name in columns))


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each table in `data_dir` as a temp view of the same name."""
    for file_name in Files(spark, data_dir).find(data_dir, "*.parquet"):
        name = file_name.removesuffix(".parquet")
        read_table(spark, table_path(data_dir, name)).createOrReplaceTempView(name)


def flatten_windows(gold: DataFrame) -> DataFrame:
    """Convert Gold rows to bars with top-level window_start and window_end columns.

    The Gold stream stores a `window` struct, while exports have bar_start and bar_end.
    """
    if "window" not in gold.columns:
        return gold.withColumnsRenamed(
            {"bar_start": "window_start", "bar_end": "window_end"}
        )
    bounds = (
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    )
    return gold.select(*bounds, "*").drop("window")


def nest_windows(bars: DataFrame) -> DataFrame:
    """Nest window_start and window_end into Gold's `window` struct."""
    window = struct(
        *(col(f"window_{bound}").alias(bound) for bound in ("start", "end"))
    )
    return bars.select(window.alias("window"), "*").drop("window_start", "window_end")


def load_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "coins"), schemas.COINS)


def load_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "watchlists"), schemas.WATCHLISTS)


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, table_path(data_dir, "market_snapshots"), schemas.SNAPSHOTS)
    )


def load_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "topic_records"), schemas.TOPIC)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, table_path(data_dir, "bronze_messages"), schemas.BRONZE)
    )


def load_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "silver_ticks"), schemas.SILVER)


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_windows(read_gold(spark, table_path(data_dir, "gold_bars")))


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(data_dir, "alert_deliveries"), schemas.DELIVERIES
    )


def load_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "alert_log"), schemas.ALERT_LOG)
