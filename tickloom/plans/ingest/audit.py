"""Data quality checks for topic partitions and message schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    length,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom.functions import strict_json
from tickloom.functions.times import utc_date
from tickloom.operators.ordered import with_running_aggregates
from tickloom.sources import schemas
from tickloom.sources.tables import load_bronze, load_topic

OFFSETS_PER_SLICE = 2**18


def audit_partitions(
    records: DataFrame, offsets_per_slice: int = OFFSETS_PER_SLICE
) -> DataFrame:
    """Report the offset range, gaps, out-of-order timestamps and duplicates per topic partition.

    Each partition is sliced by offset range so that large ones are distributed across many tasks.
    """
    running_stats = with_running_aggregates(
        records.select(
            "msg_partition",
            "msg_offset",
            "msg_timestamp",
            length("msg_value").alias("bytes"),
        ),
        ["msg_partition"],
        "msg_offset",
        {
            "offset_before": (F.max, col("msg_offset")),
            "latest_before": (F.max, col("msg_timestamp")),
        },
        slice_by=floor(col("msg_offset") / offsets_per_slice),
    )
    partition_stats = running_stats.groupBy("msg_partition").agg(
        count("*").alias("record_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(col("msg_offset") > col("offset_before") + 1).alias("gap_count"),
        count_if(col("msg_timestamp") < col("latest_before")).alias(
            "out_of_order_count"
        ),
        count("bytes").alias("value_count"),
        coalesce(F.sum("bytes"), lit(0)).alias("value_bytes"),
    )
    duplicate_count = col("value_count") - coalesce("original_count", lit(0))
    return partition_stats.join(
        _count_first_occurrences(records), "msg_partition", "left"
    ).select(
        *partition_stats.drop("value_count", "value_bytes").columns,
        duplicate_count.alias("resent_count"),
        "value_bytes",
    )


def _count_first_occurrences(records: DataFrame) -> DataFrame:
    """Count the values first seen in each partition. All other non-null values are duplicates."""
    return (
        records.filter(col("msg_value").isNotNull())
        # Messages share a common prefix, so group by hash first to avoid costly sort comparisons.
        .groupBy(xxhash64("msg_value"), "msg_value")
        .agg(F.min(struct("msg_timestamp", "msg_partition")).alias("first"))
        .groupBy(col("first.msg_partition").alias("msg_partition"))
        .agg(count("*").alias("original_count"))
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, duplicate messages and out-of-order timestamps per topic partition."""
    return audit_partitions(load_topic(spark, data_dir))


def count_fields(bronze: DataFrame) -> DataFrame:
    """Count messages per ingestion date and field name, with first and last seen timestamps."""
    fields = strict_json.field_names("msg_value").alias("names")
    schema_counts = bronze.groupBy(
        utc_date("ingestion_timestamp").alias("ingestion_date"), fields
    ).agg(
        count("*").alias("message_count"),
        F.min("ingestion_timestamp").alias("first_seen"),
        F.max("ingestion_timestamp").alias("last_seen"),
    )
    expected_fields = StructType.fromDDL(schemas.TICK_MESSAGE).names
    return (
        schema_counts.withColumn("field_name", explode(array_distinct("names")))
        .groupBy("ingestion_date", "field_name")
        .agg(
            col("field_name").isin(expected_fields).alias("is_expected"),
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Bronze field names by day to detect new or renamed fields that Silver ignores."""
    return count_fields(load_bronze(spark, data_dir))
