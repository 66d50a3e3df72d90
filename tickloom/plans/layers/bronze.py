"""Compaction of the small files that each micro-batch writes to Bronze."""

import math
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, unix_date

from tickloom.plans.layers.layout import INGESTION_DATE, with_date_columns
from tickloom.sources import schemas
from tickloom.sources.parquet import write_report
from tickloom.sources.publish import Table

TARGET_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class CompactionReport:
    row_count: int
    files_before: int
    files_after: int


def compact_bronze(
    bronze: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
    report_path: str | None = None,
) -> CompactionReport:
    """Compact Bronze into evenly sized files per `ingestion_date`, leaving the data unchanged.

    Each date gets one file per `target_file_bytes` of its current size. The new files are committed
    only after their row counts per date are validated. If Bronze is already partitioned by that
    date, no partition's file count increases, and streams that are fully caught up are unaffected.
    """
    is_date_partitioned = bronze.partition_by == [INGESTION_DATE]
    messages = with_date_columns(bronze.read(schemas.BRONZE), INGESTION_DATE)
    stats_before = _collect_date_stats(messages)
    days = [row.day for row in stats_before]
    file_counts = [math.ceil(row.bytes / target_file_bytes) for row in stats_before]
    if is_date_partitioned:
        file_counts = [
            min(count, row.files) for count, row in zip(file_counts, stats_before)
        ]
    stats_after = []

    def validate_row_counts(written: DataFrame) -> None:
        stats_after.extend(_collect_date_stats(written))
        if [(row.day, row.rows) for row in stats_after] != [
            (row.day, row.rows) for row in stats_before
        ]:
            raise RuntimeError(
                f"the row counts changed, so {bronze.path} is left as it was"
            )

    def lookup_by_date(values: list[int]) -> Column:
        arrays = (lit(numbers).cast("array<int>") for numbers in (days, values))
        return map_from_arrays(*arrays)[unix_date("ingestion_date")]

    # Distribute each input file's rows round-robin across the output files for their date.
    row_offset = F.hash("_metadata.file_path") + col("_metadata.row_index")
    first_file_ids = [0, *accumulate(file_counts)][:-1]
    file_id = (
        lookup_by_date(first_file_ids) + pmod(row_offset, lookup_by_date(file_counts))
    ).cast("int")
    compacted = (
        messages.withColumn("_file", file_id)
        .repartitionById(max(1, sum(file_counts)), "_file")
        .sortWithinPartitions("ingestion_date", "ingestion_timestamp")
        .select("ingestion_date", "msg_key", "msg_value", "ingestion_timestamp")
    )
    if is_date_partitioned:
        bronze.replace_partitions(compacted, check=validate_row_counts, unnoticed=True)
    else:
        bronze.replace(compacted, check=validate_row_counts)

    report = CompactionReport(
        row_count=sum(row.rows for row in stats_before),
        files_before=sum(row.files for row in stats_before),
        files_after=sum(row.files for row in stats_after),
    )
    write_report(bronze.spark, "compaction-report", asdict(report), report_path)
    return report


def _collect_date_stats(messages: DataFrame) -> list[Row]:
    """Collect the row count, size in bytes and file count for each date.

    A file spanning several dates counts toward the earliest, and its size is prorated by row count.
    """
    row_counts = messages.groupBy(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size").alias("size"),
        unix_date("ingestion_date").alias("day"),
    ).count()
    file_window = Window.partitionBy("path")
    file_stats = row_counts.select(
        "day",
        col("count").alias("rows"),
        (col("count") / F.sum("count").over(file_window) * col("size")).alias("bytes"),
        (col("day") == F.min("day").over(file_window)).cast("int").alias("files"),
    )
    totals = (F.sum(name).alias(name) for name in ("rows", "bytes", "files"))
    return sorted(file_stats.groupBy("day").agg(*totals).collect())
