"""Corpus table loaders, document keys and materialization of intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tickloom.session import fallback_settings
from tickloom.sources.tables import read_table, table_path
from tickloom.sources.workspace import new_run_dir

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

_STEP_SETTINGS = {
    # Shuffle files are not read again once a result is materialized, so executors can delete them.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit Arrow batch size, since the JVM and Python worker hold several copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "documents"), DOCUMENTS_SCHEMA)


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "pages"), PAGES_SCHEMA)


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "labels"))


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "benchmark"), BENCHMARK_SCHEMA)


def document_key() -> Column:
    """Return the composite key that identifies and sorts documents: ID (nulls last), text hash.

    Rows with the same key are duplicates of one document. The key itself is never null.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    return struct(doc_id.alias("id"), xxhash64("text").alias("text_hash")).alias("key")


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns in a `row` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet table, by default in the shared workspace, and read it back."""
    spark = df.sparkSession
    path = path or new_run_dir(spark, "step")
    with fallback_settings(spark, _STEP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
