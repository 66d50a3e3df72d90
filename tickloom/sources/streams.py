"""Streaming reads and writes, with one checkpoint per job."""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickloom.session import fallback_settings
from tickloom.sources import schemas, topic
from tickloom.sources.files import Files
from tickloom.sources.parquet import PARQUET_SETTINGS
from tickloom.sources.publish import BatchId, Table, is_delta, open_table
from tickloom.sources.state import state_settings
from tickloom.sources.tables import flatten_windows, read_gold, read_table, table_path
from tickloom.sources.workspace import new_run_dir

_STREAM_SETTINGS = PARQUET_SETTINGS | {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Sorting ticks in memory takes about 20x their size in Parquet.
_SORTED_SPLIT_BYTES = 8 * 2**20

# On a mounted file system Hadoop already writes checksums, and the default checkpoint file
# manager spawns several shell commands per rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamJob:
    """Source, target, checkpoint and trigger configuration for a streaming job.

    Without `every_seconds` the job processes all available input and stops. With it, the job
    triggers a micro-batch at that interval; 0 means as soon as there is input. `spread` rebalances
    each batch of text across more tasks before parsing, for sources with a few large files.
    """

    source: str
    target: str
    checkpoint: str
    every_seconds: float | None = None
    target_format: str = "parquet"
    max_files_per_batch: int | None = None
    max_records_per_batch: int = 10_000_000
    state_on_heap: bool = False
    spread: bool = False

    @classmethod
    def over_table(cls, spark: SparkSession, data_dir: str, table: str) -> "StreamJob":
        """Create a job that reads a table in `data_dir` into a new one in the shared directory."""
        source = table_path(data_dir, table)
        run_dir = new_run_dir(spark, f"from-{table}")
        return cls(source, f"{run_dir}/output", f"{run_dir}/checkpoint")

    def read(self, spark: SparkSession, schema: str | StructType) -> DataFrame:
        self._settle_source(spark)
        if is_delta(spark, self.source):
            # Repair jobs rewrite rows that the stream has already processed.
            reader = spark.readStream.format("delta").option("skipChangeCommits", True)
        else:
            reader = spark.readStream.format("parquet").option(
                "recursiveFileLookup", True
            )
            reader = reader.schema(schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        if not Files(spark, self.source).is_file(self.source):
            return reader.load(self.source)
        # The file source requires a directory or a glob, so pass a single file as a glob.
        parent_dir, separator, file_name = self.source.rpartition("/")
        return reader.load(f"{parent_dir}{separator}{{{file_name}}}")

    def read_in_small_splits(
        self, spark: SparkSession, schema: str | StructType
    ) -> DataFrame:
        """Like `read`, with the same batches but smaller splits, for tasks that sort all input.

        Spark looks up the split size in the reading session for every batch. The source therefore
        gets its own session and is shared through a global temp view, which leaves the caller's
        config unchanged. A split is never smaller than a Parquet row group.
        """
        read_session = spark.newSession()
        for name, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
            read_session.conf.set(name, value)
        read_session.conf.set("spark.sql.files.maxPartitionBytes", _SORTED_SPLIT_BYTES)
        database = spark.conf.get("spark.sql.globalTempDatabase")
        view = f"source_{uuid.uuid4().hex}"
        self.read(read_session, schema).createGlobalTempView(view)
        try:
            return spark.readStream.table(f"{database}.{view}")
        finally:
            spark.catalog.dropGlobalTempView(view)

    def read_text(self, spark: SparkSession, schema: str) -> DataFrame:
        df = self.read(spark, schema)
        return df.hint("rebalance") if self.spread else df

    def read_topic(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's records, starting from the earliest offset."""
        if not topic.is_kafka(self.source):
            return self.read(spark, schemas.TOPIC)
        reader = spark.readStream.format("kafka").options(
            **topic.kafka_read_options(self.source)
        )
        # Allow a hot Kafka partition to be split across several tasks.
        reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        reader = reader.option("maxOffsetsPerTrigger", self.max_records_per_batch)
        return topic.from_kafka_columns(reader.load())

    def read_bars(self, spark: SparkSession) -> DataFrame:
        schema = read_gold(spark, self.source).schema
        return flatten_windows(self.read(spark, schema).select(*schema.names))

    def table(self, spark: SparkSession, partition_by: Sequence[str] = ()) -> Table:
        return open_table(spark, self.target, partition_by, self.target_format)

    def side_table(self, spark: SparkSession, name: str) -> Table:
        """Open a side table of this job, such as `ticks_NAME.parquet` next to `ticks.parquet`."""
        target = self.target.rstrip("/")
        stem = target.removesuffix(".parquet")
        return open_table(
            spark, f"{stem}_{name}{target[len(stem) :]}", (), self.target_format
        )

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StreamingQuery:
        """Append the stream to the target table with exactly-once semantics across restarts.

        Avoids Spark's built-in file sink, whose readers would not see files added by repair jobs.
        """
        spark = df.sparkSession
        self.create_target(spark, df.schema, partition_by)
        return self.for_each_batch(
            df,
            lambda batch_df, batch_id: self.table(spark, partition_by).append(
                batch_df, batch_id
            ),
        )

    def create_target(
        self, spark: SparkSession, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create the target if missing, so downstream jobs can start before the first write."""
        Files(spark, self.target).make_folder(self.target)
        if self.target_format != "parquet" and not self.table(spark).exists:
            self.table(spark, partition_by).append(spark.createDataFrame([], schema))

    def publish(self, messages: DataFrame) -> StreamingQuery:
        """Publish messages to the target topic. Delivery to Kafka is at-least-once."""
        if not topic.is_kafka(self.target):
            return self.append(messages)
        writer = topic.to_kafka_columns(messages).writeStream.format("kafka")
        options = topic.kafka_write_options(self.target)
        return self._start(messages.sparkSession, writer.options(**options))

    def for_each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, BatchId], object],
        last_written_table: Table | None = None,
    ) -> StreamingQuery:
        """Pass each micro-batch to `process_batch`, which must tag every write with the batch ID.

        After a restart, a batch is reprocessed unless it was already committed to
        `last_written_table`, which defaults to the target.
        """

        def process_batch_once(batch_df: DataFrame, batch_number: int) -> None:
            spark = batch_df.sparkSession
            metadata = Files(spark, self.checkpoint).read_text(
                f"{self.checkpoint}/metadata"
            )
            batch_id = BatchId(json.loads(metadata)["id"], batch_number)
            if (last_written_table or self.table(spark)).has(batch_id):
                # Already committed, but the batch must still run to update the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                process_batch(batch_df, batch_id)
            # If this batch read part of a source commit, ensure the next one reads all the rest.
            self._settle_source(spark)

        return self._start(
            df.sparkSession, df.writeStream.foreachBatch(process_batch_once)
        )

    def watermark_millis(self, spark: SparkSession) -> int:
        """Return the watermark applied by the last committed batch, or 0 if there is none."""
        fs = Files(spark, self.checkpoint)
        committed_ids = [
            int(name) for name in fs.find(f"{self.checkpoint}/commits", "*[0-9]")
        ]
        if not committed_ids:
            return 0
        offsets = fs.read_text(f"{self.checkpoint}/offsets/{max(committed_ids)}")
        return json.loads(offsets.splitlines()[1])["batchWatermarkMs"]

    def read_target(self, spark: SparkSession, schema: str | StructType) -> DataFrame:
        return read_table(spark, self.target, schema)

    def _settle_source(self, spark: SparkSession) -> None:
        if not topic.is_kafka(self.source):
            Table(spark, self.source).settle()

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.outputMode("append").option(
            "checkpointLocation", self.checkpoint
        )
        is_long_running = self.every_seconds is not None
        if is_long_running:
            writer = writer.trigger(
                processingTime=f"{int(self.every_seconds * 1000)} milliseconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        settings = _STREAM_SETTINGS | state_settings(
            spark, self.state_on_heap, is_long_running
        )
        if Files(spark, self.checkpoint).is_mounted:
            settings |= _MOUNTED_CHECKPOINT_SETTINGS
        with fallback_settings(spark, settings):
            return writer.start()
