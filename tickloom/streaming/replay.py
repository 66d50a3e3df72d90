"""Replay historical data through a streaming job in its original arrival order."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.files import Files
from tickloom.sources.parquet import write_table
from tickloom.sources.streams import StreamJob
from tickloom.sources.workspace import new_run_dir

StreamStarter = Callable[[SparkSession, StreamJob], StreamingQuery]


def write_replay_batches(
    df: DataFrame, batch_number: Column, input_dir: str
) -> Iterator[None]:
    """Create `input_dir`, stage `df` and return an iterator that moves in one batch per step.

    Batches are moved in ascending order of `batch_number`, which must be a non-null integer.
    """
    staging_dir = f"{input_dir}/_pending"
    fs = Files(df.sparkSession, input_dir)
    write_table(df.withColumn("delivery", batch_number), staging_dir, ["delivery"])
    batch_numbers = sorted(
        int(name.partition("=")[2]) for name in fs.find(staging_dir, "delivery=*")
    )
    if not batch_numbers:
        # Write one batch even for empty input, so that jobs create their output.
        write_table(df, f"{staging_dir}/delivery=0")
    partitions = (f"delivery={number}" for number in batch_numbers or [0])
    return (
        fs.move(f"{staging_dir}/{name}", f"{input_dir}/{name}") for name in partitions
    )


def replay(
    df: DataFrame, batch_number: Column, start_query: StreamStarter
) -> StreamJob:
    """Replay `df` through a streaming job using `write_replay_batches`.

    Each run processes one whole batch and stops; the next run resumes from the checkpoint.
    Returns the job, whose input, output and checkpoint are in a new shared directory.
    """
    run_dir = new_run_dir(df.sparkSession, "replay")
    job = StreamJob(f"{run_dir}/arrived", f"{run_dir}/output", f"{run_dir}/checkpoint")
    for _ in write_replay_batches(df, batch_number, job.source):
        start_query(df.sparkSession, job).awaitTermination()
    return job


def bucket_by_time(df: DataFrame, time_col: str, num_buckets: int) -> Column:
    """Return batch numbers that split the non-null `time_col` into equal-width buckets."""
    seconds = unix_seconds(time_col)
    min_seconds, max_seconds = df.agg(F.min(seconds), F.max(seconds)).first()
    if min_seconds is None:
        return lit(0)
    return floor(
        (seconds - min_seconds) * num_buckets / (max_seconds - min_seconds + 1)
    )
