"""Tests for large-cluster conditions: executor loss and tables too large to broadcast."""

import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

import pytest

import corpus_pipeline
from tests.support import sample_dir
from tickloom.llm.line_dedup import deduplicated_lines
from tickloom.llm.url_filter import url_verdicts
from tickloom.llm.web_archive import archived_pages
from tickloom.operators import joins
from tickloom.sources.workspace import checkpoint_df

JOBS = (corpus_pipeline.run, deduplicated_lines, archived_pages, url_verdicts)


def run_all_jobs(spark):
    """Collect each job's rows, excluding double columns, which vary with summation order."""

    def run_job(job):
        df = job(spark.newSession(), sample_dir("sf0.001"))
        exact_columns = [name for name, dtype in df.dtypes if dtype != "double"]
        return Counter(map(repr, df.select(*exact_columns).collect()))

    with ThreadPoolExecutor() as pool:
        return dict(zip(JOBS, pool.map(run_job, JOBS)))


@contextmanager
def losing_shuffles(spark, jobs_between_losses=25):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    loss_job_ids = [0]

    def drop_shuffle_outputs():
        while not stop_event.wait(0.02):
            oldest_job_id = min(status_tracker.getActiveJobsIds(), default=0)
            if oldest_job_id >= loss_job_ids[-1] + jobs_between_losses:
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                loss_job_ids.append(oldest_job_id)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert len(loss_job_ids) > 5


@pytest.fixture(scope="module")
def calm_results(spark):
    return run_all_jobs(spark)


@pytest.fixture(scope="module")
def rough_results(spark):
    with pytest.MonkeyPatch.context() as patch, losing_shuffles(spark):
        patch.setattr(joins, "measured", lambda df: (checkpoint_df(df), 2**40))
        patch.setattr(joins, "salted_join", partial(joins.salted_join, rows_per_lane=2))
        return run_all_jobs(spark)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__module__)
def test_shuffle_loss_and_salted_joins_do_not_change_results(
    job, calm_results, rough_results
):
    assert calm_results[job] and rough_results[job] == calm_results[job]
