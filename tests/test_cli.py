"""End-to-end CLI tests, from argument parsing to output tables."""

import shlex
import shutil
from pathlib import Path

import pytest

from tests.support import assert_same_rows, at, records, run_sql
from tickloom.catalog import find_queries
from tickloom.cli import main
from tickloom.plans.alerts.plain_sql import ALERT_LOG_APPEND
from tickloom.plans.layers import plain_sql as layers_sql
from tickloom.sources.tables import (
    flatten_windows,
    load_bars,
    load_bronze,
    load_ticks,
    read_table,
)
from tickloom.streaming import plain_sql as streaming_sql


@pytest.fixture
def run(spark, hostile_dir, tmp_path):
    """Run a CLI command, expanding {data} to the input directory and {out} to an empty one."""
    dirs = {"data": shlex.quote(hostile_dir), "out": shlex.quote(str(tmp_path))}
    # Without this override, the CLI would switch the test session's time zone to UTC.
    timezone_key = "spark.sql.session.timeZone"
    timezone_args = ["--conf", f"{timezone_key}={spark.conf.get(timezone_key)}"]
    return lambda command: main([*timezone_args, *shlex.split(command.format(**dirs))])


@pytest.fixture
def assert_table(spark, hostile_dir, tmp_path):
    """Assert that a table in {out} matches a SQL query's result, ignoring the given columns."""

    def compare(name, sql, *ignored_columns):
        expected = run_sql(sql, hostile_dir).drop_columns(ignored_columns)
        actual_df = flatten_windows(read_table(spark, str(tmp_path / name)))
        assert_same_rows(actual_df.select(expected.column_names).toArrow(), expected)

    return compare


def test_help_and_readme_list_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert "medallion_chain_stream" in find_queries()
    assert [name for name in find_queries() if name not in help_text] == []
    assert [name for name in find_queries() if f"`{name}`" not in readme] == []


def test_query_accepts_options_and_prints_or_writes_result(
    spark, run, tmp_path, capsys
):
    run("query metrics_endpoint {data} --coin twin --rows 3")
    assert capsys.readouterr().out.count('"coin_id":"twin"') == 3
    run(
        "query metrics_endpoint {data} --coin twin --output {out}/result --output-format json"
    )
    assert records(spark.read.json(f"{tmp_path}/result"), "coin_id") == [("twin",)] * 10


def test_each_layer_runs_as_its_own_job(run, assert_table):
    run(
        "stream bronze {data}/topic_records.parquet {out}/bronze {out}/checkpoints/bronze"
    )
    run(
        "stream silver {out}/bronze {out}/silver {out}/checkpoints/silver --max-files-per-batch 1"
    )
    run("stream gold {out}/silver {out}/gold {out}/checkpoints/gold")
    assert_table("gold", streaming_sql.MEDALLION_CHAIN_STREAM)


def test_alert_stream_applies_threshold_option(spark, run, tmp_path):
    run(
        "stream alerts {data}/gold_bars.parquet {out}/alerts {out}/checkpoint --threshold 0.5"
    )
    alerts = records(read_table(spark, f"{tmp_path}/alerts"), "volatility")
    assert min(abs(volatility) for (volatility,) in alerts) > 0.5


def test_layers_run_as_single_pipeline(run, assert_table):
    run("run_layers {data}/topic_records.parquet {out}")
    assert_table("gold_bars.parquet", streaming_sql.MEDALLION_CHAIN_STREAM)


def test_alert_worker_and_queries_use_warehouse(spark, run, assert_table, tmp_path):
    run("run_system {data}/market_snapshots.parquet {out}")
    assert_table("alerts.parquet", streaming_sql.SNAPSHOTS_TO_ALERTS)
    run("check_alerts {data} {out} --check-time 2024-10-24T00:05:00")
    run("query alert_feed_endpoint {out} --output {out}/feed")
    assert set(records(read_table(spark, f"{tmp_path}/feed"), "logged_at")) == {
        (at(300),)
    }


def test_run_live_stops_after_given_duration(spark, run, tmp_path):
    run("run_live {data} {out} --speed 30 --seconds 1")
    assert not spark.streams.active
    assert "window_start" in load_bars(spark, str(tmp_path)).columns


def test_backfill_and_merge_update_stored_tables(run, assert_table):
    run("store_silver {data}/silver_ticks.parquet {out}/silver")
    run("store_gold {data}/gold_bars.parquet {out}/gold")
    run("backfill {out}/silver {out}/gold")
    assert_table("gold", layers_sql.GOLD_BACKFILL_UPSERT, "merge_action")
    run("merge {data}/bronze_messages.parquet {out}/silver")
    assert_table("silver", layers_sql.SILVER_MERGE_BRONZE, "inserted")


def test_layers_are_rebuilt_from_compacted_bronze(
    spark, run, assert_table, hostile_dir, tmp_path
):
    shutil.copytree(
        f"{hostile_dir}/bronze_messages.parquet", tmp_path / "bronze_messages.parquet"
    )
    run("compact {out}/bronze_messages.parquet --file-bytes 20000")
    assert records(load_bronze(spark, str(tmp_path))) == records(
        load_bronze(spark, hostile_dir)
    )
    run("rebuild {out}/bronze_messages.parquet {out}/silver {out}/gold")
    assert_table("gold", layers_sql.GOLD_REBUILD_FROM_BRONZE)


def test_deliveries_are_appended_to_alert_log(run, assert_table, tmp_path):
    run("store_alerts {data}/alert_log.parquet {out}/log")
    run("log_deliveries {data}/alert_deliveries.parquet {out}/log")
    assert_table("log", ALERT_LOG_APPEND, "appended")
    run("consolidate {out}/log")
    assert len(list(tmp_path.glob("log/*.parquet"))) == 1
    assert_table("log", ALERT_LOG_APPEND, "appended")


def test_recovers_quarantined_ticks_and_archives_expired_ticks(spark, run, tmp_path):
    run("run_layers {data}/topic_records.parquet {out} --clean")
    run("mend {out}/silver_ticks_quarantine.parquet {out}/silver_ticks.parquet")
    [(valid_count,)] = records(
        read_table(spark, f"{tmp_path}/silver_ticks_counts.parquet"), "kept"
    )
    tick_count = load_ticks(spark, str(tmp_path)).count()
    assert tick_count > valid_count
    run("expire {out}/silver_ticks.parquet {out}/archive --run-date 2999-01-01")
    assert load_ticks(spark, str(tmp_path)).isEmpty()
    archived_count_df = (
        read_table(spark, f"{tmp_path}/archive").groupBy().sum("tick_count")
    )
    assert records(archived_count_df) == [(tick_count,)]


def test_sql_command_queries_tables_in_data_dir(run, capsys):
    run("sql {data} 'SELECT min_by(coin_name, list_position) FROM coins'")
    assert "Never-Quoted" in capsys.readouterr().out
