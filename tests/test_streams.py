"""Streaming job behaviour across micro-batches, failures and restarts."""

import json
import shutil
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.hostile import write_tables
from tests.support import (
    EXPORTED_BARS_SCHEMA,
    at,
    bar,
    coin,
    land_parquet_file,
    records,
    make_tick,
    make_ticks_df,
    arrow_to_tuples,
    parametrize_queries,
)
from tickloom.plans.alerts.worker import next_check_time
from tickloom.plans.inputs import filter_timestamped_ticks
from tickloom.sources import schemas
from tickloom.sources.files import Files
from tickloom.sources.streams import StreamJob
from tickloom.sources.tables import (
    flatten_windows,
    load_ticks,
    load_topic,
    read_table,
    table_path,
)
from tickloom.streaming import alerts, cleaning, layers, notices, ticks
from tickloom.streaming.chain import (
    LAYERS,
    Warehouse,
    stream_market_caps_to_silver,
    process_snapshots,
    repair_layers,
)
from tickloom.streaming.live import Cadence, LiveSystem, live_cadence_run


@pytest.fixture
def job(tmp_path):
    return StreamJob(
        *(str(tmp_path / name) for name in ("source", "target", "checkpoint"))
    )


def land_and_process(spark, job, start_query, rows, schema=schemas.SILVER, **options):
    """Land the rows, if any, and process all available input from the job's checkpoint."""
    if rows:
        land_parquet_file(job.source, rows, schema)
    query = start_query(spark, job, **options)
    query.awaitTermination()
    return query


def simulate_crash_before_commit(job):
    """Return the job with a checkpoint copy whose last batch is written but uncommitted."""
    checkpoint_copy = f"{job.checkpoint}-killed"
    last_commit = max(
        Path(job.checkpoint, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )

    def ignore_last_commit(directory, _names):
        return (
            [last_commit.name, f".{last_commit.name}.crc"]
            if Path(directory) == last_commit.parent
            else []
        )

    shutil.copytree(job.checkpoint, checkpoint_copy, ignore=ignore_last_commit)
    return replace(job, checkpoint=checkpoint_copy)


def wild(coin_id, minute):
    return bar(coin_id, minute, 100.0, 99.0, 101.0)


def make_snapshot(seconds, price):
    # Mock price API response.
    body = json.dumps([{"id": "a", "current_price": price, "total_volume": 5}])
    return seconds, 1, at(seconds), 200, body


@parametrize_queries(layers.bronze_ingest_stream)
def test_bronze_stores_every_record_as_text(spark, result, data_dir):
    def decode(raw):
        return None if raw is None else raw.decode(errors="replace")

    topic_rows = records(load_topic(spark, data_dir), "msg_key", "msg_value")
    bronze_rows = arrow_to_tuples(result)
    expected = [(decode(key), decode(value)) for key, value in topic_rows]
    assert sorted((row[:2] for row in bronze_rows), key=repr) == sorted(
        expected, key=repr
    )
    assert all(timestamp is not None for *_, timestamp in bronze_rows)


@pytest.mark.parametrize("on_heap", [False, True], ids=["rocksdb", "heap"])
def test_gold_restores_open_windows_and_never_updates_finalized_bars(
    spark, job, on_heap
):
    job = replace(job, state_on_heap=on_heap)

    def read_gold():
        bars_df = flatten_windows(job.read_target(spark, schemas.GOLD))
        return records(bars_df, "window_start", "avg_price")

    land_and_process(
        spark, job, layers.start_gold, [make_tick("a", 5, 1.0), make_tick("a", 90, 2.0)]
    )
    assert read_gold() == [(at(0), 1.0)]

    late_tick = make_tick("a", 59, 9.0)
    open_window_tick = make_tick("a", 60, 4.0)
    watermark_tick = make_tick("b", 150, 7.0)
    query = land_and_process(
        spark, job, layers.start_gold, [late_tick, open_window_tick, watermark_tick]
    )
    assert read_gold() == [(at(0), 1.0), (at(60), 3.0)]
    assert query.lastProgress.stateOperators[0].numRowsRemoved == 1

    replay_query = land_and_process(
        spark, simulate_crash_before_commit(job), layers.start_gold, []
    )
    assert replay_query.lastProgress.batchId == query.lastProgress.batchId
    assert read_gold() == [(at(0), 1.0), (at(60), 3.0)]


@parametrize_queries(cleaning.silver_dedup_stream)
def test_stream_dedup_keeps_one_input_row_per_key(spark, result, data_dir):
    deduplicated_df = spark.createDataFrame(result)
    input_df = filter_timestamped_ticks(load_ticks(spark, data_dir)).select(
        *deduplicated_df.columns
    )
    dedup_key = ("coin_id", "api_timestamp")
    assert records(deduplicated_df, *dedup_key) == records(
        input_df.select(*dedup_key).distinct()
    )
    assert deduplicated_df.subtract(input_df).isEmpty()


def test_stream_dedup_keeps_state_within_horizon_and_routes_late_ticks_to_side_table(
    spark, job
):
    first_batch = [
        make_tick("a", 0, 1.0),
        make_tick("a", 50, 2.0),
        make_tick("a", 50, 2.0),
    ]
    land_and_process(spark, job, cleaning.start_dedup, first_batch, horizon=60)
    duplicate_tick = make_tick("a", 0, 9.0)
    late_tick = make_tick("a", -11, 7.0)
    new_tick = make_tick("a", 100, 3.0)
    land_and_process(
        spark,
        simulate_crash_before_commit(job),
        cleaning.start_dedup,
        [duplicate_tick, late_tick, new_tick],
        horizon=60,
    )
    assert records(job.read_target(spark, schemas.SILVER), "price") == [
        (1.0,),
        (2.0,),
        (3.0,),
    ]
    assert records(job.side_table(spark, "late").read()) == [late_tick]
    assert records(
        job.side_table(spark, "counts").read(), *cleaning.RECORD_OUTCOMES
    ) == [(3, 0, 2, 1)]


def test_notices_are_emitted_as_event_time_advances_across_restarts(
    spark, job, tmp_path
):
    land_parquet_file(
        coins_path := f"{tmp_path}/coins", [coin("a"), coin("b")], schemas.COINS
    )

    def run_notices(stream_job, *rows):
        land_and_process(
            spark,
            stream_job,
            notices.start_notices,
            rows,
            EXPORTED_BARS_SCHEMA,
            coins=coins_path,
        )
        return records(spark.read.parquet(job.target))

    no_data_notice = ("b", at(60), "no_data", None)
    stale_notice = ("a", at(360), "stale", at(60))
    assert run_notices(job, wild("a", 0), wild(None, 5)) == [no_data_notice]
    assert run_notices(job, wild("unlisted", 6)) == [stale_notice, no_data_notice]
    assert run_notices(
        simulate_crash_before_commit(job), wild("a", 9), wild("b", 9)
    ) == [
        stale_notice,
        ("a", at(600), "returned", at(60)),
        no_data_notice,
        ("b", at(600), "returned", None),
    ]


def test_session_window_stays_open_across_restart(spark, job):
    land_and_process(spark, job, ticks.start_sessions, [make_tick("a", 0, 1.0)])
    land_and_process(
        spark,
        job,
        ticks.start_sessions,
        [make_tick("a", 300, None), make_tick("b", 630, 1.0)],
    )
    assert records(job.read_target(spark, ticks.SESSIONS_SCHEMA)) == [
        ("a", at(0), at(600), 2)
    ]


def test_backlog_is_sessionized_in_one_batch_with_small_input_splits(spark, job):
    session = spark.newSession()
    split_size_key = "spark.sql.files.maxPartitionBytes"
    # Mimic a table far larger than the cluster, where Spark won't split a file just for parallelism.
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set(split_size_key, "128m")
    backlog_df = session.range(3_000_000, numPartitions=1).selectExpr(
        "'a' AS coin_id",
        "timestamp_millis(if(id = 0, 9000000, id)) AS api_timestamp",
        *(f"rand({seed}) AS unread_{seed}" for seed in range(3)),
    )
    backlog_df.write.option("parquet.block.size", 2**21).parquet(
        job.source, compression="none"
    )

    query = land_and_process(session, job, ticks.start_sessions, [])
    tracker = spark.sparkContext.statusTracker()
    first_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(str(query.runId))))
    assert tracker.getStageInfo(min(first_job.stageIds)).numTasks > 10
    assert query.recentProgress[0].numInputRows == 3_000_000
    assert records(job.read_target(session, ticks.SESSIONS_SCHEMA), "tick_count") == [
        (2_999_999,)
    ]
    assert session.conf.get(split_size_key) == "128m"


def test_sliding_ranges_aggregate_ticks_across_restart(spark, job):
    for rows in (
        [make_tick("a", 70, 1.0)],
        [make_tick("a", 130, 3.0), make_tick("b", 210, 1.0)],
    ):
        land_and_process(spark, job, ticks.start_sliding_ranges, rows, minutes=2)
    ranges_df = job.read_target(spark, ticks.RANGES_SCHEMA)
    assert records(ranges_df, "window_start", "range_pct") == [
        (at(0), 0.0),
        (at(60), 100.0),
    ]


def test_latest_prices_handle_late_ticks_and_batch_replay(spark, job):
    land_and_process(spark, job, ticks.start_latest_prices, [make_tick("a", 50, 2.0)])
    land_and_process(spark, job, ticks.start_latest_prices, [make_tick("a", 10, 9.0)])
    replay_query = land_and_process(
        spark, simulate_crash_before_commit(job), ticks.start_latest_prices, []
    )
    assert replay_query.lastProgress.batchId == 1
    assert records(read_table(spark, job.target)) == [("a", 2.0, at(50), at(10), 2)]


def test_batch_replay_does_not_duplicate_alerts(spark, job):
    land_and_process(
        spark,
        job,
        alerts.start_alerts,
        [wild("a", 0), bar("b", 0, 1.0)],
        EXPORTED_BARS_SCHEMA,
    )
    land_and_process(
        spark,
        simulate_crash_before_commit(job),
        alerts.start_alerts,
        [wild("a", 1)],
        EXPORTED_BARS_SCHEMA,
    )
    assert records(job.read_target(spark, alerts.ALERTS_SCHEMA), "window_start") == [
        (at(0),),
        (at(60),),
    ]


def test_alert_cooldown_persists_across_restart(spark, job):
    for minutes in ([0, 1], [4, 5, 6]):
        rows = [wild("a", minute) for minute in minutes]
        land_and_process(
            spark, job, alerts.start_spaced_alerts, rows, EXPORTED_BARS_SCHEMA
        )
    alerts_df = job.read_target(spark, alerts.COOLDOWN_ALERTS_SCHEMA)
    assert records(alerts_df, "window_start", "suppressed_before") == [
        (at(0), 0),
        (at(300), 2),
    ]


def test_stream_join_buffers_alerts_and_lead_bars_for_bounded_time(spark, job):
    for rows in (
        [wild("a", 0), wild("a", 20), wild("lead", 21)],
        [wild("lead", 0), bar("lead", 20, 5.0), wild("a", 21)],
    ):
        land_and_process(
            spark,
            job,
            alerts.start_alerts_in_context,
            rows,
            EXPORTED_BARS_SCHEMA,
            lead_coin="lead",
        )
    joined_df = job.read_target(spark, alerts.MARKET_CONTEXT_ALERTS_SCHEMA)
    assert records(joined_df, "window_start", "market_wide") == [
        (at(1200), False),
        (at(1260), True),
    ]


def test_full_pipeline_is_idempotent(spark, tmp_path):
    landing_dir = str(tmp_path / "landed")
    warehouse = Warehouse(str(tmp_path / "warehouse"))
    land_parquet_file(
        landing_dir,
        [make_snapshot(0, 99), make_snapshot(30, 101), make_snapshot(90, 100)],
        schemas.SNAPSHOTS,
    )

    def run_pipeline():
        process_snapshots(spark, landing_dir, warehouse)
        table_names = ["topic_records", *LAYERS, "alerts"]
        return [
            records(read_table(spark, warehouse.path(name))) for name in table_names
        ]

    first_run = run_pipeline()
    assert list(map(len, first_run)) == [3, 3, 3, 1, 1]
    assert run_pipeline() == first_run


def test_pipeline_resumes_after_table_repair(spark, tmp_path):
    landing_dir = str(tmp_path / "landed")
    warehouse = Warehouse(str(tmp_path / "warehouse"))

    def run_pipeline(*snapshots):
        land_parquet_file(landing_dir, snapshots, schemas.SNAPSHOTS)
        return records(process_snapshots(spark, landing_dir, warehouse), "window_start")

    def read_raw_parquet(table):
        return spark.read.parquet(warehouse.path(table))

    run_pipeline(make_snapshot(0, 99))
    run_pipeline(make_snapshot(30, 101), make_snapshot(90, 100))
    closed_window_tick = make_tick("a", 10, 400.0)
    duplicate_tick = make_tick("a", 30, 7.0)
    open_window_tick = make_tick("a", 70, 200.0)
    for _ in range(2):
        repair_layers(
            spark,
            warehouse,
            make_ticks_df(spark, closed_window_tick, duplicate_tick, open_window_tick),
        )
        assert records(read_raw_parquet("gold_bars"), "avg_price") == [(200.0,)]
    bronze_df = read_raw_parquet("bronze_messages")
    assert (
        len(bronze_df.inputFiles())
        == bronze_df.select("ingestion_date").distinct().count()
    )

    assert run_pipeline(make_snapshot(100, 600), make_snapshot(150, 1)) == [
        (at(0),),
        (at(60),),
    ]
    assert [read_raw_parquet(table).count() for table in LAYERS] == [5, 7, 2]
    assert records(read_raw_parquet("gold_bars"), "avg_price") == [(200.0,), (300.0,)]


def test_cleaning_pipeline_accounts_for_all_records_after_crash_between_table_commits(
    spark, tmp_path
):
    landing_dir = f"{tmp_path}/landed"
    warehouse = Warehouse(f"{tmp_path}/warehouse", clean=True)
    first_batch = [
        make_snapshot(0, 99),
        make_snapshot(0, 101),
        make_snapshot(1, "cheap"),
        make_snapshot(90, 110),
    ]
    land_parquet_file(landing_dir, first_batch, schemas.SNAPSHOTS)
    process_snapshots(spark, landing_dir, warehouse)
    land_parquet_file(
        landing_dir,
        [make_snapshot(59, 5), make_snapshot(90, 110), make_snapshot(600, 1)],
        schemas.SNAPSHOTS,
    )
    original_move = Files.move
    for table in ("silver_ticks", "gold_bars_last"):

        def fail_on_commit(fs, source, target, table=table):
            assert not target.startswith(f"{warehouse.path(table)}/_ready"), "killed"
            original_move(fs, source, target)

        with patch.object(Files, "move", fail_on_commit), pytest.raises(
            Exception, match="killed"
        ):
            process_snapshots(spark, landing_dir, warehouse)
    process_snapshots(spark, landing_dir, warehouse)

    def read_rows(table, *columns):
        return records(spark.read.parquet(warehouse.path(table)), *columns)

    assert read_rows("silver_ticks_counts", *cleaning.RECORD_OUTCOMES) == [(4, 1, 1, 1)]
    assert read_rows("silver_ticks_quarantine", "reason") == [("missing_field",)]
    assert read_rows("silver_ticks_late", "price") == [(5.0,)]
    assert (
        read_rows("silver_ticks", "event_date", "event_hour") == [(at(0).date(), 0)] * 4
    )
    bars = read_rows("gold_bars", "avg_price", "price_change", "volatility")
    assert bars == [(100.0, None, 2.0), (110.0, 10.0, 0.0)]


def test_silver_schema_evolution_adds_column_without_rewriting_files(spark, tmp_path):
    landing_dir = f"{tmp_path}/landed"
    warehouse = Warehouse(f"{tmp_path}/warehouse")
    silver_path = Path(warehouse.path("silver_ticks"))
    land_parquet_file(silver_path, [make_tick("old", 0, 1.0)], schemas.SILVER)
    [old_file] = silver_path.iterdir()
    # Mock price API response.
    body = '[{"id": "new", "current_price": NaN, "market_cap": 7}]'
    land_parquet_file(landing_dir, [(1, 1, at(5), 200, body)], schemas.SNAPSHOTS)
    for _ in range(2):
        stream_market_caps_to_silver(spark, landing_dir, warehouse)
        rows = records(
            spark.read.parquet(str(silver_path)), "coin_id", "price", "market_cap"
        )
        assert rows == [("new", None, 7.0), ("old", 1.0, None)] and old_file.exists()


@pytest.fixture
def live_dir(tmp_path):
    tables = {
        "coins": [coin("a")],
        "watchlists": [(1, "a", None, 204), (2, "a", None, 500)],
        "market_snapshots": [
            make_snapshot(0, 99),
            make_snapshot(30, 101),
            make_snapshot(90, 100),
        ],
    }
    return write_tables(tmp_path / "data", tables)


def test_live_system_processes_snapshots_incrementally(spark, live_dir, tmp_path):
    warehouse = Warehouse(str(tmp_path / "warehouse"))
    with LiveSystem(
        spark, live_dir, warehouse, Cadence().faster(30), next_check_time
    ) as system:
        system.catch_up()
        assert records(system.table("cards").read(), "volatility_label") == [
            ("2% Vol",)
        ]
        new_snapshots = [make_snapshot(100, 300), make_snapshot(150, 1)]
        land_parquet_file(
            table_path(live_dir, "market_snapshots"), new_snapshots, schemas.SNAPSHOTS
        )
        system.catch_up()
    assert not spark.streams.active
    candles_df = system.table("candles").read()
    assert records(candles_df, "open_price", "close_price") == [
        (100.0, 100.0),
        (100.0, 200.0),
    ]
    assert records(system.table("alert_log").read(), "volatility") == [(2.0,), (100.0,)]
    assert spark.read.parquet(warehouse.path("outbox")).count() == 4
    assert records(system.table("statuses").read(), "status") == [
        ("failed",),
        ("sent",),
    ]
    assert not list(Path(warehouse.root).glob("*/_replaced/**/*.parquet"))


def test_each_live_job_has_its_own_trigger_interval(spark, live_dir, tmp_path):
    with LiveSystem(spark, live_dir, Warehouse(str(tmp_path / "warehouse"))) as system:
        trigger_intervals_ms = {
            name: system.queries[name]._jsq.streamingQuery().trigger().intervalMs()
            for name in ("publisher", "alert_worker", "dashboard")
        }
    assert trigger_intervals_ms == {
        "publisher": 30_000,
        "alert_worker": 60_000,
        "dashboard": 10_000,
    }


def test_live_run_returns_candles_with_alert_counts(spark, live_dir):
    dashboard_df = live_cadence_run(spark, live_dir)
    assert records(dashboard_df, "coin_id", "close_price", "alert_count") == [
        ("a", 100.0, 1)
    ]


@parametrize_queries(live_cadence_run, on=["empty"])
def test_live_run_without_snapshots_returns_empty_dashboard(result):
    assert result.num_rows == 0
