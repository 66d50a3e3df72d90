"""Table maintenance jobs: idempotency and preservation of unaffected data."""

import json
from contextlib import suppress
from datetime import date
from pathlib import Path

import pytest

from tests.hostile import write_tables
from tests.support import (
    Stopped,
    at,
    bar,
    make_bars_df,
    coin,
    make_df,
    land_parquet_file,
    records,
    stopping_at_move,
    make_tick,
    make_ticks_df,
)
from tickloom.functions.times import DAY, HOUR
from tickloom.plans.alerts.log import append_new_alerts, get_first_successful_attempts
from tickloom.plans.alerts.worker import alert_worker_cycle, run_cycle
from tickloom.plans.ingest.messages import parse_messages
from tickloom.plans.layers.bronze import CompactionReport, compact_bronze
from tickloom.plans.layers.gold import backfill_bars, rebuild_layers, write_bars
from tickloom.plans.layers.layout import BAR_DATE, CALENDAR_COLUMNS, INGESTION_DATE
from tickloom.plans.layers.quarantine import repair_messages, replay_quarantine
from tickloom.plans.layers.retention import ARCHIVE_DATE, archive_expired
from tickloom.plans.layers.silver import enforce_schema, merge_ticks, write_partitioned
from tickloom.sources import schemas
from tickloom.sources.publish import Table
from tickloom.sources.tables import read_table

PARTITION_COLUMNS = {
    "bronze": [INGESTION_DATE],
    "silver": CALENDAR_COLUMNS,
    "gold": [BAR_DATE],
    "archive": [ARCHIVE_DATE],
}


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: Table(
        spark, str(tmp_path / name), PARTITION_COLUMNS.get(name, ())
    )


def message(seconds, price):
    fields = {"timestamp": at(seconds).timestamp(), "coin_id": "a", "price": price}
    return None, json.dumps(fields), at(seconds)


def make_bronze_df(spark, *rows):
    return make_df(spark, rows, schemas.BRONZE)


def test_schema_enforcement_routes_messages_to_silver_or_quarantine(spark, tmp_path):
    bronze_df = make_bronze_df(
        spark, message(0, 1.5), message(1, "1.5"), message(2, None)
    )
    quarantine_df = enforce_schema(bronze_df, f"{tmp_path}/split")
    assert records(quarantine_df, "reason") == [("missing_field",), ("wrong_type",)]
    silver_df = read_table(spark, f"{tmp_path}/split/table=silver", schemas.SILVER)
    assert records(silver_df) == [make_tick("a", 0, 1.5, volume=None)]


def test_silver_write_overwrites_only_affected_partitions(spark, table):
    write_partitioned(
        make_ticks_df(spark, make_tick("a", 0, 1.0), make_tick("a", HOUR, 2.0)),
        table("silver"),
    )
    for _ in range(2):
        write_partitioned(
            make_ticks_df(spark, make_tick("b", HOUR + 1, 3.0)), table("silver")
        )
        assert records(table("silver").read(), "event_hour", "price") == [
            (0, 1.0),
            (1, 3.0),
        ]


def test_merge_ticks_is_idempotent(spark, table):
    write_partitioned(
        make_ticks_df(spark, make_tick("a", 0, 1.0), make_tick("a", 0, 1.0)),
        table("silver"),
    )
    bronze_df = make_bronze_df(spark, message(0, 9), message(HOUR, 3), message(HOUR, 2))
    for _ in range(2):
        merge_ticks(parse_messages(bronze_df), table("silver"))
        assert records(table("silver").read(), "price") == [(1.0,), (1.0,), (2.0,)]


def test_backfill_is_idempotent_and_rewrites_only_affected_partitions(spark, table):
    existing_df = make_bars_df(
        spark, bar("a", -1, 1.0), bar(None, 0, 2.0), bar("a", 0, 3.0)
    )
    write_bars(existing_df, table("gold"))
    previous_day_df = (
        table("gold").read().filter("bar_date = '2024-10-23'").select("_metadata.*")
    )
    original_metadata = records(previous_day_df)
    for _ in range(2):
        backfill_bars(
            make_ticks_df(spark, make_tick(None, 5, None), make_tick("a", 65, 4.0)),
            table("gold"),
        )
        assert records(
            table("gold").read(), "window.start", "coin_id", "avg_price"
        ) == [
            (at(-60), "a", 1.0),
            (at(0), None, None),
            (at(0), "a", 3.0),
            (at(60), "a", 4.0),
        ]
    assert records(previous_day_df) == original_metadata
    assert not list(Path(table("gold").path).glob("_replaced/*/old/*2024-10-23"))


def test_rebuild_overwrites_silver_and_gold(spark, table):
    rebuild_layers(
        make_bronze_df(spark, message(-DAY, 5)), table("silver"), table("gold")
    )
    bronze_df = make_bronze_df(
        spark, message(0, 99), message(0, 99), message(1, 101), message(120, 110)
    )
    rebuild_layers(bronze_df, table("silver"), table("gold"))
    assert records(table("silver").read(), "event_day") == [(24,)] * 3
    assert records(table("gold").read(), "price_change", "volatility") == [
        (None, 2.0),
        (10.0, 0.0),
    ]


@pytest.fixture
def small_files(spark, tmp_path, table):
    for minute in range(-4, 4):
        texts = [None, "", "a\r\n", "same", "same"]
        land_parquet_file(
            tmp_path / "bronze",
            [(text, text, at(minute * 60)) for text in texts],
            schemas.BRONZE,
        )
    return table("bronze")


def test_compaction_reduces_file_count_and_preserves_rows(spark, tmp_path, small_files):
    original_rows = records(small_files.read())
    compact_bronze(small_files, report_path=f"{tmp_path}/report")
    assert records(spark.read.parquet(f"{tmp_path}/report")) == [(40, 8, 2)]
    assert compact_bronze(small_files) == CompactionReport(40, 2, 2)
    assert (
        records(spark.read.parquet(small_files.path).drop(INGESTION_DATE))
        == original_rows
    )


def test_compacted_files_are_evenly_sized(tmp_path, small_files):
    compact_bronze(
        small_files, 3 * next((tmp_path / "bronze").iterdir()).stat().st_size
    )
    rows_per_file_df = (
        small_files.read().groupBy("ingestion_date", "_metadata.file_path").count()
    )
    expected_dates = [date(2024, 10, day) for day in (23, 23, 24, 24)]
    assert [
        day for day, _ in records(rows_per_file_df, "ingestion_date", "count")
    ] == expected_dates
    assert all(8 <= count <= 12 for (count,) in records(rows_per_file_df, "count"))


def test_delivered_alert_is_logged_once(spark, table):
    attempts = [("x", 5, 500), ("x", 20, 204), ("x", 10, 204), ("y", 0, 200)]
    rows = [
        (alert_id, "a", 1.0, 1.0, 1.0, 0.5, at(seconds), status)
        for alert_id, seconds, status in attempts
    ]
    for _ in range(2):
        append_new_alerts(
            get_first_successful_attempts(make_df(spark, rows, schemas.DELIVERIES)),
            table("log"),
        )
        assert records(table("log").read(), "alert_id", "logged_at") == [("x", at(10))]


def test_worker_alerts_once_per_check_until_bar_is_stale(spark, table):
    watchlists_df = make_df(
        spark, [(1, "a,a", None, 204), (2, "a", None, None)], schemas.WATCHLISTS
    )
    bars_df = make_bars_df(spark, bar("a", -1, 0.5, 0.25, 0.75))
    coins_df = make_df(spark, [coin("a", low_price=True)], schemas.COINS)
    for seconds in (300, 300, 60, 60, 301):
        run_cycle(
            watchlists_df, bars_df, at(seconds), table("outbox"), table("log"), coins_df
        )

    assert records(table("log").read(), "logged_at") == [(at(60),), (at(300),)]
    outbox_rows = records(table("outbox").read(), "status", "payload")
    assert [status for status, _ in outbox_rows] == ["failed", "failed", "sent", "sent"]
    assert (
        json.loads(outbox_rows[0][1])["content"].splitlines()[1]
        == "**Average Price:** $0.5000"
    )


def test_outbox_is_plain_parquet_with_per_coin_price_precision(spark, tmp_path):
    tables = {
        "coins": [coin("cheap", low_price=True)],
        "watchlists": [(1, "cheap", None, 204)],
        "gold_bars": [bar("cheap", 0, 0.0042, 0.0041, 0.0043), bar(None, 2, 1.0)],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    for _ in range(2):
        alert_worker_cycle(spark, data_dir, results=f"{tmp_path}/cycle")
    outbox_df = spark.read.parquet(f"{tmp_path}/cycle/outbox")
    [(payload, checked_at)] = records(outbox_df, "payload", "checked_at")
    assert "**Average Price:** $0.0042" in payload and checked_at == at(240)


def test_repair_fixes_only_formatting_errors(spark):
    # Deliberately malformed messages, mapped to the expected price and timestamp.
    seconds = int(at(0).timestamp())
    cases = {
        f' [{{"coin_id": "a", "price": "-1.5e1", "timestamp": "{seconds}"}}]': (
            -15.0,
            at(0),
        ),
        f'{{"COIN_ID": "a", "Price": 2, "PRICE": 3, "timestamp": {seconds}007}}': (
            2.0,
            at(0.007),
        ),
        '{"coin_id": "a", "price": 1, "timestamp": "2024-10-24T02:00:00.5+02:00"}': (
            1.0,
            at(0.5),
        ),
        '{"coin_id": "a", "price": 1, "timestamp": "2024-10-24T02:00:00"}': (
            None,
            None,
        ),
        '{"coin_id": "a", "price": null, "Price": 2, "timestamp": 1}': (None, None),
        '{"coin_id": "a", "price": " 1", "timestamp": 1}': (None, None),
        '{"coin_id": "a", "price": 1, "volume_24h": "NaN", "timestamp": 1}': (
            None,
            None,
        ),
        '{"coin_id": 7, "price": 1, "timestamp": 1}': (None, None),
        '[{"coin_id": "a", "price": 1, "timestamp": 1}, {}]': (None, None),
        '[[{"coin_id": "a", "price": 1, "timestamp": 1}]]': (None, None),
        None: (None, None),
    }
    repaired_df = repair_messages(
        make_bronze_df(spark, *((None, payload, at(0)) for payload in cases))
    )
    actual = records(repaired_df, "msg_value", "price", "api_timestamp")
    assert {
        payload: (price, timestamp) for payload, price, timestamp in actual
    } == cases


@pytest.mark.parametrize(
    ("step", "place"), [(0, "ticks/_ready"), (0, "ticks/part"), (9, "never")]
)
def test_quarantine_replay_is_exactly_once_across_crashes_and_reruns(
    spark, table, step, place
):
    def quarantine_messages(*messages):
        land_parquet_file(
            table("bad").path,
            [(*row, "wrong_type") for row in messages],
            schemas.QUARANTINE,
        )

    quarantine_messages(message(0, "1"), message(0, "1"), message(1, "one"))
    with suppress(Stopped), stopping_at_move(step, place):
        replay_quarantine(table("bad"), table("ticks"))
    quarantine_messages(message(2, "2"))
    replay_quarantine(table("bad"), table("ticks"))
    assert records(table("ticks").read(), "price") == [(1.0,), (1.0,), (2.0,)]
    assert records(table("bad").read()) == [(*message(1, "one"), "wrong_type")]


@pytest.mark.parametrize(
    ("step", "place"), [(0, "archive/archive_date"), (0, "ticks/_ready")]
)
def test_archiving_counts_each_tick_once_across_crashes_and_reruns(
    spark, table, step, place
):
    ticks = [
        make_tick("a", 0, 1.0),
        make_tick("a", 0, 1.0),
        make_tick(None, None, None, ingested=DAY - 1),
    ]
    ticks += [
        make_tick("a", 9, 4.0, ingested=DAY),
        make_tick("a", 9, 9.0, ingested=2 * DAY),
    ]
    land_parquet_file(table("ticks").path, ticks, schemas.SILVER)
    with pytest.raises(Stopped), stopping_at_move(step, place):
        archive_expired(table("ticks"), table("archive"), date(2024, 10, 26))
    for _ in range(2):
        archive_expired(table("ticks"), table("archive"), date(2024, 10, 27))
    archived_rows = records(
        table("archive").read(), "hour_start", "tick_count", "price_sum"
    )
    assert archived_rows == [(None, 1, None), (at(0), 3, 6.0)]
    assert records(table("ticks").read()) == ticks[-1:]
