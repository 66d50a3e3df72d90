"""Table writes, working directories and Kafka topic configuration."""

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    Stopped,
    at,
    make_df,
    land_parquet_file,
    records,
    stopping_at_move,
)
from tickloom.session import fallback_settings
from tickloom.sources import schemas, topic
from tickloom.sources.publish import BatchId, Table, open_table
from tickloom.sources.tables import read_table
from tickloom.sources.workspace import checkpoint_df, new_run_dir, get_shared_dir

TABLE_SCHEMA = "text string, day int"
INITIAL_ROWS = [("old", 1), ("old", 2), ("undated", None)]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/a table", ["day"])
    table.replace(make_df(spark, INITIAL_ROWS, TABLE_SCHEMA))
    return table


def read_raw_parquet(table):
    return records(table.spark.read.parquet(table.path))


def list_parquet_files(table):
    return sorted(Path(table.path).rglob("*.parquet"))


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    unaffected_files = [
        file for file in list_parquet_files(table) if "day=2" not in str(file)
    ]
    table.replace_partitions(make_df(spark, [("new", 2), ("new", 3)], TABLE_SCHEMA))
    assert read_raw_parquet(table) == [
        ("new", 2),
        ("new", 3),
        ("old", 1),
        ("undated", None),
    ]
    assert (
        set(unaffected_files) < set(list_parquet_files(table))
        and len(list_parquet_files(table)) == 4
    )


def test_overwrite_backs_up_files_from_other_writers(spark, table):
    original_filenames = {file.name for file in list_parquet_files(table)}
    Table(spark, table.path).replace(make_df(spark, [("new", 3)], TABLE_SCHEMA))
    assert read_raw_parquet(table) == [("new", 3)]
    assert {
        file.name for file in list_parquet_files(table) if "_replaced" in file.parts
    } == original_filenames


def test_failed_validation_leaves_table_unchanged(spark, table):
    def fail_validation(_staged):
        raise RuntimeError("refused")

    with pytest.raises(RuntimeError, match="refused"):
        table.replace(make_df(spark, [("new", 1)], TABLE_SCHEMA), check=fail_validation)
    assert read_raw_parquet(table) == INITIAL_ROWS


@pytest.mark.parametrize("unnoticed", [False, True])
def test_partition_overwrite_is_atomic_on_crash_at_any_step(spark, tmp_path, unnoticed):
    new_df = make_df(spark, [("new", 1), ("new", 3)], TABLE_SCHEMA)
    batch_id = BatchId("test", 4)
    for step in count():
        path = f"{tmp_path}/{step}"
        land_parquet_file(f"{path}/day=1", [("old",)], "text string")
        try:
            with stopping_at_move(step):
                Table(spark, path).replace_partitions(
                    new_df, batch_id, unnoticed=unnoticed
                )
            break
        except Stopped:
            actual = (
                Table(spark, path).has(batch_id),
                records(spark.read.parquet(path)),
            )
            assert actual == (
                (True, records(new_df)) if step else (False, [("old", 1)])
            )
    assert step > 4


def test_append_is_idempotent_and_empty_batch_adds_no_file(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    df = make_df(spark, [("a", 1)], TABLE_SCHEMA)
    table.append(df.limit(0))
    assert read_raw_parquet(table) == []
    for batch_id in (
        BatchId("one", 0),
        BatchId("one", 1),
        BatchId("one", 0),
        BatchId("other", 0),
    ):
        table.append(df, batch_id)
    table.append(df.filter("day > 1"), BatchId("one", 2))
    assert len(read_raw_parquet(table)) == 3 and len(list_parquet_files(table)) == 4


def test_delete_rewrites_only_affected_files(spark, table):
    table.append(
        make_df(spark, [("goes", 1), ("stays", 1), (None, 1)], TABLE_SCHEMA).coalesce(1)
    )
    original_files = set(list_parquet_files(table))
    table.delete_where("text = 'goes' OR day IS NULL")
    assert read_raw_parquet(table) == [(None, 1), ("old", 1), ("old", 2), ("stays", 1)]
    assert (
        len(original_files & set(list_parquet_files(table))) == 2
        and len(list_parquet_files(table)) == 3
    )


def test_append_rejects_streaming_file_sink_table(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="file sink"):
        Table(spark, str(tmp_path)).append(spark.range(1))


def test_table_format_is_passed_to_writer(spark, tmp_path):
    with pytest.raises(Exception, match="(?i)data source.*delta"):
        open_table(spark, str(tmp_path), table_format="delta").append(spark.range(1))
    with pytest.raises(ValueError, match="parquet or delta"):
        open_table(spark, str(tmp_path), table_format="csv")


def test_delta_table_is_never_read_as_plain_parquet(spark, tmp_path):
    land_parquet_file(tmp_path, [("removed", 1)], TABLE_SCHEMA)
    (tmp_path / "_delta_log").mkdir()
    with pytest.raises(Exception, match="(?i)delta"):
        read_table(spark, str(tmp_path)).collect()


def test_intermediate_data_is_written_to_shared_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpoint_df(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert Path(new_run_dir(spark, "run")).parent == shared_dir


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_fallback_settings_are_temporary_and_do_not_override_session_config(spark):
    session = spark.newSession()
    session.conf.set("test.chosen", "mine")
    config_keys = ["test.chosen", "test.open"]
    with fallback_settings(session, dict.fromkeys(config_keys, "fallback")):
        assert [session.conf.get(key) for key in config_keys] == ["mine", "fallback"]
    assert [session.conf.get(key, None) for key in config_keys] == ["mine", None]


def test_kafka_uri_is_parsed_into_connector_options():
    # The hostnames are placeholders.
    uri = "kafka://a:9092,b:9092/ticks"
    server_options = {"kafka.bootstrap.servers": "a:9092,b:9092"}
    read_options = {"subscribe": "ticks", "startingOffsets": "earliest"}
    assert topic.kafka_read_options(uri) == server_options | read_options
    assert topic.kafka_write_options(uri) == server_options | {
        "topic": "ticks",
        "kafka.acks": "all",
    }
    with pytest.raises(ValueError, match="HOST:PORT/TOPIC"):
        topic.kafka_read_options("kafka://a:9092")


def test_kafka_columns_map_to_topic_records_and_back(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    topic_df = topic.from_kafka_columns(
        make_df(spark, [(None, b"{}", 2, 7, at(0))], kafka_schema)
    )
    assert topic_df.schema == make_df(spark, [], schemas.TOPIC).schema
    assert records(topic_df) == [(7, 2, None, b"{}", at(0))]
    assert records(topic.to_kafka_columns(topic_df), "key", "value") == [(None, b"{}")]
