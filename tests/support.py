"""Helpers for building small tables and comparing results."""

import io
import os
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources import schemas
from tickloom.sources.files import Files

# Midnight on a Thursday, so it aligns with minute, hour, day and weekly slice boundaries.
START = datetime(2024, 10, 24, tzinfo=UTC)

DEFAULT_DATASETS = ("sf0.01", "hostile", "empty")

EXPORTED_BARS_SCHEMA = """
    coin_id string, bar_start timestamp, bar_end timestamp,
    avg_price double, min_price double, max_price double
"""
BARS_SCHEMA = EXPORTED_BARS_SCHEMA.replace("bar_", "window_")


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_move(step: int, target_has: str = "") -> Iterator[None]:
    """Crash this thread before move `step` (0-based) of those whose target contains `target_has`."""
    original_move = Files.move
    counter = count()
    thread = threading.current_thread()

    def move_or_crash(fs: Files, source: str, target: str) -> None:
        if (
            threading.current_thread() is thread
            and target_has in target
            and next(counter) == step
        ):
            raise Stopped
        original_move(fs, source, target)

    with patch.object(Files, "move", move_or_crash):
        yield


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parametrize_queries(
    *queries: Callable, on: Sequence[str] = DEFAULT_DATASETS
) -> pytest.MarkDecorator:
    """Parametrize a test by query and dataset, for use with the `result` and `data_dir` fixtures."""
    cases = [
        pytest.param(query, data, id=f"{query.__name__}-{data}")
        for query in queries
        for data in on
    ]
    return pytest.mark.parametrize(("query", "data"), cases)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_tick(coin_id, seconds, price, volume=1.0, ingested=0):
    return (
        coin_id,
        price,
        volume,
        None if seconds is None else at(seconds),
        at(ingested),
    )


def bar(coin_id, minute, avg_price, min_price=None, max_price=None):
    min_price, max_price = (
        avg_price if price is None else price for price in (min_price, max_price)
    )
    return (
        coin_id,
        at(minute * 60),
        at(minute * 60 + 60),
        avg_price,
        min_price,
        max_price,
    )


def coin(coin_id, position=1, low_price=False):
    return coin_id, coin_id.title(), coin_id[:3].upper(), "*", low_price, position


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_ticks_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, rows, schemas.SILVER)


def make_bars_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, rows, BARS_SCHEMA)


def land_parquet_file(
    table_dir: Path | str, rows: Sequence[tuple], schema: str
) -> None:
    """Atomically add a Parquet file to a table directory, as an upstream producer would."""
    table_dir = Path(table_dir)
    file_name = f"{uuid.uuid4().hex}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def records(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, sorted ascending with nulls first."""
    selected_df = df.select(*(columns or df.columns))
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    """Return an Arrow table's rows as sorted tuples, like `records` but with nulls last."""
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and unordered rows, with a float tolerance for summation order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.types == expected.schema.types
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            left, right = next(
                (left, right) for left, right in row_pairs if left[name] != right[name]
            )
            raise AssertionError(f"{name} differs: {left} is not {right}")


def _normalize_table(table: pa.Table) -> pa.Table:
    def normalize_type(column: pa.ChunkedArray) -> pa.ChunkedArray:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.timestamp("us", "UTC"))
        is_string = pa.types.is_large_string(column.type) or pa.types.is_string_view(
            column.type
        )
        return column.cast(pa.string()) if is_string else column

    table = pa.table(
        [normalize_type(column) for column in table.columns], table.column_names
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
