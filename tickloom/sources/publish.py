"""Crash-safe table writes: an interrupted job neither loses nor duplicates data.

A Parquet table is a plain directory that any program can read. New files are written to a hidden
staging directory, which is renamed to commit the change, and are then moved into place. If that is
interrupted, the next access to the table completes it. Delta tables use their own transactions.

Replaced files are deleted only by the `Table` instance that wrote them. All others are archived in
the hidden `_replaced` directory for the table's owner to clean up. Concurrent writers are not
supported.
"""

import json
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructField, StructType

from tickloom.sources.files import Files
from tickloom.sources.parquet import write_table

Check = Callable[[DataFrame], None]


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers must be strictly increasing per writer."""

    writer: str
    number: int = 0


def is_delta(spark: SparkSession, path: str) -> bool:
    """Check for a Delta table. Reading one as Parquet would wrongly include its removed files."""
    return Files(spark, path).exists(f"{path}/_delta_log")


def open_table(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str] = (),
    table_format: str = "parquet",
) -> "Table":
    """Open the table at `path`. Partitioning and format apply if it does not exist yet."""
    if table_format not in ("parquet", "delta"):
        raise ValueError(
            f"the table format must be parquet or delta, not {table_format}"
        )
    table_cls = (
        DeltaTable if table_format == "delta" or is_delta(spark, path) else Table
    )
    return table_cls(spark, path, partition_by)


class Table:
    """A Parquet table. `partition_by` applies while it has no files, and on a full overwrite."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark, self.path = spark, path.rstrip("/")
        self._files = Files(spark, path)
        self._first_layout = list(partition_by)
        self._own_files: set[str] = set()
        self._schema: StructType | None = None

    @property
    def exists(self) -> bool:
        self.settle()
        return any(self._files.walk(self.path))

    @property
    def partition_by(self) -> list[str]:
        if (first_file := next(self._files.walk(self.path), None)) is None:
            return self._first_layout
        return [
            partition_dir.partition("=")[0]
            for partition_dir in first_file.split("/")[:-1]
        ]

    def read(self, schema: str | StructType | None = None) -> DataFrame:
        """Read the table. `schema` defaults to the last one written, or else is inferred."""
        self.settle()
        schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema or self._schema
        )
        df = self.spark.read.load(self.path, "parquet", schema)
        return df.select(*schema.names) if schema else df

    def has(self, batch: BatchId) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        self.settle()
        last_number = self._last_number(batch.writer)
        return last_number is not None and last_number >= batch.number

    def append(self, df: DataFrame, batch: BatchId | None = None) -> list[str]:
        """Append rows and return the names of the new files."""
        return list(map(posixpath.basename, self._change(df, lambda _new: [], batch)))

    def replace(
        self, df: DataFrame, batch: BatchId | None = None, check: Check | None = None
    ):
        """Overwrite the table. `check` validates the staged data and may raise to abort."""
        self._change(
            df, lambda _new: self._files.walk(self.path), batch, check, is_whole=True
        )

    def replace_partitions(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        check: Check | None = None,
        unnoticed: bool = False,
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        With `unnoticed`, new files reuse the old files' names and modification times, so a stream
        that has read all the old files does not reprocess the rows. In that mode, the file count
        of an existing partition must not increase.
        """

        def list_partition_files(new: list[str]) -> Iterable[str]:
            for partition_dir in set(map(posixpath.dirname, new)):
                yield from self._files.walk(self.path, partition_dir)

        self._change(df, list_partition_files, batch, check, unnoticed=unnoticed)

    def delete_where(self, condition: str) -> None:
        """Delete rows matching a SQL condition, rewriting only the affected files."""
        df = self.read()
        file_path = col("_metadata.file_path")
        if affected_files := [
            path
            for (path,) in df.filter(condition).select(file_path).distinct().collect()
        ]:
            retained_df = df.filter(file_path.isin(affected_files)).filter(
                f"({condition}) IS NOT TRUE"
            )
            depth = len(self.partition_by) + 1
            old = [
                unquote("/".join(path.split("/")[-depth:])) for path in affected_files
            ]
            self._change(retained_df, lambda _new: old)

    def add_columns(self, columns_ddl: str) -> None:
        """Add columns from a DDL string to the Parquet summary file, without rewriting data."""
        df = self.read()
        new_fields = [
            field
            for field in StructType.fromDDL(columns_ddl)
            if field.name not in df.columns
        ]
        if new_fields:
            evolved_df = df.withColumns(_typed_null_columns(new_fields))
            staging_dir = self._new_draft()
            summary_file = "_common_metadata"
            write_table(
                evolved_df.drop(*self.partition_by).limit(0), f"{staging_dir}/new"
            )
            old = self._files.find(self.path, summary_file)
            self._publish(
                staging_dir,
                old,
                {next(self._files.walk(f"{staging_dir}/new")): summary_file},
            )
            self._schema = evolved_df.schema

    def settle(self) -> None:
        """Roll forward any change that was interrupted after commit. Each step is idempotent."""
        for commit_name in self._files.find(self.path, "_ready-*"):
            commit_dir = f"{self.path}/{commit_name}"
            if manifest := self._files.read_text(f"{commit_dir}/plan.json"):
                self._carry_out(commit_dir, **json.loads(manifest))
                self._files.move_once(
                    commit_dir,
                    f"{self.path}/_replaced/{commit_name.rpartition('-')[2]}",
                )

    def _change(
        self,
        df: DataFrame,
        get_replaced_files: Callable[[list[str]], Iterable[str]],
        batch: BatchId | None = None,
        check: Check | None = None,
        is_whole: bool = False,
        unnoticed: bool = False,
    ) -> list[str]:
        self.settle()
        if self._files.exists(f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"Spark's file sink owns {self.path} and would hide any change"
            )
        self._schema = df.schema
        if batch and self.has(batch):
            return []
        staging_dir = self._new_draft()
        observation = Observation()
        partition_cols = (is_whole and self._first_layout) or self.partition_by
        write_table(
            df.observe(observation, count("*").alias("rows")),
            f"{staging_dir}/new",
            partition_cols,
        )
        if check:
            check(self.spark.read.schema(df.schema).parquet(f"{staging_dir}/new"))
        new = list(self._files.walk(f"{staging_dir}/new"))
        old = list(get_replaced_files(new))
        # An empty file is only needed to preserve the schema of an otherwise empty table.
        if (
            new
            and not observation.get["rows"]
            and not set(old).issuperset(self._files.walk(self.path))
        ):
            new = []
        target_names = (
            self._inherited_names(staging_dir, new, old)
            if unnoticed
            else dict(zip(new, new))
        )
        self._publish(staging_dir, old, target_names, batch)
        return list(target_names.values())

    def _new_draft(self) -> str:
        return f"{self.path}/_draft-{uuid.uuid4().hex}"

    def _inherited_names(
        self, staging_dir: str, new: list[str], old: list[str]
    ) -> dict[str, str]:
        reusable_names = defaultdict(list)
        target_names = dict(zip(new, new))
        for name in old:
            reusable_names[posixpath.dirname(name)].append(name)
        for name in (name for name in new if posixpath.dirname(name) in reusable_names):
            if not reusable_names[posixpath.dirname(name)]:
                raise ValueError(f"a stream would notice the further file {name}")
            target_names[name] = reusable_names[posixpath.dirname(name)].pop()
            self._files.copy_time(
                f"{self.path}/{target_names[name]}", f"{staging_dir}/new/{name}"
            )
        return target_names

    def _publish(
        self,
        staging_dir: str,
        old: list[str],
        new: dict[str, str],
        batch: BatchId | None = None,
    ):
        manifest = {"old": old, "new": new, "batch": batch}
        self._files.write_text(f"{staging_dir}/plan.json", json.dumps(manifest))
        commit_dir = f"{self.path}/_ready-{staging_dir.rpartition('-')[2]}"
        self._files.move(staging_dir, commit_dir)
        self._carry_out(commit_dir, **manifest)
        # Restoring the staging name marks the commit as complete, so it cannot be replayed.
        self._files.move_once(commit_dir, staging_dir)
        if self._own_files.issuperset(old):
            self._files.delete(staging_dir)
        else:
            self._files.move_once(
                staging_dir, f"{self.path}/_replaced/{staging_dir.rpartition('-')[2]}"
            )
        self._own_files = self._own_files.difference(old).union(new.values())

    def _carry_out(
        self, folder: str, old: list[str], new: dict[str, str], batch: BatchId | None
    ):
        for name in old:
            if self._files.exists(folder):
                self._files.move_once(f"{self.path}/{name}", f"{folder}/old/{name}")
        for staged_name, name in new.items():
            self._files.move_once(f"{folder}/new/{staged_name}", f"{self.path}/{name}")
        if batch:
            writer, number = batch
            marker_prefix = f"{self.path}/_batches/{writer}"
            if (last_number := self._last_number(writer)) is None:
                self._files.make_folder(f"{marker_prefix}@{number}")
            elif last_number < number:
                self._files.move_once(
                    f"{marker_prefix}@{last_number}", f"{marker_prefix}@{number}"
                )

    def _last_number(self, writer: str) -> int | None:
        markers = self._files.find(self.path, f"_batches/{writer}@*")
        return max((int(marker.rpartition("@")[2]) for marker in markers), default=None)


class DeltaTable(Table):
    """A `Table` backed by Delta transactions. Requires Delta Lake on the classpath.

    `check` validates the whole table after the commit, which Delta's RESTORE can roll back.
    """

    @property
    def exists(self) -> bool:
        return is_delta(self.spark, self.path)

    @property
    def partition_by(self) -> list[str]:
        if not self.exists:
            return self._first_layout
        return self.spark.sql(f"DESCRIBE DETAIL {self._name}").first()[
            "partitionColumns"
        ]

    def read(self, schema: str | StructType | None = None) -> DataFrame:
        if not self.exists:
            return super().read(schema)
        df = self.spark.read.load(self.path, "delta")
        if schema is None:
            return df
        template_df = self.spark.createDataFrame([], schema)
        missing_fields = (
            field for field in template_df.schema if field.name not in df.columns
        )
        return df.withColumns(_typed_null_columns(missing_fields)).select(
            *template_df.columns
        )

    def has(self, batch: BatchId) -> bool:
        """Return False: Delta does not expose committed batch IDs, but skips duplicates itself."""
        return False

    def append(self, df: DataFrame, batch: BatchId | None = None) -> list[str]:
        self._save(df, "append", batch)
        return []

    def replace(
        self, df: DataFrame, batch: BatchId | None = None, check: Check | None = None
    ):
        partition_cols = self._first_layout or self.partition_by
        self._save(
            df, "overwrite", batch, partitionBy=partition_cols, overwriteSchema=True
        )
        if check:
            check(self.read())

    def replace_partitions(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        check: Check | None = None,
        unnoticed: bool = False,
    ) -> None:
        self._save(df, "overwrite", batch, partitionOverwriteMode="dynamic")
        if check:
            check(self.read())

    def delete_where(self, condition: str) -> None:
        self.spark.sql(f"DELETE FROM {self._name} WHERE {condition}")

    def add_columns(self, columns_ddl: str) -> None:
        evolved_df = self.read().withColumns(
            _typed_null_columns(StructType.fromDDL(columns_ddl))
        )
        self._save(evolved_df.limit(0), "append", None, mergeSchema=True)

    @property
    def _name(self) -> str:
        return f"delta.`{self.path.replace('`', '``')}`"

    def _save(self, df: DataFrame, mode: str, batch: BatchId | None, **options) -> None:
        if batch:
            options |= {"txnAppId": batch.writer, "txnVersion": batch.number}
        df.write.save(
            self.path, "delta", mode, **{"partitionBy": self.partition_by} | options
        )


def _typed_null_columns(fields: Iterable[StructField]) -> dict[str, Column]:
    return {field.name: lit(None).cast(field.dataType) for field in fields}
