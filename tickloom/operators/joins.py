"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tickloom.sources.workspace import checkpoint_df, checkpoint_with_aggregates

MAX_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT_BUCKET = 1_000_000
TILE_ROWS = 2_000

# Maximum number of keys to salt. Any key beyond this cap has under 1/50,000 of the rows.
_MAX_HOT_KEYS = 50_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a large, possibly skewed table to a smaller lookup table of unknown size.

    The lookup is checkpointed and its size estimated. If it fits in `max_broadcast_bytes`, it is
    broadcast to avoid shuffling `rows`; otherwise the join is salted. `how` must be inner, left,
    semi or anti.
    """
    lookup, size_bytes = measured(lookup)
    if size_bytes <= max_broadcast_bytes:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in `rows` into buckets of about `rows_per_lane`.

    Only rows of `other` with a hot key are replicated, once per salt bucket. The salt depends on a
    row's content and input partition, not on row order, so it is stable across task retries.
    """
    keys = list(keys)
    key_counts = rows.groupBy(*keys).count().filter(col("count") > rows_per_lane)
    hot_keys = checkpoint_df(
        key_counts.orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .groupBy(xxhash64(*keys).alias("_key_hash"))
        .agg(ceil(F.max("count") / rows_per_lane).alias("_lanes"))
    )
    if hot_keys.isEmpty():
        return rows.join(other, keys, how)

    def add_salt_bucket(df: DataFrame, bucket: Column) -> DataFrame:
        hashed = df.withColumn("_key_hash", xxhash64(*keys))
        joined = hashed.join(broadcast(hot_keys), "_key_hash", "left").fillna(
            {"_lanes": 1}
        )
        return joined.select(*df.columns, bucket.alias("_lane"))

    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted = add_salt_bucket(
        rows.withColumn("_salt", xxhash64(spark_partition_id(), *hashable_cols)),
        pmod("_salt", "_lanes"),
    )
    replicated = add_salt_bucket(other, explode(sequence(lit(0), col("_lanes") - 1)))
    return salted.drop("_salt").join(replicated, [*keys, "_lane"], how).drop("_lane")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    condition: Column,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join on `key` and `condition`, handling keys that may be skewed on both sides.

    Each key's cross product is split into tiles of about `tile_rows` rows per side, which bounds
    how many of its rows a task buffers. `key` must be the only shared column name, and each
    input's rows must be distinct.
    """
    tagged_keys = left.select(key, lit(True).alias("_is_left")).union(
        right.select(key, lit(False))
    )
    bucket_counts = tagged_keys.groupBy(key).agg(
        ceil(count_if("_is_left") / tile_rows).alias("_left"),
        ceil(count_if(~col("_is_left")) / tile_rows).alias("_right"),
    )
    bucket_counts, size_bytes = measured(
        bucket_counts.filter("_left > 1 OR _right > 1")
    )

    def assign_tiles(df: DataFrame, own: str, other: str) -> DataFrame:
        if size_bytes <= MAX_BROADCAST_BYTES:
            joined = df.join(broadcast(bucket_counts), key, "left")
        else:
            joined = salted_join(df, bucket_counts, [key], "left")
        own_buckets, other_buckets = (greatest(name, lit(1)) for name in (own, other))
        return joined.select(
            *df.columns,
            pmod(xxhash64(*df.columns), own_buckets).alias(own),
            explode(sequence(lit(0), other_buckets - 1)).alias(other),
        )

    join_keys = [key, "_left", "_right"]
    pairs = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left").hint("merge"), join_keys
    )
    return pairs.filter(condition).drop("_left", "_right")


def measured(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the checkpointed DataFrame and its estimated in-memory size in bytes, in one job."""
    column_sizes = (
        _estimate_size_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    rows, [size_bytes] = checkpoint_with_aggregates(
        rows, F.sum(sum(column_sizes, lit(16)))
    )
    return rows, size_bytes or 0


def _estimate_size_bytes(value: Column, kind: DataType) -> Column | int:
    variable_width_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    if not isinstance(kind, variable_width_types):
        return 8
    if isinstance(kind, (StringType, BinaryType)):
        data_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        data_bytes = sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            lit(0),
        )
    elif isinstance(kind, ArrayType) and not isinstance(
        kind.elementType, variable_width_types
    ):
        data_bytes = array_size(value).cast("bigint") * 8
    else:
        data_bytes = octet_length(to_json(value)).cast("bigint") * 4
    return 16 + coalesce(data_bytes, lit(0))
