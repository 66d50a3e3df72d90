"""Encode, parse and validate tick messages. All functions support both batch and streaming."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    current_timestamp,
    inline,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    struct,
    to_json,
    when,
)

from tickloom.functions import strict_json
from tickloom.functions.numbers import is_finite
from tickloom.sources import schemas

_NUMBER_FIELDS = ("price", "volume_24h", "timestamp")

# Epoch seconds at the start of the years 1 and 10000.
_MIN_EPOCH_SECONDS = -62_135_596_800
_END_EPOCH_SECONDS = 253_402_300_800

# The message format that pollers produce. Nearly all messages match it and can be parsed by
# splitting on quotes, which is much faster than a full JSON parse.
_CANONICAL_MESSAGE_PATTERN = (
    r'\A\{"timestamp": ?NUMBER, ?"coin_id": ?"[^"\\\x00-\x1f]*+",'
    r' ?"price": ?NUMBER, ?"volume_24h": ?NUMBER\}\z'
).replace("NUMBER", strict_json.NUMBER_PATTERN)
_FIELD_TOKEN_INDEX = {"timestamp": 2, "coin_id": 5, "price": 8, "volume_24h": 10}


def encode_tick(
    epoch_seconds: Column,
    coin_id: Column,
    price: Column,
    volume: Column,
    *extra_fields: str,
) -> Column:
    """Encode a tick's four fields and any numeric `extra_fields` as UTF-8 JSON, keeping nulls."""
    schema = ", ".join(
        [schemas.TICK_MESSAGE, *(f"{name} double" for name in extra_fields)]
    )
    fields = struct(epoch_seconds, coin_id, price, volume, *extra_fields).cast(
        f"struct<{schema}>"
    )
    json_text = to_json(fields, {"ignoreNullFields": "false"})
    # Spark quotes NaN and the infinities, which would turn them from numbers into strings.
    field_pattern = "|".join(("price", "volume_24h", *extra_fields))
    unquoted = regexp_replace(
        json_text, rf'("(?:{field_pattern})":)"(NaN|-?Infinity)"', "$1$2"
    )
    return unquoted.cast("binary")


def decode_records(
    records: DataFrame, ingestion_time: Column | None = None
) -> DataFrame:
    """Convert topic records to Bronze rows with a string key and value and the batch timestamp.

    Invalid UTF-8 bytes are replaced with U+FFFD. Records are not parsed or filtered.
    """
    ingestion_timestamp = (
        current_timestamp() if ingestion_time is None else ingestion_time
    )
    return records.select(
        make_valid_utf8(col("msg_key").cast("string")).alias("msg_key"),
        make_valid_utf8(col("msg_value").cast("string")).alias("msg_value"),
        ingestion_timestamp.alias("ingestion_timestamp"),
    )


def parse_messages(bronze: DataFrame, *extra_fields: str) -> DataFrame:
    """Parse each Bronze row into a Silver row, including any optional numeric `extra_fields`.

    Invalid fields become null. For a malformed message, every parsed field is null.
    """
    return select_silver_columns(
        _with_parsed_fields(bronze, extra_fields), *extra_fields
    )


def validate_messages(bronze: DataFrame) -> DataFrame:
    """Add typed fields and a rejection `reason` to Bronze rows. Valid rows have a null reason."""
    not_finite = reduce(or_, (~is_finite(name) for name in _NUMBER_FIELDS))
    missing = reduce(
        or_, (col(name).isNull() for name in ("coin_id", "price", "timestamp"))
    )
    reason = (
        when(
            col("msg_value").isNull() | ~col("msg_value").rlike(r"[^ \t\r\n]"), "empty"
        )
        .when(~col("_is_object"), "malformed")
        .when(col("_is_mistyped"), "wrong_type")
        .when(missing, "missing_field")
        .when(not_finite | col("api_timestamp").isNull(), "bad_value")
    )
    fields = ("coin_id", "price", "volume_24h", "api_timestamp")
    return _with_parsed_fields(bronze).select(
        *bronze.columns, *fields, reason.alias("reason")
    )


def select_silver_columns(df: DataFrame, *extra_fields: str) -> DataFrame:
    timestamp_columns = ("api_timestamp", "ingestion_timestamp")
    return df.select(
        "coin_id", "price", "volume_24h", *extra_fields, *timestamp_columns
    )


def is_in_timestamp_range(epoch_seconds: Column) -> Column:
    """Check whether an epoch timestamp falls within the years 1 to 9999."""
    return (epoch_seconds >= _MIN_EPOCH_SECONDS) & (epoch_seconds < _END_EPOCH_SECONDS)


def _with_parsed_fields(
    bronze: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    is_canonical = col("_is_usual")
    split_parts = col("_pieces")
    tokens = col("_tokens")
    parsed_json = strict_json.parse_object(
        "msg_value", ["coin_id", *_NUMBER_FIELDS, *extra_fields]
    )
    parse_exprs = {
        "_pieces": when(is_canonical, split("msg_value", '"')),
        "_tokens": when(~is_canonical, parsed_json),
    }
    tokenized = (
        bronze.withColumn(
            "_is_usual", col("msg_value").rlike(_CANONICAL_MESSAGE_PATTERN)
        ).withColumns(parse_exprs)
        # The generator blocks predicate pushdown, which would reparse the message for each filter.
        .select(*bronze.columns, inline(array(struct(*parse_exprs))))
    )

    def parse_number(field: str) -> Column:
        fast_path = btrim(split_parts[_FIELD_TOKEN_INDEX[field]], lit(": ,}")).cast(
            "double"
        )
        return coalesce(fast_path, strict_json.as_number(tokens[field]))

    coin_id = coalesce(
        split_parts[_FIELD_TOKEN_INDEX["coin_id"]],
        strict_json.as_text(tokens["coin_id"]),
    )
    type_mismatches = (
        ~strict_json.is_number(tokens[field]) for field in _NUMBER_FIELDS
    )
    typed = tokenized.withColumns(
        {
            "coin_id": coin_id,
            **{field: parse_number(field) for field in _NUMBER_FIELDS},
            **{field: strict_json.as_number(tokens[field]) for field in extra_fields},
            "_is_object": split_parts.isNotNull() | tokens.isNotNull(),
            "_is_mistyped": reduce(
                or_, type_mismatches, ~strict_json.is_string(tokens["coin_id"])
            ),
        }
    )
    seconds = when(is_in_timestamp_range(col("timestamp")), col("timestamp"))
    return typed.withColumn("api_timestamp", seconds.cast("timestamp"))
