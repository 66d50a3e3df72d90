"""Repair quarantined messages that have only formatting errors and replay them into Silver."""

import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    regexp_replace,
    struct,
    timestamp_micros,
    translate,
    try_element_at,
    unix_seconds,
    when,
)

from tickloom.functions import strict_json
from tickloom.functions.numbers import is_finite
from tickloom.functions.times import parse_iso_timestamp
from tickloom.plans.ingest.messages import (
    is_in_timestamp_range,
    validate_messages,
    select_silver_columns,
)
from tickloom.plans.layers.layout import shaped_for
from tickloom.sources import schemas
from tickloom.sources.publish import BatchId, Table
from tickloom.sources.tables import load_bronze
from tickloom.sources.workspace import checkpoint_df, new_run_dir

_CLAIMED_SCHEMA = f"{schemas.QUARANTINE}, replay string"
_ARRAY_WRAPPER_PATTERN = r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"
_TIMEZONE_SUFFIX_PATTERN = r"(Z|[-+]\d\d(:?\d\d)?)\z"


def repair_messages(messages: DataFrame) -> DataFrame:
    """Try to repair messages, adding a `recovered` flag and four typed fields (null on failure).

    Single-object arrays are unwrapped. A missing field falls back to the first ASCII
    case-insensitive match. Quoted numbers are unquoted. Timestamps may be ISO 8601 strings with a
    time zone, and epoch values beyond the year 9999 are interpreted as milliseconds.
    """
    fields = strict_json.parse_fields(
        regexp_replace("msg_value", _ARRAY_WRAPPER_PATTERN, "$1")
    )
    field_names = ("coin_id", "price", "volume_24h", "timestamp")
    # The generator makes Spark parse each message once instead of once per field reference.
    tokens = messages.select("*", explode(array(fields)).alias("_fields")).select(
        *messages.columns, inline(array(struct(*map(_find_field_token, field_names))))
    )
    coin_id, price, volume, timestamp = map(col, field_names)
    values = {
        "coin_id": when(strict_json.is_string(coin_id), strict_json.as_text(coin_id)),
        "price": _parse_number(price),
        "volume_24h": _parse_number(volume),
        "api_timestamp": _parse_timestamp(timestamp),
    }
    is_valid = (
        values["coin_id"].isNotNull()
        & is_finite(values["price"])
        & (volume.isNull() | is_finite(values["volume_24h"]))
        & values["api_timestamp"].isNotNull()
    )
    return tokens.withColumn("recovered", coalesce(is_valid, lit(False))).select(
        *messages.columns,
        "recovered",
        *(when(col("recovered"), value).alias(name) for name, value in values.items()),
    )


def replay_quarantine(quarantine: Table, silver: Table) -> DataFrame:
    """Move repairable messages to Silver and return every message processed.

    Messages are tagged with a replay ID, appended to Silver with that as the batch ID, and only
    then removed from quarantine. A later run can therefore finish an interrupted replay without
    writing duplicates.
    """
    repaired = repair_messages(quarantine.read(_CLAIMED_SCHEMA))
    replay_tag = when(
        col("recovered"), coalesce("replay", lit(f"replay-{uuid.uuid4().hex}"))
    )
    repaired = checkpoint_df(repaired.withColumn("replay", replay_tag))
    tagged = repaired.select(*quarantine.read(_CLAIMED_SCHEMA).columns)
    if replay_ids := repaired.filter("recovered").select("replay").distinct().collect():
        quarantine.replace(tagged)
        for (replay_id,) in replay_ids:
            ticks = select_silver_columns(repaired.filter(col("replay") == replay_id))
            silver.append(shaped_for(silver, ticks), BatchId(replay_id))
        quarantine.replace(tagged.filter("replay IS NULL").drop("replay"))
    return repaired.drop("msg_key", "reason", "replay")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid Bronze messages, then replay the repairable ones into Silver."""
    run_dir = new_run_dir(spark, "quarantine-replay")
    bronze = load_bronze(spark, data_dir)
    silver, quarantine = (
        Table(spark, f"{run_dir}/{name}") for name in ("silver", "quarantine")
    )
    validated = checkpoint_df(validate_messages(bronze))
    silver.append(select_silver_columns(validated.filter("reason IS NULL")))
    quarantine.append(
        validated.filter("reason IS NOT NULL").select(*bronze.columns, "reason")
    )
    return replay_quarantine(quarantine, silver)


def _find_field_token(name: str) -> Column:
    def lowercase_name(field: Column) -> Column:
        return translate(field["name"], ascii_uppercase, ascii_lowercase)

    exact = try_element_at(
        F.filter("_fields", lambda field: field["name"] == name), lit(-1)
    )
    case_insensitive = get(
        F.filter("_fields", lambda field: lowercase_name(field) == name), 0
    )
    return coalesce(exact, case_insensitive)["token"].alias(name)


def _parse_number(token: Column) -> Column:
    text = strict_json.as_text(token)
    quoted = when(
        text.rlike(rf"\A{strict_json.NUMBER_PATTERN}\z"), text.try_cast("double")
    )
    return coalesce(strict_json.as_number(token), quoted)


def _parse_timestamp(token: Column) -> Column:
    number = _parse_number(token)
    text = strict_json.as_text(token)
    is_millis = (number > 0) & is_in_timestamp_range(number / 1000)
    iso_timestamp = parse_iso_timestamp(
        when(text.rlike(_TIMEZONE_SUFFIX_PATTERN), text)
    )
    return (
        when(is_in_timestamp_range(number), number.try_cast("timestamp"))
        .when(is_millis, timestamp_micros((number * 1000).try_cast("bigint")))
        .when(is_in_timestamp_range(unix_seconds(iso_timestamp)), iso_timestamp)
    )
