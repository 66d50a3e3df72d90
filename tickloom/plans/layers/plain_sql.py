"""Reference implementations of the layer maintenance queries in DuckDB SQL."""

from tickloom.plans.plain_sql import (
    IS_LISTED_COIN,
    PRICE_AGGREGATES,
    TICK_MINUTE,
    HAS_COIN_AND_TIMESTAMP,
    floor_time,
    json_number,
    json_of_type,
    parse_messages,
    to_utc,
)

_BRONZE_TICKS = parse_messages("bronze_messages")

_IS_FIRST_ARRIVAL = """
    row_number() OVER (PARTITION BY coin_id, api_timestamp
                       ORDER BY ingestion_timestamp, price NULLS LAST, volume_24h NULLS LAST) = 1"""

_NUMBER_TYPES = "('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')"


def validated_messages_sql(messages: str) -> str:
    """Build a subquery that returns the Bronze columns and each message's rejection `reason`."""
    return f"""(
WITH objects AS (SELECT *, {json_of_type("msg_value", "OBJECT")} AS message FROM {messages}),
fields AS (
    SELECT *, {json_number("message", "price")} AS price,
           {json_number("message", "volume_24h")} AS volume,
           {json_number("message", "timestamp")} AS seconds
    FROM objects),
judged AS (
    SELECT msg_key, msg_value, ingestion_timestamp,
           CASE WHEN regexp_full_match(coalesce(msg_value, ''), '[ \\t\\r\\n]*') THEN 'empty'
                WHEN message IS NULL THEN 'malformed'
                WHEN json_type(message, '$.coin_id') NOT IN ('NULL', 'VARCHAR')
                  OR json_type(message, '$.price') NOT IN {_NUMBER_TYPES}
                  OR json_type(message, '$.volume_24h') NOT IN {_NUMBER_TYPES}
                  OR json_type(message, '$.timestamp') NOT IN {_NUMBER_TYPES} THEN 'wrong_type'
                WHEN json_extract_string(message, '$.coin_id') IS NULL
                  OR price IS NULL OR seconds IS NULL THEN 'missing_field'
                WHEN NOT isfinite(price) OR NOT isfinite(volume)
                  OR seconds < -62135596800 OR seconds >= 253402300800 THEN 'bad_value'
           END AS reason
    FROM fields)
FROM judged)"""


SILVER_ENFORCE_SCHEMA = (
    f"FROM {validated_messages_sql('bronze_messages')} WHERE reason IS NOT NULL"
)

SILVER_DEDUP = f"""
WITH copies AS (
    SELECT coin_id, api_timestamp, count(*) AS copy_count,
           count(DISTINCT price) + bool_or(price IS NULL)::INT > 1 AS has_conflict
    FROM silver_ticks WHERE {HAS_COIN_AND_TIMESTAMP} GROUP BY ALL)
SELECT coin_id, api_timestamp, price, volume_24h, ingestion_timestamp, copy_count, has_conflict
FROM silver_ticks JOIN copies USING (coin_id, api_timestamp)
QUALIFY {_IS_FIRST_ARRIVAL}
"""

SILVER_PARTITIONED_WRITE = f"""
SELECT * EXCLUDE (clock), year(clock)::INT AS event_year, month(clock)::INT AS event_month,
       day(clock)::INT AS event_day, hour(clock)::INT AS event_hour
FROM (SELECT *, {to_utc("api_timestamp")} AS clock FROM silver_ticks)
"""

SILVER_MERGE_BRONZE = f"""
SELECT *, false AS inserted FROM silver_ticks
UNION ALL
SELECT *, true FROM {_BRONZE_TICKS} ANTI JOIN silver_ticks USING (coin_id, api_timestamp)
WHERE {HAS_COIN_AND_TIMESTAMP} QUALIFY {_IS_FIRST_ARRIVAL}
"""

UNIVERSE_TICK_FILTER = f"""
WITH ids AS (
    SELECT coin_id, coalesce({IS_LISTED_COIN}, false) AS is_listed, count(*) AS tick_count,
           min(api_timestamp) AS first_tick, max(api_timestamp) AS last_tick
    FROM silver_ticks GROUP BY coin_id)
SELECT ids.*, CASE WHEN NOT is_listed THEN coins.coin_id END AS likely_coin_id
FROM ids LEFT JOIN coins ON coins.coin_id = lower(trim(ids.coin_id, ' '))
"""

GOLD_BACKFILL_UPSERT = f"""
WITH computed AS (
    SELECT {TICK_MINUTE} AS bar_start, coin_id, {PRICE_AGGREGATES}
    FROM silver_ticks WHERE api_timestamp IS NOT NULL GROUP BY ALL),
merged AS (
    SELECT new.*,
           CASE WHEN old.bar_start IS NULL THEN 'inserted' ELSE 'replaced' END AS merge_action
    FROM computed new LEFT JOIN gold_bars old
      ON new.bar_start = old.bar_start AND new.coin_id IS NOT DISTINCT FROM old.coin_id
    UNION ALL
    SELECT bar_start, coin_id, avg_price, max_price, min_price, 'kept'
    FROM gold_bars old ANTI JOIN computed new
      ON new.bar_start = old.bar_start AND new.coin_id IS NOT DISTINCT FROM old.coin_id)
SELECT bar_start AS window_start, bar_start + INTERVAL 1 MINUTE AS window_end, * EXCLUDE (bar_start)
FROM merged
"""

GOLD_REBUILD_FROM_BRONZE = f"""
WITH ticks AS (
    SELECT * FROM {_BRONZE_TICKS} WHERE {HAS_COIN_AND_TIMESTAMP} AND isfinite(price) QUALIFY {_IS_FIRST_ARRIVAL}),
bars AS (
    SELECT coin_id, {TICK_MINUTE} AS window_start, count(*) AS tick_count, {PRICE_AGGREGATES}
    FROM ticks GROUP BY ALL)
SELECT *, lag(avg_price) OVER (PARTITION BY coin_id ORDER BY window_start) AS previous_avg_price
FROM bars
"""

GOLD_BATCH_BARS = f"""
SELECT {TICK_MINUTE} AS window_start, window_start + INTERVAL 1 MINUTE AS window_end, coin_id,
       {PRICE_AGGREGATES}, count(*) AS tick_count
FROM silver_ticks WHERE api_timestamp IS NOT NULL GROUP BY window_start, coin_id
"""

SILVER_RETENTION_ARCHIVE = f"""
WITH ticks AS (
    SELECT *, {to_utc("ingestion_timestamp")}::DATE AS night,
           night <= max(night) OVER () - 2 AS expired, if(isfinite(price), price, NULL) AS finite
    FROM silver_ticks)
SELECT coin_id, {floor_time("api_timestamp", 3600)} AS hour_start,
       count(*) FILTER (expired) AS archived_count, count(*) FILTER (NOT expired) AS kept_count,
       avg(finite) FILTER (expired) AS avg_price, min(finite) FILTER (expired) AS min_price,
       max(finite) FILTER (expired) AS max_price
FROM ticks GROUP BY ALL
"""


def _repaired_field_sql(name: str) -> str:
    matching_keys = f"[key FOR key IN json_keys(message) IF lower(key) = '{name}']"
    return f"message -> ('$.' || if(list_contains({matching_keys}, '{name}'), '{name}', {matching_keys}[1]))"


def _repaired_number_sql(field: str) -> str:
    pattern = r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?"
    text = f"({field} ->> '$')"
    return (
        f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS DOUBLE), NULL)"
    )


QUARANTINE_REPLAY = f"""
WITH unwrapped AS (
    SELECT *, CASE WHEN json_array_length({json_of_type("msg_value", "ARRAY")}) = 1
                   THEN (msg_value -> '$[0]')::VARCHAR ELSE msg_value END AS inner_text
    FROM ({SILVER_ENFORCE_SCHEMA})),
fields AS (
    SELECT *, {_repaired_field_sql("coin_id")} AS coin, {_repaired_field_sql("price")} AS cost,
           {_repaired_field_sql("volume_24h")} AS volume, {_repaired_field_sql("timestamp")} AS moment
    FROM (SELECT *, {json_of_type("inner_text", "OBJECT")} AS message FROM unwrapped)),
typed AS (
    SELECT *, {_repaired_number_sql("cost")} AS price, {_repaired_number_sql("volume")} AS volume_24h,
           {_repaired_number_sql("moment")} AS seconds,
           CASE WHEN seconds >= -62135596800 AND seconds < 253402300800
                THEN {to_utc("make_timestamp(trunc(seconds * 1e6)::BIGINT)")}
                WHEN seconds > 0 AND seconds < 253402300800000
                THEN {to_utc("make_timestamp(trunc(seconds * 1e3)::BIGINT)")}
                WHEN regexp_full_match(moment ->> '$', '[-0-9]+T[0-9:.]+(Z|[-+][0-9:]+)')
                THEN try_cast(moment ->> '$' AS TIMESTAMPTZ) END AS instant
    FROM fields)
SELECT msg_value, ingestion_timestamp,
       coalesce(json_type(coin) = 'VARCHAR' AND isfinite(price) AND instant IS NOT NULL
                AND ((volume ->> '$') IS NULL OR isfinite(volume_24h)), false) AS recovered,
       if(recovered, coin ->> '$', NULL) AS coin_id, if(recovered, price, NULL) AS price,
       if(recovered, volume_24h, NULL) AS volume_24h, if(recovered, instant, NULL) AS api_timestamp
FROM typed
"""
