"""Reference implementations of the ingest queries in DuckDB SQL."""

from tickloom.plans.plain_sql import (
    POLLS,
    SNAPSHOT_ELEMENTS,
    WATCHLIST_COINS,
    floor_time,
    json_of_type,
    json_text,
    to_utc,
)

# Omits msg_value because its number formatting is Spark-specific.
SNAPSHOT_PUBLISH = f"""
SELECT snapshot_id, element_number, NULL::VARCHAR AS msg_key,
       epoch_us(polled_at) / 1e6 AS epoch_seconds, coin_id, price, volume_24h
FROM {SNAPSHOT_ELEMENTS}
"""

SNAPSHOT_MARKET_CAP_RANK = f"""
WITH finite AS (
    SELECT snapshot_id, element_number, coin_id,
           CASE WHEN isfinite(price) THEN price END AS price,
           CASE WHEN isfinite(market_cap) THEN market_cap END AS market_cap
    FROM {SNAPSHOT_ELEMENTS})
SELECT snapshot_id,
       row_number() OVER (PARTITION BY snapshot_id
                          ORDER BY market_cap DESC NULLS LAST, element_number)::INT AS cap_rank,
       coin_id, price, market_cap,
       market_cap / nullif(sum(market_cap) OVER (PARTITION BY snapshot_id), 0) AS cap_share
FROM finite
"""

POLL_HEALTH = f"""
WITH polls AS (SELECT *, len(elements) AS size FROM {POLLS}),
gaps AS (
    SELECT watchlist_id,
           epoch_us(polled_at)
           - lag(epoch_us(polled_at)) OVER (PARTITION BY watchlist_id ORDER BY polled_at) AS gap
    FROM polls WHERE size > 0)
SELECT watchlist_id, count(*) AS poll_count,
       count(*) FILTER (size IS NULL) AS failed_count,
       count(*) FILTER (http_status = 429) AS rate_limited_count,
       count(*) FILTER (size = 0) AS empty_count,
       coalesce(sum(size), 0)::BIGINT AS record_count,
       (SELECT max(gap) / 1e6 FROM gaps WHERE gaps.watchlist_id = polls.watchlist_id)
           AS max_gap_seconds
FROM polls GROUP BY watchlist_id
"""

TOPIC_OFFSET_AUDIT = """
WITH marked AS (
    SELECT *,
           msg_offset - lag(msg_offset) OVER by_offset > 1 AS follows_gap,
           msg_timestamp < max(msg_timestamp) OVER by_offset AS runs_backwards,
           msg_value IS NOT NULL AND row_number() OVER by_value > 1 AS is_resent
    FROM topic_records
    WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset),
           by_value AS (PARTITION BY msg_value ORDER BY msg_timestamp, msg_partition, msg_offset))
SELECT msg_partition, count(*) AS record_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (follows_gap) AS gap_count,
       count(*) FILTER (runs_backwards) AS out_of_order_count,
       count(*) FILTER (is_resent) AS resent_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM marked GROUP BY msg_partition
"""

POLL_COVERAGE = f"""
WITH answers AS (
    SELECT snapshot_id, watchlist_id, list(coin_id) AS ids
    FROM {POLLS} LEFT JOIN {SNAPSHOT_ELEMENTS} USING (snapshot_id)
    WHERE elements IS NOT NULL GROUP BY ALL)
SELECT watchlist_id, coin_id, count(*) AS answer_count,
       count(*) - count(*) FILTER (list_contains(ids, coin_id)) AS missing_count
FROM {WATCHLIST_COINS} JOIN answers USING (watchlist_id) GROUP BY ALL
"""

QUOTE_FRESHNESS = f"""
WITH texts AS (
    SELECT polled_at, {json_text("element", "id")} AS coin_id,
           {json_text("element", "last_updated")} AS updated
    FROM (SELECT polled_at, unnest(elements) AS element FROM {POLLS})),
quotes AS (
    SELECT *, try_cast(updated || if(regexp_matches(updated, 'T.*[-+Z]'), '', 'Z') AS TIMESTAMPTZ)
                  AS updated_at,
           (epoch_us(polled_at) - epoch_us(updated_at)) / 1e6 AS age
    FROM texts)
SELECT coin_id, {floor_time("polled_at", 3600)} AS hour_start, count(*) AS quote_count,
       count(DISTINCT updated_at) AS update_count, count(*) FILTER (age > 300) AS stale_count,
       avg(age) AS mean_age_seconds, max(age) AS max_age_seconds
FROM quotes WHERE coin_id IS NOT NULL AND age IS NOT NULL GROUP BY ALL
"""

MESSAGE_FIELD_DRIFT = f"""
WITH fields AS (
    SELECT ingestion_timestamp,
           unnest(list_distinct(json_keys({json_of_type("msg_value", "OBJECT")}))) AS field_name
    FROM bronze_messages)
SELECT {to_utc("ingestion_timestamp")}::DATE AS ingestion_date, field_name,
       field_name IN ('timestamp', 'coin_id', 'price', 'volume_24h') AS is_expected,
       count(*) AS message_count,
       min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM fields GROUP BY ALL
"""
