"""DuckDB reference SQL for the output of each streaming query after all input is processed."""

from tickloom.plans.layers.plain_sql import validated_messages_sql
from tickloom.plans.plain_sql import (
    IS_LISTED_COIN,
    PRICE_AGGREGATES,
    IS_VALID_TICK,
    BARS_WITH_VOLATILITY,
    SNAPSHOT_ELEMENTS,
    TICK_MINUTE,
    HAS_COIN_AND_TIMESTAMP,
    parse_messages,
    to_utc,
    volatility_expr,
)


def _finalized_bars(ticks: str) -> str:
    return f"""
    WITH ticks AS (FROM {ticks})
    SELECT {TICK_MINUTE} AS window_start, window_start + INTERVAL 1 MINUTE AS window_end, coin_id,
           {PRICE_AGGREGATES}
    FROM ticks WHERE window_end <= (SELECT max(api_timestamp) FROM ticks) - INTERVAL 30 SECOND
    GROUP BY ALL
    """


_DECODED_MESSAGES = """(
    SELECT msg_key, try(decode(msg_value)) AS msg_value, msg_timestamp AS ingestion_timestamp
    FROM topic_records)"""

SILVER_TRANSFORM_STREAM = f"SELECT * FROM {parse_messages('bronze_messages')}"

GOLD_AGGREGATE_STREAM = _finalized_bars("silver_ticks")

MEDALLION_CHAIN_STREAM = _finalized_bars(parse_messages(_DECODED_MESSAGES))

SNAPSHOTS_TO_ALERTS = f"""
SELECT coin_id, window_start, avg_price, min_price, max_price,
       {volatility_expr("avg_price")} AS volatility
FROM ({_finalized_bars(f"(SELECT *, polled_at AS api_timestamp FROM {SNAPSHOT_ELEMENTS})")})
WHERE coin_id IS NOT NULL AND abs(volatility) > 0.02
"""

GOLD_RESTART_LATE_DROP = f"""
WITH ticks AS (
    SELECT *, {to_utc("ingestion_timestamp")}::DATE AS delivery, {TICK_MINUTE} AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end
    FROM silver_ticks),
deliveries AS (
    SELECT delivery,
           max(max(api_timestamp)) OVER (
               ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 30 SECOND AS watermark
    FROM ticks GROUP BY delivery)
SELECT window_start, window_end, coin_id, {PRICE_AGGREGATES}, count(*) AS tick_count
FROM ticks JOIN deliveries USING (delivery)
WHERE (watermark IS NULL OR window_end > watermark)
  AND window_end <= (SELECT max(api_timestamp) FROM ticks) - INTERVAL 30 SECOND
GROUP BY ALL
"""

SLIDING_RANGE_STREAM = f"""
WITH ticks AS (FROM silver_ticks WHERE {IS_VALID_TICK}),
windows AS (
    SELECT coin_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
           count(*) AS tick_count, avg(price) AS avg_price,
           min(price) AS min_price, max(price) AS max_price
    FROM (SELECT *, {TICK_MINUTE} - to_minutes(unnest(range(5))) AS window_start FROM ticks)
    GROUP BY ALL)
SELECT *, (max_price - min_price) / avg_price * 100 AS range_pct
FROM windows WHERE window_end <= (SELECT max(api_timestamp) FROM ticks) - INTERVAL 30 SECOND
"""

FEED_SESSIONS_STREAM = f"""
WITH instants AS (
    SELECT coin_id, api_timestamp, count(*) AS ticks,
           CASE WHEN api_timestamp <= lag(api_timestamp) OVER w + INTERVAL 300 SECOND
                THEN 0 ELSE 1 END AS begins
    FROM silver_ticks WHERE {HAS_COIN_AND_TIMESTAMP} GROUP BY coin_id, api_timestamp
    WINDOW w AS (PARTITION BY coin_id ORDER BY api_timestamp))
SELECT coin_id, min(api_timestamp) AS session_start,
       max(api_timestamp) + INTERVAL 300 SECOND AS stale_at, sum(ticks)::BIGINT AS tick_count
FROM (SELECT *, sum(begins) OVER (PARTITION BY coin_id ORDER BY api_timestamp) AS number
      FROM instants)
GROUP BY coin_id, number
HAVING stale_at <= (SELECT date_trunc('millisecond', max(api_timestamp)) FROM instants)
                   - INTERVAL 30 SECOND
"""

LATEST_PRICE_UPSERT_STREAM = f"""
SELECT coin_id, last(price ORDER BY api_timestamp, price) AS price,
       max(api_timestamp) AS api_timestamp, min(api_timestamp) AS first_timestamp,
       count(*) AS tick_count
FROM silver_ticks WHERE {HAS_COIN_AND_TIMESTAMP} AND isfinite(price) GROUP BY coin_id
"""

ALERT_STREAM = f"""
SELECT sha256(coin_id || '#' || strftime({to_utc("bar_start")}, '%Y-%m-%d %H:%M:%S')) AS alert_id,
       coin_id, bar_start AS window_start, avg_price, min_price, max_price, volatility
FROM {BARS_WITH_VOLATILITY} WHERE {IS_LISTED_COIN} AND abs(volatility) > 0.02
"""

ALERT_COOLDOWN_STREAM = f"""
WITH RECURSIVE alerting AS MATERIALIZED (
    SELECT coin_id, bar_start, volatility,
           row_number() OVER (PARTITION BY coin_id ORDER BY bar_start) AS place,
           count(*) OVER (PARTITION BY coin_id ORDER BY bar_start
                          RANGE BETWEEN CURRENT ROW AND INTERVAL 299 SECOND FOLLOWING) AS covered
    FROM {BARS_WITH_VOLATILITY} WHERE abs(volatility) > 0.02),
sent AS (
    SELECT *, 0 AS suppressed_before FROM alerting WHERE place = 1
    UNION ALL
    SELECT alerting.*, (sent.covered - 1)::INT FROM sent JOIN alerting
      ON alerting.coin_id = sent.coin_id AND alerting.place = sent.place + sent.covered)
SELECT coin_id, bar_start AS window_start, volatility, suppressed_before FROM sent
"""

ALERT_MARKET_CONTEXT_STREAM = f"""
SELECT own.coin_id, bar_start AS window_start, own.volatility, other.volatility AS lead_volatility,
       coalesce(abs(other.volatility) > 0.02, false) AS market_wide
FROM {BARS_WITH_VOLATILITY} own JOIN {BARS_WITH_VOLATILITY} other USING (bar_start)
WHERE own.coin_id <> 'zorvane' AND other.coin_id = 'zorvane' AND abs(own.volatility) > 0.02
"""

_VALID_MESSAGES = (
    f"(FROM {validated_messages_sql(_DECODED_MESSAGES)} WHERE reason IS NULL)"
)

CLEAN_CHAIN_STREAM = f"""
WITH ticks AS (SELECT DISTINCT coin_id, api_timestamp, price FROM {parse_messages(_VALID_MESSAGES)}),
bars AS (
    SELECT coin_id, {TICK_MINUTE} AS window_start, count(*) AS tick_count, {PRICE_AGGREGATES}
    FROM ticks WHERE window_start + INTERVAL 90 SECOND <= (SELECT max(api_timestamp) FROM ticks)
    GROUP BY ALL)
SELECT *, lag(avg_price) OVER (PARTITION BY coin_id ORDER BY window_start) AS previous_avg_price
FROM bars
"""

CHAIN_REPAIR_RESUME = f"""
WITH first_run AS (FROM {parse_messages("bronze_messages")}),
second_run AS (FROM {parse_messages(_DECODED_MESSAGES)}),
merged AS (
    FROM silver_ticks ANTI JOIN first_run USING (coin_id, api_timestamp) WHERE {HAS_COIN_AND_TIMESTAMP}
    QUALIFY row_number() OVER (PARTITION BY coin_id, api_timestamp
                               ORDER BY ingestion_timestamp, price NULLS LAST) = 1),
in_time AS (
    FROM second_run
    WHERE ({TICK_MINUTE} + INTERVAL 90 SECOND
           <= (SELECT max(api_timestamp) FROM first_run)) IS NOT TRUE),
ticks AS (FROM first_run UNION ALL BY NAME FROM merged UNION ALL BY NAME FROM in_time)
SELECT coin_id, {TICK_MINUTE} AS window_start, count(*) AS tick_count, {PRICE_AGGREGATES}
FROM ticks WHERE window_start + INTERVAL 90 SECOND <= (SELECT max(api_timestamp) FROM ticks)
GROUP BY ALL
"""

SILVER_SCHEMA_EVOLUTION = f"""
SELECT coin_id, price, volume_24h, NULL::DOUBLE AS market_cap, api_timestamp FROM silver_ticks
UNION ALL
SELECT coin_id, if(isfinite(price), price, NULL), if(isfinite(volume_24h), volume_24h, NULL),
       if(isfinite(market_cap), market_cap, NULL), polled_at
FROM {SNAPSHOT_ELEMENTS}
"""

STALE_COIN_STREAM = f"""
WITH clock AS (SELECT min(bar_end) AS earliest, max(bar_end) AS latest FROM gold_bars),
silences AS (
    SELECT coin_id, bar_end, lead(bar_end) OVER (PARTITION BY coin_id ORDER BY bar_end) AS next_end
    FROM gold_bars WHERE {IS_LISTED_COIN}
    QUALIFY coalesce(next_end, (SELECT latest FROM clock)) > bar_end + INTERVAL 300 SECOND),
absent AS (
    SELECT coin_id, (SELECT earliest FROM clock) AS earliest, min(bar_end) AS first_end
    FROM coins LEFT JOIN gold_bars USING (coin_id)
    GROUP BY coin_id HAVING first_end IS DISTINCT FROM (SELECT earliest FROM clock)),
notices(coin_id, notice_at, notice, last_bar_end) AS (
    SELECT coin_id, bar_end + INTERVAL 300 SECOND, 'stale', bar_end FROM silences
    UNION ALL SELECT coin_id, next_end, 'returned', bar_end FROM silences
    UNION ALL SELECT coin_id, earliest, 'no_data', NULL FROM absent
    UNION ALL SELECT coin_id, first_end, 'returned', NULL FROM absent)
FROM notices WHERE notice_at IS NOT NULL
"""
