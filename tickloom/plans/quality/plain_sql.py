"""DuckDB SQL reference implementations of the data quality queries."""

from tickloom.plans.plain_sql import (
    FINITE_PRICES,
    IS_LISTED_COIN,
    IS_VALID_TICK,
    PRICE_COLUMNS,
    TICK_MINUTE,
    HAS_COIN_AND_TIMESTAMP,
    floor_time,
    parse_messages,
)

_SILVER_COLUMNS = {
    "coin_id": "string",
    "price": "double",
    "volume_24h": "double",
    "api_timestamp": "timestamp",
    "ingestion_timestamp": "timestamp",
}

_BAR_RULES = {
    "null_coin": "coin_id IS NULL",
    "unlisted_coin": f"coin_id IS NOT NULL AND NOT {IS_LISTED_COIN}",
    "null_price": " OR ".join(f"{price} IS NULL" for price in PRICE_COLUMNS),
    "not_finite": " OR ".join(f"NOT isfinite({price})" for price in PRICE_COLUMNS),
    "not_positive": " OR ".join(
        f"(isfinite({price}) AND {price} <= 0)" for price in PRICE_COLUMNS
    ),
    "bad_order": f"""{FINITE_PRICES} AND (min_price > max_price
        OR greatest(min_price - avg_price, avg_price - max_price) > 1e-9 * abs(avg_price))""",
}

_TICKS_WITH_PROGRESS = f"""(
    SELECT *, {TICK_MINUTE} AS window_start FROM silver_ticks JOIN (
        SELECT ingestion_timestamp,
               max(max(api_timestamp)) OVER (
                   ORDER BY ingestion_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) AS seen_until
        FROM silver_ticks GROUP BY ingestion_timestamp) USING (ingestion_timestamp))"""


def _is_late(delay: int | str) -> str:
    return f"coalesce(window_start + INTERVAL 1 MINUTE <= seen_until - to_seconds({delay}), false)"


SILVER_VERIFY = "UNION ALL".join(f"""
    SELECT {position} AS column_number, '{name}' AS column_name, '{data_type}' AS data_type,
           count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({f"isnan({name})" if data_type == "double" else "false"}) AS nan_count
    FROM silver_ticks
    """ for position, (name, data_type) in enumerate(_SILVER_COLUMNS.items(), start=1))

GOLD_VERIFY_REPORT = """
SELECT row_number() OVER (ORDER BY bar_start, coin_id NULLS FIRST) AS line_number,
       bar_start AS window_start, bar_end AS window_end, coin_id, avg_price, min_price, max_price
FROM gold_bars
"""

GOLD_INTEGRITY_CHECK = "UNION ALL".join(f"""
    SELECT coin_id, bar_start AS window_start, '{name}' AS rule_name FROM gold_bars WHERE {predicate}
    """ for name, predicate in _BAR_RULES.items())

LAYER_RECONCILIATION = f"""
WITH bronze AS (
    SELECT DISTINCT coin_id, api_timestamp FROM {parse_messages("bronze_messages")} WHERE {HAS_COIN_AND_TIMESTAMP}),
minutes AS (SELECT DISTINCT coin_id, {TICK_MINUTE} AS bar_start FROM silver_ticks WHERE {HAS_COIN_AND_TIMESTAMP}),
found AS (
    SELECT api_timestamp AS moment, 'bronze' AS kind FROM bronze
    UNION ALL
    SELECT api_timestamp, 'no tick'
    FROM bronze ANTI JOIN silver_ticks USING (coin_id, api_timestamp)
    UNION ALL SELECT bar_start, 'silver' FROM minutes
    UNION ALL SELECT bar_start, 'no bar' FROM minutes ANTI JOIN gold_bars USING (coin_id, bar_start)
    UNION ALL SELECT bar_start, 'gold' FROM gold_bars WHERE coin_id IS NOT NULL)
SELECT {floor_time("moment", 3600)} AS hour_start,
       count(*) FILTER (kind = 'bronze') AS bronze_ticks,
       count(*) FILTER (kind = 'no tick') AS missing_in_silver,
       count(*) FILTER (kind = 'silver') AS silver_minutes,
       count(*) FILTER (kind = 'no bar') AS missing_in_gold,
       count(*) FILTER (kind = 'gold') AS gold_bar_count
FROM found GROUP BY ALL
"""

INGEST_BATCH_PROGRESS = f"""
SELECT ingestion_timestamp, count(*) AS row_count, count(*) - count(api_timestamp) AS untimed_count,
       count(*) FILTER ({_is_late(30)}) AS late_count, max(api_timestamp) AS max_api_timestamp,
       seen_until - INTERVAL 30 SECOND AS watermark
FROM {_TICKS_WITH_PROGRESS} GROUP BY ingestion_timestamp, seen_until
"""

LATE_TICK_BAR_DRIFT = f"""
SELECT coin_id, window_start, count(*) FILTER (late) AS late_count,
       count(*) FILTER (NOT late) AS on_time_count,
       avg(price) FILTER (NOT late) AS streamed_avg_price, avg(price) AS complete_avg_price
FROM (SELECT *, {_is_late(30)} AS late FROM {_TICKS_WITH_PROGRESS})
WHERE {HAS_COIN_AND_TIMESTAMP} AND isfinite(price) GROUP BY ALL HAVING late_count > 0
"""

WATERMARK_DELAY_SWEEP = "UNION ALL".join(f"""
    SELECT {delay} AS delay_seconds, coalesce(sum(ticks), 0)::BIGINT AS tick_count,
           coalesce(sum(late), 0)::BIGINT AS late_ticks,
           count(*) FILTER (late > 0) AS affected_bars, count(*) FILTER (late = ticks) AS lost_bars
    FROM (SELECT count(*) AS ticks, count(*) FILTER ({_is_late(delay)}) AS late
          FROM {_TICKS_WITH_PROGRESS} WHERE api_timestamp IS NOT NULL
          GROUP BY coin_id, window_start)
    """ for delay in (0, 10, 30, 60, 300, 3600))

FEED_OUTAGES = f"""
WITH gaps AS (
    SELECT coin_id, api_timestamp AS gap_start,
           lead(api_timestamp) OVER (PARTITION BY coin_id ORDER BY api_timestamp) AS gap_end,
           (SELECT max(api_timestamp) FROM silver_ticks) AS newest
    FROM (SELECT DISTINCT coin_id, api_timestamp FROM silver_ticks WHERE {HAS_COIN_AND_TIMESTAMP} AND {IS_LISTED_COIN}))
SELECT coin_id, gap_start, gap_end,
       (epoch_us(coalesce(gap_end, newest)) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM gaps WHERE gap_seconds > 300
"""

FROZEN_PRICE_RUNS = f"""
WITH quotes AS (
    SELECT coin_id, api_timestamp, max(price) AS price FROM silver_ticks
    WHERE {HAS_COIN_AND_TIMESTAMP} AND isfinite(price) GROUP BY ALL),
marked AS (
    SELECT *, CASE WHEN price = lag(price) OVER w
                    AND api_timestamp <= lag(api_timestamp) OVER w + INTERVAL 300 SECOND
                   THEN 0 ELSE 1 END AS begins
    FROM quotes WINDOW w AS (PARTITION BY coin_id ORDER BY api_timestamp))
SELECT coin_id, min(api_timestamp) AS run_start, max(api_timestamp) AS run_end,
       max(price) AS price, count(*) AS tick_count
FROM (SELECT *, sum(begins) OVER (PARTITION BY coin_id ORDER BY api_timestamp) AS run FROM marked)
GROUP BY coin_id, run HAVING run_end > run_start + INTERVAL 300 SECOND
"""

PRICE_SPIKE_TICKS = f"""
WITH quotes AS (
    SELECT *, {floor_time("api_timestamp", 600)} AS period FROM silver_ticks WHERE {IS_VALID_TICK}),
centred AS (SELECT *, median(price) OVER (PARTITION BY coin_id, period) AS median_price FROM quotes)
SELECT coin_id, api_timestamp, price, median_price
FROM (SELECT *, abs(price - median_price) AS distance FROM centred)
QUALIFY distance > 10 * median(distance) OVER (PARTITION BY coin_id, period)
    AND distance > 0.05 * median_price
"""
