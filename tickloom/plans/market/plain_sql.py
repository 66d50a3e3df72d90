"""Reference implementations of the market queries in DuckDB SQL."""

from tickloom.plans.plain_sql import (
    FINITE_PRICES,
    IS_LISTED_COIN,
    POSITIVE_PRICES,
    IS_VALID_TICK,
    VALID_PRICE_BARS,
    QUOTES,
    RETURNS,
    TICK_MINUTE,
    HAS_COIN_AND_TIMESTAMP,
    WATCHLIST_COINS,
    floor_time,
)

_BY_COIN = "PARTITION BY coin_id ORDER BY bar_start"
_BY_TICK = "PARTITION BY coin_id ORDER BY api_timestamp"
_FINITE_BARS = f"gold_bars WHERE coin_id IS NOT NULL AND {FINITE_PRICES}"
_BAR_AGGREGATES = """count(*) AS bar_count, avg(avg_price) AS avg_price,
       min(min_price) AS min_price, max(max_price) AS max_price"""
_CORRELATION = """
    CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
         THEN corr(a.log_return, b.log_return) END AS correlation"""


def candles_sql(bars: str) -> str:
    return f"""
    WITH cleaned AS (
        SELECT coin_id, bar_start, if(isnan(avg_price), NULL, avg_price) AS close_price,
               if(isnan(min_price), NULL, min_price) AS min_price,
               if(isnan(max_price), NULL, max_price) AS max_price
        FROM {bars} WHERE coin_id IS NOT NULL)
    SELECT coin_id, bar_start AS window_start,
           lag(close_price, 1, close_price) OVER ({_BY_COIN}) AS open_price,
           greatest(max_price, open_price, close_price) AS high_price,
           least(min_price, open_price, close_price) AS low_price, close_price
    FROM cleaned
    """


CANDLES_FULL_HISTORY = candles_sql("gold_bars")

GOLD_PRICE_CHANGE = f"""
SELECT coin_id, bar_start AS window_start, avg_price,
       ((epoch(bar_start) - epoch(lag(bar_start) OVER w)) / 60)::BIGINT AS gap_minutes,
       avg_price - lag(avg_price) OVER w AS price_change,
       price_change / nullif(lag(avg_price) OVER w, 0) * 100 AS change_pct
FROM (SELECT coin_id, bar_start, CASE WHEN isfinite(avg_price) THEN avg_price END AS avg_price
      FROM gold_bars WHERE coin_id IS NOT NULL)
WINDOW w AS ({_BY_COIN})
"""

TICK_OHLC_BARS = f"""
SELECT coin_id, {TICK_MINUTE} AS window_start,
       first(price ORDER BY api_timestamp, price) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY api_timestamp, price) AS close_price, count(*) AS tick_count,
       last(volume_24h ORDER BY api_timestamp, volume_24h) FILTER (isfinite(volume_24h))
           AS volume_24h
FROM silver_ticks WHERE {HAS_COIN_AND_TIMESTAMP} AND isfinite(price) GROUP BY ALL
"""

MULTI_RESOLUTION_BARS = f"""
SELECT resolution_minutes, coin_id,
       {floor_time("bar_start", "resolution_minutes * 60")} AS window_start, {_BAR_AGGREGATES},
       arg_min(avg_price, bar_start) AS first_price, arg_max(avg_price, bar_start) AS last_price
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS resolution_minutes FROM {_FINITE_BARS}) GROUP BY ALL
"""

LOCAL_DAY_BARS = f"""
WITH zoned AS (
    SELECT *, unnest(['Europe/Berlin', 'America/New_York', 'Asia/Kolkata']) AS time_zone
    FROM {_FINITE_BARS})
SELECT time_zone, coin_id, local_date, timezone(time_zone, local_date::TIMESTAMP) AS day_start,
       timezone(time_zone, (local_date + 1)::TIMESTAMP) AS day_end, {_BAR_AGGREGATES}
FROM (SELECT *, timezone(time_zone, bar_start)::DATE AS local_date FROM zoned) GROUP BY ALL
"""

BARS_GAP_FILL = """
SELECT coin_id, bar_start + to_minutes(age) AS window_start, arg_min(avg_price, age) AS avg_price,
       min(age)::INT AS age_minutes
FROM (SELECT *, unnest(range(6)) AS age FROM gold_bars
      WHERE coin_id IS NOT NULL AND isfinite(avg_price))
WHERE window_start <= (SELECT max(bar_start) FROM gold_bars) GROUP BY ALL
"""

MOVING_AVERAGE_BANDS = f"""
SELECT coin_id, bar_start AS window_start, count(*) OVER w AS bar_count,
       avg(avg_price) OVER w AS moving_avg,
       moving_avg + 2 * stddev_pop(avg_price) OVER w AS upper_band,
       moving_avg - 2 * stddev_pop(avg_price) OVER w AS lower_band
FROM {VALID_PRICE_BARS}
WINDOW w AS ({_BY_COIN} RANGE BETWEEN INTERVAL 19 MINUTE PRECEDING AND CURRENT ROW)
"""

EMA_TREND_SIGNALS = f"""
WITH smoothed AS (
    SELECT coin_id, bar_start AS window_start,
           list_reduce(history, lambda mean, price: mean + 2 / 13 * (price - mean)) AS ema_fast,
           list_reduce(history, lambda mean, price: mean + 2 / 27 * (price - mean)) AS ema_slow
    FROM (SELECT *, list(avg_price) OVER ({_BY_COIN}) AS history FROM {VALID_PRICE_BARS}))
SELECT *, CASE WHEN ema_fast - ema_slow > 1e-6 * ema_slow THEN 'up'
               WHEN ema_slow - ema_fast > 1e-6 * ema_slow THEN 'down' ELSE 'flat' END AS trend
FROM smoothed
"""


def _wilder_average(list_col: str) -> str:
    return f"""if(len({list_col}) >= 14,
                  list_reduce([list_avg({list_col}[:14])] || {list_col}[15:],
                              lambda mean, item: mean + (item - mean) / 14), NULL)"""


MOMENTUM_INDICATORS = f"""
WITH moves AS (
    SELECT *, lag(avg_price) OVER ({_BY_COIN}) AS earlier FROM gold_bars
    WHERE coin_id IS NOT NULL AND {POSITIVE_PRICES}),
histories AS (
    SELECT coin_id, bar_start,
           (list(greatest(avg_price - earlier, 0)) OVER w)[2:] AS gains,
           (list(greatest(earlier - avg_price, 0)) OVER w)[2:] AS losses,
           (list(greatest(max_price, earlier) - least(min_price, earlier)) OVER w)[2:] AS ranges
    FROM moves WINDOW w AS ({_BY_COIN})),
smoothed AS (
    SELECT *, {_wilder_average("gains")} AS gain,
           {_wilder_average("losses")} AS loss
    FROM histories)
SELECT coin_id, bar_start AS window_start,
       if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS relative_strength,
       {_wilder_average("ranges")} AS average_true_range
FROM smoothed
"""

TOP_MOVERS_HOURLY = f"""
WITH moves AS (
    SELECT coin_id, symbol, {floor_time("bar_start", 3600)} AS hour_start,
           (arg_max(avg_price, bar_start) - arg_min(avg_price, bar_start))
           / arg_min(avg_price, bar_start) * 100 AS change_pct
    FROM {VALID_PRICE_BARS} JOIN coins USING (coin_id) GROUP BY ALL)
SELECT hour_start, CASE WHEN change_pct > 0 THEN 'gain' ELSE 'loss' END AS direction,
       row_number() OVER (PARTITION BY hour_start, change_pct > 0
                          ORDER BY abs(change_pct) DESC, coin_id)::INT AS mover_rank,
       coin_id, symbol, change_pct
FROM moves WHERE change_pct <> 0 QUALIFY mover_rank <= 10
"""

MAX_DRAWDOWN = f"""
WITH bars AS (
    SELECT *, max(avg_price) OVER ({_BY_COIN}) AS peak, (peak - avg_price) / peak * 100 AS depth
    FROM {VALID_PRICE_BARS}),
troughs AS (
    SELECT * FROM bars
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY depth DESC, bar_start) = 1)
SELECT troughs.coin_id, troughs.depth AS drawdown_pct,
       min(bars.bar_start) FILTER (bars.avg_price = troughs.peak) AS peak_start,
       CASE WHEN troughs.depth > 0 THEN troughs.bar_start END AS trough_start,
       min(bars.bar_start) FILTER (bars.bar_start > troughs.bar_start) AS recovery_start
FROM troughs LEFT JOIN bars
  ON bars.coin_id = troughs.coin_id AND bars.avg_price >= troughs.peak AND troughs.depth > 0
GROUP BY ALL
"""

TIME_WEIGHTED_PRICE = f"""
WITH holds AS (
    SELECT *, least(lead(api_timestamp) OVER ({_BY_TICK}), api_timestamp + INTERVAL 300 SECOND)
                  AS released
    FROM {QUOTES}),
hours AS (
    SELECT *, {floor_time("api_timestamp", 3600)} + to_hours(unnest([0, 1])) AS hour_start
    FROM holds),
shares AS (
    SELECT *, epoch_us(least(released, hour_start + INTERVAL 1 HOUR))
              - epoch_us(greatest(api_timestamp, hour_start)) AS micros
    FROM hours)
SELECT coin_id, hour_start, sum(micros) / 1e6 AS covered_seconds,
       sum(price * micros) / sum(micros) AS weighted_price
FROM shares WHERE micros > 0 GROUP BY ALL
"""

REALIZED_VOLATILITY = f"""
SELECT coin_id, {floor_time("api_timestamp", 3600)} AS hour_start, count(*) AS return_count,
       100 * sqrt(sum(log_return * log_return)) AS realized_pct
FROM (SELECT *, ln(price / lag(price) OVER w) AS log_return FROM {QUOTES} WINDOW w AS ({_BY_TICK})
      QUALIFY api_timestamp <= lag(api_timestamp) OVER w + INTERVAL 300 SECOND)
GROUP BY ALL
"""

LEAD_COIN_CROSS_RATES = f"""
WITH quotes AS {QUOTES},
matched AS (
    SELECT own.*, other.api_timestamp AS quoted_at, other.price AS quote,
           own.api_timestamp <= quoted_at + INTERVAL 300 SECOND AS fresh
    FROM (FROM quotes WHERE coin_id <> 'zorvane') own
    ASOF LEFT JOIN (FROM quotes WHERE coin_id = 'zorvane') other
      ON own.api_timestamp >= other.api_timestamp)
SELECT coin_id, api_timestamp, price, CASE WHEN fresh THEN quoted_at END AS lead_timestamp,
       CASE WHEN fresh THEN quote END AS lead_price, price / lead_price AS cross_rate
FROM matched
"""

VOLUME_WEIGHTED_INDEX = f"""
WITH closes AS (
    SELECT *, {TICK_MINUTE} AS window_start FROM silver_ticks
    WHERE {IS_VALID_TICK} AND {IS_LISTED_COIN} AND isfinite(volume_24h) AND volume_24h > 0
    QUALIFY row_number() OVER (PARTITION BY coin_id, window_start
                               ORDER BY api_timestamp DESC, price DESC, volume_24h DESC) = 1),
minutes AS (
    SELECT later.window_start, count(*) AS member_count,
           count(*) FILTER (later.price > earlier.price) AS rising_count,
           count(*) FILTER (later.price < earlier.price) AS falling_count,
           sum(later.price / earlier.price * earlier.volume_24h) / sum(earlier.volume_24h) AS growth
    FROM closes later JOIN closes earlier
      ON later.coin_id = earlier.coin_id
     AND later.window_start = earlier.window_start + INTERVAL 1 MINUTE
    GROUP BY ALL)
SELECT *, 100 * product(growth) OVER (ORDER BY window_start) AS index_level FROM minutes
"""

VOLUME_SURGES = f"""
WITH volumes AS (
    SELECT coin_id, {TICK_MINUTE} AS window_start,
           last(volume_24h ORDER BY api_timestamp, volume_24h) AS volume_24h
    FROM silver_ticks WHERE {HAS_COIN_AND_TIMESTAMP} AND isfinite(volume_24h) AND volume_24h > 0 GROUP BY ALL)
SELECT *, avg(volume_24h) OVER w AS baseline_volume, volume_24h / baseline_volume AS surge_ratio
FROM volumes
WINDOW w AS (PARTITION BY coin_id ORDER BY window_start
             RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY volume_24h > 1.5 * baseline_volume
"""

LEAD_COIN_BETA = f"""
WITH returns AS {RETURNS}
SELECT a.coin_id, count(*) AS minute_count,
       CASE WHEN min(b.log_return) < max(b.log_return)
            THEN regr_slope(a.log_return, b.log_return) END AS beta, {_CORRELATION}
FROM returns a JOIN returns b USING (bar_start)
WHERE a.coin_id <> 'zorvane' AND b.coin_id = 'zorvane' GROUP BY a.coin_id HAVING count(*) >= 30
"""

WATCHLIST_PAIR_CORRELATION = f"""
WITH returns AS {RETURNS},
pairs AS (
    SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS watchlist_count
    FROM {WATCHLIST_COINS} a JOIN {WATCHLIST_COINS} b USING (watchlist_id) WHERE a.coin_id < b.coin_id GROUP BY ALL)
SELECT pairs.*, count(*) AS minute_count, {_CORRELATION}
FROM pairs JOIN returns a ON a.coin_id = coin_a
           JOIN returns b ON b.coin_id = coin_b AND b.bar_start = a.bar_start
GROUP BY ALL HAVING count(*) >= 30
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([coin_a, coin_b]) AS one_end, unnest([coin_b, coin_a]) AS other_end
    FROM ({WATCHLIST_PAIR_CORRELATION}) WHERE correlation >= 0.8),
reach AS (
    SELECT DISTINCT coin_id, coin_id AS reached FROM {RETURNS}
    UNION SELECT coin_id, other_end FROM reach JOIN links ON reached = one_end)
SELECT coin_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY coin_id
"""

# Ground truth for the approximate search, computed by brute force over all pairs.
ALL_TWIN_COINS = f"""
WITH returns AS (SELECT *, count(*) OVER (PARTITION BY coin_id) AS total FROM {RETURNS})
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS minute_count, {_CORRELATION}
FROM returns a JOIN returns b USING (bar_start) WHERE a.coin_id < b.coin_id
GROUP BY a.coin_id, b.coin_id, a.total, b.total
HAVING count(*) >= 30 AND 2 * count(*) >= greatest(a.total, b.total) AND correlation >= 0.9
"""
