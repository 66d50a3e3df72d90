"""Reference implementations of the alert queries in DuckDB SQL."""

from tickloom.plans.plain_sql import (
    IS_LISTED_COIN,
    POSITIVE_PRICES,
    BARS_WITH_VOLATILITY,
    WATCHLIST_COINS,
    floor_time,
    to_utc,
    volatility_expr,
)

_CHECK_TIME = "(SELECT max(bar_end) + INTERVAL 60 SECOND FROM gold_bars)"

_LATEST_BARS = f"""(
    SELECT *, (epoch({_CHECK_TIME}) - epoch(bar_end))::BIGINT AS lag_seconds FROM {BARS_WITH_VOLATILITY}
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY bar_start DESC) = 1)"""


def _format_price(price: str) -> str:
    return f"printf(CASE WHEN low_price THEN '%.4f' ELSE '%.2f' END, {price} + 0)"


# Omits the payload column because its JSON escaping is Spark-specific.
ALERT_MESSAGES = f"""
SELECT coin_id, bar_start AS window_start, volatility,
       concat_ws(chr(10),
           '🚨 **' || upper(coin_id[1]) || lower(coin_id[2:]) || ' Volatility Alert!** '
                   || CASE WHEN volatility > 0 THEN '📈' ELSE '📉' END,
           '**Average Price:** $' || {_format_price("avg_price")},
           '**Min Price:** $' || {_format_price("min_price")},
           '**Max Price:** $' || {_format_price("max_price")},
           '**Change:** ' || printf('%.2f', volatility) || '% in the last minute!') AS content
FROM {BARS_WITH_VOLATILITY} JOIN coins USING (coin_id) WHERE abs(volatility) > 0.02
"""

COIN_ALERT_STATUS = f"""
SELECT coin_id,
       CASE WHEN bar_start IS NULL THEN 'no_data' WHEN lag_seconds > 300 THEN 'stale'
            WHEN abs(volatility) > 0.02 THEN 'alert' ELSE 'ok' END AS status,
       lag_seconds, volatility,
       CASE WHEN lag_seconds <= 300
            THEN '🔍 Checking ' || coin_id || repeat(' ', 10 - length(coin_id)) || ' | Volatility: '
                 || printf('%.4f', volatility) || '% | Threshold: 0.02%' END AS status_line
FROM coins LEFT JOIN {_LATEST_BARS} USING (coin_id)
"""

ALERT_WORKER_CYCLE = f"""
SELECT watchlist_id, coin_id,
       CASE WHEN bar_start IS NULL THEN 'no_data' WHEN lag_seconds > 300 THEN 'stale'
            WHEN volatility IS NULL OR abs(volatility) <= threshold THEN 'ok'
            WHEN webhook_status = 204 THEN 'sent' ELSE 'failed' END AS status,
       bar_start AS window_start, volatility,
       CASE WHEN status = 'sent' THEN {_CHECK_TIME} END AS logged_at
FROM {WATCHLIST_COINS} LEFT JOIN {_LATEST_BARS} USING (coin_id)
"""

ALERT_LOG_APPEND = """
SELECT *, false AS appended FROM alert_log
UNION ALL
SELECT alert_id, coin_id, avg_price, min_price, max_price, volatility,
       date_trunc('millisecond', sent_at), true
FROM alert_deliveries ANTI JOIN alert_log USING (alert_id) WHERE status_code = 204
QUALIFY row_number() OVER (
    PARTITION BY alert_id
    ORDER BY sent_at, coin_id, avg_price, min_price, max_price, volatility) = 1
"""

ALERT_LOG_AUDIT = f"""
SELECT alert_id, coin_id,
       CASE WHEN NOT isfinite(volatility) THEN 'other'
            WHEN volatility = {volatility_expr("avg_price")} THEN 'avg'
            WHEN volatility = {volatility_expr("min_price")} THEN 'min' ELSE 'other' END AS formula,
       CASE WHEN avg_price = lag(avg_price) OVER w AND min_price = lag(min_price) OVER w
             AND max_price = lag(max_price) OVER w
             AND logged_at <= lag(logged_at) OVER w + INTERVAL 300 SECOND
            THEN lag(alert_id) OVER w END AS repeats_alert_id
FROM alert_log WINDOW w AS (PARTITION BY coin_id ORDER BY logged_at, alert_id)
"""

ALERT_LOG_ROLLUP = f"""
SELECT ['day_coin', 'day', 'coin', 'total'][grouping(alert_date, coin_id) + 1] AS grain,
       alert_date, coin_id, count(*) AS alert_count, count(DISTINCT coin_id) AS coin_count,
       avg(volatility) FILTER (isfinite(volatility)) AS mean_volatility,
       max(volatility) FILTER (isfinite(volatility)) AS max_volatility,
       max(logged_at) AS last_logged_at
FROM (SELECT *, {to_utc("logged_at")}::DATE AS alert_date FROM alert_log)
GROUP BY CUBE (alert_date, coin_id) HAVING count(*) > 0
"""

DELIVERY_OUTCOME_REPORT = f"""
WITH alerts AS (
    SELECT {floor_time("min(sent_at)", 3600)} AS hour_start, count(*) AS attempts,
           count(*) FILTER (status_code = 204) AS successes,
           alert_id IN (SELECT alert_id FROM alert_log) AS logged
    FROM (SELECT DISTINCT alert_id, sent_at, status_code FROM alert_deliveries) GROUP BY alert_id)
SELECT hour_start, count(*) AS alert_count, sum(attempts)::BIGINT AS attempt_count,
       count(*) FILTER (successes > 0) AS delivered_count,
       count(*) FILTER (successes = 0) AS lost_count,
       count(*) FILTER (successes > 1) AS doubled_count,
       count(*) FILTER (successes > 0 AND NOT logged) AS unlogged_count
FROM alerts GROUP BY hour_start
"""

BAR_VOLATILITY = f"""
SELECT coin_id, bar_start AS window_start, {volatility_expr("avg_price")} AS volatility,
       {volatility_expr("min_price")} AS volatility_by_min,
       coalesce(abs(volatility) > 0.02, false) AS is_alert,
       coalesce(abs(volatility_by_min) > 0.02, false) AS is_alert_by_min
FROM gold_bars
"""

ALERT_POLL_REPLAY = f"""
WITH checks AS (
    SELECT DISTINCT coin_id, bar_end + to_minutes(unnest(range(7))) AS checked_at
    FROM gold_bars WHERE {IS_LISTED_COIN}),
seen AS (
    SELECT checks.*, bar_start, bar_end, volatility
    FROM checks ASOF JOIN {BARS_WITH_VOLATILITY} bars
      ON checks.coin_id = bars.coin_id AND checked_at - INTERVAL 30 SECOND >= bar_end)
SELECT coin_id, checked_at, bar_start AS window_start, volatility,
       row_number() OVER (PARTITION BY coin_id, bar_start ORDER BY checked_at)::INT AS repeat_number
FROM seen
WHERE checked_at <= {_CHECK_TIME} AND checked_at <= bar_end + INTERVAL 300 SECOND
  AND abs(volatility) > 0.02
"""

ALERT_THRESHOLD_SWEEP = f"""
SELECT coin_id, threshold, count(volatility) AS bar_count,
       count(*) FILTER (abs(volatility) > threshold) AS alert_count,
       alert_count / nullif(bar_count, 0) AS alert_share
FROM (SELECT coin_id, unnest([0.02, 0.05, 0.1, 0.25, 0.5, 1.0]::DOUBLE[]) AS threshold FROM coins)
LEFT JOIN {BARS_WITH_VOLATILITY} USING (coin_id) GROUP BY coin_id, threshold
"""

ALERT_EPISODES = f"""
SELECT coin_id, min(bar_start) AS episode_start, max(bar_end) AS episode_end, count(*) AS bar_count,
       max(abs(volatility)) AS peak_volatility,
       first(bar_start ORDER BY abs(volatility) DESC, bar_start) AS peak_start
FROM (SELECT *, epoch(bar_start) / 60
                - row_number() OVER (PARTITION BY coin_id ORDER BY bar_start) AS episode
      FROM {BARS_WITH_VOLATILITY} WHERE abs(volatility) > 0.02)
GROUP BY coin_id, episode
"""

ALERT_FOLLOW_THROUGH = f"""
WITH used AS (SELECT * FROM {BARS_WITH_VOLATILITY} WHERE {POSITIVE_PRICES}),
moves AS (
    SELECT earlier.coin_id, horizon_minutes, abs(earlier.volatility) > 0.02 AS is_alert,
           abs(later.avg_price - earlier.avg_price) / earlier.avg_price * 100 AS move
    FROM (SELECT *, unnest([1, 5, 15]) AS horizon_minutes FROM used) earlier JOIN used later
      ON later.coin_id = earlier.coin_id
     AND later.bar_start = earlier.bar_start + to_minutes(horizon_minutes))
SELECT coin_id, horizon_minutes, is_alert, count(*) AS pair_count,
       avg(move) AS mean_move_pct, max(move) AS max_move_pct
FROM moves GROUP BY ALL
"""

WATCHLIST_ALERT_LOAD = f"""
WITH alerts AS (
    SELECT watchlist_id, coin_id, bar_start,
           count(*) OVER (PARTITION BY watchlist_id, bar_start) AS in_minute
    FROM {WATCHLIST_COINS} JOIN {BARS_WITH_VOLATILITY} USING (coin_id) WHERE abs(volatility) > threshold)
SELECT watchlist_id, count(coin_id) AS alert_count, count(DISTINCT coin_id) AS alerting_coins,
       coalesce(max(in_minute), 0) AS peak_alerts,
       first(bar_start ORDER BY in_minute DESC, bar_start) AS peak_minute
FROM watchlists LEFT JOIN alerts USING (watchlist_id) GROUP BY watchlist_id
"""

LATEST_BAR_PER_COIN = f"""
SELECT coin_id, bar_start AS window_start, bar_end AS window_end,
       avg_price, min_price, max_price, volatility
FROM {_LATEST_BARS}
"""

ALERT_THRESHOLD_CALIBRATION = f"""
WITH sizes AS (SELECT coin_id, abs(volatility) AS size FROM {BARS_WITH_VOLATILITY} WHERE size IS NOT NULL),
candidates AS (SELECT DISTINCT coin_id, unnest([size, 0]) AS threshold FROM sizes),
tried AS (
    SELECT coin_id, count(*) AS bar_count, threshold,
           count(*) FILTER (size > threshold) AS alert_count
    FROM candidates JOIN sizes USING (coin_id) GROUP BY ALL)
SELECT * FROM tried WHERE alert_count <= 0.05 * bar_count
QUALIFY threshold = min(threshold) OVER (PARTITION BY coin_id)
"""

ALERT_RETRY_QUEUE = """
WITH undelivered AS (
    SELECT alert_id, count(DISTINCT (sent_at, status_code)) AS attempt_count
    FROM alert_deliveries ANTI JOIN alert_log USING (alert_id)
    GROUP BY ALL HAVING count(*) FILTER (status_code = 204) = 0)
SELECT alert_id, coin_id, avg_price, min_price, max_price, volatility, attempt_count,
       status_code AS last_status,
       sent_at + to_seconds(least(60 * pow(2, attempt_count - 1), 3600)) AS retry_at
FROM alert_deliveries JOIN undelivered USING (alert_id)
QUALIFY row_number() OVER (
    PARTITION BY alert_id
    ORDER BY sent_at DESC, status_code DESC NULLS LAST,
             (coin_id, avg_price, min_price, max_price, volatility) DESC) = 1
"""

WEBHOOK_OUTAGES = f"""
WITH periods AS (
    SELECT {floor_time("sent_at", 900)} AS period, count(*) AS attempts,
           count(*) FILTER (status_code IS DISTINCT FROM 204) AS failures
    FROM (SELECT DISTINCT alert_id, sent_at, status_code FROM alert_deliveries)
    GROUP BY ALL),
marked AS (
    SELECT *, lag(2 * failures > attempts) OVER w
              AND epoch(period) - lag(epoch(period)) OVER w - 900 <= 7200 AS continues
    FROM periods WINDOW w AS (ORDER BY period)),
runs AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (ORDER BY period) AS run
    FROM marked WHERE 2 * failures > attempts)
SELECT min(period) AS outage_start, max(period) + INTERVAL 15 MINUTE AS outage_end,
       sum(attempts)::BIGINT AS attempt_count, sum(failures)::BIGINT AS failed_count
FROM runs GROUP BY run HAVING failed_count >= 3
"""
