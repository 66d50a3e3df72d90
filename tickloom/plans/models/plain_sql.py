"""DuckDB reference queries for the models' features and held-out examples."""

from tickloom.plans.plain_sql import POSITIVE_PRICES, BARS_WITH_VOLATILITY, to_utc

_BARS_WITH_LOG_RANGE = f"""(
    SELECT *, ln(0.01 + 100 * abs(max_price - min_price) / avg_price) AS log_range
    FROM {BARS_WITH_VOLATILITY} WHERE {POSITIVE_PRICES})"""

COIN_FEATURES = f"""
SELECT coin_id, avg((min_price = max_price)::INT) AS flat_share,
       avg(log_range) AS mean_log_range, stddev_pop(log_range) AS log_range_deviation
FROM {_BARS_WITH_LOG_RANGE} GROUP BY coin_id HAVING count(*) >= 30
"""

HELD_OUT_EXAMPLES = f"""
WITH bars AS {_BARS_WITH_LOG_RANGE}
SELECT bar.coin_id, bar.bar_start AS window_start,
       later.volatility > 0.02 AS next_alerts, later.log_range AS next_log_range,
       (bar.max_price - bar.min_price) / bar.avg_price * 100 AS range
FROM bars bar JOIN bars later ON later.coin_id = bar.coin_id AND later.bar_start = bar.bar_end
WHERE {to_utc("bar.bar_start")}::DATE = (SELECT max({to_utc("bar_start")})::DATE FROM bars)
"""
