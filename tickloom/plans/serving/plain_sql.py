"""DuckDB SQL reference implementations of the serving queries, excluding their JSON columns."""

from tickloom.plans.market.plain_sql import candles_sql
from tickloom.plans.plain_sql import IS_LISTED_COIN, WATCHLIST_COINS

_FEED_ORDER = "ORDER BY logged_at DESC, alert_id DESC"


def _format_card_price(price: str) -> str:
    """Build SQL that formats an alert card price, rounding exact ties away from zero.

    An exact tie is an odd multiple of 2**-(places + 1). Adding a small epsilon breaks the tie.
    """
    epsilon = (
        f"CASE WHEN (abs({price}) * pow(2, places + 1)) % 2 = 1 THEN 1e-5 ELSE 0 END"
    )
    return f"""
        CASE WHEN isfinite({price}) THEN '$' || CASE WHEN {price} < 0 THEN '-' ELSE '' END
             || printf('%.' || places || 'f', abs({price}) + {epsilon}) END"""


def _format_dollars(price: str) -> str:
    """Build SQL that formats a dollar amount, rounding its decimal form half away from zero.

    The decimal form is a tie exactly when the midpoint, as a double, equals the price.
    """
    floor_units = f"floor(abs({price}) * scale)"
    rounded_units = f"({floor_units} + (abs({price}) >= ({floor_units} + 0.5) / scale)::INT)::BIGINT"
    return f"""
        CASE WHEN isfinite({price}) THEN CASE WHEN {price} < 0 THEN '-$' ELSE '$' END
             || format('{{:,}}', {rounded_units} // scale) || '.'
             || lpad(({rounded_units} % scale)::VARCHAR, decimal_places, '0') END"""


RECENT_METRICS_ALL_COINS = """
SELECT coin_id, row_number() OVER (PARTITION BY coin_id ORDER BY bar_start DESC)::INT AS recency,
       epoch(bar_start) AS window_start, epoch(bar_end) AS window_end,
       avg_price, min_price, max_price
FROM gold_bars WHERE coin_id IS NOT NULL QUALIFY recency <= 10
"""

METRICS_ENDPOINT = f"""
SELECT recency, window_start, window_end, coin_id, avg_price, min_price, max_price
FROM ({RECENT_METRICS_ALL_COINS}) WHERE coin_id = 'zorvane'
"""

ALERT_FEED_ENDPOINT = f"""
SELECT row_number() OVER ({_FEED_ORDER})::INT AS feed_rank, * FROM alert_log QUALIFY feed_rank <= 20
"""

WATCHLIST_ALERT_FEEDS = f"""
SELECT watchlist_id, row_number() OVER (PARTITION BY watchlist_id {_FEED_ORDER})::INT AS feed_rank,
       alert_id, coin_id, volatility, logged_at
FROM {WATCHLIST_COINS} JOIN alert_log USING (coin_id) QUALIFY feed_rank <= 20
"""

DASHBOARD_CANDLES = f"""
WITH shown AS (
    SELECT * FROM gold_bars WHERE {IS_LISTED_COIN}
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY bar_start DESC) <= 10)
SELECT coin_id,
       row_number() OVER (PARTITION BY coin_id ORDER BY window_start)::INT AS candle_number,
       epoch(window_start)::BIGINT - 10800 AS chart_time,
       open_price, high_price, low_price, close_price
FROM ({candles_sql("shown")})
"""

DASHBOARD_ALERT_CARDS = f"""
SELECT feed_rank, alert_id,
       array_to_string([CASE WHEN place = 1 OR coin_id[place - 1] IN (' ', '-')
                             THEN upper(coin_id[place]) ELSE coin_id[place] END
                        FOR place IN range(1, length(coin_id) + 2)], '') AS coin_label,
       CASE WHEN isfinite(volatility)
            THEN rtrim(rtrim(volatility::VARCHAR::DECIMAL(38, 26)::VARCHAR, '0'), '.') || '% Vol'
       END AS volatility_label,
       strftime(timezone('Europe/Berlin', logged_at), '%H:%M:%S') AS time_label,
       {_format_card_price("avg_price")} AS avg_label, {_format_card_price("max_price")} AS max_label
FROM (SELECT *, CASE WHEN avg_price < 1 THEN 4 ELSE 2 END AS places FROM ({ALERT_FEED_ENDPOINT}))
"""

BAR_PRICE_LABELS = f"""
SELECT coin_id, bar_start AS window_start, decimal_places, 1::DOUBLE / scale AS min_tick,
       {_format_dollars("avg_price")} AS avg_label, {_format_dollars("min_price")} AS min_label,
       {_format_dollars("max_price")} AS max_label
FROM (SELECT gold_bars.*, CASE WHEN low_price THEN 4 ELSE 2 END AS decimal_places,
             CASE WHEN low_price THEN 10000 ELSE 100 END AS scale
      FROM gold_bars LEFT JOIN coins USING (coin_id))
"""

WATCHLIST_COIN_LOOKUP = """
WITH entries AS (
    SELECT watchlist_id, generate_subscripts(ids, 1)::INT AS entry_number,
           len(ids)::INT AS entry_count, unnest(ids) AS requested_id
    FROM (SELECT *, string_split(coin_ids, ',') AS ids FROM watchlists)),
judged AS (SELECT *, requested_id IN (SELECT coin_id FROM coins) AS is_known FROM entries)
SELECT judged.*, coin_id, coin_name, symbol, icon
FROM judged LEFT JOIN coins
  ON coin_id = CASE WHEN is_known THEN requested_id
                    ELSE (SELECT arg_min(coin_id, list_position) FROM coins) END
"""
