"""DuckDB SQL fragments shared by the reference queries of several plan packages."""

PRICE_COLUMNS = ("avg_price", "min_price", "max_price")
FINITE_PRICES = " AND ".join(f"isfinite({price})" for price in PRICE_COLUMNS)
POSITIVE_PRICES = " AND ".join(
    f"isfinite({price}) AND {price} > 0" for price in PRICE_COLUMNS
)
PRICE_AGGREGATES = (
    "avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price"
)
HAS_COIN_AND_TIMESTAMP = "coin_id IS NOT NULL AND api_timestamp IS NOT NULL"
IS_VALID_TICK = f"{HAS_COIN_AND_TIMESTAMP} AND isfinite(price) AND price > 0"
IS_LISTED_COIN = "coin_id IN (SELECT coin_id FROM coins)"


def floor_time(timestamp: str, seconds: int | str) -> str:
    """Return SQL for the start of the UTC-aligned period, regardless of the session time zone."""
    return f"to_timestamp(floor(epoch(date_trunc('second', {timestamp})) / ({seconds})) * ({seconds}))"


def to_utc(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})"


def volatility_expr(divisor: str) -> str:
    return f"""
        CASE WHEN NOT coalesce({FINITE_PRICES}, false) THEN NULL
             WHEN {divisor} = 0 THEN 0
             ELSE printf('%.2f', (max_price - min_price) / {divisor} * 100)::DOUBLE + 0
        END"""


def json_number(document: str, field: str) -> str:
    return f"""
        CASE WHEN json_type({document}, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string({document}, '$.{field}') AS DOUBLE) END"""


def json_text(document: str, field: str) -> str:
    return f"""
        CASE WHEN json_type({document}, '$.{field}') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
             THEN json_extract_string({document}, '$.{field}') END"""


def json_of_type(text: str, expected_type: str) -> str:
    return f"""
        CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = '{expected_type}' THEN {text} END
        END"""


def parse_messages(messages: str) -> str:
    """Return SQL parsing Silver columns from a relation with text msg_value and ingestion_timestamp."""
    return f"""(
        SELECT coin_id, price, volume_24h,
               CASE WHEN seconds >= -62135596800 AND seconds < 253402300800
                    THEN {to_utc("make_timestamp(trunc(seconds * 1e6)::BIGINT)")}
               END AS api_timestamp,
               ingestion_timestamp
        FROM (
            SELECT {json_text("message", "coin_id")} AS coin_id,
                   {json_number("message", "price")} AS price,
                   {json_number("message", "volume_24h")} AS volume_24h,
                   {json_number("message", "timestamp")} AS seconds,
                   ingestion_timestamp
            FROM (SELECT *, {json_of_type("msg_value", "OBJECT")} AS message FROM {messages})))"""


TICK_MINUTE = floor_time("api_timestamp", 60)

BARS_WITH_VOLATILITY = f"""(
    SELECT *, {volatility_expr("avg_price")} AS volatility
    FROM gold_bars WHERE coin_id IS NOT NULL)"""

VALID_PRICE_BARS = """(
    SELECT coin_id, bar_start, avg_price FROM gold_bars
    WHERE coin_id IS NOT NULL AND isfinite(avg_price) AND avg_price > 0)"""

QUOTES = f"""(
    SELECT coin_id, api_timestamp, max(price) AS price FROM silver_ticks
    WHERE {IS_VALID_TICK} GROUP BY ALL)"""

RETURNS = f"""(
    SELECT later.coin_id, later.bar_start, ln(later.avg_price / earlier.avg_price) AS log_return
    FROM {VALID_PRICE_BARS} later JOIN {VALID_PRICE_BARS} earlier
      ON later.coin_id = earlier.coin_id
     AND later.bar_start = earlier.bar_start + INTERVAL 1 MINUTE)"""

WATCHLIST_COINS = """(
    SELECT DISTINCT * FROM (
        SELECT watchlist_id, coalesce(threshold, 0.02) AS threshold, webhook_status,
               unnest(string_split(coin_ids, ',')) AS coin_id
        FROM watchlists)
    WHERE coin_id <> '')"""

POLLS = f"""(
    SELECT *, CASE WHEN http_status < 400
                    AND len([item FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)
                   THEN items END AS elements
    FROM (SELECT *, json_extract({json_of_type("response_body", "ARRAY")}, '$[*]') AS items
          FROM market_snapshots))"""

SNAPSHOT_ELEMENTS = f"""(
    SELECT snapshot_id, polled_at, element_number::INT AS element_number,
           {json_text("element", "id")} AS coin_id,
           {json_number("element", "current_price")} AS price,
           {json_number("element", "total_volume")} AS volume_24h,
           {json_number("element", "market_cap")} AS market_cap
    FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS element_number
          FROM {POLLS}))"""
