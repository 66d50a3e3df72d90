"""DDL schemas for the stored tables."""

COINS = """
    coin_id string, coin_name string, symbol string, icon string,
    low_price boolean, list_position bigint
"""

WATCHLISTS = (
    "watchlist_id bigint, coin_ids string, threshold double, webhook_status int"
)

SNAPSHOTS = """
    snapshot_id bigint, watchlist_id bigint, polled_at timestamp,
    http_status int, response_body string
"""

TOPIC = """
    msg_offset bigint, msg_partition bigint, msg_key binary, msg_value binary,
    msg_timestamp timestamp
"""

# Schema of the JSON payload in a message's value. `timestamp` is in epoch seconds.
TICK_MESSAGE = "timestamp double, coin_id string, price double, volume_24h double"

BRONZE = "msg_key string, msg_value string, ingestion_timestamp timestamp"

QUARANTINE = f"{BRONZE}, reason string"

SILVER = """
    coin_id string, price double, volume_24h double,
    api_timestamp timestamp, ingestion_timestamp timestamp
"""

GOLD = """
    window struct<start: timestamp, end: timestamp>, coin_id string,
    avg_price double, max_price double, min_price double
"""

DELIVERIES = """
    alert_id string, coin_id string, avg_price double, min_price double, max_price double,
    volatility double, sent_at timestamp, status_code int
"""

ALERT_LOG = """
    alert_id string, coin_id string, avg_price double, min_price double, max_price double,
    volatility double, logged_at timestamp
"""
