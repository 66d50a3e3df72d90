"""Default settings shared across jobs. Durations are in seconds, thresholds in percent."""

# How long a bar accepts late ticks after its window ends.
WATERMARK_DELAY = 30

# A price or bar older than this is considered stale.
STALE_AFTER = 300

# A bar triggers an alert when its absolute volatility is strictly above this.
ALERT_THRESHOLD = 0.02

# The only HTTP status that counts as a successful webhook delivery.
WEBHOOK_SUCCESS_STATUS = 204

# Scheduling intervals for the live system.
PUBLISH_INTERVAL = 30
CHECK_INTERVAL = 60
REFRESH_INTERVAL = 10

# Number of bars per chart and alerts per feed.
CHART_LENGTH = 10
FEED_LENGTH = 20

# Decimal places for displayed prices, by default and for low-priced coins.
PRICE_DECIMALS = 2
LOW_PRICE_DECIMALS = 4

# The benchmark coin that the rest of the market is compared against.
LEAD_COIN = "zorvane"
