"""Formatting of the alert worker's webhook messages and status lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, to_json, transform, when

from tickloom.defaults import ALERT_THRESHOLD
from tickloom.functions import labels
from tickloom.functions.bars import PRICE_COLUMNS, is_alert
from tickloom.plans.inputs import bars_with_volatility
from tickloom.sources.tables import load_bars, load_coins

# Webhook message and status line templates. Subscribers and operators depend on this wording.
MESSAGE_FORMAT = (
    "🚨 **{} Volatility Alert!** {}\n"
    "**Average Price:** ${}\n"
    "**Min Price:** ${}\n"
    "**Max Price:** ${}\n"
    "**Change:** {}% in the last minute!"
)
RISING_MARK, FALLING_MARK = "📈", "📉"
STATUS_FORMAT = "🔍 Checking {} | Volatility: {}% | Threshold: {}%"
STATUS_ID_WIDTH = 10


def with_message(alerts: DataFrame) -> DataFrame:
    """Add the message `content` and the webhook's JSON `payload`.

    Requires coin_id, the three price columns, volatility and low_price.
    """

    def format_price(price: Column) -> Column:
        return labels.format_with_price_precision(
            "low_price", lambda decimals: labels.format_fixed(price, decimals)
        )

    # Inlining the expression for all three prices would exceed the JVM's code size limit.
    formatted = alerts.withColumn(
        "_texts", transform(array(*PRICE_COLUMNS), format_price)
    )
    content = labels.fill_template(
        MESSAGE_FORMAT,
        labels.sentence_case("coin_id"),
        when(col("volatility") > 0, RISING_MARK).otherwise(FALLING_MARK),
        *(col("_texts")[index] for index in range(len(PRICE_COLUMNS))),
        labels.format_fixed("volatility", 2),
    )
    messages = formatted.select(*alerts.columns, content.alias("content"))
    return messages.withColumn("payload", to_json(struct("content")))


def status_line(threshold: float) -> Column:
    """Format the status line for a coin's check from its coin_id and volatility."""
    return labels.fill_template(
        STATUS_FORMAT,
        labels.pad_right("coin_id", STATUS_ID_WIDTH),
        labels.format_fixed("volatility", 4),
        lit(str(threshold)),
    )


def render_alerts(
    bars: DataFrame, coins: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Render a message for every alerting bar of a monitored coin."""
    alert_bars = bars_with_volatility(bars).filter(is_alert("volatility", threshold))
    messages = with_message(
        alert_bars.join(coins.select("coin_id", "low_price"), "coin_id")
    )
    return messages.select(
        "coin_id", "window_start", "volatility", "content", "payload"
    )


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the webhook message for every alerting bar of a monitored coin."""
    return render_alerts(load_bars(spark, data_dir), load_coins(spark, data_dir))
