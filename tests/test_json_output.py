"""Tests that JSON columns in query results match the other columns in the same row."""

import json
import math
from datetime import datetime

from tests.support import parametrize_queries
from tickloom.functions.bars import PRICE_COLUMNS
from tickloom.plans.alerts.messages import alert_messages
from tickloom.plans.serving.records import alert_feed_endpoint, metrics_endpoint


def expected_json_values(row, *columns):
    def is_non_finite(value):
        return isinstance(value, float) and not math.isfinite(value)

    return {
        column: None if is_non_finite(row[column]) else row[column]
        for column in columns
    }


@parametrize_queries(metrics_endpoint)
def test_metrics_records(result):
    for row in result.to_pylist():
        expected = expected_json_values(
            row, "window_start", "window_end", "coin_id", *PRICE_COLUMNS
        )
        assert json.loads(row["record_json"]) == expected


@parametrize_queries(alert_feed_endpoint)
def test_alert_records(result):
    for row in result.to_pylist():
        record = json.loads(row["record_json"])
        assert datetime.fromisoformat(record.pop("timestamp")) == row["logged_at"]
        assert record.pop("_id") == row["alert_id"]
        assert record == expected_json_values(
            row, "coin_id", *PRICE_COLUMNS, "volatility"
        )


@parametrize_queries(alert_messages)
def test_webhook_payloads(result):
    for row in result.to_pylist():
        assert json.loads(row["payload"]) == {"content": row["content"]}
