"""Tests that compare column expressions with Python equivalents and hand-computed results."""

import json
import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, coalesce, col, struct, when

from tests.support import at, make_df
from tickloom.functions import labels, strict_json, times
from tickloom.functions.bars import is_alert, volatility
from tickloom.functions.numbers import round_exact

NEAR_TIES = [
    0.125,
    0.375,
    2.675,
    1.005,
    0.025,
    0.005,
    5e-05,
    1000.625,
    0.03125,
    -0.125,
    -0.001,
]

# Each Hypothesis example runs a Spark job, so batch a whole column of values into each one.
few_examples = settings(max_examples=5, deadline=None, derandomize=True)
amounts = st.lists(
    st.floats(-1e9, 1e9).map(lambda number: number + 0.0)
    | st.integers(-(10**7), 10**7).map(lambda half_steps: half_steps / 200)
    | st.integers(-(10**7), 10**7).map(lambda half_steps: half_steps / 20_000),
    min_size=100,
    max_size=200,
)
json_values = st.recursive(
    st.none() | st.booleans() | st.floats() | st.integers() | st.text('a|"\\,}]1 é'),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("field"), children),
    max_leaves=3,
)


def evaluate(spark, expression, values, data_type="double"):
    """Evaluate the expression with `values` as column `x` and return the results in input order."""
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(expression.alias("result")).toArrow()["result"].to_pylist()


def round_half_up(number: Decimal, places: int) -> Decimal:
    return number.quantize(Decimal(10) ** -places, ROUND_HALF_UP)


@pytest.mark.parametrize("places", [2, 4])
@few_examples
@given(values=amounts)
@example(values=NEAR_TIES)
def test_rounding_and_price_formatting_match_python(spark, places, values):
    results = struct(
        round_exact("x", places).alias("rounded"),
        labels.format_fixed("x", places).alias("to_even"),
        labels.format_fixed("x", places, ties_to_even=False).alias("away"),
        labels.format_dollars("x", places).alias("dollars"),
    )
    assert evaluate(spark, results, values) == [
        {
            "rounded": round(value, places),
            "to_even": f"{value:.{places}f}",
            "away": f"{round_half_up(Decimal(value), places):f}",
            "dollars": f"${round_half_up(Decimal(repr(value)), places):,f}".replace(
                "$-", "-$"
            ),
        }
        for value in values
    ]


def test_format_fixed_preserves_all_digits_of_large_prices(spark):
    values = [
        123456789012345.67,
        0.99999,
        2.0**63,
        -3e19,
        1e250,
        1.7976931348623157e308,
    ]
    assert evaluate(spark, labels.format_fixed("x", 4), values) == [
        f"{x:.4f}" for x in values
    ]


def test_round_exact_normalizes_negative_zero(spark):
    [zero] = evaluate(spark, round_exact("x", 2), [-0.001])
    assert math.copysign(1, zero) == 1


def test_formatters_return_null_for_null_and_non_finite_values(spark):
    formatted = (
        labels.format_fixed("x", 2),
        labels.format_dollars("x", 2),
        labels.format_shortest_decimal("x"),
    )
    assert (
        evaluate(spark, coalesce(*formatted), [None, math.nan, -math.inf]) == [None] * 3
    )


@few_examples
@given(values=amounts)
@example(values=[0.0, 2.0, 1e-7, 2e23, 0.1 + 0.2, -12.5, 5e-324])
def test_shortest_decimal_matches_repr_without_scientific_notation(spark, values):
    expected = [f"{Decimal(repr(value)).normalize():f}" for value in values]
    assert evaluate(spark, labels.format_shortest_decimal("x"), values) == expected


def test_names_are_capitalized_and_padded(spark):
    names = ["wrapped fooCoin-2x", "élan", ""]
    formatted = array(
        labels.sentence_case("x"),
        labels.capitalize_words("x"),
        labels.pad_right("x", 6),
    )
    assert evaluate(spark, formatted, names, "string") == [
        ["Wrapped foocoin-2x", "Wrapped FooCoin-2x", "wrapped fooCoin-2x"],
        ["Élan", "Élan", "élan  "],
        ["", "", "      "],
    ]


def test_volatility_is_rounded_before_threshold_comparison(spark):
    cases = {
        (100.0, 99.0, 101.0): (2.0, True),
        (-100.0, -101.0, -99.0): (-2.0, True),
        (100.0, 100.0, 100.024): (0.02, False),
        (800.0, 800.0, 801.0): (0.12, True),
        (0.0, -1.0, 1.0): (0.0, False),
        (1.0, 1.0, math.nan): (None, False),
        (0.0, None, 1.0): (None, False),
    }
    bars = make_df(
        spark, list(cases), "avg_price double, min_price double, max_price double"
    )
    assert bars.select(volatility(), is_alert(volatility())).collect() == list(
        cases.values()
    )


def test_periods_are_aligned_to_utc_before_and_after_epoch(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC), at(3599.5)]
    parts = struct(
        times.period_start("x", times.HOUR).alias("hour"),
        times.utc_date("x").alias("date"),
        times.format_iso_timestamp("x").alias("text"),
    )
    assert [
        tuple(row.values()) for row in evaluate(spark, parts, timestamps, "timestamp")
    ] == [
        (
            datetime(1969, 12, 31, 23, tzinfo=UTC),
            date(1969, 12, 31),
            "1969-12-31T23:59:59.999999Z",
        ),
        (at(0), date(2024, 10, 24), "2024-10-24T00:59:59.5Z"),
    ]


def test_local_time_repeats_hour_when_dst_ends(spark):
    timestamps = [datetime(2024, 10, 27, hour, 30, 1, 999_000, UTC) for hour in (0, 1)]
    local_time = times.format_local_time("x", "Europe/Berlin")
    assert evaluate(spark, local_time, timestamps, "timestamp") == [
        "02:30:01",
        "02:30:01",
    ]


def test_iso_timestamp_without_offset_is_parsed_as_utc(spark):
    cases = {
        "2024-10-24T00:00:01.5": at(1.5),
        "2024-10-24T00:00:01Z": at(1),
        "2024-10-24T02:00:00+02:00": at(0),
        "2024-13-24T00:00:00Z": None,
        "00:00:01": None,
    }
    assert evaluate(spark, times.parse_iso_timestamp(col("x")), cases, "string") == [
        *cases.values()
    ]


@few_examples
@given(values=st.lists(json_values, min_size=60, max_size=100))
def test_json_parsing_preserves_field_types_and_values(spark, values):
    token = strict_json.parse_object("x", ["field"])["field"]
    parsed = struct(
        when(strict_json.is_string(token), strict_json.as_text(token)).alias("text"),
        strict_json.as_number(token).alias("number"),
    )
    documents = [json.dumps({"other": value, "field": value}) for value in values]
    for value, actual in zip(
        values, evaluate(spark, parsed, documents, "string"), strict=True
    ):
        assert actual["text"] == (value if isinstance(value, str) else None)
        assert repr(actual["number"]) == repr(
            float(value) if type(value) in (int, float) else None
        )


def test_parse_object_requires_single_valid_json_object(spark):
    # Synthetic inputs that are deliberately invalid.
    invalid_inputs = [
        "",
        "{",
        "{} {}",
        "{},{}",
        '{},{"_end":""}]',
        "[{}]",
        '{"a": 01}',
        "{'a': 1}",
        "null",
    ]
    is_object = strict_json.parse_object("x", ["a"]).isNotNull()
    results = evaluate(spark, is_object, [" {}\n", *invalid_inputs], "string")
    assert results == [True] + [False] * len(invalid_inputs)
