"""Forecasts of a coin's next bar from its recent bars: price range and alert probability.

A single bar's range is a noisy estimate of current volatility, so both models also use rolling
averages as features. They are evaluated on the last day and trained on all earlier days.
"""

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    lead,
    lit,
    map_from_arrays,
    sqrt,
    timestamp_seconds,
    try_divide,
)

from tickloom.defaults import ALERT_THRESHOLD
from tickloom.functions.bars import log_range, volatility
from tickloom.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
    plus_seconds,
)
from tickloom.operators.ordered import (
    with_running_aggregates,
    with_balanced_slices,
    with_bounded_window,
)
from tickloom.plans.inputs import filter_valid_bars
from tickloom.sources.parquet import write_report
from tickloom.sources.tables import load_bars
from tickloom.sources.workspace import checkpoint_df, checkpoint_with_aggregates

FEATURES = ["log_range", "short_log_range", "long_log_range", "long_alert_share"]
SHORT_MINUTES, LONG_MINUTES = 5, 30

_RIDGE_PENALTY = 1e-4

# Task completion order affects the last digits of the weights; rounding keeps runs reproducible.
_WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class Forecast:
    """Predictions for the held-out day, with evaluation metrics for the model and its baselines."""

    predictions: DataFrame
    quality: dict[str, float | None]


def build_examples(bars: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Build features and next-bar labels for each bar that has a successor one minute later."""

    def window_columns(window: WindowSpec) -> dict[str, Column]:
        lead_cols = ("window_start", "log_range", "alerts")
        return {
            "short_log_range": _rolling_mean(col("log_range"), window, SHORT_MINUTES),
            "long_log_range": _rolling_mean(col("log_range"), window, LONG_MINUTES),
            "long_alert_share": _rolling_mean(
                col("alerts").cast("int"), window, LONG_MINUTES
            ),
            **{f"next_{name}": lead(name).over(window) for name in lead_cols},
        }

    bar_metrics = filter_valid_bars(bars).select(
        "coin_id",
        "window_start",
        log_range().alias("log_range"),
        (volatility() > threshold).alias("alerts"),
    )
    examples = with_bounded_window(
        bar_metrics,
        ["coin_id"],
        "window_start",
        window_columns,
        back=LONG_MINUTES * MINUTE,
        ahead=MINUTE,
    )
    has_next_bar = col("next_window_start") == plus_seconds("window_start", MINUTE)
    return examples.filter(has_next_bar).drop("alerts", "next_window_start")


def hold_out_last_day(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training bars before the last UTC date and the held-out examples on that date."""
    bars = filter_valid_bars(bars)
    last_day = bars.agg(period_index(F.max("window_start"), DAY)).first()[0] or 0
    start = col("window_start")
    cutoff = timestamp_seconds(lit(last_day * DAY))
    examples = build_examples(
        bars.filter(start >= plus_seconds(cutoff, -LONG_MINUTES * MINUTE))
    )
    return bars.filter(start < cutoff), checkpoint_df(examples.filter(start >= cutoff))


def predict_alerts(bars: DataFrame) -> Forecast:
    """Predict the probability that the next bar triggers an alert, using logistic regression."""
    train_bars, held_out = hold_out_last_day(bars)
    label = col("next_alerts").cast("double").alias("label")
    examples = checkpoint_df(build_examples(train_bars).select(*FEATURES, label))
    label_counts = dict(examples.groupBy("label").count().collect())
    if len(label_counts) == 2:
        log_odds = _fit_linear_model(
            LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5), examples
        )
        probability = 1 / (1 + exp(-log_odds))
    else:
        probability = lit(
            (label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)
        )
    scored = held_out.withColumn("alert_probability", probability)
    metrics = _compute_roc_aucs(
        scored, model_auc="alert_probability", own_range_auc="log_range"
    )
    columns = ("coin_id", "window_start", "next_alerts", "alert_probability")
    return Forecast(scored.select(*columns), metrics)


def next_bar_alert_model(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Predict the next-bar alert probability for each bar of the last day.

    Holdout metrics for the model and its baseline are written as a table to `report`.
    """
    forecast = predict_alerts(load_bars(spark, data_dir))
    write_report(spark, "alert-model-quality", forecast.quality, report)
    return forecast.predictions


def predict_ranges(bars: DataFrame) -> Forecast:
    """Predict the next bar's log range by ridge regression, or by rolling mean if data is scarce."""
    train_bars, held_out = hold_out_last_day(bars)
    examples = build_examples(train_bars).select(
        *FEATURES, col("next_log_range").alias("label")
    )
    examples, [count] = checkpoint_with_aggregates(examples, F.count("*"))
    if count > len(FEATURES):
        prediction = _fit_linear_model(
            LinearRegression(regParam=_RIDGE_PENALTY, solver="normal"), examples
        )
    else:
        prediction = col("long_log_range")
    scored = held_out.withColumn("predicted_log_range", prediction)

    def rmse(predicted: Column) -> Column:
        return sqrt(avg((predicted - col("next_log_range")) ** 2))

    train_mean = train_bars.agg(avg(log_range())).first()[0]
    metrics = scored.agg(
        rmse(col("predicted_log_range")).alias("model_rmse"),
        rmse(col("log_range")).alias("own_range_rmse"),
        rmse(lit(train_mean)).alias("training_mean_rmse"),
    ).first()
    columns = ("coin_id", "window_start", "next_log_range", "predicted_log_range")
    return Forecast(scored.select(*columns), metrics.asDict())


def volatility_forecast(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Predict the next bar's log range for each bar of the last day.

    Holdout RMSE for the model and its baselines is written as a table to `report`.
    """
    forecast = predict_ranges(load_bars(spark, data_dir))
    write_report(spark, "range-model-quality", forecast.quality, report)
    return forecast.predictions


def _rolling_mean(value: Column, window: WindowSpec, minutes: int) -> Column:
    """Compute a rolling mean from two running totals, as Spark recomputes sliding frames per row."""
    current_frame, lagged_frame = (
        window.rangeBetween(
            Window.unboundedPreceding, -lag * MINUTE * MICROS_PER_SECOND
        )
        for lag in (0, minutes)
    )
    total = F.sum(value).over(current_frame) - coalesce(
        F.sum(value).over(lagged_frame), lit(0)
    )
    return total / (F.count("*").over(current_frame) - F.count("*").over(lagged_frame))


def _compute_roc_aucs(scored: DataFrame, **score_cols: str) -> dict[str, float | None]:
    """Compute the ROC AUC of each score column against the `next_alerts` label."""
    values = array(*score_cols.values())
    named_scores = explode(map_from_arrays(lit(list(score_cols)), values)).alias(
        "name", "score"
    )
    positives = count_if("next_alerts")
    negatives = count_if(~col("next_alerts"))
    counts = (
        scored.select("next_alerts", named_scores)
        .groupBy("name", "score")
        .agg(positives.alias("alerts"), negatives.cast("double").alias("calm"))
    )
    sliced = with_balanced_slices(counts, ["name", "score"], "slice")
    negatives_agg = (F.sum, col("calm"))
    ranked = with_running_aggregates(
        sliced, ["name"], "score", {"calm_below": negatives_agg}, col("slice")
    )
    concordant = col("alerts") * (coalesce("calm_below", lit(0)) + col("calm") / 2)
    aucs = ranked.groupBy("name").agg(
        try_divide(F.sum(concordant), F.sum("alerts") * F.sum("calm"))
    )
    return dict.fromkeys(score_cols) | dict(aucs.collect())


def _fit_linear_model(estimator: Estimator, examples: DataFrame) -> Column:
    """Fit a linear model to labelled examples and return its linear predictor as a Column."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = estimator.fit(assembler.transform(examples))
    weights = (round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients)
    terms = (weight * col(name) for name, weight in zip(FEATURES, weights))
    return sum(terms, lit(round(model.intercept, _WEIGHT_DECIMALS)))
