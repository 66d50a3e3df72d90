"""Evaluate linear recurrences over long series with a parallel prefix scan over slices.

Applying `state = factor * state + input` across a slice is equivalent to one step of the same form.
Slices are therefore summarized independently, the summaries are composed to get each slice's
initial state, and the slices are then evaluated independently from those states.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    first,
    min_by,
    struct,
    when,
    zip_with,
)

from tickloom.functions.times import DAY, MINUTE, period_index

# Weights within a slice grow to at most e**200. Values that could overflow at that weight are
# averaged separately, scaled down by a power of two so that no precision is lost.
_MAX_LOG_WEIGHT = 200
_LARGE_MAGNITUDE = 2.0**512


def slice_initial_state(
    summary_window: WindowSpec, initial_state: Column, factors: Column, inputs: Column
) -> Column:
    """Return each slice's initial state, given a window with one summary row per slice.

    All three columns are arrays of doubles, with one entry per recurrence.
    """

    def advance_state(state: Column, summary: Column) -> Column:
        decayed = zip_with(
            state, summary["factors"], lambda value, factor: value * factor
        )
        return zip_with(
            decayed, summary["inputs"], lambda value, increment: value + increment
        )

    summaries = collect_list(struct(factors.alias("factors"), inputs.alias("inputs")))
    preceding_summaries = summaries.over(
        summary_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return aggregate(preceding_summaries, initial_state, advance_state)


def with_exponential_averages(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ema_specs: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add exponential moving averages (EMAs) over each key's full history.

    `ema_specs` maps each new column to its input column and span. Each EMA is seeded with the
    first value and uses a smoothing factor of 2/(span+1). A key must have at most one row per
    minute, and values must be finite.
    """
    components, component_specs = {}, {}
    for name, (value_col, span) in ema_specs.items():
        is_large = F.abs(value_col) > _LARGE_MAGNITUDE
        components[f"_usual_{value_col}"] = when(is_large, 0.0).otherwise(
            col(value_col)
        )
        components[f"_huge_{value_col}"] = when(
            is_large, col(value_col) / _LARGE_MAGNITUDE
        ).otherwise(0.0)
        component_specs |= {
            f"{name}_{part}": (f"_{part}_{value_col}", span)
            for part in ("usual", "huge")
        }
    combined_emas = (
        (col(f"{n}_usual") + col(f"{n}_huge") * _LARGE_MAGNITUDE).alias(n)
        for n in ema_specs
    )
    return _compute_emas(
        df.withColumns(components), keys, time_col, component_specs
    ).select(*df.columns, *combined_emas)


def _compute_emas(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ema_specs: Mapping[str, tuple[str, int]],
) -> DataFrame:
    value_cols, spans = zip(*ema_specs.values())
    if min(spans) < 2:
        raise ValueError("a span must be at least 2")
    decays = [1 - 2 / (span + 1) for span in spans]
    slice_seconds = min(DAY, MINUTE * int(_MAX_LOG_WEIGHT / -math.log(min(decays))))
    sliced_df = df.withColumn("_slice", period_index(time_col, slice_seconds))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    step_number = count(time_col).over(running_window)

    # After n steps, the EMA is decay**n * (initial state + the sum of these terms).
    terms = [
        (1 - decay) * col(name) / F.pow(decay, "_step")
        for name, decay in zip(value_cols, decays)
    ]

    factors = [F.pow(decay, F.max("_step")) for decay in decays]
    inputs = [factor * F.sum(term) for factor, term in zip(factors, terms)]
    summaries_df = (
        sliced_df.withColumn("_step", step_number)
        .groupBy(*keys, "_slice")
        .agg(
            array([min_by(name, time_col) for name in value_cols]).alias("_first"),
            array(factors).alias("_factors"),
            array(inputs).alias("_inputs"),
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    initial_state = first("_first").over(summary_window)
    slice_state = slice_initial_state(
        summary_window, initial_state, col("_factors"), col("_inputs")
    )
    # The initial-state row has a null timestamp, so it sorts before the slice's data rows.
    initial_states_df = summaries_df.select(
        *keys, "_slice", slice_state.alias("_start")
    )

    ema_exprs = {
        name: F.pow(decay, "_step")
        * F.sum(coalesce(col("_start")[i], term)).over(running_window)
        for i, (name, decay, term) in enumerate(zip(ema_specs, decays, terms))
    }
    return (
        sliced_df.unionByName(initial_states_df, allowMissingColumns=True)
        .withColumn("_step", step_number)
        .withColumns(ema_exprs)
        .filter(col("_step") > 0)
        .select(*df.columns, *ema_specs)
    )
