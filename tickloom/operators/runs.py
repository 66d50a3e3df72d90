"""Merge consecutive rows into runs (gaps and islands) without sorting a whole key in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lag, lead, lit, when

from tickloom.functions.times import DAY, period_index
from tickloom.operators.ordered import AggregateFn

ContinuationPredicate = Callable[[Callable[[str], Column]], Column]


def merge_runs(
    intervals_df: DataFrame,
    keys: Sequence[str],
    continues: ContinuationPredicate,
    folds: Mapping[str, AggregateFn],
    keep: Column | None = None,
    first_within: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's consecutive intervals into maximal runs.

    Intervals span run_start to run_end and must not overlap within a key. `continues(previous)`
    tests whether an interval extends the preceding one, whose columns it reads via `previous(name)`.
    `folds` maps the other columns to aggregates, each of which must merge its own partial results.

    Runs are merged within each UTC day and then across days. Only a day's first and last runs can
    be extended, so the final level merges at most two rows per day. If a day is too large for one
    task, `first_within` lists partition columns, including the keys, that split it into shorter
    periods for an initial merge. Runs that fail `keep` are dropped as soon as they are complete.
    """
    keep = lit(True) if keep is None else keep
    is_open = col("_open_start") | col("_open_end")
    runs_df = intervals_df.withColumns(
        {"_open_start": lit(True), "_open_end": lit(True)}
    )
    if first_within:
        runs_df = _merge_level(runs_df, first_within, continues, folds).filter(
            is_open | keep
        )
    for period in (period_index("run_start", DAY), lit(0)):
        # A complete run passes through the remaining levels in its own window partition.
        partition_exprs = {"_slice": period, "_alone": when(~is_open, col("run_start"))}
        runs_df = _merge_level(
            runs_df.withColumns(partition_exprs),
            [*keys, *partition_exprs],
            continues,
            folds,
        )
        runs_df = runs_df.filter(is_open | keep)
    return runs_df.filter(keep).select(*keys, "run_start", "run_end", *folds)


def _merge_level(
    runs_df: DataFrame,
    partition_cols: Sequence[str],
    continues: ContinuationPredicate,
    folds: Mapping[str, AggregateFn],
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("run_start")

    def get_previous(name: str) -> Column:
        return lag(name).over(window)

    extends_previous = (
        col("_open_start") & get_previous("_open_end") & continues(get_previous)
    )
    flagged_df = runs_df.withColumns(
        {
            "_begins": when(extends_previous, 0).otherwise(1),
            "_first": col("_open_start") & get_previous("run_start").isNull(),
            "_last": col("_open_end") & lead("run_start").over(window).isNull(),
        }
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged_df.withColumn("_run", F.sum("_begins").over(running_window))
        .groupBy(*partition_cols, "_run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            bool_or("_first").alias("_open_start"),
            bool_or("_last").alias("_open_end"),
            *(agg_fn(name).alias(name) for name, agg_fn in folds.items()),
        )
    )
