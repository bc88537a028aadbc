"""Exact distributed isotonic regression for calibrating scores to probabilities.

Adjacent points that are pooled within a score range are also pooled in the global fit. Ranges can
therefore be fitted in parallel, and the few resulting steps merged over progressively wider ranges.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalsieve.functions.arrays import register_pickle_by_value
from signalsieve.operators.joins import join_lookup
from signalsieve.operators.ordering import running_counts, with_bucket_index
from signalsieve.schema import ID, LABEL
from signalsieve.sources.scratch import materialize

ROWS_PER_RANGE = 1 << 18
RANGES_PER_MERGE = 1 << 8
STEP_COLUMNS = ("min_score", "max_score", "rows_before", "row_count", "positive_rows")

register_pickle_by_value(__name__)


def _pool_adjacent_violators(points: pa.Table) -> pa.Table:
    """Merge adjacent steps until positive rates strictly increase, using integer arithmetic."""
    points = points.sort_by("min_score")
    steps = []
    counts = zip(points["row_count"].to_pylist(), points["positive_rows"].to_pylist())
    for end, (row_count, positives) in enumerate(counts):
        start = end
        while steps and steps[-1][3] * row_count >= positives * steps[-1][2]:
            start, _, prev_row_count, prev_positives = steps.pop()
            row_count = row_count + prev_row_count
            positives = positives + prev_positives
        steps.append((start, end, row_count, positives))
    start_indices, end_indices, row_count, positives = map(pa.array, zip(*steps))
    pooled = {name: points[name].take(start_indices) for name in points.column_names}
    pooled["max_score"] = points["max_score"].take(end_indices)
    pooled.update(row_count=row_count, positive_rows=positives)
    return pa.table(pooled)


def fit_isotonic(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit an isotonic step function per group.

    Steps are numbered by ascending score. Each has its score range, row counts and ``calibrated``
    probability.
    """
    conditions = {"rows": "true", "positive_rows": f"{LABEL} = 1"}
    steps = running_counts(scored, group_cols, "score", conditions).withColumns(
        {
            "min_score": F.col("score"),
            "max_score": F.col("score"),
            "row_count": F.col("rows"),
        }
    )
    max_group_size = (
        scored.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
    )
    range_size = ROWS_PER_RANGE
    while True:
        bucketed = steps.selectExpr(
            *group_cols, *STEP_COLUMNS, f"rows_before div {range_size}L AS range_no"
        )
        steps = bucketed.groupBy(*group_cols, "range_no").applyInArrow(
            _pool_adjacent_violators, bucketed.schema
        )
        if range_size >= max_group_size:
            break
        steps = materialize(steps, "pooled-steps")
        range_size = range_size * RANGES_PER_MERGE
    return steps.select(
        *group_cols,
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy("min_score"))
        .alias("step_no"),
        "min_score",
        "max_score",
        "row_count",
        "positive_rows",
        (F.col("positive_rows") / F.col("row_count")).alias("calibrated"),
    )


def apply_isotonic(
    scored: DataFrame, steps: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``calibrated``: the value of the last step that starts at or below a row's score.

    Scores below all steps use the first step's value. Groups without steps get null.
    """
    sorted_steps = F.sort_array(
        F.collect_list(F.struct("min_score", "calibrated"))
    ).alias("steps")
    lookup = steps.groupBy(*group_cols).agg(sorted_steps)
    lookup = lookup.selectExpr(
        *group_cols, "steps.min_score AS _starts", "steps.calibrated AS _values"
    )
    max_steps = steps.agg(F.max("step_no")).first()[0] or 0
    joined = join_lookup(scored, lookup, group_cols, spread_by=ID, how="left")
    bucketed = with_bucket_index(joined, "_step", "score", "_starts", max_steps)
    calibrated = F.expr("get(_values, greatest(_step - 1, 0)) AS calibrated")
    return bucketed.select(*scored.columns, calibrated)
