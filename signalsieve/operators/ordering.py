"""Exact ranks and running aggregates over groups that are too large for one task.

A window partitioned by group would sort each group in a single task. Instead, each group's values
are range-partitioned into slices. Slices are aggregated in parallel, each starting from an offset
that aggregates the preceding slices. Slice boundaries affect only load balancing, not the result.
They are fixed before the job starts, so retried tasks see the same boundaries.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalsieve.operators.joins import get_shuffle_partitions
from signalsieve.sources.tables import create_small_dataframe

SLICES_PER_TASK = 4
MAX_SLICES = 1 << 16
SAMPLES_PER_SLICE = 16

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_bucket_index(
    df: DataFrame, output_col: str, value_col: str, cuts: str, max_cuts: int
) -> DataFrame:
    """Add the number of elements of the sorted array column ``cuts`` that are <= ``value_col``.

    Uses a binary search, with one projection per step, over arrays of up to ``max_cuts`` elements.
    A null array is treated as empty.
    """
    index_expr = "0"
    for bit in reversed(range(max(max_cuts, 1).bit_length())):
        probe = f"{index_expr} + {1 << bit}"
        step_expr = (
            f"if(get({cuts}, {probe} - 1) <= {value_col}, {probe}, {index_expr})"
        )
        df = df.withColumn(output_col, F.expr(step_expr))
        index_expr = output_col
    return df


def _choose_slice_boundaries(
    df: DataFrame, group_hash: Column, value_col: str
) -> dict[int, list[float]]:
    """Return boundaries of evenly sized slices by group hash, fewer than MAX_SLICES in total.

    Keeping the smallest hash in each of a fixed number of buckets gives a uniform sample of the
    distinct values in one pass. Large groups therefore get many boundaries, and small ones none.
    """
    num_slices = min(SLICES_PER_TASK * get_shuffle_partitions(df), MAX_SLICES)
    sample = (
        df.select(
            group_hash.alias("owner"),
            value_col,
            F.xxhash64(group_hash, value_col).alias("draw"),
        )
        .groupBy(F.expr(f"pmod(draw, {num_slices * SAMPLES_PER_SLICE})"))
        .agg(F.min_by("owner", "draw"), F.min_by(value_col, "draw"))
    )
    points = sorted(
        (group_key, float(point)) for _, group_key, point in sample.collect()
    )
    boundaries = defaultdict(list)
    for group_key, boundary in points[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]:
        boundaries[group_key].append(boundary)
    return boundaries


def _running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    measures: Mapping[str, str],
    agg_func: str,
    descending: bool,
) -> DataFrame:
    group_hash = F.xxhash64(*group_cols)
    boundaries = _choose_slice_boundaries(df, group_hash, value_col)
    boundary_lookup = create_small_dataframe(
        df.sparkSession, boundaries.items(), "_owner bigint, _cuts array<double>"
    )

    per_value = (
        df.groupBy(*group_cols, value_col)
        .agg(
            *(
                F.expr(f"{agg_func}({measure}) AS {name}")
                for name, measure in measures.items()
            )
        )
        .join(F.broadcast(boundary_lookup), group_hash == F.col("_owner"), "left")
    )
    max_cuts = max(map(len, boundaries.values()), default=0)
    sliced = with_bucket_index(per_value, "_slice", value_col, "_cuts", max_cuts).drop(
        "_owner", "_cuts"
    )

    keys = ", ".join(group_cols)
    direction = "DESC NULLS FIRST" if descending else "ASC NULLS FIRST"
    group_window = f"PARTITION BY {keys}"
    offset_window = f"{group_window} ORDER BY _slice {direction} {PRECEDING_ROWS_FRAME}"
    slice_offsets = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(*(F.expr(f"{agg_func}({name}) AS {name}") for name in measures))
        .selectExpr(
            *group_cols,
            "_slice",
            *(
                f"{agg_func}({name}) OVER ({group_window}) AS {name}_total"
                for name in measures
            ),
            *(
                f"{agg_func}({name}) OVER ({offset_window}) AS {name}"
                for name in measures
            ),
        )
    )

    # The offset row has a null value, so it sorts first in its slice and seeds the aggregate.
    slice_window = f"PARTITION BY _slice, {keys} ORDER BY {value_col} {direction} {PRECEDING_ROWS_FRAME}"
    return (
        sliced.unionByName(slice_offsets, allowMissingColumns=True)
        .selectExpr(
            *group_cols,
            value_col,
            *measures,
            *(
                f"{agg_func}({name}) OVER ({slice_window}) AS {name}_before"
                for name in measures
            ),
            *(
                f"first({name}_total) OVER ({slice_window}) AS {name}_total"
                for name in measures
            ),
        )
        .filter(f"{value_col} IS NOT NULL")
    )


def running_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    conditions: Mapping[str, str],
    descending: bool = False,
) -> DataFrame:
    """Compute running counts, with one row per group and distinct value of ``value_col``.

    For each named SQL condition, ``name`` counts the matching rows with that value,
    ``name_before`` those with preceding values, and ``name_total`` those in the whole group.
    Duplicate values are pre-aggregated before the first shuffle, so frequent values cause no skew.

    ``value_col`` must be numeric, with no nulls or NaNs. ``df`` is read twice; materialize it
    first if it is expensive to compute.
    """
    indicators = {
        name: f"if({condition}, 1L, 0L)" for name, condition in conditions.items()
    }
    counts = _running_aggregate(
        df, group_cols, value_col, indicators, "sum", descending
    )
    return counts.fillna(0, [f"{name}_before" for name in conditions])


def running_maximum(
    df: DataFrame, group_cols: Sequence[str], value_col: str, measure: str
) -> DataFrame:
    """Compute the running maximum of ``measure``, with the same layout as ``running_counts``.

    The ``_before`` column is null for the first value in each group.
    """
    return _running_aggregate(
        df, group_cols, value_col, {measure: measure}, "max", descending=False
    )


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of each group.

    Avoids Spark's built-in aggregate, which collects all of a group's values in a single task.
    """
    lower = (
        f"min({value_col}) FILTER (WHERE 2 * (equals_before + equals) >= equals_total)"
    )
    upper = (
        f"min({value_col}) FILTER (WHERE 2 * (equals_before + equals) > equals_total)"
    )
    return (
        running_counts(df, group_cols, value_col, {"equals": "true"})
        .groupBy(*group_cols)
        .agg(F.expr(f"({lower} + {upper}) / 2 AS median"))
    )
