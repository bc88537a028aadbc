"""Deterministic sampling that is independent of partitioning.

``orderBy().limit(n)`` would send n rows from every partition to a single task. Instead, histograms
of the sort key locate the nth row, narrowing the key range 4,096-fold per pass and reading only
the ID column. The first n rows are then selected with a filter.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalsieve.functions.hashing import digest, digest_to_int, seeded_uniform
from signalsieve.functions.numbers import nested_literal
from signalsieve.operators.ordering import with_bucket_index
from signalsieve.schema import ID

SAMPLE_ROWS = 200_000
HISTOGRAM_BITS = 12
NUMBERING_SLICES = 63


class SortOrder(NamedTuple):
    """A bigint sort ``key`` and tiebreaker columns ``ties``, which together must be unique."""

    key: Column
    ties: tuple[Column, ...] = ()


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows_before: int
    rows: int


def source_order() -> SortOrder:
    """Return the original row order of the source data."""
    return SortOrder(F.col(ID))


def shuffled_order() -> SortOrder:
    """Return an order by ID digest, keyed on its first 60 bits scaled to the positive bigints."""
    return SortOrder(F.shiftleft(digest_to_int(1, 15), 3), (digest(), F.col(ID)))


def _find_leading_ranges(
    rows: DataFrame, key: Column, limit_fn: Callable[[int], int]
) -> tuple[list[_KeyRange], int]:
    """Return ascending key ranges covering the first n rows with few extra, and the limit n."""
    keys_df = rows.select(key.alias("key"))
    ranges, limit = [], None
    in_range_df = keys_df
    search_range = _KeyRange(-(1 << 63), (1 << 63) - 1, 0, 0)
    while True:
        shift = max(
            0, (search_range.high - search_range.low).bit_length() - HISTOGRAM_BITS
        )
        bins = in_range_df.groupBy(F.shiftright("key", shift))
        bins = sorted(bins.agg(F.min("key"), F.max("key"), F.count("*")).collect())
        if limit is None:
            total = sum(count for *_, count in bins)
            limit = min(limit_fn(total), total)

        rows_before = search_range.rows_before
        for _, low, high, count in bins:
            if rows_before < limit:
                ranges.append(_KeyRange(low, high, rows_before, count))
            rows_before += count
        if not ranges or ranges[-1].rows <= 1 << HISTOGRAM_BITS or shift == 0:
            return ranges, limit
        search_range = ranges.pop()
        in_range_df = keys_df.filter(
            F.col("key").between(search_range.low, search_range.high)
        )


def first_rows_predicate(
    rows: DataFrame, order: SortOrder, limit_fn: Callable[[int], int]
) -> Column:
    """Return a predicate matching exactly the first ``limit_fn(row_count)`` rows in ``order``."""
    ranges, limit = _find_leading_ranges(rows, order.key, limit_fn)
    if not ranges:
        return F.lit(False)
    last_range = ranges[-1]
    if limit == last_range.rows_before + last_range.rows:
        return order.key <= last_range.high

    sort_columns = [
        column.alias(f"part_{index}")
        for index, column in enumerate([order.key, *order.ties])
    ]
    boundary_df = rows.filter(
        order.key.between(last_range.low, last_range.high)
    ).select(*sort_columns)
    offset = limit - last_range.rows_before - 1
    last_row, next_row = (
        boundary_df.orderBy(*boundary_df.columns).offset(offset).take(2)
    )
    if last_row.part_0 < next_row.part_0:
        return order.key <= last_row.part_0
    upper_bound = [
        F.lit(last_row[name]).cast(data_type).alias(name)
        for name, data_type in boundary_df.dtypes
    ]
    return F.struct(*sort_columns) <= F.struct(*upper_bound)


def take_first_rows(
    rows: DataFrame, order: SortOrder, size: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the first ``size`` rows in ``order`` without sorting or shuffling the rows."""
    return rows.filter(first_rows_predicate(rows, order, lambda total: size))


def take_numbered_rows(
    rows: DataFrame, order: SortOrder, size: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the first ``size`` rows with a 1-based ``sample_position``.

    The histograms provide each key range's row offset, so ranges are numbered in parallel.
    """
    ranges, _ = _find_leading_ranges(rows, order.key, lambda total: size)
    bucket_starts = ranges[:: len(ranges) // NUMBERING_SLICES + 1]
    lower_bounds = nested_literal(
        [start.low for start in bucket_starts], "array<bigint>"
    )
    offsets = nested_literal(
        [start.rows_before for start in bucket_starts], "array<bigint>"
    )

    candidates_df = rows.filter(
        order.key <= ranges[-1].high if ranges else F.lit(False)
    )
    keyed_df = candidates_df.withColumns({"_key": order.key, "_lows": lower_bounds})
    bucket_row_number = F.row_number().over(
        Window.partitionBy("_slice").orderBy("_key", *order.ties)
    )
    position = F.get(offsets, F.col("_slice") - 1) + bucket_row_number
    return (
        with_bucket_index(keyed_df, "_slice", "_key", "_lows", len(bucket_starts))
        .select(*rows.columns, position.alias("sample_position"))
        .filter(F.col("sample_position") <= size)
    )


def bernoulli(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row independently with probability ``fraction``."""
    return rows.filter(seeded_uniform("sample", seed) < fraction)
