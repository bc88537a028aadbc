"""Numeric column expressions that handle invalid and extreme values safely."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for NaN or infinite values, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def all_finite(columns: Iterable[str]) -> Column:
    """Return true if all the given columns are finite, otherwise false or null.

    Keep this a plain conjunction in filters. Catalyst's constraint propagation duplicates a
    predicate it can't split for every subset of its aliased columns, which takes about 30 seconds
    for 18 columns.
    """
    return F.expr(" AND ".join(f"abs(`{name}`) < double('inf')" for name in columns))


def is_binary(value: Column | str) -> Column:
    """Check whether a label or prediction is 0 or 1. Null input returns null."""
    column = F.col(value) if isinstance(value, str) else value
    return column.isin(0.0, 1.0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 when the ratio is undefined, as is usual for precision and recall."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for integer ratios between 0 and 1.

    Doubles lack the precision to distinguish them once denominators exceed about 10^8. The key
    holds 36 decimal places, computed by long division, and supports denominators up to 10^18.
    """
    base = F.lit(10**18).cast("decimal(19, 0)")
    divisor = denominator.cast("decimal(18, 0)")
    scaled_numerator = numerator.cast("decimal(18, 0)") * base
    scaled_remainder = (scaled_numerator % divisor) * base
    return F.struct(
        F.call_function("div", scaled_numerator, divisor).alias("leading"),
        F.call_function("div", scaled_remainder, divisor).alias("trailing"),
    )


def sigmoid(margin: Column) -> Column:
    """Convert log odds ``margin`` to a probability, returning 0 if the exponential overflows."""
    return 1.0 / (1.0 + F.exp(-margin))


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the log loss (base e) from log odds ``margin``, without clipping."""
    return softplus((1 - 2 * label) * margin)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from JSON, avoiding the per-element JVM calls that ``lit`` makes."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
