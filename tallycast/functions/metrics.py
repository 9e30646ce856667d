"""Error metrics as aggregate expressions.

Each keeps constant-size state per group, so all of them support partial aggregation before the
shuffle and work in streaming aggregations. The two multi-pass metrics, median error and baseline
error, are in ``tallycast.operators.evaluation``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    every,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def mean_residual(actual: Column, predicted: Column) -> Column:
    """Mean residual (bias), positive when the predictions are too low."""
    return avg(actual - predicted)


def mae(actual: Column, predicted: Column) -> Column:
    """Mean absolute error."""
    return avg(F.abs(actual - predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Root mean squared error."""
    return sqrt(_mse(actual, predicted))


def smape(actual: Column, predicted: Column) -> Column:
    """Symmetric mean absolute percentage error. Skips rows where both values are 0; returns 0 if that is every row."""
    relative_error = try_divide(
        F.abs(actual - predicted), (F.abs(actual) + F.abs(predicted)) / 2
    )
    return when(
        count(actual - predicted) > 0, coalesce(100 * avg(relative_error), lit(0.0))
    )


def r2(actual: Column, predicted: Column) -> Column:
    """Coefficient of determination.

    Null for fewer than two rows. For constant actuals, 1 if every prediction is exact and 0 otherwise.
    """
    return (
        when(count(actual) < 2, None)
        .when(is_constant(actual), every(actual == predicted).cast("double"))
        .otherwise(1 - try_divide(_mse(actual, predicted), var_pop(actual)))
    )


def is_constant(value: Column) -> Column:
    """Check whether all values in a group are equal. Avoids variance, which floating-point error can make nonzero."""
    return F.min(value) == F.max(value)


def improvement_pct(error: Column, baseline_error: Column) -> Column:
    """Percentage reduction in ``error`` relative to ``baseline_error``, or null if the baseline is 0."""
    return 100 * (1 - try_divide(error, baseline_error))


def _mse(actual: Column, predicted: Column) -> Column:
    return avg(F.pow(actual - predicted, 2))
