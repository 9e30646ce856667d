"""Non-finite value handling, rounding, and conversion between counts and the model's target scale."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, expm1, greatest, lit, log1p, rint, when


def is_finite(number: Column) -> Column:
    """Return false for NaN (which Spark orders above infinity) and both infinities, and null for null."""
    return F.abs(number.cast("double")) < math.inf


def finite_or_zero(number: Column) -> Column:
    """Cast to double, replacing null, NaN and infinite values with 0."""
    return when(is_finite(number), number.cast("double")).otherwise(0.0)


def to_label(count: Column, log_target: bool) -> Column:
    """Convert a count to a training label: ``ln(1 + count)`` if ``log_target``, otherwise the count as a double."""
    return log1p(count) if log_target else count.cast("double")


def to_count_scale(prediction: Column, log_target: bool) -> Column:
    """Convert a raw prediction back to the count scale, clipped at 0 but not rounded."""
    return greatest(expm1(prediction) if log_target else prediction, lit(0.0))


def to_count(prediction: Column, log_target: bool) -> Column:
    """Convert a raw prediction to a non-negative integer count, rounding half to even."""
    return rint(to_count_scale(prediction, log_target)).cast("long")


def one_decimal(number: Column) -> Column:
    """Round half to even at one decimal place. Floating-point noise is rounded off first so it cannot break a tie."""
    return bround(F.round(number, 11), 1)
