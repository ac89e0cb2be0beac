"""Sums and ratios of monetary amounts. Sums ignore null, NaN and infinite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENT_DECIMALS = 2
SHARE_DECIMALS = 3
# Amounts that cancel out can leave a floating-point error far smaller than any real amount.
NOISE_DECIMALS = 9


def total(amount_col: str, condition: Column | None = None) -> Column:
    """Aggregate function: sum the finite amounts in the matching rows, or return 0 if there are none."""
    is_included = F.expr(f"abs({amount_col}) < double('Infinity')")
    if condition is not None:
        is_included &= condition
    return F.coalesce(F.sum(F.when(is_included, F.col(amount_col))), F.lit(0.0))


def total_to_cents(amount_col: str, condition: Column | None = None) -> Column:
    """Aggregate function: return :func:`total` rounded to two decimal places."""
    return F.round(total(amount_col, condition), CENT_DECIMALS)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded half up to three decimal places, or null if ``denominator`` is 0."""
    ratio = F.try_divide(
        F.round(numerator, NOISE_DECIMALS), F.round(denominator, NOISE_DECIMALS)
    )
    return F.round(ratio, SHARE_DECIMALS)
