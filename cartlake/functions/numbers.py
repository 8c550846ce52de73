"""Deterministic sums, means and percentages that do not depend on partitioning.

Floating-point addition is order-dependent, and the error is enough to push a mean of exactly 12.35
to either side of the rounding tie. Amounts are therefore summed as integer cents, in two components
that stay exact up to 2**73 cents, and every result is a single division of two integers. A tie then
yields the double that prints as that exact value, which ``bround`` rounds half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARTS_PER_CENT = 1e6
_CENTS_PER_CHUNK = 2.0**20


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since NaN compares greater than any number and propagates through sums."""
    return F.when(~F.isnan(number), number)


def is_finite(number: Column) -> Column:
    """Check that the value is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def whole_cents(amount: Column) -> Column:
    """Convert an amount to cents, rounding half away from zero; null if it is null or not finite."""
    nearest_cents = F.rint(amount * 100)
    # Decimal rounding is slow, so apply it only to amounts with fractional cents.
    cents = F.when(nearest_cents / 100 == amount, nearest_cents).otherwise(
        F.rint(F.round(amount, 2) * 100)
    )
    return F.when(is_finite(amount), cents.try_cast("long"))


def _sum_in_cents(amount: Column, weight: Column | None = None) -> Column:
    """Sum amounts in cents, adding whole chunks as doubles and the remainder and fractions as integers."""

    def weighted_sum(component: Column) -> Column:
        return F.sum(component if weight is None else component * weight)

    def to_long(component: Column) -> Column:
        return F.nanvl(component, F.lit(0.0)).cast("long")

    cents = F.rint(amount * 100)
    chunks = F.rint(cents / _CENTS_PER_CHUNK)
    remainder = to_long(cents - chunks * _CENTS_PER_CHUNK)
    fraction = to_long(F.rint((amount * 100 - cents) * _PARTS_PER_CENT))
    return (
        weighted_sum(chunks) * _CENTS_PER_CHUNK
        + weighted_sum(remainder)
        + weighted_sum(fraction) / _PARTS_PER_CENT
    )


def exact_sum(amount: Column) -> Column:
    """Sum amounts with up to eight decimal places, returning 0 if there are none."""
    return F.coalesce(_sum_in_cents(amount) / 100, F.lit(0.0))


def exact_mean(amount: Column, weight: Column | None = None) -> Column:
    """Average amounts with up to eight decimal places, with optional frequency weights; null if empty."""
    count = (
        F.count(amount) if weight is None else F.sum(F.when(amount.isNotNull(), weight))
    )
    return F.try_divide(_sum_in_cents(amount, weight), count * 100)


def mean_of_positive(amount: Column) -> Column:
    """Average the positive amounts, returning 0 if there are none."""
    return or_zero(exact_mean(F.when(amount > 0, amount)))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return F.try_divide(numerator * 100.0, denominator)


def or_zero(number: Column | str) -> Column:
    """Replace null with 0, preserving the numeric type."""
    return F.coalesce(number, F.lit(0))


def remove_float_error(number: Column) -> Column:
    """Remove small accumulated floating-point errors so that ties round correctly afterwards."""
    return F.round(number, 9)
