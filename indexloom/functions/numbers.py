"""Rounding and safe arithmetic.

Two rounding rules are in use. Prices round the exact binary value of a double, as Python's
``round`` does, so 2.675 gives 2.67. Index figures round its decimal representation half away from
zero, as Spark's ``round`` does, so 2.675 gives 2.68.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every double of at least this magnitude is an integer.
_MAX_EXACT_INTEGER = 2**53

# Used to split a double into high and low parts whose products are exact (Dekker, 1971).
_VELTKAMP_SPLIT_FACTOR = 2**27 + 1


def is_finite(value: str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.expr(f"abs({value}) < double('infinity')")


def round_price(value: str) -> Column:
    """Round the exact binary value half-even to two decimal places.

    Scaling to cents can only change the result when the rounded product is an exact tie. The sign
    of the product's rounding error then determines which side of the tie the true value is on.
    """
    cents = f"(({value}) * 100)"
    high = f"(({value}) * {_VELTKAMP_SPLIT_FACTOR} - (({value}) * {_VELTKAMP_SPLIT_FACTOR} - ({value})))"
    error = f"({high} * 100 - {cents} + (({value}) - {high}) * 100)"
    return F.expr(f"""CASE WHEN abs({cents}) >= {_MAX_EXACT_INTEGER} THEN {value}
                 WHEN abs({cents} - rint({cents})) = 0.5D THEN rint({cents} + signum({error}) / 2) / 100
                 ELSE rint({cents}) / 100 END""")


def truncate(value: str) -> Column:
    """Truncate the value toward zero, returning a double. Unlike a cast to BIGINT, this cannot overflow."""
    return F.expr(
        f"IF(abs({value}) < {_MAX_EXACT_INTEGER}, double(bigint({value})), {value})"
    )


def clamp(value: str, limit: float) -> Column:
    """Clamp the value to ``[-limit, limit]``, preserving nulls."""
    return F.expr(f"IF(abs({value}) > {limit}D, signum({value}) * {limit}D, {value})")


def exact_mean(value: str, places: int | None = None) -> Column:
    """Return a mean aggregate that uses decimal arithmetic, optionally rounded half away from zero.

    A floating-point mean that falls on half a cent can round either way, depending on the
    summation order across tasks. Decimal addition is deterministic under any partitioning. If a
    value overflows the decimal type, fall back to the floating-point mean instead of failing.
    """
    means = (f"avg(try_cast({value} AS DECIMAL(34, 14)))", f"avg({value})")
    decimal_mean, float_mean = (
        mean if places is None else f"round({mean}, {places})" for mean in means
    )
    return F.expr(f"IF(max(abs({value})) < 1e20, double({decimal_mean}), {float_mean})")


def percent_change(value: str, base: str) -> Column:
    """Return the percent change from ``base`` to two decimals, or null if either is null or the base is 0."""
    return F.expr(f"round((try_divide({value}, {base}) - 1) * 100, 2)")


def share_count(market_cap: str, close: str) -> Column:
    """Return the fractional share count implied by a market cap and closing price, or 0 if the price is 0."""
    return F.expr(f"IF({close} = 0, 0D, ({market_cap}) / ({close}))")
