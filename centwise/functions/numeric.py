"""Exact money arithmetic as Spark column expressions.

Money is handled as whole cents and weights as whole ten-thousandths, held in
``decimal(38,0)`` so products never round. Division is integer division with an
explicit rounding rule, so each share is rounded exactly once from the exact
quotient (Spark's decimal division would round to a fixed scale first, and then
again to cents).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_UP = "half_up"
HALF_EVEN = "half_even"
ROUNDING_MODES = (HALF_UP, HALF_EVEN)

# Largest magnitude, in cents, that decimal(16,2) can hold.
MAX_CENTS = 10**16 - 1
# A quotient below this bound (checked in floating point) safely fits a bigint.
_QUOTIENT_GUARD = 1e17

INTEGER = "decimal(38,0)"


def _div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero, as a bigint."""
    return F.call_function("div", a, b)


def scaled_integer(col: Column, scale: int) -> Column:
    """A decimal with ``scale`` fraction digits as its unscaled integer, exactly."""
    return (col * F.lit(10**scale)).cast(INTEGER)


def cents_to_money(cents: Column, scale: int = 2, precision: int = 16) -> Column:
    """Whole units of 10^-scale back to a decimal; null when outside the target type."""
    unit = F.lit(Decimal(1).scaleb(-scale))
    return F.when(
        F.abs(cents) <= F.lit(10 ** precision - 1),
        (cents.cast("decimal(18,0)") * unit).cast(f"decimal({precision},{scale})"),
    )


def _rounded_magnitude(an: Column, ad: Column, rounding: str) -> Column:
    """round(an / ad) for non-negative whole numbers an and positive ad, as a whole number."""
    if rounding == HALF_UP:
        return _div(an * 2 + ad, ad * 2)
    q = _div(an, ad)
    rem = an % ad
    bump = (rem * 2 > ad) | ((rem * 2 == ad) & (q % 2 == 1))
    return q + F.when(bump, F.lit(1)).otherwise(F.lit(0))


def rounded_quotient(numer: Column, denom: Column, rounding: str = HALF_UP) -> Column:
    """round(numer / denom) to a whole number, exactly, as a bigint.

    ``numer`` and ``denom`` are whole numbers (decimal(38,0)). The quotient is
    rounded once from its exact value: half away from zero, or half to even.
    Null when either input is null, the denominator is zero, or the result would
    not fit decimal(16,2) as cents.
    """
    if rounding not in ROUNDING_MODES:
        raise ValueError(f"rounding must be one of {ROUNDING_MODES}, got {rounding!r}")
    an = F.abs(numer)
    ad = F.abs(denom)
    negative = (numer < 0) != (denom < 0)
    magnitude = _rounded_magnitude(an, ad, rounding)
    fits = an.cast("double") < ad.cast("double") * F.lit(_QUOTIENT_GUARD)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(
        (denom != 0) & fits,
        F.when(magnitude <= F.lit(MAX_CENTS), signed),
    ).cast("bigint")


# Below this product of magnitudes (checked in floating point, far from 2^61), a
# share's numerator, doubled and added to the denominator, stays inside a bigint.
_LONG_PRODUCT_GUARD = 2.0e18
_LONG_DENOMINATOR_GUARD = 2**61


def share_of_total(total: Column, weight: Column, weight_sum: Column, rounding: str = HALF_UP) -> Column:
    """round(total * weight / weight_sum) exactly, as a bigint; null when beyond decimal(16,2) cents.

    All three are whole numbers: ``total`` and ``weight_sum`` as decimal(38,0),
    ``weight`` as a bigint. Rows whose numbers are small enough are computed in
    64-bit integers, which stay inside generated code and avoid arbitrary-precision
    arithmetic; the rest take the exact decimal path. Both give the same result.
    """
    if rounding not in ROUNDING_MODES:
        raise ValueError(f"rounding must be one of {ROUNDING_MODES}, got {rounding!r}")
    t_long = total.try_cast("bigint")
    d_long = weight_sum.try_cast("bigint")
    small = (
        t_long.isNotNull()
        & d_long.isNotNull()
        & (F.abs(d_long) < F.lit(_LONG_DENOMINATOR_GUARD))
        & (F.abs(t_long).cast("double") * F.abs(weight).cast("double") < F.lit(_LONG_PRODUCT_GUARD))
    )
    n = t_long * weight
    an = F.abs(n)
    ad = F.abs(d_long)
    magnitude = _rounded_magnitude(an, ad, rounding)
    negative = (n < 0) != (d_long < 0)
    fast = F.when(
        d_long != 0, F.when(magnitude <= F.lit(MAX_CENTS), F.when(negative, -magnitude).otherwise(magnitude))
    )
    exact = rounded_quotient(total * weight.cast(INTEGER), weight_sum, rounding)
    return F.when(small, fast).otherwise(exact).cast("bigint")


def round_half_even_to(value: Column, unit: Column) -> Column:
    """Round a whole number (bigint) to a multiple of ``unit`` (a positive bigint), ties to even."""
    q = _div(F.abs(value), unit)
    rem = F.abs(value) % unit
    bump = (rem * 2 > unit) | ((rem * 2 == unit) & (q % 2 == 1))
    magnitude = (q + F.when(bump, F.lit(1)).otherwise(F.lit(0))) * unit
    return F.when(value < 0, -magnitude).otherwise(magnitude)


def round_significant_cents(cents: Column, digits: int = 2) -> Column:
    """Round an amount held as whole cents to ``digits`` significant digits, ties to even.

    Digits are counted on the amount in cents, so 1250.00 (125000 cents) keeps
    1200.00 and 0.37 stays 0.37. The digit count comes from the integer's text,
    not from a floating-point logarithm.
    """
    if digits < 1:
        raise ValueError("digits must be at least 1")
    n_digits = F.length(F.abs(cents).cast("string"))
    drop = F.greatest(n_digits - F.lit(digits), F.lit(0))
    unit = F.pow(F.lit(10), drop).cast("bigint")
    return round_half_even_to(cents, unit)
