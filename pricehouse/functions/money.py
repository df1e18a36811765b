"""Arithmetic on prices and exchange rates.

The warehouse uses three rounding rules that handle ties differently: ``round_exact`` for
extracted quotes, ``local_amount`` for converted prices and ``to_decimal`` for stored values.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_SPLITTER = 2.0**27 + 1
_LARGEST_EXACT_INTEGER = 2.0**53


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None))


def is_positive(column: str) -> Column:
    """Check that a price or rate is non-null, greater than zero and not NaN."""
    return (F.col(column) > 0) & ~F.isnan(column)


def inverse_rate(rate: Column) -> Column:
    """Convert units per USD to USD per unit, or 0 if the rate is not positive."""
    return F.when(rate > 0, F.try_divide(F.lit(1.0), rate)).otherwise(0.0)


def round_exact(value: Column, places: int) -> Column:
    """Round a double's exact binary value half to even, matching Python's ``round``.

    Scaling by a power of ten can turn a near-tie into a tie. Dekker's error-free product
    recovers the scaling error, whose sign breaks those ties.
    """
    if not 0 <= places <= 11:
        raise ValueError("places must be between 0 and 11")
    scale = 10.0**places
    scaled = value * scale
    split_product = value * _SPLITTER
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    correction = F.when(is_tie, F.signum(error) * 0.5).otherwise(0.0)
    rounded = F.rint(scaled + correction) / scale
    return F.when(F.abs(scaled) < _LARGEST_EXACT_INTEGER, rounded).otherwise(value)


def local_amount(price: Column, rate: Column) -> Column:
    """Multiply price by rate as doubles and round half to even to two decimal places."""
    return F.rint(price.cast("double") * rate.cast("double") * 100) / 100


def to_decimal(value: Column, decimal_type: DecimalType) -> Column:
    """Cast a double to a decimal, returning null on NaN or overflow.

    The double's shortest decimal representation is rounded half away from zero. Spark's cast does
    this through a slow string conversion, which is only needed for very large values and
    near-ties. For all others, rounding the scaled value to an integer gives the same result.
    """
    scaled = value * 10.0**decimal_type.scale
    units = F.rint(scaled)
    use_fast_path = (F.abs(scaled) < 1e11) & (F.abs(scaled - units) < 0.49)
    fast_result = units.try_cast("bigint").try_cast("decimal(12,0)") * Decimal(
        1
    ).scaleb(-decimal_type.scale)
    return F.when(use_fast_path, fast_result.try_cast(decimal_type)).otherwise(
        value.try_cast(decimal_type)
    )


def exceeds_tolerance(left: Column, right: Column, tolerance: Decimal | int) -> Column:
    """Check whether two decimal or integer values differ by strictly more than ``tolerance``.

    Do not pass doubles: in floating point, 1.01 - 1.00 exceeds 0.01.
    """
    return F.abs(left - right) > F.lit(tolerance)
