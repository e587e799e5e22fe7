"""Exact arithmetic on prices. Results are rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(10, 2)
PRICE_CHANGE = DecimalType(12, 2)
PERCENT = DecimalType(20, 4)
# Types for sums of booked amounts and sums of quantity * price, respectively.
AMOUNT_TOTAL = DecimalType(25, 2)
VALUE_TOTAL = DecimalType(31, 2)

# The smallest magnitude that overflows PRICE when rounded to cents.
PRICE_OVERFLOW = 99_999_999.995


def to_price(column: str) -> Column:
    """Round a double's shortest decimal representation to cents; null if it does not fit PRICE."""
    return F.col(column).try_cast(PRICE)


def fits_price(value: Column) -> Column:
    """Check whether ``to_price`` can cast a double: false for null, NaN, infinity and overflow."""
    return F.coalesce(F.abs(value) < PRICE_OVERFLOW, F.lit(False))


def to_cents(column: str) -> Column:
    """Convert a price to integer cents. Using a double is fast and lossless for ten digits."""
    return F.rint(F.col(column) * 100.0).cast("bigint")


def rounded_ratio(
    numerator: Column, denominator: Column, result_type: DecimalType
) -> Column:
    """Divide integers or decimals, returning null for a zero denominator.

    Decimal division rounds to its own scale, so rounding again can cause a double-rounding error.
    Truncating one digit past the scale of ``result_type`` avoids this.
    """
    digits = result_type.scale + 1
    truncated = F.call_function(
        "div", numerator * 10**digits, F.nullifzero(denominator)
    )
    return (truncated * Decimal(1).scaleb(-digits)).cast(result_type)


def percent_change(old_price: str, new_price: str) -> Column:
    """Return the percentage change between two prices, or null if the old price is zero."""
    old_cents = to_cents(old_price)
    new_cents = to_cents(new_price)
    return rounded_ratio((new_cents - old_cents) * 100, old_cents, PERCENT)
