"""Exact monetary arithmetic.

Amounts are stored as whole cents in decimals, so sums neither overflow nor depend on row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit, raise_error, rint, when

CENTS_TYPE = "decimal(38,0)"

# Below this amount, a double has cent precision with a safety margin.
_DOUBLE_EXACT_LIMIT = 1e12

# At or above this amount, 38 digits of precision leave too little headroom for sums and division.
_OVERFLOW_LIMIT = 1e28


def to_cents(amount: Column) -> Column:
    """Convert a double to cents, rounding half up.

    NaN and infinity become null. Finite magnitudes of 10^28 or more raise an error.

    Nearly all amounts are already whole cents and take a fast path. This avoids the double-to-decimal
    cast, which converts via a string and is several times slower.
    """
    abs_amount = F.abs(amount)
    rounded_cents = rint(amount * 100)
    error_message = format_string(
        "the amount %s is too large to be counted in cents", amount
    )
    return (
        when(
            (abs_amount < _DOUBLE_EXACT_LIMIT) & (rounded_cents / 100 == amount),
            rounded_cents.cast("bigint").cast(CENTS_TYPE),
        )
        .when(
            abs_amount < _OVERFLOW_LIMIT,
            (amount.cast("decimal(30,2)") * 100).cast(CENTS_TYPE),
        )
        .when(abs_amount < float("inf"), raise_error(error_message))
    )


def to_amount(cents: Column) -> Column:
    """Convert cents back to a currency amount for output, as the nearest double."""
    return (cents / 100).cast("double")


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two integers exactly, rounding half to even. Return null if the divisor is 0."""
    dividend = dividend.cast(CENTS_TYPE)
    divisor = when(divisor != 0, divisor).cast(CENTS_TYPE)
    quotient = ((dividend - dividend % divisor) / divisor).cast(CENTS_TYPE)
    remainder = F.abs(dividend % divisor)
    distance_to_next = F.abs(divisor) - remainder
    round_away_from_zero = (remainder > distance_to_next) | (
        (remainder == distance_to_next) & (quotient % 2 != 0)
    )
    sign = when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    return quotient + when(round_away_from_zero, sign).otherwise(0)


def discounted(cents: Column, percent: int) -> Column:
    """Apply an integer percentage discount to a price in cents, rounding half to even."""
    return divide_half_even(cents.cast(CENTS_TYPE) * (100 - percent), lit(100))
