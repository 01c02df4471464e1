"""Ratio expressions and exact rounding. A null or zero denominator yields null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, call_function, struct, try_divide, when

from highseason.functions.columns import ColumnOrName, as_column

MILLION = 1_000_000


def ratio(part: ColumnOrName, whole: ColumnOrName, scale: int = 1) -> Column:
    """Return `scale * part / whole` as a double."""
    return try_divide(as_column(part) * float(scale), whole)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return ratio(part, whole, 100)


def growth(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the change as a fraction of `base`. A missing value yields null, never -1."""
    return ratio(current, base) - 1


def growth_pct(current: ColumnOrName, base: ColumnOrName) -> Column:
    return growth(current, base) * 100


def per_tourist(
    spend_meur: ColumnOrName = "spend_meur", tourists: ColumnOrName = "tourists"
) -> Column:
    """Compute euros per tourist from total spend (in millions of euros) and total tourists."""
    return ratio(spend_meur, tourists, MILLION)


def rounded_ratio(
    part: ColumnOrName,
    whole: ColumnOrName | int,
    places: int,
    scale: int = 1,
    half_even: bool = False,
) -> Column:
    """Round the exact value of `scale * part / whole`. `part` and `whole` must be integers or decimals.

    A double cannot represent values such as 1.005, so it cannot reliably detect ties. Instead, decimal division
    truncates the quotient to half-units of the last decimal place, and the remainder identifies exact ties.
    Ties round away from zero, or to the nearest even digit if `half_even` is set.
    """
    whole = as_column(whole)
    scaled_numerator = as_column(part) * Decimal(2 * scale * 10**places)
    truncated = call_function("div", scaled_numerator, whole) / 2
    rounded = F.round(truncated)
    if half_even:
        rounded = when(scaled_numerator % whole == 0, bround(truncated)).otherwise(
            rounded
        )
    return when(whole != 0, rounded / 10**places)


def rounded_percent(
    part: ColumnOrName, whole: ColumnOrName, half_even: bool = False
) -> Column:
    """Return `100 * part / whole`, rounded exactly to one decimal place."""
    return rounded_ratio(part, whole, 1, scale=100, half_even=half_even)


def rounded_growth_pct(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return `100 * (current / base - 1)`, rounded exactly to one decimal place."""
    return rounded_percent(as_column(current) - as_column(base), base)


def ratio_sort_key(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Build a sort key for integer ratios that are too close to distinguish at double precision.

    The key is a struct of the integer part and two blocks of 18 fractional digits, computed by long division.
    """
    dividend = as_column(part)
    whole = as_column(whole)
    blocks = []
    for block_index in range(3):
        blocks.append(
            call_function("div", dividend, whole).alias(f"block{block_index}")
        )
        dividend = (dividend % whole) * Decimal(10**18)
    return when(as_column(part).isNotNull() & (whole != 0), struct(*blocks))
