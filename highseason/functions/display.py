"""Locale-independent number formatting for dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat, lit, signum, when

from highseason.functions.columns import ColumnOrName, as_column
from highseason.functions.ratios import MILLION, rounded_ratio


def format_millions(count: ColumnOrName) -> Column:
    """Format a count in millions, e.g. '1,204.5M'."""
    return concat(_format_ratio(count, MILLION, "#,##0.0"), lit("M"))


def format_billions(spend_meur: ColumnOrName) -> Column:
    """Format millions of euros as billions, e.g. '€7.3bn'."""
    return concat(lit("€"), _format_ratio(spend_meur, 1000, "0.0"), lit("bn"))


def format_spend_per_tourist(
    spend_meur: ColumnOrName, tourists: ColumnOrName
) -> Column:
    """Format spend per tourist in euros, e.g. '€1,275'."""
    return concat(lit("€"), _format_ratio(spend_meur, tourists, "#,##0", scale=MILLION))


def format_share(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Format a share as a percentage, e.g. '58%'."""
    return concat(_format_ratio(part, whole, "0", scale=100), lit("%"))


def format_growth(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Format growth as a signed percentage, e.g. '+7%' or '-12%'. A decline that rounds to zero shows as '-0%'."""
    change = as_column(current) - as_column(base)
    return concat(_format_ratio(change, base, "0", scale=100, plus="+"), lit("%"))


def _format_ratio(
    part: ColumnOrName,
    whole: ColumnOrName | int,
    pattern: str,
    scale: int = 1,
    plus: str = "",
) -> Column:
    """Format a ratio, rounded exactly to the decimal places in `pattern`, with the sign of the unrounded value."""
    sign = when(signum(part) * signum(as_column(whole)) < 0, "-").otherwise(plus)
    magnitude = F.abs(rounded_ratio(part, whole, len(pattern.partition(".")[2]), scale))
    return concat(sign, call_function("format_number", magnitude, lit(pattern)))
