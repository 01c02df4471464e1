"""Calendar arithmetic on month keys, which are integers of the form yyyyMM.

Every date attribute is derived from the key, so no job has to join the date dimension.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    expr,
    lit,
    lpad,
    make_date,
    split,
)

from highseason.functions.columns import ColumnOrName, as_column, first_match
from highseason.settings import Season, Settings

MONTHS = range(1, 13)
MONTH_NAMES = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"
DATE_ATTRIBUTES = (
    "date_key",
    "date",
    "year",
    "month",
    "quarter",
    "month_name",
    "season",
    "is_covid_period",
)


def year_of(date_key: ColumnOrName = "date_key") -> Column:
    return (as_column(date_key) / 100).cast("int")


def month_of(date_key: ColumnOrName = "date_key") -> Column:
    return as_column(date_key) % 100


def first_day(date_key: ColumnOrName = "date_key") -> Column:
    return make_date(year_of(date_key), month_of(date_key), lit(1))


def key_of_date(date: ColumnOrName) -> Column:
    return F.year(date) * 100 + F.month(date)


def month_ordinal(date_key: ColumnOrName = "date_key") -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return year_of(date_key) * 12 + month_of(date_key) - 1


def shift_months(date_key: ColumnOrName, months: ColumnOrName | int) -> Column:
    """Add the given number of months to a month key."""
    shifted_ordinal = month_ordinal(date_key) + as_column(months)
    return (shifted_ordinal / 12).cast("int") * 100 + shifted_ordinal % 12 + 1


def month_name(month: ColumnOrName) -> Column:
    """Return the English abbreviation for a month number (1-12), regardless of locale."""
    return element_at(split(lit(MONTH_NAMES), " "), as_column(month))


def zero_pad(number: ColumnOrName, width: int) -> Column:
    return lpad(as_column(number).cast("string"), width, "0")


def month_label(date_key: ColumnOrName = "date_key") -> Column:
    """Format a month key as yyyy-MM, e.g. '2025-07'."""
    return concat(
        zero_pad(year_of(date_key), 4), lit("-"), zero_pad(month_of(date_key), 2)
    )


def month_title(date_key: ColumnOrName = "date_key") -> Column:
    """Format a month key as MMM yyyy, e.g. 'Jul 2025'."""
    return concat(
        month_name(month_of(date_key)), lit(" "), zero_pad(year_of(date_key), 4)
    )


def in_season(season: Season, month: ColumnOrName = "month") -> Column:
    return as_column(month).isin(*season.months)


def season_label(settings: Settings, month: ColumnOrName = "month") -> Column:
    return first_match(
        {season.label: in_season(season, month) for season in settings.seasons}
    )


def in_years(*years: int) -> Column:
    """Check whether `date_key` falls in any of `years`, using key ranges to allow Parquet predicate pushdown."""
    start_years = sorted({year for year in years if year - 1 not in years})
    end_years = sorted({year for year in years if year + 1 not in years})
    predicates = [
        f"(date_key >= {start}01 AND date_key <= {end}12)"
        for start, end in zip(start_years, end_years)
    ]
    return expr(" OR ".join(predicates) or "false")


def from_year(year: int) -> Column:
    return col("date_key") > year * 100


def date_attribute(name: str, settings: Settings) -> Column:
    """Derive one of `DATE_ATTRIBUTES` from the `date_key` column."""
    column_builders = {
        "date_key": lambda: col("date_key"),
        "date": first_day,
        "year": year_of,
        "month": month_of,
        "quarter": lambda: ((month_of() + 2) / 3).cast("int"),
        "month_name": lambda: month_name(month_of()),
        "season": lambda: season_label(settings, month_of()),
        "is_covid_period": lambda: col("date_key").between(*settings.pandemic),
    }
    return column_builders[name]().alias(name)
