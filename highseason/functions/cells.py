"""Parse the text cells of a statistical export into typed values. Malformed input never raises an error.

These expressions run on every row of the largest tables. Nearly all cells are clean, so each expression
tries a fast path on the raw value before falling back to trimming and the full regex.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from highseason.functions.columns import ColumnOrName, as_column, first_match, recode

# Placeholders that statistical offices use for suppressed or unavailable values.
MISSING_VALUE_MARKERS = ("", ".", "..", "nan")

# With the U flag, \s matches any Unicode whitespace. Spark's built-in trim removes only ASCII spaces.
_TRIM_PATTERN = r"(?sU)^\s*+(.*\S)?"
_STRIP_CODE_PATTERN = r"(?sU)^\s*+(?:[0-9]{2}\s++(?=\S))?(.*\S)?"
_NUMBER_PATTERN = r"\.*+[+-]?(?=[.,]*+[0-9])[0-9.]*+(?:,[0-9.]*+)?"
_PERIOD_PATTERN = r"(?U)^\s*+(?!0000)([0-9]{4})(?:M(0[1-9]|1[0-2])|T([1-4]))?\s*+\z"
_PLAIN_MONTH_PATTERN = r"^[1-9][0-9]{3}M(?:0[1-9]|1[0-2])\z"


def trim(cell: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. A blank cell becomes an empty string, not null."""
    return regexp_extract(cell, _TRIM_PATTERN, 1)


def squeeze(cell: ColumnOrName) -> Column:
    """Trim a cell and collapse each run of whitespace into a single space."""
    return regexp_replace(trim(cell), r"(?U)\s+", " ")


def strip_code(label: ColumnOrName) -> Column:
    """Trim a label and strip its two-digit code prefix: '05 Alta' becomes 'Alta', '005 Alta' is unchanged."""
    return regexp_extract(label, _STRIP_CODE_PATTERN, 1)


def parse_category(cell: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Map a trimmed label to its category value, or null if the label is unknown."""
    return coalesce(recode(cell, mapping), recode(trim(cell), mapping))


def parse_number(cell: ColumnOrName) -> Column:
    """Parse '1.234,56' as 1234.56, with eight decimal places. All dots are removed, so '1.5' becomes 15.

    Return null unless the rest is an optionally signed digit string with at most one comma and a magnitude below 10^12.
    """
    text = as_column(cell)
    numeric_text = when(text.rlike(rf"^{_NUMBER_PATTERN}\z"), text).otherwise(
        regexp_extract(text, rf"(?U)^\s*+({_NUMBER_PATTERN})\s*+\z", 1)
    )
    return replace(replace(numeric_text, lit(".")), lit(","), lit(".")).try_cast(
        "decimal(20,8)"
    )


def number_status(cell: ColumnOrName, parsed_value: Column) -> Column:
    """Classify a numeric cell as 'ok' (parsed), 'missing' (a missing-value marker) or 'invalid' (unparseable)."""
    cases = {
        "ok": parsed_value.isNotNull(),
        "missing": trim(cell).isin(*MISSING_VALUE_MARKERS),
    }
    return first_match(cases).otherwise("invalid")


def parse_period(cell: ColumnOrName) -> Column:
    """Parse a period such as '2024M07', '2024T3' or '2024' into its first month (yyyyMM), or null if invalid."""
    code, zero = as_column(cell), lit("0")
    year, month, quarter = (
        concat(zero, regexp_extract(code, _PERIOD_PATTERN, group)).cast("int")
        for group in (1, 2, 3)
    )
    return when(
        code.rlike(_PLAIN_MONTH_PATTERN), replace(code, lit("M")).cast("int")
    ).when(
        code.rlike(_PERIOD_PATTERN),
        year * 100 + greatest(month, quarter * 3 - 2, lit(1)),
    )


def period_grain(cell: ColumnOrName, date_key: Column) -> Column:
    """Return a period code's grain ('month', 'quarter' or 'year'), or 'invalid' if its parsed `date_key` is null."""
    code = as_column(cell)
    cases = {
        "invalid": date_key.isNull(),
        "month": code.contains("M"),
        "quarter": code.contains("T"),
    }
    return first_match(cases).otherwise("year")
