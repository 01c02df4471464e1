"""General-purpose helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, try_element_at, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName | int) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    return col(value) if isinstance(value, str) else lit(value)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows in a group that match `condition`. Return null if none has a non-null value."""
    return F.sum(when(condition, as_column(value)))


def first_match(cases: Mapping[object, Column]) -> Column:
    """Build a CASE WHEN expression that returns the first key whose condition is true, or null if none is."""
    (value, condition), *remaining_cases = cases.items()
    case_expr = when(condition, value)
    for value, condition in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def recode(label: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a label in a small static mapping. Return null for unknown labels."""
    entries = (lit(item) for pair in mapping.items() for item in pair)
    return try_element_at(create_map(*entries), as_column(label))
