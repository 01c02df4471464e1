"""Reshape a monthly fact table into yearly rows and whole time series.

Everything here starts from one aggregation with a map-side combine, so the calendar bounds the size
of each window partition or collected list, no matter how many duplicates a key has.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    bit_count,
    coalesce,
    collect_list,
    expr,
    flatten,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
)

from highseason.functions import months
from highseason.functions.columns import ColumnOrName
from highseason.functions.months import MONTHS


def aggregate_to_year_rows(
    fact: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Aggregate to one row per key and `year`, shuffling a twelfth as many rows as a monthly grain would.

    Each of `value_cols` becomes an array of twelve monthly sums. Bit m of the `present` bitmask is
    set if month m has any row, and `first_key` and `last_key` are the first and last such months.
    """
    monthly = fact.selectExpr(
        *keys,
        *value_cols,
        "date_key",
        "int(date_key div 100) AS year",
        "date_key % 100 AS month",
    )
    sums = {
        name: ", ".join(
            f"sum({name}) FILTER (WHERE month = {month})" for month in MONTHS
        )
        for name in value_cols
    }
    return monthly.groupBy(*keys, "year").agg(
        *(
            expr(f"array({month_exprs}) AS {name}")
            for name, month_exprs in sums.items()
        ),
        expr("bit_or(shiftleft(1, month)) AS present"),
        expr("min(date_key) AS first_key"),
        expr("max(date_key) AS last_key"),
    )


def explode_to_month_rows(
    year_rows: DataFrame, *value_cols: str, only_present: bool = True
) -> DataFrame:
    """Explode year rows to one row per `month` and `date_key`, replacing each array with that month's element."""
    exploded = year_rows.withColumn("month", expr("explode(sequence(1, 12))"))
    if only_present:
        exploded = exploded.filter("bit_get(present, month) = 1")
    month_values = {name: expr(f"{name}[month - 1]") for name in value_cols}
    return exploded.withColumns(
        {"date_key": expr("year * 100 + month"), **month_values}
    )


def monthly_sums(fact: DataFrame, keys: Sequence[str], *value_cols: str) -> DataFrame:
    """Sum `value_cols` per key and month, partitioned by key so that windows over a series need no shuffle."""
    return explode_to_month_rows(
        aggregate_to_year_rows(fact, keys, *value_cols).repartition(*keys), *value_cols
    )


def collect_series(fact: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Collect `value_col` into one array per key, from `first_key` to `last_key`. Missing months are null."""
    by_key = aggregate_to_year_rows(fact, keys, value_col).groupBy(*keys)
    collected = by_key.agg(
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
        map_from_entries(collect_list(struct("year", value_col))).alias("years"),
    )
    empty_year = array_repeat(lit(None), len(MONTHS))
    year_range = sequence(months.year_of("first_key"), months.year_of("last_key"))
    padded_series = flatten(
        transform(
            year_range, lambda year: coalesce(try_element_at("years", year), empty_year)
        )
    )
    length = months.month_ordinal("last_key") - months.month_ordinal("first_key") + 1
    return collected.select(
        *keys,
        "first_key",
        "last_key",
        F.slice(padded_series, months.month_of("first_key"), length).alias(value_col),
    )


def months_present() -> Column:
    """Count the months in a year row that have at least one fact row."""
    return bit_count("present")


def months_with_value(array_col: ColumnOrName) -> Column:
    return size(array_compact(array_col))


def total(array_col: str, selected_months: Iterable[int] = MONTHS) -> Column:
    """Sum the selected months of a year row's array; null if all of them are null."""
    elements = [f"{array_col}[{month - 1}]" for month in selected_months]
    sum_expr = " + ".join(f"coalesce({element}, 0)" for element in elements)
    return expr(f"if(coalesce({', '.join(elements)}) IS NULL, NULL, {sum_expr})")
