"""SQL access to the star schema: its five tables and a denormalized view of each fact table."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, when
from pyspark.sql.types import FractionalType, StructField

from highseason.functions.columns import recode
from highseason.functions.months import date_attribute
from highseason.operators.dimensions import star_tables
from highseason.settings import DEFAULTS, Settings
from highseason.sources.outputs import Output
from highseason.sources.schemas import (
    HOTEL_MEASURES,
    INTERNATIONAL_MEASURES,
    MARKETS,
    REGION_COLUMNS,
    REGION_MONTH_KEYS,
)
from highseason.sources.star import Star, StarSource

HOTEL_VIEW = "v_hotel"
INTERNATIONAL_VIEW = "v_intl"

# Quoted text and comments, in which a semicolon does not end a statement.
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"

# Default query: international hotel nights per tourist, excluding the pandemic period.
NIGHTS_PER_TOURIST_SQL = """
WITH normal_months AS (
    SELECT date FROM dim_date WHERE NOT is_covid_period
), stays AS (
    SELECT region_key, year, season, sum(overnight_stays) AS foreign_nights
    FROM v_hotel JOIN normal_months USING (date)
    WHERE market = 'International'
    GROUP BY ALL
), visits AS (
    SELECT region_key, year, season, sum(tourists) AS tourists
    FROM v_intl JOIN normal_months USING (date)
    GROUP BY ALL
)
SELECT region_key, territory, region, is_island, year, season, foreign_nights, tourists,
       try_divide(foreign_nights, tourists) AS hotel_nights_per_tourist
FROM stays JOIN visits USING (region_key, year, season) JOIN dim_region USING (region_key)
"""

# Default script: yearly totals per region and region counts per territory.
YEARLY_TOTALS_SQL = """
CREATE OR REPLACE TEMP VIEW yearly_nights AS
SELECT region_key, year, sum(overnight_stays) AS nights FROM v_hotel WHERE market = 'All guests' GROUP BY ALL;

SELECT * FROM yearly_nights;

SELECT region_key, year, sum(tourists) AS tourists FROM v_intl GROUP BY ALL;

SELECT territory, year, count(*) AS region_count FROM yearly_nights JOIN dim_region USING (region_key) GROUP BY ALL;
"""


def hotel_view(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Register and return the `v_hotel` view: the hotel fact table with date, region and market attributes."""
    star = Star.open(spark, source)
    view = star.with_region(star.hotel).select(
        *(
            date_attribute(name, settings)
            for name in ("date", "year", "month", "month_name", "season")
        ),
        *REGION_COLUMNS,
        recode("market_key", MARKETS).alias("market"),
        *HOTEL_MEASURES,
    )
    view.createOrReplaceTempView(HOTEL_VIEW)
    return view


def international_view(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Register and return the `v_intl` view: the international fact table with date and region attributes."""
    star = Star.open(spark, source)
    view = star.with_region(star.international).select(
        *(
            date_attribute(name, settings)
            for name in ("date", "year", "month", "season")
        ),
        "territory",
        "region",
        *REGION_MONTH_KEYS,
        *INTERNATIONAL_MEASURES,
    )
    view.createOrReplaceTempView(INTERNATIONAL_VIEW)
    return view


def register_views(
    spark: SparkSession, star: Star, settings: Settings = DEFAULTS
) -> None:
    hotel_view(spark, star, settings)
    international_view(spark, star, settings)


def sql_over_star(
    spark: SparkSession,
    source: StarSource,
    statements: str | Sequence[str] = NIGHTS_PER_TOURIST_SQL,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run SQL statements in order against the five tables and both views, and return the last result."""
    script = statements if isinstance(statements, str) else "\n;".join(statements)
    return results_of(spark, source, script, settings)[-1]


def run_sql_script(
    spark: SparkSession,
    source: StarSource,
    script: str = YEARLY_TOTALS_SQL,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a SQL script against the star schema, and publish each query result as `answer_<statement number>`.

    The results replace those of previous scripts. Returns the union of all result rows, with values as strings.
    """
    results = enumerate(results_of(spark, source, script, settings), 1)
    query_results = {
        statement_no: result for statement_no, result in results if result.columns
    }
    with Output(spark, output).publishing() as draft:
        for stale_table in [
            table for table in draft.tables if re.fullmatch(r"answer_\d+", table)
        ]:
            del draft.tables[stale_table]
        draft.write_all(
            {
                f"answer_{statement_no}": _with_unique_column_names(df)
                for statement_no, df in query_results.items()
            }
        )

    def read_result_as_strings(statement_no: int) -> DataFrame:
        df = draft.read(f"answer_{statement_no}")
        df = df.toDF(*(f"cell_{i}" for i in range(len(df.columns))))
        return df.select(
            lit(statement_no),
            lit(query_results[statement_no].columns),
            array(*map(_format_as_string, df.schema)),
        )

    empty_df = spark.range(0).selectExpr(
        "0 AS statement_no", "array('') AS column_names", "array('') AS cells"
    )
    return reduce(DataFrame.union, map(read_result_as_strings, query_results), empty_df)


def results_of(
    spark: SparkSession, source: StarSource, script: str, settings: Settings = DEFAULTS
) -> list[DataFrame]:
    """Register the five tables and both views, and run the statements of a script in order."""
    fragments = re.findall(
        f"(?s)(?:{_QUOTED_PATTERN}|{_COMMENT_PATTERN}|[^;])+", script
    )
    statements = [
        fragment
        for fragment in fragments
        if re.sub(f"(?s){_COMMENT_PATTERN}", "", fragment).strip()
    ]
    if not statements:
        raise ValueError("there is no statement to run")
    star = Star.open(spark, source)
    for name, table in star_tables(star, settings).items():
        # Broadcast dim_date explicitly: it is derived from the facts, so Spark cannot tell it has under 120,000 rows.
        (
            table.hint("broadcast") if name == "dim_date" else table
        ).createOrReplaceTempView(name)
    register_views(spark, star, settings)
    return [spark.sql(statement) for statement in statements]


def _with_unique_column_names(df: DataFrame) -> DataFrame:
    """Suffix duplicate column names with their position, since query results allow duplicates but tables do not."""
    lower_names = [name.lower() for name in df.columns]
    unique_names = (
        f"{name}_{i + 1}" if lower_names[i] in lower_names[:i] else name
        for i, name in enumerate(df.columns)
    )
    return df.toDF(*unique_names)


def _format_as_string(column: StructField) -> Column:
    """Cast a column to string, formatting whole numbers of any numeric type without decimals or an exponent."""
    value = col(column.name)
    if not isinstance(column.dataType, FractionalType):
        return value.cast("string")
    return coalesce(
        when(value % 1 == 0, value.try_cast("decimal(38,0)")).cast("string"),
        value.cast("string"),
    )
