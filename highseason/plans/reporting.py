"""Reporting layer for BI tools: the data model, measures at common grains, and report pages.

Shares and growth rates are unrounded fractions here, since the BI tool formats them.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    lit,
)

from highseason.functions import months
from highseason.functions.columns import first_match
from highseason.operators.dimensions import star_tables
from highseason.operators.measures import (
    MEASURES,
    SUMS,
    Filters,
    evaluate,
    formula,
    filter_to_calendar,
)
from highseason.settings import DEFAULTS, Settings
from highseason.sources.csv_tables import export_csv, read_csv
from highseason.sources.outputs import Output, publish, publish_table
from highseason.sources.schemas import DOMESTIC, MARKETS, REGION_COLUMNS
from highseason.sources.star import Star, StarSource

_DIMENSIONS = {
    "date_key": "dim_date",
    "region_key": "dim_region",
    "market_key": "dim_market",
}
# Each fact table's foreign keys, and the measure summed over matched rows to show join coverage.
_FACTS = {
    "fact_hotel": (("date_key", "region_key", "market_key"), "overnight_stays"),
    "fact_international": (("date_key", "region_key"), "tourists"),
}
_SEASON_KEYS = ("region_key", "year", "season")


def import_report_model(
    spark: SparkSession,
    source: StarSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the star schema as five CSV tables, read them back and report on referential integrity.

    Raises:
        ValueError: If a dimension has a duplicate key, in which case nothing is published.
    """
    tables = star_tables(Star.open(spark, source), settings)
    with Output(spark, output).publishing() as draft:
        paths = export_csv(draft, tables)
        model = {
            name: read_csv(spark, paths[name], df.schema) for name, df in tables.items()
        }
        key_dfs = (
            model[name].selectExpr(f"'{key}' AS key_name", f"{key} AS key")
            for key, name in _DIMENSIONS.items()
        )
        dimension_keys = reduce(DataFrame.union, key_dfs)
        if (
            duplicate := dimension_keys.groupBy("key_name", "key")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ValueError(
                f"{_DIMENSIONS[duplicate.key_name]} has {duplicate.key_name} {duplicate.key} more than once"
            )
    return reduce(
        DataFrame.union,
        (
            _check_referential_integrity(name, model[name], dimension_keys)
            for name in _FACTS
        ),
    )


def evaluate_measures(
    spark: SparkSession,
    source: StarSource,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = (*REGION_COLUMNS, "year", "season"),
    filters: Filters | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the given measures, grouped and filtered by any date, region and market attributes."""
    star = Star.open(spark, source)
    return evaluate(
        star.figures, measures, by, filters, star.regions, star.calendar, settings
    )


def measures_under_slicers(
    spark: SparkSession,
    source: StarSource,
    filters: Filters | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate all measures per region, applying every slicer that a measure does not override.

    The default slicers are the report year, the shoulder season and domestic guests. A year in progress is
    compared with the same months of the prior year.
    """
    star = Star.open(spark, source)
    default_slicers = {
        "year": settings.report_year,
        "season": settings.shoulder.label,
        "market": MARKETS[DOMESTIC],
    }
    slicers = default_slicers if filters is None else filters
    measures_df = evaluate(
        star.figures,
        list(MEASURES),
        REGION_COLUMNS,
        slicers,
        star.regions,
        star.calendar,
        settings,
    )
    return _cast_spend_to_double(measures_df.drop("territory", "region"))


def hotel_measures_by_quarter(spark: SparkSession, source: StarSource) -> DataFrame:
    """Report nights, guests, length of stay and the international share per region and quarter."""
    measures = [
        "hotel_nights",
        "hotel_guests",
        "avg_nights_per_guest",
        "international_share",
    ]
    return evaluate(
        Star.open(spark, source).hotel_figures,
        measures,
        ["region_key", "year", "quarter"],
    )


def growth_vs_base_year(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare nights in each season and year with the corresponding full season of the base year."""
    measures = ["hotel_nights", "nights_base", "growth_vs_base"]
    return evaluate(
        Star.open(spark, source).all_guest_figures,
        measures,
        _SEASON_KEYS,
        settings=settings,
    )


def prior_year_change(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute the year-over-year change in nights, comparing only the same months for a year in progress."""
    star = Star.open(spark, source)
    measures = ["hotel_nights", "nights_prior_year", "yoy"]
    return evaluate(
        star.all_guest_figures, measures, ["region_key", "year"], calendar=star.calendar
    )


def monthly_prior_year_change(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compare each month with the same calendar month of the prior year, regardless of gaps in the series.

    A region's missing month is still included if it has a prior-year row and other regions have reported that month.
    """
    star = Star.open(spark, source)
    current_and_prior = star.all_guest_figures.selectExpr(
        "region_key",
        "stack(2, date_key, nights, NULL, date_key + 100, NULL, nights) AS (date_key, own, earlier)",
    )
    return (
        filter_to_calendar(current_and_prior, star.hotel)
        .groupBy("region_key", "date_key")
        .agg(
            F.sum("own").alias("hotel_nights"),
            F.sum("earlier").alias("nights_prior_year"),
        )
        .select("*", formula("yoy"))
    )


def season_share_measures(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each season's share of annual nights per region, with the peak season share on every row."""
    measures = ["hotel_nights", "share_of_year", "peak_season_share"]
    return evaluate(
        Star.open(spark, source).all_guest_figures,
        measures,
        _SEASON_KEYS,
        settings=settings,
    )


def international_measures(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report international tourists, their spend and spend per tourist by region, year and season."""
    measures = ["tourists", "spend_meur", "spend_per_tourist_eur"]
    return evaluate(
        Star.open(spark, source).international_figures,
        measures,
        _SEASON_KEYS,
        settings=settings,
    )


def share_of_national_nights(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute each region's monthly share of its territory's published total nights."""
    star = Star.open(spark, source)
    measures = ["hotel_nights", "total_nights", "share_of_total"]
    measures_df = evaluate(
        star.all_guest_figures,
        measures,
        [*REGION_COLUMNS, "date_key"],
        regions=star.regions,
    )
    return measures_df.drop("territory", "region")


def measures_at_all_grains(
    spark: SparkSession,
    source: StarSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the additive measures and their ratios per region by month, quarter, season, year and overall."""
    season = first_match(
        {season.name: months.in_season(season) for season in settings.seasons}
    ).alias("season")
    output_measures = ("hotel_nights", "hotel_guests", "tourists", "spend_meur")
    # Pre-aggregate by month, because grouping sets replicate each row once per grain.
    monthly_totals = (
        Star.open(spark, source)
        .figures.groupBy(
            "region_key",
            "year",
            "month",
            months.date_attribute("quarter", settings),
            season,
        )
        .agg(
            *(
                F.sum(SUMS[name].column).alias(name)
                for name in (*output_measures, "foreign_nights")
            )
        )
    )
    period_columns = ("month", "quarter", "season")
    grains = [
        *(["region_key", "year", period] for period in period_columns),
        ["region_key", "year"],
        ["region_key"],
    ]
    grain_totals = monthly_totals.groupingSets(
        grains, "region_key", "year", *period_columns
    ).agg(
        *(
            F.sum(name).cast(monthly_totals.schema[name].dataType).alias(name)
            for name in (*output_measures, "foreign_nights")
        )
    )
    period_suffix = coalesce(
        months.zero_pad("month", 2), concat(lit("Q"), "quarter"), "season"
    )
    measures_df = grain_totals.select(
        "region_key",
        first_match({grain: isnotnull(grain) for grain in (*period_columns, "year")})
        .otherwise("all")
        .alias("grain"),
        concat_ws(
            "-", coalesce(months.zero_pad("year", 4), lit("all")), period_suffix
        ).alias("period_label"),
        *output_measures,
        *map(
            formula,
            ("avg_nights_per_guest", "international_share", "spend_per_tourist_eur"),
        ),
    )
    return publish_table(output, "measures_at_all_grains", measures_df)


def overview_report(
    spark: SparkSession,
    source: StarSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    focus: int | None = None,
) -> DataFrame:
    """Publish the overview page's monthly series and its five KPI cards per region and year; return the cards."""
    star = Star.open(spark, source).only(focus)
    measures = [
        "hotel_nights",
        "tourists",
        "spend_meur",
        "spend_per_tourist_eur",
        "peak_season_share",
    ]
    cards = evaluate(
        star.figures,
        measures,
        [*REGION_COLUMNS, "year"],
        regions=star.regions,
        settings=settings,
    )
    series = evaluate(
        star.all_guest_figures,
        ["hotel_nights"],
        [*REGION_COLUMNS, "date"],
        regions=star.regions,
    )
    return publish(
        spark,
        output,
        overview_cards=_cast_spend_to_double(cards),
        overview_series=series,
    ).read("overview_cards")


def seasonality_report(
    spark: SparkSession,
    source: StarSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    focus: int | None = None,
) -> DataFrame:
    """Publish the seasonality page: each month's share of the report year and its growth over the base year."""
    star = Star.open(spark, source).only(focus)
    page = evaluate(
        star.all_guest_figures,
        ["share_of_year", "growth_vs_base"],
        [*REGION_COLUMNS, "month", "month_name", "season"],
        {"year": settings.report_year},
        star.regions,
        settings=settings,
    )
    return publish_table(output, "seasonality_page", page)


def benchmark_report(
    spark: SparkSession,
    source: StarSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    focus: int | None = None,
) -> DataFrame:
    """Publish the benchmark page, which compares regions on size, growth, spend per tourist and seasonality."""
    star = Star.open(spark, source).only(focus)
    measures = [
        "hotel_nights",
        "growth_vs_base",
        "tourists",
        "spend_per_tourist_eur",
        "peak_season_share",
    ]
    page = evaluate(
        star.figures,
        measures,
        REGION_COLUMNS,
        {"year": settings.report_year},
        star.regions,
        settings=settings,
    )
    return publish_table(output, "benchmark_page", page)


def _cast_spend_to_double(df: DataFrame) -> DataFrame:
    return df.withColumn("spend_meur", col("spend_meur").cast("double"))


def _check_referential_integrity(
    fact_name: str, fact_df: DataFrame, dimension_keys: DataFrame
) -> DataFrame:
    """Check a fact table's foreign keys against their dimensions, aggregating to distinct keys in a single scan."""
    foreign_keys, measure = _FACTS[fact_name]
    key_usage = (
        fact_df.unpivot(measure, list(foreign_keys), "key_name", "key")
        .groupBy("key_name", "key")
        .agg(count("*").alias("uses"), F.sum(measure).alias("amount"))
    )
    valid_keys = dimension_keys.filter(col("key_name").isin(*foreign_keys)).withColumn(
        "known", lit(True)
    )
    # Placeholder rows ensure that a relationship is reported even if both of its tables are empty.
    placeholders = fact_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(foreign_keys))).alias("key_name")
    )
    return (
        key_usage.join(valid_keys, ["key_name", "key"], "full")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy(lit(fact_name).alias("fact_name"), "key_name")
        .agg(
            expr("coalesce(sum(uses), 0) AS fact_rows"),
            expr(
                "coalesce(sum(uses) FILTER (WHERE known IS NULL), 0) AS unmatched_rows"
            ),
            expr("count(known) AS members"),
            expr("count_if(known AND uses IS NULL) AS unused_members"),
            expr("sum(amount) FILTER (WHERE known) AS matched_total"),
        )
    )
