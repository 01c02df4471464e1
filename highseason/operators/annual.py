"""Annual metrics per region, used to build answers, studies and dashboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, isnull, when

from highseason.functions.columns import sum_where
from highseason.functions.months import in_season, in_years
from highseason.functions.ratios import growth_pct, per_tourist, percent
from highseason.operators import panel
from highseason.settings import Settings
from highseason.sources.schemas import ALL_GUESTS


def aggregate_headline_metrics(
    metrics: DataFrame, settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Aggregate report-year and base-year totals per region, along with any `extra_aggs`.

    `has_nights` and `has_international` indicate whether the report year has an all-guests row and an
    international row, and `has_rows` whether it has any rows. Spark prunes aggregates that the caller does not
    use; the caller is responsible for filtering `metrics` to the years it needs.
    """
    is_report_year = in_years(settings.report_year)
    is_base_year = in_years(settings.base_year)
    return metrics.groupBy("region_key").agg(
        *(
            sum_where(is_report_year, name).alias(name)
            for name in ("nights", "nights_intl", "tourists", "spend_meur")
        ),
        *(
            sum_where(is_base_year, name).alias(f"base_{name}")
            for name in ("nights", "tourists", "spend_meur")
        ),
        sum_where(is_report_year & in_season(settings.peak), "nights").alias(
            "peak_nights"
        ),
        bool_or(is_report_year & expr(f"market_key <=> {ALL_GUESTS}")).alias(
            "has_nights"
        ),
        bool_or(is_report_year & isnull("market_key")).alias("has_international"),
        bool_or(is_report_year).alias("has_rows"),
        *extra_aggs,
    )


def headline_ratios() -> dict[str, Column]:
    """Return unrounded column expressions for destination tables, derived from `aggregate_headline_metrics`."""
    return {
        "growth_pct": growth_pct("nights", "base_nights"),
        "peak_share_pct": percent("peak_nights", "nights"),
        "spend_per_tourist_eur": per_tourist(),
        "spend_meur": col("spend_meur").cast("double"),
    }


def compare_months_across_years(
    metrics: DataFrame, base_year: int, current_year: int
) -> DataFrame:
    """Sum nights per region and calendar `month` for two years, as `nights_base` and `nights_current`."""
    return (
        metrics.filter(in_years(base_year, current_year))
        .groupBy("region_key", "month")
        .agg(
            sum_where(in_years(base_year), "nights").alias("nights_base"),
            sum_where(in_years(current_year), "nights").alias("nights_current"),
        )
    )


def complete_years(metrics: DataFrame, settings: Settings) -> DataFrame:
    """Return the year rows with twelve monthly values and positive `year_nights`, adding `peak_share_pct`."""
    year_rows = panel.aggregate_to_year_rows(
        metrics, ["region_key"], "nights"
    ).withColumn("year_nights", panel.total("nights"))
    complete_rows = year_rows.filter(
        (panel.months_with_value("nights") == 12) & (col("year_nights") > 0)
    )
    return complete_rows.withColumn(
        "peak_share_pct",
        percent(panel.total("nights", settings.peak.months), "year_nights"),
    )


def aggregate_international_by_year(metrics: DataFrame) -> DataFrame:
    """Sum `tourists` and `spend_meur` per region and year, with the row count as `month_rows`."""
    return metrics.groupBy("region_key", "year").agg(
        F.sum("tourists").alias("tourists"),
        F.sum("spend_meur").alias("spend_meur"),
        count("*").alias("month_rows"),
    )


def index_to_base_year(annual_totals: DataFrame, base_year: int) -> DataFrame:
    """Add spend per tourist to the output of `aggregate_international_by_year` and index all three metrics (base year = 100)."""
    index_columns = {
        "tourists_index": "tourists",
        "spend_index": "spend_meur",
        "per_tourist_index": "spend_per_tourist_eur",
    }
    is_base_year = col("year") == base_year
    region_window = Window.partitionBy("region_key")
    return annual_totals.withColumn("spend_per_tourist_eur", per_tourist()).withColumns(
        {
            name: percent(
                metric, F.max(when(is_base_year, col(metric))).over(region_window)
            )
            for name, metric in index_columns.items()
        }
    )
