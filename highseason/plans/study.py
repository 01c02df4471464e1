"""The destination study: seven analyses and their findings. Uses exact half-even rounding."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from highseason.functions import ratios
from highseason.functions.columns import sum_where
from highseason.functions.months import in_season, in_years
from highseason.functions.ratios import MILLION, growth_pct, percent, ratio_sort_key
from highseason.operators import annual, panel
from highseason.operators.ordering import league_table
from highseason.operators.skew import join_related_region
from highseason.session import run_concurrently
from highseason.settings import DEFAULTS, Settings
from highseason.sources.outputs import Output, Version
from highseason.sources.schemas import (
    ALL_GUESTS,
    DOMESTIC,
    HOTEL_MEASURES,
    INTERNATIONAL,
    REGION_COLUMNS,
)
from highseason.sources.star import Star, StarSource

_rounded_ratio = partial(ratios.rounded_ratio, half_even=True)
_rounded_percent = partial(ratios.rounded_percent, half_even=True)


def region_context(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return report-year headline metrics per region, largest first, including regions in only one fact table."""
    star = Star.open(spark, source)
    totals = annual.aggregate_headline_metrics(
        star.figures.filter(in_years(settings.report_year)), settings
    )
    regions_with_data = totals.filter("has_nights OR has_international")
    metrics = join_related_region(
        regions_with_data, star.regions, "total_key", total_nights="nights"
    ).select(
        *REGION_COLUMNS,
        "nights",
        _rounded_ratio("nights", MILLION, 1).alias("hotel_nights_m"),
        _rounded_ratio("tourists", MILLION, 1).alias("intl_tourists_m"),
        _rounded_ratio("spend_meur", 1000, 1).alias("intl_spend_bn_eur"),
        _rounded_percent("nights", "total_nights").alias("share_nights_pct"),
    )
    return league_table(metrics, "nights", star.regions).drop("nights")


def seasonal_profile(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute each month's share of annual nights. `months_in_year` shows which years are complete."""
    star = Star.open(spark, source)
    yearly = panel.aggregate_to_year_rows(
        star.all_guest_figures, ["region_key"], "nights"
    )
    enriched = star.with_region(yearly).withColumn("year_nights", panel.total("nights"))
    return panel.explode_to_month_rows(enriched, "nights").select(
        *REGION_COLUMNS,
        "year",
        "month",
        "nights",
        percent("nights", "year_nights").alias("share_pct"),
        panel.months_present().alias("months_in_year"),
    )


def peak_share_ranking(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank regions within each territory and year by their unrounded peak season share of nights."""
    star = Star.open(spark, source)
    yearly = star.all_guest_figures.groupBy("region_key", "year").agg(
        sum_where(in_season(settings.peak), "nights").alias("peak_nights"),
        F.sum("nights").alias("nights"),
    )
    enriched = star.with_region(yearly).select(
        *REGION_COLUMNS, "year", "peak_nights", "nights"
    )
    ranked = league_table(
        enriched, ratio_sort_key("peak_nights", "nights"), star.regions, per=["year"]
    )
    return ranked.select(
        *REGION_COLUMNS,
        "year",
        _rounded_percent("peak_nights", "nights").alias("peak_share_pct"),
        "position",
    )


def recovery_matrix(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Index nights in three comparison years to the base year, strongest recovery first.

    The comparison years are the year after the base year, the first of the recent years and the report year.
    """
    star = Star.open(spark, source)
    base_year = settings.base_year
    comparison_years = sorted(
        {base_year + 1, settings.recent_years[0], settings.report_year}
    )
    totals = (
        star.all_guest_figures.filter(in_years(*settings.recovery_years))
        .groupBy("region_key")
        .agg(
            *(
                sum_where(col("year") == year, "nights").alias(f"nights_{year}")
                for year in (base_year, *comparison_years)
            )
        )
    )
    indices = (
        _rounded_percent(f"nights_{year}", f"nights_{base_year}").alias(f"index_{year}")
        for year in comparison_years
    )
    return league_table(
        star.with_region(totals).select(*REGION_COLUMNS, *indices),
        f"index_{comparison_years[-1]}",
        star.regions,
    )


def peak_vs_offpeak_growth(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute growth in nights since the base year separately for peak and off-peak months."""
    star = Star.open(spark, source)
    season_filters = {
        "peak": in_season(settings.peak),
        "offpeak": ~in_season(settings.peak),
    }
    year_filters = {
        "base": in_years(settings.base_year),
        "current": in_years(settings.report_year),
    }
    conditions = {
        f"{season}_{year}": season_filters[season] & year_filters[year]
        for season in season_filters
        for year in year_filters
    }
    totals = (
        star.all_guest_figures.filter(year_filters["base"] | year_filters["current"])
        .groupBy("region_key")
        .agg(
            *(
                sum_where(condition, "nights").alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    growth_columns = (
        growth_pct(f"{season}_current", f"{season}_base").alias(f"{season}_growth_pct")
        for season in season_filters
    )
    return star.with_region(totals).select(
        *REGION_COLUMNS, *conditions, *growth_columns
    )


def value_volume_index(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report annual tourists, spend and spend per tourist through the report year, as absolute values and indices."""
    star = Star.open(spark, source)
    output_years = range(settings.international_from_year, settings.report_year + 1)
    yearly = annual.aggregate_international_by_year(
        star.international_figures.filter(in_years(settings.base_year, *output_years))
    )
    indexed = annual.index_to_base_year(yearly, settings.base_year).filter(
        col("year") >= output_years.start
    )
    return star.with_region(indexed).select(
        *REGION_COLUMNS,
        "year",
        "tourists",
        col("spend_meur").cast("double"),
        "spend_per_tourist_eur",
        "tourists_index",
        "spend_index",
        "per_tourist_index",
    )


def market_mix(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank regions by their international share of nights, with each market's average length of stay.

    The share's denominator is the sum of both markets, not the published total for all guests.
    """
    star = Star.open(spark, source)
    markets = {"international": INTERNATIONAL, "domestic": DOMESTIC}
    market_key = col("market_key")
    totals = (
        star.hotel.filter(in_years(settings.report_year) & (market_key != ALL_GUESTS))
        .groupBy("region_key")
        .agg(
            F.sum("overnight_stays").alias("both_markets"),
            *(
                sum_where(market_key == key, measure).alias(f"{name}_{measure}")
                for name, key in markets.items()
                for measure in HOTEL_MEASURES
            ),
        )
    )
    metrics = star.with_region(totals).select(
        *REGION_COLUMNS,
        _rounded_percent("international_overnight_stays", "both_markets").alias(
            "international_share_pct"
        ),
        *(
            _rounded_ratio(f"{name}_overnight_stays", f"{name}_travellers", 2).alias(
                f"avg_nights_{name}"
            )
            for name in markets
        ),
    )
    return league_table(metrics, "international_share_pct", star.regions)


def destination_study(
    spark: SparkSession,
    source: StarSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    focus: int | None = None,
) -> DataFrame:
    """Publish the seven analyses and a `findings` table with one row per region; return the findings.

    If `focus` is a region key, the analyses are limited to its territory and the findings to that region.
    """
    star = Star.open(spark, source).around(focus)
    analyses = {
        "region_context": partial(region_context, spark, star, settings),
        "seasonal_profile": partial(seasonal_profile, spark, star),
        "peak_share_ranking": partial(peak_share_ranking, spark, star, settings),
        "recovery_matrix": partial(recovery_matrix, spark, star, settings),
        "peak_vs_offpeak_growth": partial(
            peak_vs_offpeak_growth, spark, star, settings
        ),
        "value_volume_index": partial(value_volume_index, spark, star, settings),
        "market_mix": partial(market_mix, spark, star, settings),
    }
    with Output(spark, output).publishing() as draft:
        draft.write_all(dict(zip(analyses, run_concurrently(spark, analyses.values()))))
        findings = _build_findings(draft, settings.report_year)
        draft.write(
            "findings",
            findings if focus is None else findings.filter(col("region_key") == focus),
        )
    return draft.read("findings")


def _build_findings(study: Version, year: int) -> DataFrame:
    in_year = col("year") == year
    analysis_dfs = [
        study.read("region_context").select(
            *REGION_COLUMNS, "hotel_nights_m", "share_nights_pct"
        ),
        study.read("peak_share_ranking")
        .filter(in_year)
        .select("region_key", "peak_share_pct"),
        study.read("recovery_matrix").select("region_key", f"index_{year}"),
        study.read("peak_vs_offpeak_growth").select(
            "region_key", "peak_growth_pct", "offpeak_growth_pct"
        ),
        study.read("value_volume_index")
        .filter(in_year)
        .select("region_key", "tourists_index", "spend_index"),
        study.read("market_mix").select("region_key", "international_share_pct"),
    ]
    return reduce(partial(DataFrame.join, on="region_key", how="left"), analysis_dfs)
