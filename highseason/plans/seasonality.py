"""Detailed analyses of seasonality, growth and recovery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    percentile_approx,
    regr_slope,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from highseason.functions import months
from highseason.functions.columns import sum_where
from highseason.functions.months import MONTHS, from_year, in_season, in_years
from highseason.functions.ratios import (
    growth_pct,
    per_tourist,
    percent,
    ratio,
    ratio_sort_key,
)
from highseason.operators import annual, clustering, panel
from highseason.operators.ordering import numbered
from highseason.settings import DEFAULTS, Settings
from highseason.sources.schemas import REGION_COLUMNS, SERIES_KEYS
from highseason.sources.star import Star, StarSource

_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_RANK_ACCURACY = 1000
# Convergence tolerance: k-means stops when at most this fraction of regions would change cluster.
_SETTLED_SHARE = 0.01


def monthly_nights_crosstab(spark: SparkSession, source: StarSource) -> DataFrame:
    """Pivot each series' overnight stays to one row per year and one column per month."""
    yearly = panel.aggregate_to_year_rows(
        Star.open(spark, source).hotel, SERIES_KEYS, "overnight_stays"
    )
    month_columns = (
        expr(f"overnight_stays[{month - 1}] AS m{month:02d}") for month in MONTHS
    )
    return yearly.select(
        *SERIES_KEYS,
        "year",
        *month_columns,
        panel.total("overnight_stays").alias("year_total"),
    )


def fastest_growing_months(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS, top: int = 3
) -> DataFrame:
    """Return each region's fastest-growing months since the base year, to help target marketing."""
    star = Star.open(spark, source)
    growth_window = Window.partitionBy("region_key").orderBy(
        ratio_sort_key("nights_current", "nights_base").desc(), "month"
    )
    top_months = (
        annual.compare_months_across_years(
            star.all_guest_figures, settings.base_year, settings.report_year
        )
        .filter("nights_base > 0 AND nights_current IS NOT NULL")
        .withColumn("position", row_number().over(growth_window))
        .filter(col("position") <= top)
    )
    return star.with_region(top_months).select(
        *REGION_COLUMNS,
        "position",
        "month",
        months.season_label(settings).alias("season"),
        growth_pct("nights_current", "nights_base").alias("growth_pct"),
    )


def seasonality_trend(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a linear trend to each region's peak share over complete, non-pandemic years.

    A negative slope means that the region is becoming less seasonal.
    """
    star = Star.open(spark, source)
    non_pandemic = star.all_guest_figures.filter(
        from_year(settings.history_from_year) & ~in_years(*settings.pandemic_years)
    )
    trends = (
        annual.complete_years(non_pandemic, settings)
        .groupBy("region_key")
        .agg(
            count("*").cast("int").alias("years_used"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            min_by("peak_share_pct", "year").alias("first_share_pct"),
            max_by("peak_share_pct", "year").alias("last_share_pct"),
            F.round(regr_slope("peak_share_pct", "year"), 6).alias("slope_points"),
        )
    )
    return star.with_region(trends.filter("years_used >= 2")).select(
        *REGION_COLUMNS, *trends.columns[1:]
    )


def seasonal_concentration(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each complete year's seasonality regardless of when it peaks, so that winter resorts are covered.

    `gini` is 0 for twelve equal months and 11/12 if all nights fall in one month.
    """
    star = Star.open(spark, source)
    yearly = annual.complete_years(star.all_guest_figures, settings).withColumn(
        "ascending", sort_array("nights")
    )
    gini_numerator = " + ".join(
        f"{2 * rank - 13} * ascending[{rank - 1}]" for rank in MONTHS
    )
    return star.with_region(yearly).select(
        *REGION_COLUMNS,
        "year",
        expr(f"({gini_numerator}) / (12 * year_nights) AS gini"),
        expr("int(array_position(nights, ascending[11])) AS busiest_month"),
        percent(expr("ascending[11]"), "year_nights").alias("busiest_share_pct"),
    )


def spend_growth_sources(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each region's change in spend since the base year into volume and spend-per-tourist effects.

    Each factor's change is weighted by the other factor's mean over both years, so the effects sum to the total.
    """
    star = Star.open(spark, source)
    both_years = star.international_figures.filter(
        in_years(settings.base_year, settings.report_year)
    )
    totals = both_years.groupBy("region_key").agg(
        *(
            sum_where(in_years(year), name).alias(f"{prefix}{name}")
            for prefix, year in (
                ("base_", settings.base_year),
                ("", settings.report_year),
            )
            for name in ("tourists", "spend_meur")
        )
    )
    avg_spend = ratio("spend_meur", "tourists")
    base_avg_spend = ratio("base_spend_meur", "base_tourists")
    return star.with_region(
        totals.dropna().filter("tourists > 0 AND base_tourists > 0")
    ).select(
        *REGION_COLUMNS,
        expr("double(spend_meur - base_spend_meur) AS change_meur"),
        (expr("tourists - base_tourists") * (avg_spend + base_avg_spend) / 2).alias(
            "from_volume_meur"
        ),
        (expr("tourists + base_tourists") * (avg_spend - base_avg_spend) / 2).alias(
            "from_value_meur"
        ),
    )


def summer_saturation(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag regions where peak nights are falling while off-peak nights are growing in the year in progress.

    Only months with a value in both the report year and the following year are compared.
    """
    star = Star.open(spark, source)
    month_pairs = annual.compare_months_across_years(
        star.all_guest_figures, settings.report_year, settings.report_year + 1
    ).dropna()
    season_filters = {
        "peak": in_season(settings.peak),
        "offpeak": ~in_season(settings.peak),
    }
    changes = month_pairs.groupBy("region_key").agg(
        *(
            count_if(condition).cast("int").alias(f"{season}_months")
            for season, condition in season_filters.items()
        ),
        *(
            growth_pct(
                sum_where(condition, "nights_current"),
                sum_where(condition, "nights_base"),
            ).alias(f"{season}_change_pct")
            for season, condition in season_filters.items()
        ),
    )
    is_saturated = expr(
        "(peak_change_pct < 0 AND offpeak_change_pct > 0) IS TRUE AS saturated"
    )
    return star.with_region(changes).select(
        *REGION_COLUMNS, *changes.columns[1:], is_saturated
    )


def recovery_timing(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each region's lowest rolling 12-month total after the base year, and when it regained the base-year level.

    A window counts only if all twelve calendar months have a value, and is identified by its last month.
    """
    star = Star.open(spark, source)
    monthly = panel.monthly_sums(
        star.all_guest_figures.filter(from_year(settings.base_year)),
        ["region_key"],
        "nights",
    )
    region_window = Window.partitionBy("region_key")
    rolling_window = region_window.orderBy("ordinal").rangeBetween(-11, 0)
    rolling_totals = monthly.withColumn("ordinal", months.month_ordinal()).select(
        "region_key",
        "date_key",
        F.sum("nights").over(rolling_window).alias("span_nights"),
        count("nights").over(rolling_window).alias("span_months"),
    )

    date_key = col("date_key")
    rolling_nights = col("span_nights")
    base_date_key = settings.base_year * 100 + 12
    reference_columns = {
        "base_nights": F.max(when(date_key == base_date_key, rolling_nights)).over(
            region_window
        ),
        "trough": F.min(
            when(date_key > base_date_key, struct(rolling_nights, date_key))
        ).over(region_window),
    }
    recovered_date_key = expr(
        "min(date_key) FILTER (WHERE date_key > trough.date_key AND span_nights >= base_nights)"
    )
    timing = (
        rolling_totals.filter("span_months = 12")
        .withColumns(reference_columns)
        .filter("base_nights > 0 AND trough IS NOT NULL")
        .groupBy("region_key", *reference_columns)
        .agg(recovered_date_key.alias("recovered_date_key"))
    )
    return star.with_region(timing).select(
        *REGION_COLUMNS,
        "base_nights",
        col("trough.date_key").alias("trough_date_key"),
        percent("trough.span_nights", "base_nights").alias("trough_index"),
        "recovered_date_key",
    )


def island_vs_mainland(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each territory's island and mainland regions on size, seasonality, guest mix and spend."""
    star = Star.open(spark, source)
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("nights", "peak_nights", "nights_intl", "tourists", "spend_meur")
    ]
    facts = star.figures.withColumn(
        "peak_nights", when(in_season(settings.peak), col("nights"))
    )
    return (
        facts.groupBy("region_key", "year")
        .agg(*sum_exprs)
        .join(star.members, "region_key")
        .groupBy("territory", "is_island", "year")
        .agg(count("*").alias("region_count"), *sum_exprs)
        .select(
            "territory",
            "is_island",
            "year",
            "region_count",
            "nights",
            percent("peak_nights", "nights").alias("peak_share_pct"),
            percent("nights_intl", "nights").alias("international_share_pct"),
            "tourists",
            per_tourist().alias("spend_per_tourist_eur"),
        )
    )


def approx_peak_share_quantiles(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate peak share percentiles per year, as benchmarks for island and mainland regions."""
    star = Star.open(spark, source)
    shares = annual.complete_years(star.all_guest_figures, settings).join(
        star.members, "region_key"
    )
    percentiles = percentile_approx(
        "peak_share_pct", list(_PERCENTILES.values()), _RANK_ACCURACY
    )
    return shares.groupBy("year", "is_island").agg(
        count("*").alias("region_count"),
        *(percentiles[i].alias(name) for i, name in enumerate(_PERCENTILES)),
    )


def seasonal_shape_clusters(
    spark: SparkSession,
    source: StarSource,
    settings: Settings = DEFAULTS,
    clusters: int = 4,
) -> DataFrame:
    """Cluster regions by their seasonal profile in the report year, to find comparable destinations.

    k-means on the twelve monthly percentages is initialized with equal-sized buckets by peak share, so the
    fit is never worse than those buckets. Cluster 1 is the most seasonal; `distance` is to the cluster's mean.
    """
    star = Star.open(spark, source)
    report_year_df = annual.complete_years(
        star.all_guest_figures.filter(in_years(settings.report_year)), settings
    )
    profiles = report_year_df.join(star.members, "region_key").select(
        "region_key",
        "peak_share_pct",
        transform("nights", lambda nights: percent(nights, "year_nights")).alias(
            "profile"
        ),
    )
    ranked = numbered(profiles, ["peak_share_pct", "region_key"], "rank")
    initial_cluster = expr(f"int((rank - 1) * {clusters} div {max(ranked.count(), 1)})")
    centroids, means = clustering.fit_centroids(
        ranked, "profile", len(MONTHS), initial_cluster, _SETTLED_SHARE
    )

    cluster_order = sorted(
        range(len(means)),
        key=lambda i: -sum(means[i][month - 1] for month in settings.peak.months),
    )
    cluster_index = col("index")
    return ranked.withColumn(
        "index", clustering.nearest_centroid("profile", centroids)
    ).select(
        "region_key",
        "peak_share_pct",
        array_position(lit(cluster_order).cast("array<int>"), cluster_index)
        .cast("int")
        .alias("cluster"),
        clustering.centroid_distances("profile", means)[cluster_index].alias(
            "distance"
        ),
    )
