"""Data quality checks for the stored fact tables: grain, completeness and reconciliation against totals."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    transform,
)

from highseason.functions import months
from highseason.functions.ratios import per_tourist, percent, ratio
from highseason.operators import panel
from highseason.operators.skew import repartition_by_row_count
from highseason.sources.outputs import publish_table
from highseason.sources.schemas import (
    CELL_KEYS,
    HOTEL_MEASURES,
    INTERNATIONAL_MEASURES,
    MARKET_COLUMNS,
    REGION_MONTH_KEYS,
    ROUNDING_TOLERANCE,
    SERIES_KEYS,
)
from highseason.sources.star import Star, StarSource

_MEASURES = {"hotel": HOTEL_MEASURES, "international": INTERNATIONAL_MEASURES}


class _Check(NamedTuple):
    """A check with one value per territory, defined by an input column and an aggregate expression."""

    name: str
    subject: str
    column: str
    aggregate: str = "coalesce(sum({}), 0)"


_CHECKS = [
    *(_Check("rows", fact, f"{fact}_count") for fact in _MEASURES),
    _Check("extent", "first", "first_key", "min({})"),
    _Check("extent", "last", "last_key", "max({})"),
    *(
        _Check("missing", f"{fact}.{name}", f"missing_{name}")
        for fact, names in _MEASURES.items()
        for name in names
    ),
    _Check("max_gap", "overnight_stays", "relative_gap", "max({})"),
]


def run_quality_checks(
    spark: SparkSession,
    source: StarSource,
    output: str | None = None,
    last_years: int = 4,
) -> DataFrame:
    """Run the per-territory checks in one pass over each fact table, and publish the results as `quality_checks`.

    The checks are `rows` per fact table, the hotel date range (`extent`), `missing` values per column, the
    `max_gap` between the two markets' sum and the all-guests total, and `months_in_year` for the latest years.
    """
    star = Star.open(spark, source)
    hotel_df = _aggregate_nights_by_market(star.hotel, *_row_counts("hotel"))
    international_df = star.international.groupBy("region_key").agg(
        *_row_counts("international")
    )
    check_aggs = [
        expr(check.aggregate.format(check.column)).alias(check.column)
        for check in _CHECKS
    ]
    region_years_df = (
        hotel_df.unionByName(international_df, allowMissingColumns=True)
        .selectExpr("*", "date_key AS first_key", "date_key AS last_key")
        .groupBy("region_key", months.year_of().alias("year"))
        .agg(*check_aggs, expr("bit_or(shiftleft(1, date_key % 100)) AS month_bits"))
    )
    territories_df = (
        star.with_region(region_years_df)
        .groupBy("territory", "year")
        .agg(*check_aggs, expr("bit_count(bit_or(month_bits)) AS months"))
        .groupBy("territory")
        .agg(
            *check_aggs,
            expr(
                "collect_list(struct(year, months)) FILTER (WHERE year IS NOT NULL) AS years"
            ),
        )
    )
    results_df = territories_df.select(
        "territory", inline(_build_check_results(last_years))
    )
    return publish_table(
        output,
        "quality_checks",
        results_df.filter("check_name <> 'missing' OR value > 0"),
    )


def market_total_mismatches(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return months where the two markets' sum differs from the published total by more than the rounding tolerance."""
    # Means are fractions, so use their common denominator to keep the comparison exact.
    counts = {
        f"{name}_rows": col(f"{name}_rows").cast("decimal(38,0)")
        for name in MARKET_COLUMNS
    }
    scaled_difference = (
        "domestic_sum * all_guests_rows * international_rows"
        " + international_sum * all_guests_rows * domestic_rows"
        " - all_guests_sum * domestic_rows * international_rows"
    )
    return (
        _aggregate_nights_by_market(Star.open(spark, source).hotel)
        .withColumns(counts)
        .selectExpr(
            "*",
            f"{scaled_difference} AS numerator",
            f"{' * '.join(counts)} AS denominator",
        )
        .filter(f"abs(numerator) > {ROUNDING_TOLERANCE} * denominator")
        .withColumn("difference", ratio("numerator", "denominator"))
        .select(*REGION_MONTH_KEYS, *MARKET_COLUMNS, "difference", "relative_gap")
    )


def check_published_averages(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compare, per region and year, the published spend per tourist with spend divided by tourists."""
    is_valid = "tourists > 0 AND spend_meur > 0 AND spend_per_tourist_eur IS NOT NULL"
    published_avg = col("spend_per_tourist_eur")
    total_tourists = F.sum("tourists")
    valid_df = (
        Star.open(spark, source)
        .international.filter(is_valid)
        .withColumn("agreement", published_avg / per_tourist())
    )
    return valid_df.groupBy("region_key", months.year_of().alias("year")).agg(
        count("*").alias("rows_used"),
        per_tourist(F.sum("spend_meur"), total_tourists).alias("recomputed_eur"),
        ratio(F.sum(published_avg * col("tourists")), total_tourists).alias(
            "published_weighted_eur"
        ),
        avg(published_avg).alias("published_plain_eur"),
        F.max("agreement").alias("max_ratio"),
        F.min("agreement").alias("min_ratio"),
    )


def find_repeated_fact_keys(spark: SparkSession, source: StarSource) -> DataFrame:
    """Find duplicate keys, which are double-counted in sums. `versions` is 1 for exact duplicates.

    The international fact table has no market dimension and is reported with `market_key` 0.
    """
    star = Star.open(spark, source)

    def find_duplicate_keys(fact_name: str, fact_df: DataFrame) -> DataFrame:
        versions_df = (
            repartition_by_row_count(fact_df, REGION_MONTH_KEYS, fact_df.count())
            .groupBy(*CELL_KEYS, *_MEASURES[fact_name])
            .count()
        )
        key_counts_df = versions_df.groupBy(*CELL_KEYS).agg(
            F.sum("count").alias("row_count"), count("*").alias("versions")
        )
        return key_counts_df.filter("row_count > 1").select(
            lit(fact_name).alias("fact_name"), "*"
        )

    international_df = star.international.withColumn("market_key", lit(0))
    return find_duplicate_keys("hotel", star.hotel).union(
        find_duplicate_keys("international", international_df)
    )


def series_coverage(spark: SparkSession, source: StarSource) -> DataFrame:
    """Profile each hotel series: its date range, gaps, and counts of null and zero months."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("date_key")
    gap_months = (
        months.month_ordinal() - lag(months.month_ordinal()).over(series_window) - 1
    )
    return (
        panel.monthly_sums(
            Star.open(spark, source).hotel, SERIES_KEYS, "overnight_stays"
        )
        .withColumn("gap", coalesce(gap_months, lit(0)))
        .groupBy(*SERIES_KEYS)
        .agg(
            expr("min(date_key) AS first_date_key"),
            expr("max(date_key) AS last_date_key"),
            expr("int(count(*)) AS months_present"),
            expr("int(sum(gap)) AS months_missing"),
            expr("max(gap) AS longest_gap"),
            expr("int(count_if(overnight_stays IS NULL)) AS null_months"),
            expr("int(count_if(overnight_stays = 0)) AS zero_months"),
        )
    )


def total_coverage(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute the share of each published total covered by its member regions per year, and flag totals they exceed."""
    star = Star.open(spark, source)
    yearly_df = star.all_guest_figures.groupBy("region_key", "year").agg(
        F.sum("nights").alias("nights")
    )
    membership_df = star.members.selectExpr(
        "total_key",
        "stack(2, region_key, true, total_key, false) AS (region_key, is_member)",
    ).distinct()
    return (
        yearly_df.join(membership_df, "region_key")
        .groupBy("total_key", "year")
        .agg(
            count_if("is_member").alias("members"),
            expr("sum(nights) FILTER (WHERE is_member) AS member_nights"),
            expr("sum(nights) FILTER (WHERE NOT is_member) AS total_nights"),
        )
        .filter("members > 0")
        .select(
            "*",
            expr("total_nights - member_nights AS remainder"),
            percent("member_nights", "total_nights").alias("covered_pct"),
            expr("(member_nights > total_nights) IS TRUE AS exceeds_total"),
        )
    )


def _aggregate_nights_by_market(hotel_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pivot nights by market per region and month, and compute how far the markets' sum differs from the total.

    Rows with duplicate keys are averaged so that a month loaded twice is not also reported as a mismatch.
    """
    market_aggs = [
        expr(
            f"{agg_func}(overnight_stays) FILTER (WHERE market_key = {key}) AS {name}_{suffix}"
        )
        for name, key in MARKET_COLUMNS.items()
        for agg_func, suffix in (("sum", "sum"), ("count", "rows"))
    ]
    return (
        hotel_df.groupBy(*REGION_MONTH_KEYS)
        .agg(*market_aggs, *extra_aggs)
        .selectExpr(
            "*",
            *(
                f"try_divide({name}_sum, {name}_rows) AS {name}"
                for name in MARKET_COLUMNS
            ),
        )
        .selectExpr("*", "domestic + international - all_guests AS difference")
        .selectExpr(
            "*",
            "if(all_guests > 0, abs(difference) / all_guests, NULL) AS relative_gap",
        )
    )


def _row_counts(fact_name: str) -> list[Column]:
    """Return aggregate expressions for a fact table's row count and the null count of each measure."""
    null_counts = (
        expr(f"count_if({name} IS NULL) AS missing_{name}")
        for name in _MEASURES[fact_name]
    )
    return [expr(f"count(*) AS {fact_name}_count"), *null_counts]


def _build_check_results(last_years: int) -> Column:
    """Build an array of check result structs from a territory's aggregates."""

    def build_result(name: str, subject: Column, value: Column) -> Column:
        return struct(lit(name), subject, value).cast(
            "struct<check_name: string, subject: string, value: double>"
        )

    latest_years = F.slice(sort_array("years", asc=False), 1, last_years)
    return concat(
        array(
            *(
                build_result(check.name, lit(check.subject), col(check.column))
                for check in _CHECKS
            )
        ),
        transform(
            latest_years,
            lambda entry: build_result(
                "months_in_year", entry["year"], entry["months"]
            ),
        ),
    )
