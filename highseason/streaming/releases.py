"""Streaming tables maintained from the feed of new and revised hotel figures.

Releases can arrive out of order and arbitrarily late, so there is no watermark. Tables that need only
the latest release hold it in Spark's aggregation state: one release per cell, however many arrive.
Tables that count releases store them in a deduplicated table and re-aggregate the partitions affected
by each batch; unlike a streaming `dropDuplicates`, this deduplicates redeliveries before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, unix_micros, when

from highseason.functions import months
from highseason.functions.columns import first_match
from highseason.functions.months import MONTHS
from highseason.functions.ratios import growth_pct, percent
from highseason.operators import panel
from highseason.operators.revisions import parts_in, release
from highseason.settings import DEFAULTS, Settings
from highseason.sources.outputs import Draft
from highseason.sources.schemas import (
    ALL_GUESTS,
    CELL_KEYS,
    HOTEL_MEASURES,
    MARKET_COLUMNS,
    REGION_COLUMNS,
    REGION_MONTH_KEYS,
    ROUNDING_TOLERANCE,
)
from highseason.sources.star import Star
from highseason.sources.tables import Source, Tables, read_table
from highseason.streaming.runner import (
    AVAILABLE_NOW,
    PARTITION_COLUMN,
    TriggerConfig,
    run_stream,
    upsert_stream,
    get_partition_key,
)

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 24 * 60 * 60 * _MICROS_PER_SECOND


def stream_current_figures(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `current_figures`: each cell's latest release and its change in nights since the first release."""

    def aggregate(releases: DataFrame) -> DataFrame:
        cells = releases.groupBy(*CELL_KEYS).agg(
            F.max(release(*HOTEL_MEASURES)).alias("current"),
            count("*").alias("versions"),
            F.min(release("overnight_stays"))["overnight_stays"].alias("first_nights"),
        )
        current_columns = (
            f"current.{name}" for name in ("release_id", *HOTEL_MEASURES)
        )
        revision_pct = growth_pct("current.overnight_stays", "first_nights").alias(
            "revision_pct"
        )
        return cells.select(
            *CELL_KEYS, *current_columns, "versions", "first_nights", revision_pct
        )

    return _deduplicate_and_aggregate(
        "current_figures",
        _read_release_stream(spark, source, pace),
        "region_key",
        "date_key",
        aggregate,
        output,
        pace,
    )


def stream_release_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `release_activity`: release counts and arrival delays per territory and UTC publication date.

    A release is late if it was first received more than a day after it was published.
    """

    def aggregate(releases: DataFrame) -> DataFrame:
        with_delay = releases.withColumn(
            "delay", unix_micros("received_at") - unix_micros("published_at")
        )
        return with_delay.groupBy("territory", "published_on", "published_month").agg(
            count("*").alias("releases"),
            expr(f"count_if(delay > {_MICROS_PER_DAY}) AS late_releases"),
            expr(f"max(delay) div {_MICROS_PER_SECOND} AS max_delay_seconds"),
            F.max("date_key").alias("latest_date_key"),
        )

    def add_grouping_columns(batch: DataFrame) -> DataFrame:
        published_on = expr(
            f"date_from_unix_date(int(floor(unix_micros(published_at) / {_MICROS_PER_DAY})))"
        )
        with_territory = batch.join(
            read_table(spark, source, "regions").select("region_key", "territory"),
            "region_key",
        )
        return with_territory.withColumns(
            {
                "published_on": published_on,
                "published_month": months.key_of_date(published_on),
            }
        )

    stream = _read_release_stream(spark, source, pace)
    activity = _deduplicate_and_aggregate(
        "release_activity",
        stream,
        "territory",
        "published_month",
        aggregate,
        output,
        pace,
        add_grouping_columns,
    )
    return activity.drop("published_month")


def stream_market_reconciliation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `market_reconciliation`: whether each month's latest figures for both markets sum to all guests."""
    latest_nights = {
        name: _latest_release_where(f"market_key = {key}")["overnight_stays"]
        for name, key in MARKET_COLUMNS.items()
    }
    gap = expr("abs(domestic + international - all_guests)")
    status = first_match(
        {"incomplete": gap.isNull(), "ok": gap <= ROUNDING_TOLERANCE}
    ).otherwise("mismatch")
    reconciliation = (
        _read_release_stream(spark, source, pace)
        .groupBy(*REGION_MONTH_KEYS)
        .agg(*(nights.alias(name) for name, nights in latest_nights.items()))
        .withColumns(
            {
                "status": status,
                "relative_gap": when(col("all_guests") > 0, gap / col("all_guests")),
            }
        )
    )
    return upsert_stream(
        "market_reconciliation", reconciliation, REGION_MONTH_KEYS, output, pace
    )


def stream_year_to_date(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain `year_to_date`: each region's nights and peak share in the years that have releases.

    A month's latest release overrides its stored figure; months without a release use the stored figure.
    """
    keys = ["year", "region_key"]
    latest_releases = (
        _read_all_guests_stream(spark, source, pace)
        .groupBy(months.year_of().alias("year"), "region_key")
        .agg(
            array(
                *(
                    _latest_release_where(f"date_key % 100 = {month}")
                    for month in MONTHS
                )
            ).alias("releases")
        )
    )

    def merge_with_history(updates: DataFrame, years: list[int]) -> DataFrame:
        history = Star.open(spark, source).all_guest_figures.filter(
            months.in_years(*years)
        )
        by_month = "transform(releases, (latest, slot) -> if(latest IS NULL, nights[slot], latest.overnight_stays))"
        nights = panel.total("by_month")
        peak_nights = panel.total("by_month", settings.peak.months)
        return (
            updates.join(
                panel.aggregate_to_year_rows(history, ["region_key"], "nights"),
                keys,
                "left",
            )
            .withColumn("by_month", expr(by_month))
            .select(
                "region_key",
                "year",
                panel.months_with_value("releases").alias("released_months"),
                panel.months_with_value("by_month").alias("months"),
                nights.alias("nights"),
                percent(peak_nights, nights).alias("peak_share_pct"),
            )
        )

    return upsert_stream(
        "year_to_date", latest_releases, keys, output, pace, merge_with_history
    )


def stream_decline_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain `open_alerts`: released months with a year-over-year decline in nights. A revision can clear an alert."""
    latest_nights = F.max(release("overnight_stays"))["overnight_stays"].alias("nights")
    latest_releases = (
        _read_all_guests_stream(spark, source, pace)
        .groupBy(*REGION_MONTH_KEYS)
        .agg(latest_nights)
    )

    def compare_to_prior_year(updates: DataFrame, date_keys: list[int]) -> DataFrame:
        star = Star.open(spark, source)
        prior_year = (
            star.all_guest_figures.filter(
                col("date_key").isin([key - 100 for key in date_keys])
            )
            .groupBy((col("date_key") + 100).alias("date_key"), "region_key")
            .agg(F.sum("nights").alias("nights_prior_year"))
        )
        return star.with_region(
            updates.join(prior_year, list(REGION_MONTH_KEYS), "left")
        ).select(
            *REGION_COLUMNS,
            "date_key",
            "nights",
            "nights_prior_year",
            growth_pct("nights", "nights_prior_year").alias("yoy_pct"),
            months.in_season(settings.peak, months.month_of()).alias("is_peak"),
        )

    is_declining = "nights_prior_year > 0 AND nights < nights_prior_year"
    return upsert_stream(
        "open_alerts",
        latest_releases,
        REGION_MONTH_KEYS,
        output,
        pace,
        compare_to_prior_year,
        keep=is_declining,
    )


def _read_release_stream(
    spark: SparkSession, source: Source, pace: TriggerConfig
) -> DataFrame:
    return Tables(spark, source).stream("hotel_releases", pace.files_per_batch)


def _read_all_guests_stream(
    spark: SparkSession, source: Source, pace: TriggerConfig
) -> DataFrame:
    return _read_release_stream(spark, source, pace).filter(
        f"market_key = {ALL_GUESTS}"
    )


def _latest_release_where(condition: str) -> Column:
    return F.max(when(expr(condition), release("overnight_stays")))


def _deduplicate_and_aggregate(
    table: str,
    stream: DataFrame,
    bucket_column: str,
    period_column: str,
    aggregate: Callable[[DataFrame], DataFrame],
    output: str | None,
    pace: TriggerConfig,
    preprocess: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    """Deduplicate releases, keeping the earliest `received_at`, and re-aggregate the partitions each batch affects."""
    releases_table = f"{table}_releases"

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        partition_key = get_partition_key(draft, bucket_column, period_column)
        releases = preprocess(batch).select("*", partition_key)
        affected_partitions = parts_in(releases, PARTITION_COLUMN)
        if releases_table in draft:
            releases = releases.unionByName(
                draft.read(releases_table, affected_partitions)
            )
        deduplicated = releases.groupBy(releases.drop("received_at").columns).agg(
            F.min("received_at").alias("received_at")
        )
        draft.write_parts(
            releases_table, deduplicated, affected_partitions, PARTITION_COLUMN
        )
        draft.write_parts(
            table,
            aggregate(draft.read(releases_table, affected_partitions)).select(
                "*", partition_key
            ),
            affected_partitions,
            PARTITION_COLUMN,
        )

    return run_stream(table, stream, process_batch, output, pace)
