"""Profile and validate the statistics offices' files, cells and labels before loading."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    when,
    xxhash64,
)

from highseason.functions import cells, delimited, months
from highseason.functions.columns import recode, sum_where
from highseason.operators import exports
from highseason.operators.skew import repartition_by_row_count
from highseason.session import cached
from highseason.sources import downloads
from highseason.sources.layouts import COMMON_HEADERS, HEADERS, HOTELS
from highseason.sources.lines import profile_encoding, read_numbered_lines
from highseason.sources.outputs import Output
from highseason.sources.tables import Source, read_exports, read_table

# Sketches of 2^14 hashes count exactly up to that size, and beyond it with a standard error of 0.8%.
_SKETCH_BITS = 14
# A large territory has sketches from many input splits, so they are merged in two stages.
_SKETCHES_PER_MERGE = 1000


def detect_file_encodings(spark: SparkSession, source: Source) -> DataFrame:
    """Detect the encoding of each download so that accented labels are not silently corrupted."""
    return profile_encoding(read_table(spark, source, "export_files")).selectExpr(
        "file_id",
        "if(is_utf8, 'UTF-8', 'ISO-8859-1') AS encoding",
        "is_utf8 AND is_marked AS has_bom",
        "length AS byte_count",
        "if(is_utf8, length - wide_bytes + wide_chars - int(is_marked), length) AS char_count",
        "if(is_utf8, wide_chars - int(is_marked), wide_bytes) AS non_ascii_count",
    )


def validate_export_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate each download's header against its survey layout, and count lines with too few or too many cells.

    Files and lines that a load would reject are published as `rejects`, with the reason.
    """
    files_df = read_table(spark, source, "export_files")
    count_conditions = {
        "data_lines": "true",
        "short_lines": "size(cells) < width",
        "long_lines": "size(cells) > width",
    }
    reject_record = when(isnotnull("reason"), struct(*downloads.REJECT_COLUMNS)).alias(
        "rejected"
    )
    header = when(col("is_first"), col("header")).alias("header")
    # Aggregate in a single pass to one row per header, one per reject, and one for each file's remaining lines.
    line_counts_df = (
        downloads.validate_lines(files_df)
        .groupBy("file_id", "missing", header, reject_record)
        .agg(
            *(
                expr(f"count_if(NOT is_first AND {condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    with Output(spark, output).publishing() as draft:
        line_counts_df = draft.stage("tallies", line_counts_df)
        draft.write(
            "rejects",
            line_counts_df.filter("rejected IS NOT NULL").select("rejected.*"),
        )

    file_summary_df = line_counts_df.groupBy("file_id").agg(
        transform(
            F.max("header"), lambda name: coalesce(recode(name, COMMON_HEADERS), name)
        ).alias("header"),
        F.max("missing").alias("missing_count"),
        (F.max("missing") == 0).alias("accepted"),
        *(F.sum(name).alias(name) for name in count_conditions),
    )
    latest_df = downloads.get_latest_file_ids(files_df).withColumn(
        "is_latest", lit(True)
    )
    return file_summary_df.join(latest_df, "file_id", "left").fillna(
        {"is_latest": False}
    )


def read_export_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read the downloads of all surveys, including superseded files, into one typed table of observations."""
    lines_df = downloads.read_lines(read_table(spark, source, "export_files")).filter(
        "reason IS NULL"
    )
    label_cols = ("region_label", "province_label", "data_type", "metric", "residence")
    return lines_df.withColumn("date_key", cells.parse_period("periodo")).select(
        "file_id",
        "line_no",
        "survey",
        *(cells.trim(label_col).alias(label_col) for label_col in label_cols),
        col("periodo").alias("period_text"),
        months.first_day().alias("period_start"),
        cells.parse_number("total").alias("value"),
    )


def read_any_export(spark: SparkSession, source: Source) -> DataFrame:
    """Read every download with period and value columns, regardless of survey, keeping all its label columns.

    `labels` lists a line's other cells with their header names, deduplicated by name. Lines with too many
    cells are dropped. Plain files may be located anywhere under `downloads`.
    """

    def get_cell(name: Column | str) -> Column:
        return nullif(get("cells", array_position("header", name) - 1), lit(""))

    def build_label_struct(name: Column) -> Column:
        return struct(name.alias("name"), cells.trim(get_cell(name)).alias("label"))

    def filter_by_required_headers(files_df: DataFrame) -> DataFrame:
        return downloads.with_header(files_df).filter(
            size(array_except(required_headers, "header")) == 0
        )

    required_headers, (period, raw_value) = lit([*COMMON_HEADERS]), map(
        get_cell, COMMON_HEADERS
    )
    return (
        read_numbered_lines(
            read_table(spark, source, "export_files"), filter_by_required_headers
        )
        .withColumn("cells", delimited.split_cells(col("line")))
        .filter("line_no > 1 AND size(cells) <= size(header)")
        .withColumn("date_key", cells.parse_period(period))
        .select(
            "file_id",
            "line_no",
            transform(
                array_except("header", required_headers), build_label_struct
            ).alias("labels"),
            period.alias("period_text"),
            months.first_day().alias("period_start"),
            cells.parse_number(raw_value).alias("value"),
        )
    )


def parse_locale_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each distinct raw value in the exports and classify it as numeric, withheld or invalid."""
    parsed_df = _distinct_cells(spark, source, "total").withColumn(
        "value", cells.parse_number("total")
    )
    status = cells.number_status("total", col("value"))
    return parsed_df.select(
        col("total").alias("raw_text"), "row_count", status.alias("status"), "value"
    )


def parse_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each distinct period code in the exports into its grain, start date and month key."""
    periods_df = _distinct_cells(spark, source, "periodo").withColumn(
        "date_key", cells.parse_period("periodo")
    )
    return periods_df.select(
        col("periodo").alias("raw_text"),
        "row_count",
        cells.period_grain("periodo", col("date_key")).alias("grain"),
        months.first_day().alias("period_start"),
        "date_key",
    )


def map_region_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Map each territory's labels to region keys. Unmatched labels get a null key and would be dropped by a load."""
    export_labels_df = _distinct_cells(spark, source, "territory", "region_label")
    lookup_df = read_table(spark, source, "region_labels").withColumnRenamed(
        "raw_label", "clean_label"
    )
    return (
        export_labels_df.withColumn("clean_label", cells.strip_code("region_label"))
        .join(lookup_df, ["territory", "clean_label"], "left")
        .select("territory", "region_label", "row_count", "clean_label", "region_key")
    )


def suggest_region_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest `region_labels` entries for unmatched labels that differ from a known one only in case, accents or spacing.

    Labels that match multiple regions in their territory are excluded. `row_count` is the number
    of export rows that the new entry would recover.
    """

    def normalize_label(label_col: str) -> Column:
        return collate(cells.squeeze(label_col), "UNICODE_CI_AI").alias("loose_label")

    unambiguous_df = (
        read_table(spark, source, "region_labels")
        .groupBy("territory", normalize_label("raw_label"))
        .agg(
            F.min("raw_label").alias("similar_to"),
            F.min("region_key").alias("region_key"),
            F.max("region_key").alias("last_key"),
        )
        .filter("region_key = last_key")
    )
    unmatched_df = (
        map_region_labels(spark, source)
        .filter("region_key IS NULL")
        .groupBy("territory", col("clean_label").alias("raw_label"))
        .agg(F.sum("row_count").alias("row_count"))
    )
    suggestions_df = unmatched_df.select("*", normalize_label("raw_label")).join(
        unambiguous_df, ["territory", "loose_label"]
    )
    return suggestions_df.select(
        "territory", "raw_label", "region_key", "similar_to", "row_count"
    )


def find_coarse_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Find the series and years in the hotel export that have quarterly or annual rows.

    A load assigns these values to the first month of the period, which distorts every monthly analysis.
    `overlapping_months` counts the months covered by more than one grain, which are double-counted.
    """
    export_df, labels_df = (
        read_table(spark, source, name) for name in ("hotel_export", "region_labels")
    )
    fact_df = exports.select_fact_rows(
        export_df.filter("province_label IS NULL"), labels_df, HOTELS
    )
    months_per_grain = {"month": 1, "quarter": 3, "year": 12}
    # For each grain, build a bitmask of the months that its rows cover.
    bitmask_exprs = [
        f"bit_or(if(grain = '{grain}', shiftleft({2**month_count - 1}, date_key % 100), 0)) AS by_{grain}"
        for grain, month_count in months_per_grain.items()
    ]
    count_exprs = [
        f"count_if(grain = '{grain}') AS {grain}_rows" for grain in months_per_grain
    ]
    overlap = expr(
        "bit_count((by_month & by_quarter) | (by_year & (by_month | by_quarter)))"
    )
    return (
        fact_df.withColumn("grain", cells.period_grain("periodo", col("date_key")))
        .groupBy("region_key", "market_key", "measure", months.year_of().alias("year"))
        .agg(*map(expr, count_exprs + bitmask_exprs))
        .filter("quarter_rows + year_rows > 0")
        .withColumn("overlapping_months", overlap)
        .drop(*(f"by_{grain}" for grain in months_per_grain))
    )


def quarantine_export_rows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count all raw rows by territory, survey and load outcome.

    Invalid rows are published unchanged as `quarantine`, with the rejection reason as their `outcome`.
    """
    labels_df = read_table(spark, source, "region_labels")
    outcomes_df = _union_surveys(
        {
            survey: exports.with_outcome(export_df, labels_df, survey)
            for survey, export_df in read_exports(spark, source).items()
        }
    )
    # Cache so the exports are parsed only once. Rows that are not rejected keep only the grouping columns.
    group_cols = ["territory", "survey", "outcome"]
    rejected_cells = when(
        col("outcome").isin(*exports.REJECTION_REASONS.values()),
        struct(*downloads.EXPORT_COLUMNS),
    )
    with Output(spark, output).publishing() as draft, cached(
        outcomes_df.select(*group_cols, rejected_cells.alias("cells"))
    ) as cached_df:
        draft.write(
            "row_outcomes",
            cached_df.groupBy(*group_cols).agg(count("*").alias("row_count")),
        )
        draft.write(
            "quarantine",
            cached_df.filter("cells IS NOT NULL").select(*group_cols, "cells.*"),
        )
    return draft.read("row_outcomes")


def reconcile_provinces(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile province sums with region totals in the hotel export, since a load drops the province rows."""
    export_df, labels_df = (
        read_table(spark, source, name) for name in ("hotel_export", "region_labels")
    )
    group_cols = ["region_key", "date_key", "market_key", "measure"]
    cleaned_df = export_df.withColumn("province", cells.trim("province_label")).filter(
        "province IS DISTINCT FROM ''"
    )
    is_province = isnotnull("province")
    value = col("value")
    totals_df = (
        repartition_by_row_count(
            exports.select_fact_rows(cleaned_df, labels_df, HOTELS),
            group_cols,
            export_df.count(),
        )
        .groupBy(*group_cols)
        .agg(
            count_distinct("province").alias("provinces"),
            count_if(is_province & value.isNull()).alias("missing_values"),
            sum_where(is_province, value).alias("province_sum"),
            sum_where(~is_province, value).alias("region_value"),
        )
    )
    difference = expr("CAST(province_sum - region_value AS decimal(30,8))")
    return totals_df.filter("provinces > 0").withColumn("difference", difference)


def approx_export_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each territory's exports in one pass: exact row counts and approximate distinct labels, periods and cells.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the estimates.
    """
    hashes_by_survey = {}
    for survey, export_df in read_exports(spark, source).items():
        key_cols = [name for name in HEADERS[survey] if name != "total"]
        hashes_by_survey[survey] = export_df.select(
            "territory",
            when(isnotnull("region_label"), xxhash64("region_label")).alias(
                "distinct_labels"
            ),
            when(isnotnull("periodo"), xxhash64("periodo")).alias("distinct_periods"),
            # xxhash64 skips nulls, so add null flags to distinguish the same value in different columns.
            xxhash64(*key_cols, *map(isnull, key_cols)).alias("distinct_cells"),
        )
    sketch_cols = ("distinct_labels", "distinct_periods", "distinct_cells")
    return (
        _union_surveys(hashes_by_survey)
        .groupBy(
            "territory", "survey", floor(spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        .agg(
            count("*").alias("rows"),
            *(theta_sketch_agg(name, _SKETCH_BITS).alias(name) for name in sketch_cols),
        )
        .groupBy("territory", "survey")
        .agg(
            F.sum("rows").alias("row_count"),
            *(
                theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
                for name in sketch_cols
            ),
        )
    )


def _union_surveys(dfs_by_survey: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.withColumn("survey", lit(survey)) for survey, df in dfs_by_survey.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def _distinct_cells(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Return the distinct non-null values across all exports with their `row_count`, so each is parsed only once."""
    values_df = reduce(
        DataFrame.union,
        (
            export_df.select(*columns)
            for export_df in read_exports(spark, source).values()
        ),
    )
    return values_df.dropna().groupBy(*columns).agg(count("*").alias("row_count"))
