"""Transform the statistics offices' long-format text exports into the two fact tables.

Rows are parsed and pruned before any shuffle. The label table grows with the number of regions, so
it has no broadcast hint: Spark broadcasts it while it is small, and otherwise shuffles both sides
and splits skewed partitions. If the label table has a region surrogate key, it is passed through
to the fact tables, which avoids another join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from highseason.functions import cells, months
from highseason.functions.columns import first_match, sum_where
from highseason.sources import layouts
from highseason.sources.layouts import HOTELS, SPENDING
from highseason.sources.schemas import (
    CELL_KEYS,
    HOTEL_MEASURES,
    PUBLISHED_AVERAGES,
    REGION_MONTH_KEYS,
)

SURROGATE_KEY = "region_surrogate_key"

# Maps each parsed column to the rejection reason used when it is null, in the order they are checked.
REJECTION_REASONS = {
    "region_key": "unknown_region",
    "date_key": "bad_period",
    "measure": "unknown_metric",
    "market_key": "unknown_market",
    "value": "missing_value",
}


def with_region_key(export: DataFrame, labels: DataFrame, survey: str) -> DataFrame:
    """Add `region_key` by looking up each row's territory and label; null if there is no match."""
    label = cells.strip_code("region_label")
    if survey == HOTELS:
        label = coalesce(label, lit(layouts.TERRITORY_TOTAL_LABEL))
    lookup = labels.withColumnRenamed("territory", "known_in")
    # Lookup labels are never null. With plain equality Spark would clean each label twice, once for the null check.
    join_condition = expr("territory = known_in AND label <=> raw_label")
    return (
        export.withColumn("label", label)
        .join(lookup, join_condition, "left")
        .drop("label", "known_in", "raw_label")
    )


def parse_export(export: DataFrame, labels: DataFrame, survey: str) -> DataFrame:
    """Add the survey's typed columns to each row. Values that cannot be parsed become null."""
    typed_columns = {
        "date_key": cells.parse_period("periodo"),
        "value": cells.parse_number("total"),
    }
    if survey in layouts.METRICS:
        typed_columns["measure"] = cells.parse_category(
            "metric", layouts.METRICS[survey]
        )
    if survey == HOTELS:
        residence = coalesce("residence", lit(layouts.RESIDENCE_TOTAL_LABEL))
        typed_columns["market_key"] = cells.parse_category(
            residence, layouts.RESIDENCES
        )
    # A generator blocks predicate pushdown. With a plain projection, Spark would push filters down and parse twice.
    parsed = inline(
        array(struct(*(column.alias(name) for name, column in typed_columns.items())))
    )
    return with_region_key(export.select("*", parsed), labels, survey)


def select_fact_rows(export: DataFrame, labels: DataFrame, survey: str) -> DataFrame:
    """Return the parsed rows that have all required fact columns. `value` may still be null."""
    rows = parse_export(export, labels, survey)
    required_columns = [
        column
        for column in REJECTION_REASONS
        if column != "value" and column in rows.columns
    ]
    return rows.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in required_columns)
    )


def with_outcome(export: DataFrame, labels: DataFrame, survey: str) -> DataFrame:
    """Add an `outcome` column to the raw export with each row's first rejection reason, or 'ok'."""
    rows = parse_export(export, labels, survey)
    cases = {
        "province" if survey == HOTELS else "other_data_type": ~_is_base_observation(
            survey
        )
    }
    cases |= {
        reason: isnull(column)
        for column, reason in REJECTION_REASONS.items()
        if column in rows.columns
    }
    return rows.select(
        *export.columns, first_match(cases).otherwise("ok").alias("outcome")
    )


def figures(export: DataFrame, labels: DataFrame, survey: str) -> DataFrame:
    """Return the parsed base observations that feed a fact table, without the raw text columns."""
    rows = select_fact_rows(export.filter(_is_base_observation(survey)), labels, survey)
    return rows.drop("territory", *layouts.HEADERS[survey])


def hotel_fact(rows: DataFrame, withheld: int | None = 0) -> DataFrame:
    """Sum travellers and nights by `CELL_KEYS`. Null values count as `withheld`; a metric with no rows is null."""
    measure = col("measure")
    value = coalesce("value", lit(withheld))
    return rows.groupBy(*CELL_KEYS, *_passthrough_columns(rows)).agg(
        *(
            sum_where(measure == name, value).cast("long").alias(name)
            for name in HOTEL_MEASURES
        )
    )


def extract_arrivals(rows: DataFrame) -> DataFrame:
    """Select the month, region and tourist count from each `figures` row, without aggregating."""
    return rows.selectExpr(
        *REGION_MONTH_KEYS, *_passthrough_columns(rows), "bigint(value) AS tourists"
    )


def spending(rows: DataFrame) -> DataFrame:
    """Pivot the four spending measures to one row per month and region, averaging duplicates."""
    measure_values = {
        name: when(col("measure") == name, col("value"))
        for name in layouts.METRICS[SPENDING].values()
    }
    means = rows.groupBy(*REGION_MONTH_KEYS, *_passthrough_columns(rows)).agg(
        (F.sum(measure_values["spend_meur"]) / count(measure_values["spend_meur"]))
        .cast("decimal(20,8)")
        .alias("spend_meur"),
        *(
            avg(measure_values[name].cast("double")).alias(name)
            for name in PUBLISHED_AVERAGES
        ),
    )
    return means.dropna(how="all", subset=list(measure_values))


def international_fact(arrivals_rows: DataFrame, spending_rows: DataFrame) -> DataFrame:
    """Full-outer-join arrivals and spending on month and region.

    This is written as the union of a left join and an anti join, because Spark can split a skewed key
    in a left join but not in a full outer join. Skew handling requires both sides to be shuffled, so
    the join uses the month ordinal instead of the key that spending is already partitioned by. Both
    joins read `arrivals_rows`, so materialize it first.
    """
    tourists = extract_arrivals(arrivals_rows)
    spend = spending(spending_rows)
    join_condition = (
        months.month_ordinal() == months.month_ordinal("spent_in")
    ) & expr("region_key = spent_at")
    renamed_spend = spend.withColumnsRenamed(
        {"date_key": "spent_in", "region_key": "spent_at"}
    ).drop(*_passthrough_columns(spend))
    joined = tourists.join(renamed_spend, join_condition, "left")
    unmatched_spend = spend.join(
        tourists.select(*REGION_MONTH_KEYS).distinct(),
        list(REGION_MONTH_KEYS),
        "left_anti",
    )
    return joined.drop("spent_in", "spent_at").unionByName(
        unmatched_spend, allowMissingColumns=True
    )


def _passthrough_columns(rows: DataFrame) -> list[str]:
    return [SURROGATE_KEY] if SURROGATE_KEY in rows.columns else []


def _is_base_observation(survey: str) -> Column:
    """Return a predicate that excludes provinces (already counted in their region) and derived data types."""
    if survey == HOTELS:
        return isnull("province_label")
    return cells.parse_category("data_type", {layouts.BASE_DATA: True}).isNotNull()
