"""Partition sizing and data skew handling: repartitioning large tables, detecting skewed keys and salting joins."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
)

GROUP_ROWS_SETTING = "spark.highseason.maxGroupRows"
TASK_ROWS_SETTING = "spark.highseason.taskRows"
_DEFAULT_GROUP_ROWS = 50_000
_DEFAULT_TASK_ROWS = 400_000
_MAX_BROADCAST_GROUPS = 100_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(_DEFAULT_GROUP_ROWS)))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows for one task to group or sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition up to `n_rows` rows by `keys`, targeting about `task_rows` rows per partition.

    Use this for high-cardinality aggregations with nearly one group per row. By default, Spark holds all
    groups of an input split in memory, and then all groups in a fixed fraction of the table.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(n_rows / task_rows(spark))
    if n_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the groups larger than `max_group_rows` with their salt count in `_parts`, or None if there are none.

    The result only selects between equivalent query plans.
    """
    salt_count = ceil(count("*") / max_group_rows(df.sparkSession))
    skewed_keys = df.groupBy(*keys).agg(salt_count.alias("_parts")).filter("_parts > 1")
    if skewed_keys.isEmpty():
        return None
    return (
        broadcast(skewed_keys)
        if skewed_keys.count() <= _MAX_BROADCAST_GROUPS
        else skewed_keys
    )


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join on a key that may be heavily skewed in `left`.

    Rows with a skewed key are salted in `left` and replicated once per salt value in `right`.
    """
    skewed_keys = find_skewed_groups(left.filter(isnotnull(key)), [key])
    if skewed_keys is None:
        return left.join(right, key)
    salted = _with_salt_counts(left, skewed_keys, key).withColumn(
        "_salt", pmod(F.hash(*left.columns), "_parts")
    )
    replicated = _with_salt_counts(right, skewed_keys, key).withColumn(
        "_salt", expr("explode(sequence(0, _parts - 1))")
    )
    # Force a sort-merge join: if `left` were broadcast, all replicas of a row would be joined in the same task.
    return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt", "_parts")


def join_related_region(
    facts: DataFrame,
    regions: DataFrame,
    key: str,
    group_by: Sequence[str] = (),
    **columns: str,
) -> DataFrame:
    """Join facts to their regions, and add values from the related region that `key` references.

    For example, `key="total_key", total_nights="nights"` adds the nights of each region's total.
    `facts` must have one row per region and combination of the `group_by` columns.

    A self-join would compute `facts` twice. Instead, the related region's row is placed in the same
    window partition as the regions that reference it, once per salt value if the key is skewed, and
    a window function copies its values to them.
    """
    skewed_keys = find_skewed_groups(regions.filter(isnotnull(key)), [key])
    # Salt null keys by `region_key`, so each region without a related region gets its own window partition.
    salt = when(isnull(key), col("region_key")).otherwise(
        pmod(F.hash("region_key"), "_parts")
    )
    salted_regions = (
        _with_salt_counts(regions, skewed_keys, key)
        .withColumn("_salt", salt)
        .drop("_parts")
    )
    related_regions = (
        salted_regions.selectExpr(
            f"{key} AS region_key", key, "_salt", "true AS _is_partner"
        )
        .dropna()
        .distinct()
    )
    joined = facts.join(
        salted_regions.unionByName(related_regions, allowMissingColumns=True),
        "region_key",
    )

    is_related = col("_is_partner")
    window = Window.partitionBy(key, "_salt", *group_by)
    related_values = {
        name: F.max(when(is_related, col(column))).over(window)
        for name, column in columns.items()
    }
    return (
        joined.withColumns(related_values)
        .filter(is_related.isNull())
        .drop("_salt", "_is_partner")
    )


def _with_salt_counts(
    df: DataFrame, skewed_keys: DataFrame | None, key: str
) -> DataFrame:
    """Add `_parts`, the number of salt values for each key (1 unless the key is skewed)."""
    return (
        df.withColumn("_parts", lit(1))
        if skewed_keys is None
        else df.join(skewed_keys, key, "left").fillna({"_parts": 1})
    )
