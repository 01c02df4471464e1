"""Tests that the task count scales with table size, keeping rows per task bounded."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from highseason.catalog import JOBS
from highseason.session import configured
from tests.support import (
    assert_same_rows,
    list_data_files,
    query_expected_rows,
    collect_rows,
    write_tables,
)

TASK_ROWS = 100
REGION_KEYS = range(3000)
STORED = [(202507, key, 1, 1, key) for key in REGION_KEYS]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with configured(spark, {"spark.highseason.taskRows": str(TASK_ROWS)}):
        yield


def max_fact_file_rows(folder) -> int:
    return max(
        pq.read_metadata(path).num_rows
        for path in list_data_files(folder)
        if path.parent.name != "dim_region"
    )


def max_partition_rows(df) -> int:
    return (
        df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_province_reconciliation_partitions_stay_under_row_limit(spark, tmp_path):
    labels = [("Norte", f"Region {key}", key) for key in REGION_KEYS]
    export_rows = [
        ("Norte", label, province, "Viajero", None, "2025M07", "4")
        for _, label, _ in labels
        for province in (None, "A")
    ]
    source = write_tables(tmp_path, region_labels=labels, hotel_export=export_rows)
    reconciliation_df = JOBS["reconcile_provinces"](spark, source)
    assert_same_rows(
        collect_rows(reconciliation_df),
        query_expected_rows(source, "reconcile_provinces"),
    )
    assert max_partition_rows(reconciliation_df) < TASK_ROWS


def test_duplicate_key_check_partitions_stay_under_row_limit(spark, tmp_path):
    source = write_tables(tmp_path, stored_hotel=STORED * 2)
    duplicates_df = JOBS["find_repeated_fact_keys"](spark, source)
    assert_same_rows(
        collect_rows(duplicates_df),
        query_expected_rows(source, "find_repeated_fact_keys"),
    )
    assert max_partition_rows(duplicates_df) < TASK_ROWS
