"""Scalability tests that reproduce large-cluster behaviour locally by lowering thresholds."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from highseason.catalog import JOBS
from highseason.operators import exports
from highseason.operators.skew import (
    GROUP_ROWS_SETTING,
    find_skewed_groups,
    salted_join,
    join_related_region,
)
from highseason.session import configured
from highseason.sources.layouts import ARRIVALS, EXPORT_TABLES, HOTELS, SPENDING
from highseason.sources.tables import read_table
from tests.support import (
    add_rows,
    assert_same_rows,
    query_expected_rows,
    get_executed_plan,
    collect_rows,
    write_tables,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_BROADCAST_OR_COALESCE = NO_BROADCAST | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the executed plan of every DataFrame written to Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def figures(spark, source, survey):
    export_df, labels_df = (
        read_table(spark, source, name)
        for name in (EXPORT_TABLES[survey], "region_labels")
    )
    return exports.figures(export_df, labels_df, survey)


def max_task_share(rows) -> float:
    return max(Counter(row.task for row in rows).values()) / len(rows)


@pytest.mark.parametrize(
    "job",
    [
        "peak_share_ranking",
        "share_of_national_nights",
    ],
)
def test_splitting_skewed_groups_preserves_results(spark, awkward_data, job):
    with configured(spark, NO_BROADCAST_OR_COALESCE | {GROUP_ROWS_SETTING: "2"}):
        assert_same_rows(
            collect_rows(JOBS[job](spark, awkward_data)),
            query_expected_rows(awkward_data, job),
        )


def test_skewed_keys_are_detected_and_sized_regardless_of_compression(spark, output):
    spark.range(300_000).selectExpr("greatest(id div 150, 499) AS key").coalesce(
        1
    ).write.parquet(output)
    df = spark.read.parquet(output)
    assert find_skewed_groups(df, ["key"]).collect() == [(499, 2)]
    with configured(spark, {GROUP_ROWS_SETTING: "100"}):
        assert Counter(row[1] for row in find_skewed_groups(df, ["key"]).collect()) == {
            750: 1,
            2: 1500,
        }


def test_join_on_skewed_total_key_is_distributed_across_tasks(spark):
    regions_df = spark.range(9000).selectExpr(
        "id AS region_key", "if(id < 6000, 1, NULL) AS total_key"
    )
    figures_df = spark.range(9000).selectExpr("id AS region_key", "id + 10 AS nights")
    totals_df = figures_df.selectExpr(
        "region_key AS total_key", "nights AS total_nights"
    )
    with configured(spark, NO_BROADCAST_OR_COALESCE | {GROUP_ROWS_SETTING: "100"}):
        for joined_df in (
            join_related_region(
                figures_df, regions_df, "total_key", total_nights="nights"
            ),
            salted_join(regions_df, totals_df, "total_key"),
        ):
            rows = joined_df.withColumn("task", spark_partition_id()).collect()
            assert sorted(
                row.region_key for row in rows if row.total_nights == 11
            ) == list(range(6000))
            assert max_task_share(rows) < 0.3


def test_aqe_splits_both_joins_on_skewed_arrivals_key(spark, tmp_path):
    labels = [("Norte", f"Region {key}", key) for key in range(50)]
    spending_rows = [
        ("Norte", label, "Dato base", "Gasto total", "2025M07", "2")
        for _, label, _ in labels
    ]
    source = write_tables(tmp_path, region_labels=labels, spending_export=spending_rows)
    for file_index in range(4):
        skewed_rows = [
            ("Norte", "Region 0", "Dato base", "2025M07", str(i * 7919 + file_index))
            for i in range(5000)
        ]
        add_rows(source, "arrivals_export", skewed_rows)
    with configured(spark, NO_BROADCAST | SMALL_PARTITIONS):
        plan = get_executed_plan(
            exports.international_fact(
                *(figures(spark, source, survey) for survey in (ARRIVALS, SPENDING))
            )
        )
    assert re.search(r"Join\(skew=true\).*Inner", plan) and re.search(
        r"Join\(skew=true\).*LeftOuter", plan
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*metric", plan)) == 1


@pytest.mark.parametrize(
    "job",
    [
        "region_context",
        "total_coverage",
        "share_of_national_nights",
        "hotel_measures_by_quarter",
        "hotel_view",
    ],
)
def test_plan_scans_hotel_fact_once_and_avoids_unscalable_operators(
    spark, sample_data, job
):
    with configured(spark, NO_BROADCAST):
        plan = (
            JOBS[job](spark, sample_data)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert len(re.findall(r"FileScan parquet \[[^\]]*market_key", plan)) == 1
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    "build, survey", [(exports.hotel_fact, HOTELS), (exports.spending, SPENDING)]
)
def test_generated_parsing_code_stays_under_jit_method_size_limit(
    spark, sample_data, capsys, build, survey
):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        build(figures(spark, sample_data, survey)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_aqe_splits_skewed_joins_in_hotel_fact_and_hotel_view(spark, tmp_path):
    regions = [(5, "Norte", "Alta", False, 5, None)]
    source = write_tables(
        tmp_path, region_labels=[("Norte", "Alta", 5)], regions=regions
    )
    for file_index in range(4):
        values = [i * 7919 + file_index for i in range(5000)]
        add_rows(
            source,
            "hotel_export",
            [
                ("Norte", "Alta", None, "Viajero", None, "2025M07", str(n))
                for n in values
            ],
        )
        add_rows(source, "stored_hotel", [(202507, 5, 1, n, n) for n in values])
    with configured(spark, NO_BROADCAST | SMALL_PARTITIONS):
        assert "Join(skew=true)" in get_executed_plan(
            exports.hotel_fact(figures(spark, source, HOTELS))
        )
        assert "Join(skew=true)" in get_executed_plan(JOBS["hotel_view"](spark, source))


@pytest.mark.parametrize("job, read", [("reconcile_provinces", 1)])
def test_each_export_is_scanned_and_parsed_once(
    spark, awkward_data, written_plans, job, read
):
    with configured(spark, NO_BROADCAST):
        plans = "".join(
            [get_executed_plan(JOBS[job](spark, awkward_data)), *written_plans]
        )
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*periodo", plans))
        == plans.count("replace(periodo")
        == read
    )


def test_quality_checks_aggregate_by_year_before_joining_regions(
    spark, awkward_data, written_plans
):
    with configured(spark, NO_BROADCAST):
        JOBS["run_quality_checks"](spark, awkward_data)
    plan_below_join = written_plans[0].partition("SortMergeJoin")[2]
    assert re.search(
        r"keys=\[region_key#\w+, (?!date_key)\w+#\w+\].*bit_or", plan_below_join
    )


@pytest.mark.parametrize(
    "filters, pushed",
    [
        ({"date_key": 202507}, "In(date_key, [202407,202507])"),
        ({"date": "2025-07-01"}, "In(date_key, [202407,202507])"),
        ({"region_key": 2}, "In(region_key, [1,2])"),
    ],
)
def test_measure_filters_are_pushed_down_to_both_fact_scans(
    spark, awkward_data, filters, pushed
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = (
            JOBS["evaluate_measures"](spark, awkward_data, filters=filters)
            ._jdf.queryExecution()
            .executedPlan()
        )
        scans = re.findall(
            r"FileScan parquet \[[^\]]*(?:travellers|tourists).*", plan.toString()
        )
    assert len(scans) == 2 and all(pushed in scan for scan in scans)
