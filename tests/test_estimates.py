"""Compare approximate job results with exact values computed in plain Python."""

from collections import defaultdict
from math import ceil, floor

import numpy as np
import pytest

from highseason.plans import intake, seasonality
from highseason.session import configured
from highseason.sources.layouts import EXPORT_TABLES
from tests.support import (
    add_rows,
    collect_by_key,
    query_expected_rows,
    query,
    make_series_rows,
    write_tables,
)


def get_complete_year_profiles(folder) -> dict[tuple, np.ndarray]:
    """Return monthly percentages for complete years of non-total regions, keyed by (year, is_island, region_key)."""
    member_regions = query(folder, "FROM regions WHERE total_key <> region_key")
    island_flags = {row["region_key"]: row["is_island"] for row in member_regions}
    monthly_nights = defaultdict(list)
    for row in sorted(
        query_expected_rows(folder, "monthly_nights"), key=lambda row: row["month"]
    ):
        if row["region_key"] in island_flags and row["nights"] is not None:
            monthly_nights[
                row["year"], island_flags[row["region_key"]], row["region_key"]
            ].append(row["nights"])
    return {
        key: 100 * np.array(nights) / sum(nights)
        for key, nights in monthly_nights.items()
        if len(nights) == 12 and sum(nights) > 0
    }


def test_small_exports_are_profiled_exactly(spark, awkward_data):
    expected = {}
    for survey, table in EXPORT_TABLES.items():
        counts = "count(*), count(DISTINCT region_label), count(DISTINCT periodo), count(DISTINCT cell)"
        sql = f"SELECT territory, {counts} FROM (SELECT * EXCLUDE (total) FROM {table}) AS cell GROUP BY territory"
        expected |= {
            (row["territory"], survey): tuple(row.values())[1:]
            for row in query(awkward_data, sql)
        }
    actual = collect_by_key(
        intake.approx_export_profile(spark, awkward_data), "territory", "survey"
    )
    assert {key: row[2:] for key, row in actual.items()} == expected


def test_large_export_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path, monkeypatch
):
    rows = [("Norte", f"label {i}", "Dato base", None, "1") for i in range(100_000)]
    unique_profile = intake.approx_export_profile(
        spark, write_tables(tmp_path / "once", arrivals_export=rows)
    ).first()

    duplicated_source = write_tables(
        tmp_path / "scattered", arrivals_export=rows[::-2] + rows[:30_000]
    )
    add_rows(duplicated_source, "arrivals_export", rows[30_000:])
    monkeypatch.setattr(intake, "_SKETCHES_PER_MERGE", 1)
    duplicated_profile = intake.approx_export_profile(spark, duplicated_source).first()
    assert (unique_profile.row_count, duplicated_profile.row_count) == (
        100_000,
        150_000,
    )
    assert (
        unique_profile[3:]
        == duplicated_profile[3:]
        == pytest.approx((100_000, 0, 100_000), rel=0.03)
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_approx_quantiles_are_within_rank_error(request, spark, data):
    folder = request.getfixturevalue(data)
    shares = defaultdict(list)
    for key, profile in get_complete_year_profiles(folder).items():
        shares[key[:2]].append(profile[5:9].sum())
    actual = collect_by_key(
        seasonality.approx_peak_share_quantiles(spark, folder), "year", "is_island"
    )
    assert {key: row.region_count for key, row in actual.items()} == {
        key: len(values) for key, values in shares.items()
    }
    for key, row in actual.items():
        sorted_shares = sorted(shares[key])
        count = row.region_count
        for quantile, value in zip((0.1, 0.5, 0.9), row[3:]):
            min_rank = max(floor((quantile - 0.01) * count), 1)
            max_rank = min(ceil((quantile + 0.01) * count) + 1, count)
            assert (
                sorted_shares[min_rank - 1] - 1e-9
                <= value
                <= sorted_shares[max_rank - 1] + 1e-9
            )


def test_clusters_converge_with_inertia_no_worse_than_quartiles(spark, sample_data):
    profiles = {
        key[2]: profile
        for key, profile in get_complete_year_profiles(sample_data).items()
        if key[0] == 2025
    }
    actual = collect_by_key(
        seasonality.seasonal_shape_clusters(spark, sample_data), "region_key"
    )
    assert set(actual) == set(profiles)
    points = np.array([profiles[key] for key in actual])
    clusters = np.array([row.cluster - 1 for row in actual.values()])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), clusters]

    assert [row.distance for row in actual.values()] == pytest.approx(
        assigned_distances
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.99
    assert np.all(np.diff(centroids[:, 5:9].sum(axis=1)) < 0)
    quartiles = np.array_split(points[np.argsort(points[:, 5:9].sum(axis=1))], 4)
    assert (assigned_distances**2).sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles
    )

    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        assert (
            collect_by_key(
                seasonality.seasonal_shape_clusters(spark, sample_data), "region_key"
            )
            == actual
        )


def test_identical_seasonal_shapes_share_a_cluster(spark, tmp_path):
    flat = [1] * 12
    summer = [0] * 5 + [3] * 4 + [0] * 3
    shapes = dict(enumerate([flat] * 7 + [summer] * 2, start=1))
    source = write_tables(
        tmp_path,
        regions=[(key, "Norte", f"Region {key}", False, 0, None) for key in shapes],
        stored_hotel=[
            row
            for key in shapes
            for row in make_series_rows(
                key, 202501, [key * weight for weight in shapes[key]]
            )
        ],
    )
    rows = (
        seasonality.seasonal_shape_clusters(spark, source)
        .orderBy("region_key")
        .collect()
    )
    assert [row.cluster for row in rows] == [2] * 7 + [1] * 2
    assert [row.distance for row in rows] == pytest.approx([0] * 9, abs=1e-9)
