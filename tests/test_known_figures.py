"""Tests on a panel small enough to verify by hand: a summer-peak region, a non-seasonal region and their total."""

import pytest

from highseason import Output, Season, Settings
from highseason.plans import seasonality, study
from highseason.sources.tables import read_table
from tests.support import collect_by_key, make_series_rows, write_tables

TOTAL, SUMMER, FLAT, ABROAD = 1, 2, 3, 4
NIGHTS = {
    (SUMMER, 2019): [10, 10, 20, 40, 80, 150, 200, 200, 150, 100, 20, 20],
    (SUMMER, 2025): [15, 15, 30, 60, 120, 165, 220, 220, 165, 150, 30, 30],
    (FLAT, 2019): [100] * 12,
    (FLAT, 2024): [80] * 12,
    (FLAT, 2025): [100] * 12,
    (TOTAL, 2019): [400] * 12,
    (TOTAL, 2025): [500] * 12,
    (ABROAD, 2025): [5] * 12,
}


@pytest.fixture(scope="module")
def panel(tmp_path_factory) -> str:
    hotel_rows = [
        row
        for (key, year), nights in NIGHTS.items()
        for market_key, fifths in {1: 5, 2: 1, 3: 4}.items()
        for row in make_series_rows(
            key, year * 100 + 1, [value * fifths // 5 for value in nights], market_key
        )
    ]
    regions = [
        (key, "Norte", f"Region {key}", False, TOTAL, None)
        for key in (TOTAL, SUMMER, FLAT)
    ]
    regions.append((ABROAD, "Sur", "Sur (total)", False, ABROAD, None))
    return write_tables(
        tmp_path_factory.mktemp("panel"), stored_hotel=hotel_rows, regions=regions
    )


def test_uniform_year_has_zero_gini(spark, panel):
    rows = collect_by_key(
        seasonality.seasonal_concentration(spark, panel), "region_key", "year"
    )
    assert rows[FLAT, 2025].gini == 0
    nights = NIGHTS[SUMMER, 2019]
    gini = sum(abs(x - y) for x in nights for y in nights) / (2 * 12 * sum(nights))
    assert rows[SUMMER, 2019][4:] == pytest.approx((gini, 7, 20.0))


def test_findings_for_a_focus_region(spark, panel, output):
    (finding,) = study.destination_study(spark, panel, output, focus=SUMMER).collect()
    assert finding[4:9] == pytest.approx((20.3, 63.1, 122.0, 10.0, 50.0))
    assert finding.international_share_pct == 80.0
    published = Output(spark, output).current()
    assert len(published.tables) == 8
    assert set(collect_by_key(published.read("market_mix"), "region_key")) == {
        TOTAL,
        SUMMER,
        FLAT,
    }


@pytest.mark.parametrize(
    "mistake", [{"base_year": 2025}, {"peak": Season("Peak", "Peak (Jul)", (7,))}]
)
def test_inconsistent_settings_raise_value_error(mistake):
    with pytest.raises(ValueError):
        Settings(**mistake)
