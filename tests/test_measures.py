"""Test measures across groupings and filters against a brute-force reference that re-aggregates facts per group."""

from datetime import date

import pytest

from highseason.functions.months import DATE_ATTRIBUTES
from highseason.operators.measures import MEASURES
from highseason.plans.reporting import evaluate_measures
from highseason.sources.schemas import MARKETS
from tests.support import assert_same_rows, query_expected_rows, query, collect_rows

SHOULDER = "Shoulder (Apr-May, Oct)"
LOW = "Low (Nov-Mar)"


class BruteForce:
    def __init__(self, folder):
        self.regions = query(folder, "FROM regions")
        self.calendar, self.facts = {}, {}
        for row in query_expected_rows(folder, "hotel_rows") + query_expected_rows(
            folder, "international_rows"
        ):
            self.calendar[row["date_key"]] = {
                name: row[name] for name in DATE_ATTRIBUTES
            }
            self.facts.setdefault((row["region_key"], row["date_key"]), []).append(row)

    def evaluate(self, by, filters) -> list[dict]:
        attributes = {*by, *filters}
        regions = self.matching(self.regions, filters)
        if not attributes & {"region_key", "region"}:
            regions = [
                row
                for row in regions
                if (row["region_key"] != row["total_key"])
                == ("is_island" in attributes)
            ]
        markets = self.matching(
            [{"market_key": key, "market": name} for key, name in MARKETS.items()],
            filters,
        )
        group_keys = {
            tuple((region | month | market)[name] for name in by)
            for region in regions
            for month in self.matching(self.calendar.values(), filters)
            for market in markets
            if (region["region_key"], month["date_key"]) in self.facts
        }
        results = []
        for group_key in group_keys:
            context = filters | {name: [value] for name, value in zip(by, group_key)}
            results.append(
                dict(zip(by, group_key))
                | self.measures(self.matching(regions, context), context)
            )
        return results

    def measures(self, regions, context) -> dict:
        def sum_facts(
            column="overnight_stays",
            market=1,
            key_column="region_key",
            date_key_offset=0,
            **overrides
        ):
            active_filters = {
                name: values for name, values in (context | overrides).items() if values
            }
            values = [
                row[column]
                for month in self.matching(self.calendar.values(), active_filters)
                for region_key in {region[key_column] for region in regions}
                for row in self.facts.get(
                    (region_key, month["date_key"] - date_key_offset), []
                )
                if row.get("market_key") == market and row[column] is not None
            ]
            return sum(values) if values else None

        def divide(numerator, denominator, scale=1, subtract=0):
            return (
                scale * float(numerator) / denominator - subtract
                if numerator is not None and denominator
                else None
            )

        nights = sum_facts()
        guests = sum_facts("travellers")
        base_nights = sum_facts(year=[2019])
        prior_nights = sum_facts(date_key_offset=100)
        annual_nights = sum_facts(season=None, month=None, month_name=None)
        tourists = sum_facts("tourists", None)
        spend = sum_facts("spend_meur", None)
        values = [
            *(
                nights,
                guests,
                divide(nights, guests),
                divide(sum_facts(market=3), nights),
            ),
            *(
                base_nights,
                divide(nights, base_nights, subtract=1),
                prior_nights,
                divide(nights, prior_nights, subtract=1),
            ),
            *(
                divide(sum_facts(season=["Peak (Jun-Sep)"]), annual_nights),
                divide(nights, annual_nights),
            ),
            *(
                tourists,
                spend,
                divide(spend, tourists, 1e6),
                divide(nights, sum_facts(key_column="total_key")),
            ),
        ]
        return dict(zip(MEASURES, values, strict=True))

    @staticmethod
    def matching(rows, filters) -> list[dict]:
        return [
            row
            for row in rows
            if all(
                row[name] in allowed for name, allowed in filters.items() if name in row
            )
        ]


@pytest.fixture(scope="module")
def brute_force(awkward_data) -> BruteForce:
    return BruteForce(awkward_data)


@pytest.mark.parametrize(
    "by, filters",
    [
        ([], {}),
        (["year"], {"season": [SHOULDER, LOW]}),
        (["territory", "year", "quarter"], {"year": [2020, 2026]}),
        (["is_island", "month_name"], {"year": [2025], "territory": ["Norte", "sur"]}),
        (["region", "season"], {"is_covid_period": [False], "market": ["Domestic"]}),
        (
            ["region_key", "year", "month"],
            {"region_key": [2, 21], "year": [2016, 2017, 2019]},
        ),
        (["date", "region_key"], {"date": [date(2019, 7, 1), date(2025, 2, 1)]}),
        (
            ["market", "year"],
            {"market_key": [2, 3], "region_key": [2, 3, 11], "month": [7, 11]},
        ),
    ],
)
def test_measures_match_brute_force_reference(
    spark, awkward_data, brute_force, by, filters
):
    expected = brute_force.evaluate(by, filters)
    assert expected
    assert_same_rows(
        collect_rows(evaluate_measures(spark, awkward_data, by=by, filters=filters)),
        expected,
    )


@pytest.mark.parametrize(
    "mistake",
    [{"measures": ["profit"]}, {"by": ["colour"]}, {"filters": {"colour": "red"}}],
)
def test_unknown_measures_and_attributes_raise_value_error(spark, empty_data, mistake):
    with pytest.raises(ValueError, match="unknown"):
        evaluate_measures(spark, empty_data, **mistake)
