from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest

from highseason.functions import display
from highseason.functions.ratios import ratio_sort_key, rounded_ratio

HUGE = 4 * 10**18
PAIRS = [
    *(
        (numerator, denominator)
        for numerator in range(-21, 22)
        for denominator in (-8, 0, 3, 8, 40, 200)
    ),
    (1005, 1000),
    (HUGE // 8 + 1, HUGE),
    (HUGE // 8, HUGE),
    (HUGE // 8 - 1, HUGE),
]


def away_from_zero(value: Fraction) -> int:
    return floor(abs(value) + Fraction(1, 2)) * (1 if value > 0 else -1)


@pytest.mark.parametrize("half_even, nearest", [(False, away_from_zero), (True, round)])
def test_rounded_ratio_matches_exact_fraction_rounding(spark, half_even, nearest):
    pairs_df = spark.createDataFrame(PAIRS, "part long, whole long")
    for numerator, denominator, actual in pairs_df.select(
        "*", rounded_ratio("part", "whole", 2, half_even=half_even)
    ).collect():
        assert repr(actual) == repr(
            nearest(Fraction(100 * numerator, denominator)) / 100
            if denominator
            else None
        ), (numerator, denominator)


def test_sort_key_orders_ratios_beyond_double_precision(spark):
    valid_pairs = [pair for pair in PAIRS if pair[1]]
    pairs_df = spark.createDataFrame(
        [
            (numerator, denominator, -numerator)
            for numerator, denominator in valid_pairs
        ],
        "part long, whole long, tie long",
    )
    sorted_rows = pairs_df.orderBy(ratio_sort_key("part", "whole"), "tie").collect()
    assert [Fraction(row.part, row.whole) for row in sorted_rows] == sorted(
        Fraction(*pair) for pair in valid_pairs
    )


def test_kpi_card_formatting(spark):
    metrics_df = spark.createDataFrame(
        [
            (1_204_450_000, Decimal("1535673.75"), 1_204_460_000),
            (-20_000, Decimal("-7250"), -20_000),
            (None, None, 0),
        ],
        "count long, spend decimal(30,8), base long",
    )
    formatted_df = metrics_df.select(
        display.format_millions("count"),
        display.format_billions("spend"),
        display.format_spend_per_tourist("spend", "count"),
        display.format_share("count", "base"),
        display.format_growth("count", "base"),
    )
    assert [tuple(row) for row in formatted_df.collect()] == [
        ("1,204.5M", "€1535.7bn", "€1,275", "100%", "-0%"),
        ("-0.0M", "€-7.3bn", "€362,500", "100%", "+0%"),
        (None,) * 5,
    ]
