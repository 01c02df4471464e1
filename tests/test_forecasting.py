import math
import subprocess
import sys
from collections import defaultdict
from itertools import product
from random import Random
from statistics import mean, median

import pytest
from pyspark import cloudpickle

from highseason import Output
from highseason.operators import holt_winters, smoothing
from highseason.plans import forecasting
from tests.support import (
    collect_by_key,
    query_expected_rows,
    month_keys,
    make_series_rows,
    write_tables,
)

SEASONAL_PATTERN = [
    40_000,
    80_000,
    150_000,
    200_000,
    200_000,
    150_000,
    100_000,
    20_000,
    20_000,
    10_000,
    10_000,
    20_000,
]
STEADY_SERIES = (SEASONAL_PATTERN * 5)[:53]
(
    REPEATING,
    GROWING,
    DOUBLED_ONCE,
    OTHER_ENDING,
    SHORT,
    GAP,
    ZERO,
    ONE_YEAR,
    THREE_YEARS,
) = range(9)
SERIES = {
    REPEATING: STEADY_SERIES,
    GROWING: [
        round(value * 1.1 ** (month / 12)) for month, value in enumerate(STEADY_SERIES)
    ],
    DOUBLED_ONCE: [*STEADY_SERIES[:39], 2 * STEADY_SERIES[39], *STEADY_SERIES[40:]],
    OTHER_ENDING: [*STEADY_SERIES[:41], 0, None, *[7] * 10],
    SHORT: STEADY_SERIES[:18],
    GAP: [*STEADY_SERIES[:30], None, 0, *STEADY_SERIES[32:]],
    ZERO: [0, *STEADY_SERIES[1:]],
    ONE_YEAR: STEADY_SERIES[:12],
    THREE_YEARS: STEADY_SERIES[:36],
}


@pytest.fixture(scope="module")
def panel(tmp_path_factory) -> str:
    rows = [
        row
        for key, nights in SERIES.items()
        for row in make_series_rows(key, 202204, nights)
    ]
    return write_tables(
        tmp_path_factory.mktemp("panel"),
        stored_hotel=[*rows, (202203, REPEATING, 1, 1, 0)],
    )


@pytest.fixture(scope="module")
def sample_series(sample_data) -> dict[tuple, dict[int, int | None]]:
    series = defaultdict(dict)
    for row in sorted(
        query_expected_rows(sample_data, "holdout_split"), key=lambda row: row["step"]
    ):
        series[row["region_key"], row["market_key"]][row["date_key"]] = row["nights"]
    return series


def naive_mape(nights: list[int]) -> float:
    return 100 * mean(
        abs(forecast - actual) / actual
        for forecast, actual in zip(nights[-24:-12], nights[-12:])
    )


def test_backtest_of_known_series(spark, panel):
    scores = collect_by_key(
        forecasting.backtest_forecast_models(spark, panel), "region_key"
    )
    assert set(scores) == {REPEATING, GROWING, DOUBLED_ONCE, THREE_YEARS}
    assert scores[REPEATING][2:6] == (41, 202509, 202608, 0)
    assert scores[REPEATING].recommended == "seasonal_naive"
    assert max(scores[REPEATING].model_mape, scores[THREE_YEARS].model_mape) < 1e-6
    assert scores[GROWING].naive_mape == pytest.approx(9.09, abs=0.01)
    assert scores[GROWING].recommended == "holt_winters"
    assert scores[DOUBLED_ONCE].model_mape < 1


def test_ineligible_series_fall_back_to_naive_and_holdout_does_not_leak(spark, panel):
    rows = collect_by_key(
        forecasting.holt_winters_forecast(spark, panel), "region_key", "horizon"
    )
    forecasts = {
        key: [rows[key, horizon].forecast for horizon in range(1, 13)]
        for key, _ in rows
    }
    assert set(forecasts) == set(SERIES) - {ONE_YEAR}
    statuses = {
        OTHER_ENDING: "fitted",
        SHORT: "short",
        GAP: "gap",
        ZERO: "not_positive",
    }
    assert {key: rows[key, 1].status for key in statuses} == statuses
    assert (
        forecasts[OTHER_ENDING]
        == forecasts[REPEATING]
        == pytest.approx(STEADY_SERIES[41:])
    )
    assert forecasts[SHORT] == [None] * 6 + STEADY_SERIES[:6]
    assert forecasts[GAP] == SERIES[GAP][29:41]
    holdout = [
        (rows[OTHER_ENDING, step].date_key, rows[OTHER_ENDING, step].actual)
        for step in range(1, 13)
    ]
    assert holdout == list(zip(month_keys(202509, 12), SERIES[OTHER_ENDING][41:]))


def test_executors_can_fit_without_this_package(spark, tmp_path):
    fit = holt_winters._series_udf(
        smoothing.robust_forecast, "forecast array<double>"
    ).func
    script = (
        "import pickle, sys, pandas; fit = pickle.load(sys.stdin.buffer); "
        "assert 'highseason' not in sys.modules; print(fit(pandas.Series([[5] * 24])).forecast[0][0])"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=cloudpickle.dumps(fit), cwd=tmp_path
    )
    assert float(stdout) == pytest.approx(5)


def test_model_outperforms_baseline_on_holdout(spark, sample_data, sample_series):
    rows = (
        forecasting.holt_winters_forecast(spark, sample_data)
        .where("status = 'fitted' AND actual > 0")
        .collect()
    )
    model_error = median(abs(row.forecast - row.actual) / row.actual for row in rows)
    baseline_error = median(
        abs(sample_series[row[:2]][row.date_key - 100] - row.actual) / row.actual
        for row in rows
    )
    assert model_error < baseline_error


def test_rolling_backtest_scores_each_origin_on_its_test_window(
    spark, sample_data, sample_series
):
    scores = collect_by_key(
        forecasting.rolling_backtest(spark, sample_data),
        "region_key",
        "market_key",
        "months_back",
    )
    expected = {
        (*key, months_back): list(series.items())[: len(series) - months_back]
        for key, series in sample_series.items()
        for months_back in (0, 6, 12)
        if len(series) - months_back >= 36
        and all((nights or 0) > 0 for nights in series.values())
    }
    assert set(scores) == set(expected)
    for key, months in expected.items():
        assert (scores[key].train_months, scores[key].test_from) == (
            len(months) - 12,
            months[-12][0],
        )
        assert scores[key].naive_mape == pytest.approx(
            naive_mape([nights for _, nights in months])
        )
        assert scores[key].model_wins == (
            scores[key].model_mape < scores[key].naive_mape
        )
    assert median(row.model_mape for row in scores.values()) < median(
        row.naive_mape for row in scores.values()
    )

    latest_scores = collect_by_key(
        forecasting.backtest_forecast_models(spark, sample_data),
        "region_key",
        "market_key",
    )
    assert {key: row.model_mape for key, row in latest_scores.items()} == {
        key[:2]: row.model_mape for key, row in scores.items() if row.months_back == 0
    }


def test_outlook_uses_method_recommended_by_backtest(
    spark, sample_data, sample_series, output
):
    scores = collect_by_key(
        forecasting.backtest_forecast_models(spark, sample_data),
        "region_key",
        "market_key",
    )
    assert forecasting.forecast_next_year(
        spark, sample_data, output
    ).count() == 12 * len(sample_series)
    near_baseline = []
    for row in Output(spark, output).current().read("outlook").collect():
        series = sample_series[row[:2]]
        score = scores.get(row[:2])
        assert row.date_key == month_keys(max(series), 13)[row.horizon]
        assert row.baseline == series.get(row.date_key - 100)
        backtest = score[5:] if score else (None, None, "seasonal_naive")
        assert (row.naive_mape, row.model_mape, row.method) == backtest
        if row.method == "seasonal_naive":
            assert row.forecast == row.baseline
        else:
            near_baseline.append(0.5 <= row.forecast / row.baseline <= 2)
    assert mean(near_baseline) > 0.99


@pytest.mark.parametrize(
    "factor, months", [(1.3, range(36, 53)), (0.7, range(36, 53)), (2, [33]), (2, [40])]
)
def test_model_adapts_to_level_shifts_and_ignores_single_outliers(
    spark, tmp_path, factor, months
):
    rng = Random(1)
    perturbed = [
        value * (factor if month in months else 1)
        for month, value in enumerate(STEADY_SERIES)
    ]
    series = [
        [round(value * rng.gauss(1, 0.01)) for value in perturbed] for _ in range(30)
    ]
    rows = [
        row
        for key, nights in enumerate(series)
        for row in make_series_rows(key, 202204, nights)
    ]
    source = write_tables(tmp_path, stored_hotel=rows)

    for job, max_mape_ratio in (
        (forecasting.backtest_forecast_models, 1.25),
        (forecasting.rolling_backtest, 1.5),
    ):
        scores = job(spark, source).collect()
        assert median(row.model_mape for row in scores) <= max_mape_ratio * median(
            row.naive_mape for row in scores
        )
    forecasts = forecasting.holt_winters_forecast(spark, source).collect()
    baseline_error = median(
        abs(series[row.region_key][28 + row.horizon] / row.actual - 1)
        for row in forecasts
    )
    assert median(abs(row.forecast / row.actual - 1) for row in forecasts) <= min(
        0.05, 1.25 * baseline_error
    )


def reference_holt_winters(
    nights: list[int], alpha: float, beta: float, gamma: float, phi: float
):
    """Return the states from month 13 onward, the sum of squared log errors and the next year's forecast total."""
    log_nights = [math.log(value) for value in nights]
    level = mean(log_nights[:12])
    trend, season, states, sse = (
        (mean(log_nights[12:24]) - level) / 12,
        [y - level for y in log_nights[:12]],
        [],
        0,
    )
    for y in log_nights[12:]:
        predicted_level, prev_level = level + phi * trend, level
        level = alpha * (y - season[-12]) + (1 - alpha) * predicted_level
        trend = beta * (level - prev_level) + (1 - beta) * phi * trend
        season.append(gamma * (y - predicted_level) + (1 - gamma) * season[-12])
        states.append(
            [
                math.exp(component)
                for component in (
                    predicted_level + season[-13],
                    level,
                    trend,
                    season[-1],
                )
            ]
        )
        sse += (y - predicted_level - season[-13]) ** 2
    log_forecasts = (
        level + sum(phi**step for step in range(1, h + 1)) * trend + season[h - 13]
        for h in range(1, 13)
    )
    return states, sse, sum(map(math.exp, log_forecasts))


def test_smoothing_and_grid_search_match_reference_implementation(spark, tmp_path):
    rng = Random(2)
    nights = [
        round(value * rng.gauss(1 + month / 100, 0.05))
        for month, value in enumerate(STEADY_SERIES)
    ]
    source = write_tables(tmp_path, stored_hotel=make_series_rows(1, 202204, nights))

    smoothed_df = forecasting.holt_winters_smoothing(spark, source).orderBy("date_key")
    actual = smoothed_df.select(
        "fitted", "level", "trend_factor", "season_factor"
    ).collect()
    assert actual == [
        pytest.approx(state)
        for state in reference_holt_winters(nights, 0.3, 0.1, 0.3, 0.9)[0]
    ]

    grid = product((0.1, 0.3, 0.5, 0.7), (0.01, 0.1), (0.1, 0.3, 0.5), (0.8, 0.9, 0.98))
    best_params = min(
        grid, key=lambda params: reference_holt_winters(nights, *params)[1]
    )
    _, sse, total = reference_holt_winters(nights, *best_params)
    row = forecasting.holt_winters_grid_search(spark, source).first()
    assert (row.alpha, row.beta, row.gamma, row.phi) == best_params
    assert (row.error_factor, row.next_year_nights) == pytest.approx(
        (math.exp(math.sqrt(sse / 41)), total)
    )
