"""Holt-Winters smoothing with damped additive trend and additive seasonality, vectorized with NumPy.

The first axis of the state arrays indexes series of equal length and the second indexes candidate weights,
so one pass over the months updates them all. The model follows Gardner and McKenzie (1985).
"""

from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PERIOD = 12

# Candidate smoothing weights as rows of alpha, beta, gamma and phi, in ascending order.
GRID = np.array(
    list(product((0.1, 0.3, 0.5, 0.7), (0.01, 0.1), (0.1, 0.3, 0.5), (0.8, 0.9, 0.98)))
)

_ERROR_TIE_TOLERANCE = 1e-9
_SPIKE_DEVIATIONS = 4
_MIN_DEVIATION = 0.005
_TYPICAL_GROWTH = 0.05
# Converts the median absolute value of a signed sum of four errors to the standard deviation of one error.
_MAD_TO_DEVIATION = 1.4826 / 2


class Smoother:
    """Level, trend and seasonal state for multiple series and multiple sets of weights."""

    def __init__(
        self,
        level: np.ndarray,
        trend: np.ndarray,
        season: np.ndarray,
        month: int,
        weights: np.ndarray,
    ):
        self.alpha, self.beta, self.gamma, self.phi = weights.T
        self.level = level[:, None]
        self.trend = trend[:, None]
        self.season = [season[:, [season_idx]] for season_idx in range(PERIOD)]
        self.month = month

    @classmethod
    def after_first_year(cls, logs: np.ndarray, weights: np.ndarray) -> "Smoother":
        """Initialize level and seasonality from the first year, and trend from the growth into the second."""
        level = logs[:, :PERIOD].mean(axis=1)
        trend = (logs[:, PERIOD : 2 * PERIOD].mean(axis=1) - level) / PERIOD
        return cls(level, trend, logs[:, :PERIOD] - level[:, None], PERIOD, weights)

    @classmethod
    def from_medians(cls, logs: np.ndarray, weights: np.ndarray) -> "Smoother":
        """Initialize the state before the first month from medians, which are robust to one outlier or level shift."""
        trend, season = _estimate_trend_and_season(logs)
        adjusted = _remove_trend_and_season(logs, trend, season)
        return cls(
            np.median(adjusted[:, : PERIOD // 2], axis=1), trend, season, 0, weights
        )

    def observe(self, value: np.ndarray) -> np.ndarray:
        """Update the state with the next month's value and return the one-step-ahead forecast error."""
        season_idx = self.month % PERIOD
        damped_trend = self.phi * self.trend
        error = value[:, None] - (self.level + damped_trend + self.season[season_idx])
        self.level = self.level + damped_trend + self.alpha * error
        self.trend = damped_trend + self.alpha * self.beta * error
        self.season[season_idx] = self.season[season_idx] + self.gamma * error
        self.month += 1
        return error

    def fit(self, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Process all remaining months. Return the index of each series' best weights and their sum of squared errors."""
        sse = sum(self.observe(value) ** 2 for value in logs.T[self.month :])
        best_idx = np.argmax(
            sse <= sse.min(axis=1, keepdims=True) + _ERROR_TIE_TOLERANCE, axis=1
        )
        return best_idx, sse[np.arange(len(best_idx)), best_idx]

    def next_year(self, best_idx: np.ndarray) -> np.ndarray:
        """Forecast the next twelve months on the original scale, using each series' selected weights."""
        selected = np.arange(len(best_idx)), best_idx
        damping_sums = np.cumsum(
            self.phi[best_idx, None] ** np.arange(1, PERIOD + 1), axis=1
        )
        season = np.stack(
            [
                self.season[(self.month + step) % PERIOD][selected]
                for step in range(PERIOD)
            ],
            axis=1,
        )
        return np.exp(
            self.level[selected][:, None]
            + damping_sums * self.trend[selected][:, None]
            + season
        )


def components(
    logs: np.ndarray, weights: tuple[float, float, float, float]
) -> dict[str, np.ndarray]:
    """Return the fitted value, level, trend factor and seasonal factor for each month after the first year."""
    smoother = Smoother.after_first_year(logs, np.array([weights]))
    history = []
    for month in range(PERIOD, logs.shape[1]):
        fitted = logs[:, [month]] - smoother.observe(logs[:, month])
        history.append(
            [fitted, smoother.level, smoother.trend, smoother.season[month % PERIOD]]
        )
    factors = np.exp(np.concatenate(history, axis=2))
    return dict(zip(("fitted", "level", "trend_factor", "season_factor"), factors))


def grid_search(logs: np.ndarray) -> dict[str, np.ndarray]:
    """Return the weights with the lowest one-step error, their RMSE as a factor, and next year's forecast total."""
    smoother = Smoother.after_first_year(logs, GRID)
    best_idx, sse = smoother.fit(logs)
    return {
        **dict(zip(("alpha", "beta", "gamma", "phi"), GRID[best_idx].T)),
        "error_factor": np.exp(np.sqrt(sse / (logs.shape[1] - PERIOD))),
        "next_year_nights": smoother.next_year(best_idx).sum(axis=1),
    }


def robust_forecast(logs: np.ndarray) -> dict[str, np.ndarray]:
    """Forecast twelve months ahead by clipping isolated spikes, then fitting the standard model to all errors."""
    clipped = clip_spikes(logs)
    smoother = Smoother.from_medians(clipped, GRID)
    return {"forecast": smoother.next_year(smoother.fit(clipped)[0])}


def clip_spikes(logs: np.ndarray) -> np.ndarray:
    """Clip a month that is far above or below both neighbours, such as a duplicate load, to the closer one.

    A change that lasts at least two months is preserved, regardless of its size.
    """
    seasonal_diffs = logs[:, PERIOD:] - logs[:, :-PERIOD]
    robust_std = (
        np.median(np.abs(np.diff(seasonal_diffs)), axis=1, keepdims=True)
        * _MAD_TO_DEVIATION
    )
    adjusted = _remove_trend_and_season(logs, *_estimate_trend_and_season(logs))
    residuals = adjusted - _running_median(adjusted, 3)
    return np.where(
        np.abs(residuals) > _SPIKE_DEVIATIONS * np.maximum(robust_std, _MIN_DEVIATION),
        logs - residuals,
        logs,
    )


def _estimate_trend_and_season(logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimate monthly trend and seasonality from first differences, since a level shift affects only one of them."""
    diffs = _median_by_month(np.diff(logs))
    # Seasonal differences should sum to zero over a year. The remainder is growth, unless some vary between years.
    variances = (
        _median_by_month(
            np.abs(_remove_trend_and_season(np.diff(logs), np.zeros(len(logs)), diffs))
        )
        ** 2
    )
    diffs -= (
        diffs.sum(axis=1, keepdims=True)
        * variances
        / (variances.sum(axis=1, keepdims=True) + _TYPICAL_GROWTH**2)
    )
    trend = diffs.mean(axis=1)
    season = np.roll(np.cumsum(diffs - trend[:, None], axis=1), 1, axis=1)
    adjusted = _remove_trend_and_season(logs, trend, season)
    season += _median_by_month(adjusted - _running_median(adjusted, PERIOD + 1))
    # Use the more conservative trend estimate: the first is noisy, and the second can mistake a level shift for growth.
    yoy_trend = np.median(logs[:, PERIOD:] - logs[:, :-PERIOD], axis=1) / PERIOD
    return np.median([trend, yoy_trend, 0 * trend], axis=0), season - season.mean(
        axis=1, keepdims=True
    )


def _remove_trend_and_season(
    logs: np.ndarray, trend: np.ndarray, season: np.ndarray
) -> np.ndarray:
    months = np.arange(logs.shape[1])
    return logs - np.outer(trend, months + 1) - season[:, months % PERIOD]


def _median_by_month(values: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            np.median(values[:, season_idx::PERIOD], axis=1)
            for season_idx in range(PERIOD)
        ],
        axis=1,
    )


def _running_median(values: np.ndarray, width: int) -> np.ndarray:
    medians = np.median(sliding_window_view(values, width, axis=1), axis=2)
    return np.pad(medians, [(0, 0), (width // 2, width // 2)], "edge")
