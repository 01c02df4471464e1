"""Holt-Winters column functions that operate on whole time series.

Spark has no efficient expression for a recursion over months and a parameter grid, so this step uses
pandas UDFs. Spark builds and distributes the series, and each task fits its Arrow batches in NumPy.
A series is an array of at least 24 positive monthly values; a null series yields nulls.
"""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from highseason.functions.columns import ColumnOrName
from highseason.operators import smoothing

MIN_MONTHS = 2 * smoothing.PERIOD

# Small enough for a batch's model state to fit in the CPU cache.
_SERIES_PER_BATCH = 256

# Pickle these modules by value, so executors need NumPy and pandas installed but not this package.
cloudpickle.register_pickle_by_value(smoothing)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def forecast(series: ColumnOrName) -> Column:
    """Forecast the next twelve months, fitting the smoothing weights separately for each series."""
    return _series_udf(smoothing.robust_forecast, "forecast array<double>")(series)[
        "forecast"
    ]


def components(
    series: ColumnOrName, weights: tuple[float, float, float, float]
) -> Column:
    """Return a struct of monthly fitted values and components after the first year, for fixed alpha, beta, gamma and phi."""
    schema = "fitted array<double>, level array<double>, trend_factor array<double>, season_factor array<double>"
    return _series_udf(partial(smoothing.components, weights=weights), schema)(series)


def grid_search(series: ColumnOrName) -> Column:
    """Return a struct of the best weights on the grid, their error factor and next year's forecast total."""
    schema = "alpha double, beta double, gamma double, phi double, error_factor double, next_year_nights double"
    return _series_udf(smoothing.grid_search, schema)(series)


def _series_udf(
    model: Callable[[np.ndarray], dict[str, np.ndarray]], schema: str
) -> Callable[..., Column]:
    """Build a pandas UDF that groups series by length and passes them to `model` as log-transformed matrices."""
    field_names = [field.split()[0] for field in schema.split(",")]

    def fit_batch(batch: pd.Series) -> pd.DataFrame:
        results = {name: [None] * len(batch) for name in field_names}
        series = batch.to_numpy()
        lengths = np.array([0 if values is None else len(values) for values in series])
        for length in np.unique(lengths[lengths > 0]):
            indices = np.flatnonzero(lengths == length)
            for chunk_indices in np.split(
                indices, range(_SERIES_PER_BATCH, len(indices), _SERIES_PER_BATCH)
            ):
                for name, values in model(
                    np.log(np.stack(series[chunk_indices]))
                ).items():
                    for index, value in zip(chunk_indices, values):
                        results[name][index] = value
        return pd.DataFrame(results)

    return pandas_udf(fit_batch, schema)
