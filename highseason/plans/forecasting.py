"""Hotel series forecasting with a Holt-Winters model and a seasonal naive baseline.

Models are trained only on the months since `Settings.forecast_from`, when demand returned to normal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    ln,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from highseason.functions import months
from highseason.functions.columns import first_match
from highseason.operators import holt_winters, panel
from highseason.operators.holt_winters import MIN_MONTHS
from highseason.settings import DEFAULTS, Settings
from highseason.sources.outputs import publish_table
from highseason.sources.schemas import SERIES_KEYS
from highseason.sources.star import Star, StarSource

MONTHS_PER_YEAR = 12
MODEL, BASELINE = "holt_winters", "seasonal_naive"


def regularize_monthly_series(spark: SparkSession, source: StarSource) -> DataFrame:
    """Fill in the missing months of each series. Added rows are flagged `inserted` and have null nights."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("date_key")
    gap = coalesce(
        lead(months.month_ordinal()).over(series_window) - months.month_ordinal() - 1,
        lit(0),
    )
    return (
        panel.monthly_sums(_read_hotel_nights(spark, source), SERIES_KEYS, "nights")
        .withColumn("gap", gap)
        .withColumn("ahead", expr("explode(sequence(0, gap))"))
        .select(
            *SERIES_KEYS,
            add_months(months.first_day(), "ahead").alias("date"),
            expr("if(ahead = 0, nights, NULL) AS nights"),
            expr("ahead > 0 AS inserted"),
        )
    )


def holdout_split(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each series for backtesting: label the last twelve months 'test' and earlier months 'train'."""
    exploded_df = _read_recent_series(spark, source, settings).select(
        *SERIES_KEYS,
        "first_key",
        size("nights").alias("months"),
        posexplode_outer("nights").alias("elapsed", "nights"),
    )
    return exploded_df.select(
        *SERIES_KEYS,
        months.shift_months("first_key", "elapsed").alias("date_key"),
        expr("elapsed + 1 AS step"),
        expr(f"if(months - elapsed > {MONTHS_PER_YEAR}, 'train', 'test') AS split"),
        "nights",
        ln("nights").alias("log_nights"),
    )


def seasonal_naive_forecast(
    spark: SparkSession, source: StarSource, output: str | None = None
) -> DataFrame:
    """Publish a twelve-month forecast that repeats the last twelve months of each series."""
    series_df = panel.collect_series(
        _read_hotel_nights(spark, source), SERIES_KEYS, "nights"
    )
    forecast_df = _explode_by_horizon(
        series_df, col("last_key"), forecast=_last_year("nights")
    )
    return publish_table(output, "seasonal_naive_forecast", forecast_df)


def seasonal_naive_errors(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute the baseline's mean absolute percentage error (MAPE) per series and year over the full history."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("year")
    prior_year_nights = when(
        lag("year").over(series_window) == col("year") - 1,
        lag("nights").over(series_window),
    )
    yearly_df = panel.aggregate_to_year_rows(
        _read_hotel_nights(spark, source), SERIES_KEYS, "nights"
    ).withColumn("forecast", prior_year_nights)
    return (
        panel.explode_to_month_rows(yearly_df, "nights", "forecast", only_present=False)
        .filter("nights > 0 AND forecast IS NOT NULL")
        .groupBy(*SERIES_KEYS, "year")
        .agg(
            expr("int(count(*)) AS months_scored"),
            expr("100 * avg(abs(forecast - nights) / nights) AS mape"),
        )
    )


def holt_winters_smoothing(
    spark: SparkSession,
    source: StarSource,
    settings: Settings = DEFAULTS,
    weights: tuple[float, float, float, float] = (0.3, 0.1, 0.3, 0.9),
) -> DataFrame:
    """Decompose each complete series into level, trend and seasonality, using fixed alpha, beta, gamma and phi."""
    series_df = _read_recent_series(spark, source, settings).filter(_can_fit("nights"))
    smoothed_df = series_df.withColumn(
        "parts", holt_winters.components("nights", weights)
    ).select(
        *SERIES_KEYS,
        "first_key",
        F.slice("nights", MONTHS_PER_YEAR + 1, size("nights")).alias("nights"),
        "parts.*",
    )
    monthly_values = arrays_zip(
        "nights", "fitted", "level", "trend_factor", "season_factor"
    )
    exploded_df = smoothed_df.select(
        *SERIES_KEYS, "first_key", posexplode(monthly_values).alias("elapsed", "month")
    )
    return exploded_df.select(
        *SERIES_KEYS,
        months.shift_months("first_key", col("elapsed") + MONTHS_PER_YEAR).alias(
            "date_key"
        ),
        "month.*",
    )


def holt_winters_grid_search(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Grid-search each complete series' weights by one-step-ahead error, and forecast next year's total."""
    series_df = _read_recent_series(spark, source, settings).filter(_can_fit("nights"))
    tuned_df = series_df.withColumn("best", holt_winters.grid_search("nights"))
    return tuned_df.select(*SERIES_KEYS, size("nights").alias("months"), "best.*")


def holt_winters_forecast(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return forecasts and actuals for the held-out last twelve months of each series.

    If the model cannot be fitted to the training data, the forecast falls back to the baseline and
    `status` gives the reason: 'short', 'gap' or 'not_positive'.
    """
    series_df = _train_test_split(
        _read_recent_series(spark, source, settings).filter(
            size("nights") > MONTHS_PER_YEAR
        )
    )
    status = first_match(
        {
            "fitted": _can_fit("train"),
            "short": size("train") < MIN_MONTHS,
            "gap": exists("train", isnull),
        }
    ).otherwise("not_positive")
    model_forecast = holt_winters.forecast(when(_can_fit("train"), col("train")))
    forecast = coalesce(model_forecast, _last_year("train").cast("array<double>"))
    origin = months.shift_months("last_key", -MONTHS_PER_YEAR)
    return _explode_by_horizon(
        series_df.withColumn("status", status),
        origin,
        "status",
        actual=col("test"),
        forecast=forecast,
    )


def backtest_forecast_models(
    spark: SparkSession, source: StarSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest on each complete series' last year, recommending the model only if its MAPE is below the baseline's."""
    series_df = _read_recent_series(spark, source, settings).filter(
        _can_fit("nights", held_out=MONTHS_PER_YEAR)
    )
    return _backtest(series_df).select(
        *SERIES_KEYS,
        "train_months",
        "test_from",
        col("last_key").alias("test_to"),
        "naive_mape",
        "model_mape",
        _best_model_name().alias("recommended"),
    )


def rolling_backtest(
    spark: SparkSession,
    source: StarSource,
    settings: Settings = DEFAULTS,
    origins: Sequence[int] = (0, 6, 12),
) -> DataFrame:
    """Repeat the backtest from earlier forecast origins to check whether the model selection is stable."""
    truncated_df = (
        _read_recent_series(spark, source, settings)
        .filter(_can_fit("nights", held_out=MONTHS_PER_YEAR))
        .withColumn("months_back", explode(lit(list(origins))))
        .filter(f"size(nights) - months_back >= {MIN_MONTHS + MONTHS_PER_YEAR}")
        .withColumn("nights", expr("slice(nights, 1, size(nights) - months_back)"))
    )
    return _backtest(truncated_df).select(
        *SERIES_KEYS,
        "months_back",
        "train_months",
        "test_from",
        "naive_mape",
        "model_mape",
        "model_wins",
    )


def forecast_next_year(
    spark: SparkSession,
    source: StarSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a twelve-month `outlook` for each series, with the model and baseline backtest errors.

    If the model beat the baseline in the backtest, it is refitted on all months; otherwise the baseline is used.
    """
    scored_df = _backtest(_read_recent_series(spark, source, settings)).withColumn(
        "method", _best_model_name()
    )
    model_forecast = holt_winters.forecast(when(col("model_wins"), col("nights")))
    baseline = _last_year("nights")
    outlook_df = _explode_by_horizon(
        scored_df,
        col("last_key"),
        "method",
        "naive_mape",
        "model_mape",
        baseline=baseline,
        forecast=coalesce(model_forecast, baseline.cast("array<double>")),
    )
    published_df = publish_table(output, "outlook", outlook_df)
    return published_df.select(
        *SERIES_KEYS, "horizon", "date_key", "baseline", "method", "forecast"
    )


def _read_hotel_nights(spark: SparkSession, source: StarSource) -> DataFrame:
    return Star.open(spark, source).hotel.withColumnRenamed("overnight_stays", "nights")


def _read_recent_series(
    spark: SparkSession, source: StarSource, settings: Settings
) -> DataFrame:
    recent_df = _read_hotel_nights(spark, source).filter(
        col("date_key") >= settings.forecast_from
    )
    return panel.collect_series(recent_df, SERIES_KEYS, "nights")


def _can_fit(series_col: str, held_out: int = 0) -> Column:
    """Check that a series has two years of training data and only positive values, as the log transform requires."""
    return expr(
        f"size({series_col}) >= {MIN_MONTHS + held_out} AND forall({series_col}, value -> (value > 0) IS TRUE)"
    )


def _last_year(series_col: str) -> Column:
    """Return the last twelve values of a series, left-padded with nulls if it is shorter."""
    return expr(
        f"slice(concat(array_repeat(bigint(NULL), {MONTHS_PER_YEAR}), {series_col}), -{MONTHS_PER_YEAR}, {MONTHS_PER_YEAR})"
    )


def _train_test_split(series_df: DataFrame) -> DataFrame:
    train = expr(f"slice(nights, 1, greatest(size(nights) - {MONTHS_PER_YEAR}, 0))")
    return series_df.withColumns({"train": train, "test": _last_year("nights")})


def _backtest(series_df: DataFrame) -> DataFrame:
    """Add the test window and the model and baseline MAPE. Both errors are null if a series cannot be backtested."""
    forecasts = {"naive": _last_year("train"), "model": holt_winters.forecast("train")}
    return (
        _train_test_split(series_df)
        .withColumn(
            "train", when(_can_fit("nights", held_out=MONTHS_PER_YEAR), col("train"))
        )
        .withColumns({"train_months": array_size("train"), **forecasts})
        .withColumns({f"{name}_mape": _mape(name, "test") for name in forecasts})
        .withColumn("test_from", months.shift_months("first_key", "train_months"))
        .withColumn("model_wins", expr("model_mape < naive_mape"))
    )


def _mape(forecast_col: str, actual_col: str) -> Column:
    errors = f"zip_with({forecast_col}, {actual_col}, (expected, seen) -> abs(expected - seen) / seen)"
    return expr(
        f"aggregate({errors}, 0D, (sum, error) -> sum + error) * 100 / {MONTHS_PER_YEAR}"
    )


def _best_model_name() -> Column:
    return when(col("model_wins"), MODEL).otherwise(BASELINE)


def _explode_by_horizon(
    series_df: DataFrame, origin: Column, *passthrough_cols: str, **array_cols: Column
) -> DataFrame:
    """Explode twelve-month arrays into one row per `horizon`, starting the month after `origin`."""
    exploded_df = series_df.withColumns(array_cols).select(
        *SERIES_KEYS,
        *passthrough_cols,
        origin.alias("origin"),
        posexplode(arrays_zip(*array_cols)).alias("elapsed", "month"),
    )
    horizon = col("elapsed") + 1
    return exploded_df.select(
        *SERIES_KEYS,
        horizon.alias("horizon"),
        months.shift_months("origin", horizon).alias("date_key"),
        *passthrough_cols,
        "month.*",
    )
