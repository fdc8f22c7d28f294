"""Recursive multi-day forecasts, where each day's prediction feeds the next day's features.

Spark aggregates the hourly data to one row per station. Each task then runs all days and models
for its batch of stations, so the number of stages is independent of the horizon and model count.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bround,
    col,
    collect_list,
    count_if,
    date_add,
    desc,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    nullifzero,
    nvl,
    shiftrightunsigned,
    sort_array,
    stddev_pop,
    struct,
    weekday,
    when,
    xxhash64,
)

from hazeline.columns import (
    AQI_LAGS,
    AQI_ROLLING_MEANS,
    FEATURES,
    LAGS,
    ROLLING_WINDOWS,
    WEATHER,
)
from hazeline.functions.aqi import MAX_AQI, category, classify_forecast_trend
from hazeline.functions.times import FIRST_WEEKEND_DAY, WEEKDAYS, timestamp_literal
from hazeline.functions.values import lookup_by_index, deterministic_random
from hazeline.ml.models import Model
from hazeline.ml.scoring import model_names
from hazeline.operators.hourly import (
    HISTORY_DAYS,
    MIN_HISTORY_ROWS,
    HourSource,
    get_recent_hours,
)
from hazeline.operators.predictions import FORECAST_HOUR
from hazeline.operators.reshape import top_n_per_group
from hazeline.period import Period

HORIZON_DAYS = 3

# Fallback values for when the latest hour has no weather data or no positive AQI.
DEFAULT_WEATHER = {
    "temperature": 25.0,
    "humidity": 50.0,
    "pressure": 1013.0,
    "wind_speed": 10.0,
}
DEFAULT_AQI = 85

# Lower bound on the AQI in daily forecasts.
MIN_FORECAST_AQI = 20

# On-demand forecasts: maximum daily weather drift, humidity bounds and weekend AQI multiplier.
DAILY_DRIFT = {"temperature": 2, "humidity": 5}
HUMIDITY_RANGE = (10, 100)
WEEKEND_FACTOR = 0.95

# Takes a model, a batch of stations and the forecast dates; returns the stations' state per date.
_ForecastStrategy = Callable[
    [Model, pd.DataFrame, Sequence[pd.DatetimeIndex]], list[pd.DataFrame]
]
_ORIGIN_KEY = ("station_id", "origin")
_DAILY_COLUMN_TYPES = {
    "station_id": "bigint",
    "origin": "date",
    "model_name": "string",
    "day_no": "int",
    "current_aqi": "int",
    "temperature": "double",
    "humidity": "double",
    "predicted": "double",
    "last_predicted": "double",
}


def build_inference_vectors(hour_source: HourSource, as_of: datetime) -> DataFrame:
    """Build each station's forecast input from its latest conditions and recent AQI history."""

    def select_rows_with_aqi(df: DataFrame) -> DataFrame:
        return df.where(isnotnull("aqi")).select("station_id", "ts", "aqi", *WEATHER)

    period = Period.ending(as_of, HISTORY_DAYS)
    history_df = get_recent_hours(hour_source, period, select_rows_with_aqi).withColumn(
        "origin", lit(as_of.date())
    )
    return build_origin_vectors(history_df, period.contains())


def build_origin_vectors(history_df: DataFrame, is_recent: Column) -> DataFrame:
    """Build one feature vector per station and forecast ``origin`` from the history at that date.

    If a station has too few recent hours, its lags and rolling means fall back to its current AQI.
    """
    latest_df = top_n_per_group(
        history_df, _ORIGIN_KEY, [desc("ts")], 24 * HISTORY_DAYS + 1
    )
    history_rows = count_if(is_recent)

    def nth_latest(name: str, rank_no: int) -> Column:
        return F.max(when(col("rank_no") == rank_no, col(name)))

    def trailing_aqi(num_rows: int) -> Column:
        return when(col("rank_no") <= num_rows, col("aqi"))

    def if_enough_history(value: Column, fallback: Column | float) -> Column:
        return (
            when(history_rows >= MIN_HISTORY_ROWS, value)
            .otherwise(fallback)
            .cast("double")
        )

    current_aqi = nth_latest("aqi", 1)
    return latest_df.groupBy(*_ORIGIN_KEY).agg(
        F.max("ts").alias("current_ts"),
        current_aqi.alias("current_aqi"),
        when(current_aqi > 0, current_aqi).otherwise(DEFAULT_AQI).alias("recent_aqi"),
        history_rows.alias("history_rows"),
        *(
            nvl(nullifzero(nth_latest(w, 1)), lit(DEFAULT_WEATHER[w])).alias(w)
            for w in WEATHER
        ),
        *(
            if_enough_history(nth_latest("aqi", n), current_aqi).alias(name)
            for name, n in zip(AQI_LAGS, LAGS)
        ),
        *(
            if_enough_history(avg(trailing_aqi(n)), current_aqi).alias(name)
            for name, n in zip(AQI_ROLLING_MEANS, ROLLING_WINDOWS)
        ),
        if_enough_history(stddev_pop(trailing_aqi(24)), 0.0).alias(
            "aqi_rolling_std_24h"
        ),
    )


def daily_forecasts(
    vectors_df: DataFrame, models: Sequence[Model], horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast from each feature vector with each model, holding the weather constant."""
    return _forecast_days(
        vectors_df, models, _forecast_with_constant_weather, horizon
    ).select(
        *("station_id", "model_name", "day_no", "for_date"),
        lookup_by_index(WEEKDAYS, weekday("for_date")).alias("weekday_name"),
        "aqi",
        category(col("predicted")).alias("category"),
        col("model_name").isin([m.name for m in models if m.is_best]).alias("is_best"),
        "current_aqi",
        classify_forecast_trend(col("current_aqi"), bround("last_predicted", 1)).alias(
            "trend"
        ),
    )


def on_demand_forecasts(
    vectors_df: DataFrame,
    models: Sequence[Model],
    as_of: datetime,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast from current conditions only, with random weather drift and lower weekend AQI.

    If a model fails or returns NaN, all its days fall back to an estimate based on the current AQI.
    """
    drift_columns = {
        f"{name}_step_{n}": max_drift
        * (2 * deterministic_random(f"{name} {as_of} {n}", "station_id") - 1)
        for name, max_drift in DAILY_DRIFT.items()
        for n in range(1, horizon + 1)
    }
    initial_state_df = vectors_df.withColumns(
        {**drift_columns, "origin": lit(as_of.date())}
    )
    forecasts_df = _forecast_days(
        initial_state_df, models, _forecast_with_weather_drift, horizon
    )
    return forecasts_df.select(
        "station_id", "model_name", "day_no", "for_date", *DAILY_DRIFT, "aqi"
    )


def build_prediction_records(
    forecasts_df: DataFrame,
    models: Sequence[Model],
    as_of: datetime,
    saved_at: datetime,
) -> DataFrame:
    """Nest daily forecasts into one record per station, matching the predictions table schema."""
    for_date = col("for_date").cast("string").alias("for_date")
    day_struct = struct("day_no", for_date, "weekday_name", "aqi", "category")
    display_names = map_from_arrays(
        model_names(models), lit([m.display_name for m in models])
    )
    model_struct = struct(
        "model_name",
        display_names[col("model_name")].alias("model_display_name"),
        "predictions",
        "is_best",
    )
    best_model_name = when(col("is_best"), col("model_name"))
    return (
        forecasts_df.groupBy("station_id", "current_aqi", "model_name", "is_best")
        .agg(sort_array(collect_list(day_struct)).alias("predictions"))
        .groupBy("station_id", "current_aqi")
        .agg(
            sort_array(collect_list(model_struct)).alias("all_model_predictions"),
            F.min(best_model_name).alias("best_model"),
            F.max(array_size("predictions")).alias("prediction_horizon_days"),
            min_by("predictions", best_model_name).alias("predictions"),
        )
        .withColumns(
            {"ts": timestamp_literal(as_of), "saved_at": timestamp_literal(saved_at)}
        )
        .withColumn(
            "prediction_id", shiftrightunsigned(xxhash64("station_id", "saved_at"), 1)
        )
    )


def _forecast_days(
    vectors_df: DataFrame,
    models: Sequence[Model],
    strategy: _ForecastStrategy,
    horizon: int,
) -> DataFrame:
    def forecast(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            origins = pd.DatetimeIndex(batch.origin.to_numpy("datetime64[D]"))
            dates = [origins + timedelta(days=n) for n in range(1, horizon + 1)]
            for model in models:
                daily_states = strategy(model, batch, dates)
                shared_columns = {
                    "model_name": model.name,
                    "last_predicted": daily_states[-1].predicted,
                }
                for day_no, day_state in enumerate(daily_states, 1):
                    yield day_state.assign(day_no=day_no, **shared_columns)[
                        list(_DAILY_COLUMN_TYPES)
                    ]

    schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in _DAILY_COLUMN_TYPES.items()
    )
    return vectors_df.mapInPandas(forecast, schema).withColumns(
        {"for_date": date_add("origin", "day_no"), "aqi": bround("predicted", 1)}
    )


def _forecast_with_constant_weather(
    model: Model, state: pd.DataFrame, dates: Sequence[pd.DatetimeIndex]
) -> list[pd.DataFrame]:
    daily_states = []
    for day in dates:
        state = state.assign(
            **_noon_calendar_features(day),
            time_of_day=1,
            aqi_change_1h=state.aqi_lag_1h - state.aqi_lag_3h,
            aqi_change_6h=state.aqi_lag_1h - state.aqi_lag_6h,
        )
        raw_pred = _predict(model, state)
        predicted = np.where(raw_pred > 0, raw_pred, state.recent_aqi).clip(
            MIN_FORECAST_AQI, MAX_AQI
        )
        state = state.assign(
            predicted=predicted,
            **_shift_lags(state, predicted),
            aqi_rolling_mean_6h=(5 * state.aqi_rolling_mean_6h + predicted) / 6,
            aqi_rolling_mean_24h=(23 * state.aqi_rolling_mean_24h + predicted) / 24,
        )
        daily_states.append(state)
    return daily_states


def _forecast_with_weather_drift(
    model: Model, state: pd.DataFrame, dates: Sequence[pd.DatetimeIndex]
) -> list[pd.DataFrame]:
    current_aqi = state.current_aqi.to_numpy(float)
    state = state.assign(
        **dict.fromkeys(AQI_LAGS + AQI_ROLLING_MEANS, current_aqi),
        aqi_rolling_std_24h=0.1 * current_aqi,
        aqi_change_1h=0,
        aqi_change_6h=0,
    )
    daily_states, aqi_history = [], [current_aqi]
    for day_no, day in enumerate(dates, 1):
        state = state.assign(
            **_noon_calendar_features(day),
            time_of_day=2,
            temperature=state.temperature + state[f"temperature_step_{day_no}"],
            humidity=(state.humidity + state[f"humidity_step_{day_no}"]).clip(
                *HUMIDITY_RANGE
            ),
        )
        try:
            raw_pred = _predict(model, state)
        except (ValueError, IndexError):
            raw_pred = np.full(len(state), np.nan)
        predicted = raw_pred.clip(0, MAX_AQI) * np.where(
            state.is_weekend, WEEKEND_FACTOR, 1
        )
        aqi_history.append(predicted)
        state = state.assign(
            **_shift_lags(state, predicted),
            **dict.fromkeys(AQI_ROLLING_MEANS, np.mean(aqi_history, axis=0)),
            aqi_rolling_std_24h=np.std(aqi_history, axis=0),
            aqi_change_1h=predicted - aqi_history[-2],
        )
        daily_states.append(state)
    failed = np.isnan(aqi_history).any(axis=0)
    return [
        day_state.assign(
            predicted=np.where(
                failed, current_aqi * (0.9 + 0.03 * day_no), aqi_history[day_no]
            )
        )
        for day_no, day_state in enumerate(daily_states, 1)
    ]


def _noon_calendar_features(day: pd.DatetimeIndex) -> dict[str, object]:
    return {
        "hour": FORECAST_HOUR,
        "day": day.day,
        "month": day.month,
        "year": day.year,
        "day_of_week": day.weekday,
        "is_weekend": (day.weekday >= FIRST_WEEKEND_DAY).astype(int),
    }


def _shift_lags(state: pd.DataFrame, latest_aqi: np.ndarray) -> dict[str, np.ndarray]:
    return dict(
        zip(AQI_LAGS, [latest_aqi, *(state[name].to_numpy() for name in AQI_LAGS)])
    )


def _predict(model: Model, state: pd.DataFrame) -> np.ndarray:
    return model.predict(state[list(FEATURES)].to_numpy(float))
