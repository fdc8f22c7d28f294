"""Warehouse tables and report directories, stored under a single root path."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hazeline.columns import (
    CALENDAR_COLUMNS,
    COORDINATES,
    MEASURES,
    METRICS,
    WEATHER,
    build_schema_fragment,
)
from hazeline.operators.hourly import current_hours, merged_arrivals, exclude_stations
from hazeline.operators.registry import MODEL_KEY, RUN_KEY, models_in_service
from hazeline.period import Period
from hazeline.sources.tables import FORECAST_DAYS_TYPE, SCALER_SCHEMA, SCHEMAS
from hazeline.storage.table import ConflictResolver, Table, keep_latest_by

_VALUES_SCHEMA = f"aqi int, {build_schema_fragment(MEASURES, 'double')}"
_WEATHER_SCHEMA = build_schema_fragment(WEATHER, "double")
_COORDINATES_SCHEMA = build_schema_fragment(COORDINATES, "double")
_METRICS_SCHEMA = build_schema_fragment(METRICS, "double")
_HOUR_SCHEMA = (
    "station_id bigint, hour_start timestamp_ntz, ts timestamp_ntz, reading_id bigint"
)
_MODEL_SCHEMA = f"""
    {SCHEMAS["served_models"]}, model_version string, train_rows bigint, test_rows bigint,
    as_of timestamp_ntz, save_no int"""
_SAVED_DAYS_TYPE = FORECAST_DAYS_TYPE.replace(
    "aqi double", "aqi double, category string"
)
_SAVED_PREDICTION_SCHEMA = SCHEMAS["predictions"].replace(
    FORECAST_DAYS_TYPE, _SAVED_DAYS_TYPE
)

STATION_MODEL_SCHEMA = f"""
    station_id bigint, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double,
    test_mae double, test_r2 double, skipped boolean, {SCALER_SCHEMA}, intercept double,
    coefficients array<double>"""


class _TableDescriptor:
    """Declares a table stored in a directory named after the attribute."""

    def __init__(
        self, schema: str, resolver: ConflictResolver | None = None, **partitions: str
    ):
        self._schema = schema
        self._resolve = resolver
        self._partitions = partitions

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, warehouse: "Warehouse", owner: type) -> Table:
        path = f"{warehouse.root}/{self._name}"
        schema = StructType.fromDDL(self._schema)
        return Table(warehouse.spark, path, schema, self._partitions, self._resolve)


@dataclass(frozen=True)
class Report:
    """The export directory of a single job run."""

    spark: SparkSession
    folder: str

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads it back."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def csv(self, name: str, summary_df: DataFrame, *order: str) -> None:
        """Write a small summary, such as a top-N list, as one sorted CSV file with a header."""
        single_partition_df = summary_df.repartition(1).sortWithinPartitions(*order)
        single_partition_df.write.csv(f"{self.folder}/{name}", header=True)


class Warehouse:
    """Catalog of the tables and reports that the jobs write."""

    # Feature store. The non-null ID (reading, poll or request) identifies each row's source.
    features = _TableDescriptor(
        f"""{_HOUR_SCHEMA}, poll_id bigint, request_id bigint, obs_date date, {build_schema_fragment(CALENDAR_COLUMNS, "int")},
        {_VALUES_SCHEMA}, {_COORDINATES_SCHEMA}""",
        current_hours,
        on_date="to_date(hour_start)",
    )
    # Hourly record count per day of the feature store, as of ``last_load`` and ``written_rows``.
    day_counts = _TableDescriptor(
        "day string, last_load string, written_rows bigint, records bigint",
        keep_latest_by("day"),
    )
    valid_readings = _TableDescriptor(SCHEMAS["readings"])
    rejected_readings = _TableDescriptor(
        f"{SCHEMAS['readings']}, missing_fields array<string>"
    )

    # Audit logs for job runs and polls.
    runs = _TableDescriptor(
        """run_id string, job string, started_at timestamp_ntz, finished_at timestamp_ntz,
        success boolean, steps map<string, string>, facts map<string, string>, error string"""
    )
    poll_runs = _TableDescriptor(
        """poll_id bigint, station_id bigint, started_at timestamp_ntz, fetch_step string,
        engineering_step string, missing_fields array<string>, success boolean, run_id string""",
        keep_latest_by("poll_id"),
    )
    training_checks = _TableDescriptor(
        """station_id bigint, total_records bigint, training_records bigint, sample_rows bigint,
        data_check string, data_fetch string, sample_check string, success boolean, message string,
        run_id string"""
    )

    # Network-wide models: currently served models, version history and one record per training run.
    models = _TableDescriptor(_MODEL_SCHEMA, models_in_service)
    model_versions = _TableDescriptor(_MODEL_SCHEMA)
    training_runs = _TableDescriptor(
        f"""trained_at timestamp_ntz, best_model string,
        models map<string, struct<{_METRICS_SCHEMA}, model_display_name string>>""",
        keep_latest_by("trained_at"),
    )
    scalers = _TableDescriptor(f"fitted_at timestamp_ntz, {SCALER_SCHEMA}")

    # Per-station models.
    station_models = _TableDescriptor(STATION_MODEL_SCHEMA)
    station_archive = _TableDescriptor(SCHEMAS["model_archive"])
    station_registry = _TableDescriptor(
        f"""station_id bigint, model_name string, version_id bigint, trained_at timestamp_ntz,
        model_version string, is_best boolean, feature_names array<string>, {_METRICS_SCHEMA},
        version_count bigint, first_version_id bigint""",
        keep_latest_by(*MODEL_KEY),
    )
    station_runs = _TableDescriptor(
        f"""station_id bigint, run_id bigint, run_ts timestamp_ntz, model_count int,
        models array<struct<model_name string, {_METRICS_SCHEMA}>>, best_model string""",
        keep_latest_by(*RUN_KEY),
    )

    # Serving tables.
    predictions = _TableDescriptor(
        f"{_SAVED_PREDICTION_SCHEMA}, predictions {_SAVED_DAYS_TYPE}"
    )
    alerts = _TableDescriptor(
        """poll_id bigint, reading_id bigint, station_id bigint, ts timestamp_ntz,
        alert_level string, aqi int, message string"""
    )
    alert_totals = _TableDescriptor(
        "station_id bigint, total_alerts bigint, last_alert timestamp_ntz"
    )
    dashboard = _TableDescriptor(
        """station_id bigint, stored_hours bigint, current_ts timestamp_ntz, current_aqi int,
        category string, color string, pm25 double, pm10 double, o3 double, no2 double,
        humidity double, record_count bigint, first_date date, last_date date, mean_aqi double,
        min_aqi int, max_aqi int, std_aqi double, model_name string, forecast_1 double,
        forecast_2 double, forecast_3 double, category_1 string, category_2 string,
        category_3 string"""
    )
    dashboard_history = _TableDescriptor("station_id bigint, ts timestamp_ntz, aqi int")

    # Streaming state. Kept in tables instead of a state store because data can be arbitrarily late.
    hourly_arrivals = _TableDescriptor(
        f"{_HOUR_SCHEMA}, {_VALUES_SCHEMA}, arrivals bigint",
        merged_arrivals,
        on_date="to_date(hour_start)",
    )
    distinct_readings = _TableDescriptor(
        f"station_id bigint, ts timestamp_ntz, {_VALUES_SCHEMA}", on_date="to_date(ts)"
    )
    poll_answers = _TableDescriptor(
        f"""poll_id bigint, kind string, station_id bigint, fetched_at timestamp_ntz,
        usable boolean, {_VALUES_SCHEMA}, station_name string, {_COORDINATES_SCHEMA}""",
        on_date="to_date(fetched_at)",
    )
    grid_answers = _TableDescriptor(
        f"""poll_id bigint, kind string, station_id bigint, ts timestamp_ntz, us_aqi double,
        pm25 double, {_WEATHER_SCHEMA}""",
        on_date="to_date(ts)",
    )
    grid_pairs = _TableDescriptor(
        f"""poll_id bigint, station_id bigint, ts timestamp_ntz, us_aqi double, pm25 double,
        has_weather boolean, {_WEATHER_SCHEMA}""",
        on_date="to_date(ts)",
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def stored_hours(
        self, period: Period | None = None, excluded_stations: DataFrame | None = None
    ) -> DataFrame:
        """Read the feature store as an ``HourSource``, pruning partitions outside ``period``."""
        partition_filter = row_filter = lit(True)
        if period:
            partition_filter = col("on_date").between(
                str(period.start.date()), str(period.end.date())
            )
            row_filter = period.contains()
        features_df = exclude_stations(
            self.features.written(partition_filter), excluded_stations
        )
        return (
            current_hours(features_df)
            .filter(row_filter)
            .select(*self.features.schema.names)
        )

    def report(self, job: str, run_id: str) -> Report:
        """Return the export directory for a job run."""
        return Report(self.spark, f"{self.root}/reports/{job}/{run_id}")
