"""Input table schemas and their batch and streaming readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazeline.columns import COORDINATES, MEASURES, METRICS, build_schema_fragment
from hazeline.functions.values import nan_to_null
from hazeline.storage.files import StoragePath

_RESPONSE_SCHEMA = "fetched_at timestamp_ntz, http_status int, body string"
_POLL_SCHEMA = f"poll_id bigint, station_id bigint, {_RESPONSE_SCHEMA}"
_REQUEST_SCHEMA = f"""
    request_id bigint, station_id bigint, request_kind string, start_date date, end_date date,
    {_RESPONSE_SCHEMA}"""
_METRICS_SCHEMA = f"metrics struct<{build_schema_fragment(METRICS, 'double')}, model_display_name string>"
_TREE_NODE_SCHEMA = """
    tree_no int, node_no int, feature_no int, threshold double, left_no int, right_no int,
    leaf_value double, cover bigint"""

SCALER_SCHEMA = (
    "feature_names array<string>, scaler_mean array<double>, scaler_scale array<double>"
)
FORECAST_DAYS_TYPE = (
    "array<struct<day_no int, for_date string, weekday_name string, aqi double>>"
)

SCHEMAS = {
    "stations": """
        station_id bigint, station_name string, feed string, latitude double, longitude double""",
    "readings": f"""
        reading_id bigint, station_id bigint, ts timestamp_ntz, aqi int,
        {build_schema_fragment(MEASURES, "double")}, data_source string, received_at timestamp_ntz""",
    "air_polls": _POLL_SCHEMA,
    "weather_polls": _POLL_SCHEMA,
    "feed_polls": _POLL_SCHEMA,
    "air_history": _REQUEST_SCHEMA,
    "weather_history": _REQUEST_SCHEMA,
    "served_models": f"""
        model_name string, trained_at timestamp_ntz, is_best boolean, {_METRICS_SCHEMA}, {SCALER_SCHEMA},
        intercept double, coefficients array<double>, tree_weight double,
        nodes array<struct<{_TREE_NODE_SCHEMA}>>""",
    "model_archive": f"""
        version_id bigint, station_id bigint, run_id bigint, model_name string,
        archived_at timestamp_ntz, is_best boolean, feature_names array<string>, {_METRICS_SCHEMA}""",
    "predictions": f"""
        prediction_id bigint, station_id bigint, ts timestamp_ntz, saved_at timestamp_ntz,
        current_aqi int, best_model string, prediction_horizon_days int,
        all_model_predictions array<struct<
            model_name string, model_display_name string, predictions {FORECAST_DAYS_TYPE},
            is_best boolean>>""",
    "alert_logs": "log_id bigint, station_id bigint, log_text string",
}

# NaN is converted to null on read, because operators treat only null as missing.
_NAN_COLUMNS_BY_TABLE = {"readings": MEASURES, "stations": COORDINATES}


@dataclass(frozen=True)
class LandingZone:
    """A directory of input tables, each a file or directory named ``<table>.<file_format>``."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def read(self, table: str) -> DataFrame:
        """Read ``table`` as a batch DataFrame."""
        reader = self.spark.read.format(self.file_format).schema(SCHEMAS[table])
        return _replace_nan_with_null(reader.load(self._path(table)), table)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read ``table`` as a stream that processes each file once, oldest first."""
        reader = self.spark.readStream.format(self.file_format).schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self._path(table)
        if not StoragePath(self.spark, path).is_folder():
            # File streams need a glob pattern to read a single file or a not-yet-created directory.
            path = self._path(f"{{{table}}}")
        return _replace_nan_with_null(reader.load(path), table)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.file_format}"


def _replace_nan_with_null(df: DataFrame, table: str) -> DataFrame:
    return df.withColumns(
        {name: nan_to_null(name) for name in _NAN_COLUMNS_BY_TABLE.get(table, ())}
    )
