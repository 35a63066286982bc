"""Explicit schemas for the input tables. Schema inference is never used."""

MEASURES = (
    "temperature",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_direction",
    "rain_mm",
    "cloud_cover",
)
# Some stations also send a dew point.
ALL_MEASURES = (*MEASURES, "dew_point")
BATCH_MEASURES = (
    "temperature",
    "dew_point",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_direction",
    "rain_mm",
)


def double_fields_ddl(columns: tuple[str, ...]) -> str:
    """Return a DDL schema fragment that declares each column as a double."""
    return ", ".join(f"{column} double" for column in columns)


TABLE_SCHEMAS = {
    "readings": f"reading_id bigint, station_id string, ts timestamp, {double_fields_ddl(MEASURES)}",
    "stored_history": f"station_id string, ts timestamp, {double_fields_ddl(MEASURES)}",
    "api_responses": (
        "fetch_id bigint, station_id string, fetched_at timestamp, fetch_limit int, "
        "http_status int, body string"
    ),
    "batch_records": (
        "batch_id bigint, record_no int, station_id string, ts_text string, "
        f"{double_fields_ddl(BATCH_MEASURES)}"
    ),
    "history_files": "file_path string, station_id string, store string, csv_text string",
    "station_settings": (
        "station_id string, data_source string, s3_bucket string, s3_prefix string, "
        "fetch_limit int, profile_id bigint"
    ),
    "spike_plan": "station_id string, ts timestamp, delta double",
    "detector_profiles": (
        "profile_id bigint, profile_name string, roll_window int, roll_k double, "
        "global_k double, jump_quantile double"
    ),
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
}
