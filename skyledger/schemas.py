"""Schemas and physical layouts for all tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from skyledger.functions.utc import hour_stamp, month_start, utc_date

TEXT = StringType()
REAL = DoubleType()
WHOLE = LongType()
INT = IntegerType()
INSTANT = TimestampType()
DATE = DateType()
FLAG = BooleanType()


@dataclass(frozen=True)
class Partitioning:
    """Hive-style ``name=<period>`` partitioning, where ``period`` derives the value from the time in ``column``."""

    name: str
    column: str
    period: Callable[[str], Column] = utc_date
    data_type: DataType = DATE

    def value(self) -> Column:
        return self.period(self.column)


@dataclass(frozen=True)
class RevisionKey:
    """Key columns on which appended rows supersede earlier revisions."""

    columns: tuple[str, ...]
    nulls_match: bool


@dataclass(frozen=True)
class TableSpec:
    """Schema and physical layout of a table. All columns are nullable.

    ``lineage`` columns record a row's provenance. They are stored with the row but only read on request.
    Rows written with a null ``surrogate_key`` are assigned an unused ID. Partitions are overwritten in full;
    ``subpartitioning`` only enables partition pruning on a second time column.
    """

    name: str
    columns: Mapping[str, DataType]
    lineage: Mapping[str, DataType] = field(default_factory=dict)
    partitioning: Partitioning | None = None
    subpartitioning: Partitioning | None = None
    cluster_by: tuple[str, ...] = ()
    revision_key: RevisionKey | None = None
    surrogate_key: str | None = None
    file_format: str = "parquet"

    @property
    def folder_levels(self) -> list[Partitioning]:
        return [level for level in (self.partitioning, self.subpartitioning) if level]

    def schema(self, lineage: bool = False) -> StructType:
        columns = {**self.columns, **self.lineage} if lineage else self.columns
        return StructType(
            [StructField(name, data_type) for name, data_type in columns.items()]
        )


MEASURES = {
    "temperature": REAL,
    "feels_like": REAL,
    "temp_min": REAL,
    "temp_max": REAL,
    "pressure": WHOLE,
    "sea_level": WHOLE,
    "grnd_level": WHOLE,
    "humidity": WHOLE,
    "wind_speed": REAL,
    "wind_degree": WHOLE,
    "visibility": WHOLE,
    "cloud_percentage": WHOLE,
}
CITY_KEY = ["city_name", "country"]
CITY_ATTRIBUTES = ["latitude", "longitude", "timezone"]

BY_OBSERVATION_DAY = Partitioning("observation_day", "observation_time")
BY_FETCH_DAY = Partitioning("fetch_day", "fetched_at")
BY_RUN_DAY = Partitioning("run_day", "run_hour")
BY_MONTH = Partitioning("month", "date", month_start)

BY_CITY_AND_DATE = RevisionKey(("city_id", "date"), nulls_match=True)

# Source file and line of a document within a directory of saved responses.
ORIGIN = StructType().add("path", TEXT).add("file_id", WHOLE).add("line", INT)

# Inputs

TRACKED_CITIES = TableSpec(
    "tracked_cities", {"entry_id": WHOLE, "requested_city": TEXT}
)

POLLS = TableSpec(
    "api_polls",
    {
        "poll_id": WHOLE,
        "requested_city": TEXT,
        "run_hour": INSTANT,
        "fetched_at": INSTANT,
        "http_status": INT,
        "body": TEXT,
    },
)

RESPONSE_FILES = TableSpec(
    "response_files",
    {"file_id": WHOLE, "path": TEXT, "modified_at": INSTANT, "content": TEXT},
)

LEGACY_READINGS = TableSpec(
    "legacy_readings",
    {
        "reading_id": WHOLE,
        "city_id": WHOLE,
        "observation_time": INSTANT,
        "temperature": REAL,
    },
)

# Raw zone

ARCHIVE = TableSpec(
    "raw_archive",
    {
        "file_name": TEXT,
        "requested_city": TEXT,
        "run_hour": INSTANT,
        "poll_id": WHOLE,
        "fetched_at": INSTANT,
        "document": TEXT,
    },
    partitioning=Partitioning("hour", "run_hour", hour_stamp, TEXT),
    cluster_by=("requested_city",),
    file_format="json",
)

ARCHIVE_LOG = TableSpec(
    "raw_archive_log",
    {"poll_id": WHOLE, "requested_city": TEXT, "run_hour": INSTANT},
    partitioning=BY_RUN_DAY,
    cluster_by=("requested_city",),
)

SNAPSHOT_LINES = TableSpec("raw_snapshots", {"line": TEXT}, file_format="text")

SNAPSHOT_LOG = TableSpec(
    "raw_snapshot_log",
    {"poll_id": WHOLE, "fetched_at": INSTANT, "file_name": TEXT, "line": TEXT},
    partitioning=BY_FETCH_DAY,
    cluster_by=("fetched_at",),
)

QUARANTINE = TableSpec(
    "rejected_polls",
    {
        **POLLS.columns,
        "reason": TEXT,
        "bad_columns": TEXT,
        "archivable": FLAG,
        "origin": ORIGIN,
    },
    partitioning=BY_FETCH_DAY,
    cluster_by=("poll_id",),
)

# Staging

STAGING = TableSpec(
    "current_weather",
    {
        "city_name": TEXT,
        "country": TEXT,
        "latitude": REAL,
        "longitude": REAL,
        "timezone": WHOLE,
        "temperature": REAL,
        "feels_like": REAL,
        "temp_min": REAL,
        "temp_max": REAL,
        "pressure": WHOLE,
        "sea_level": WHOLE,
        "grnd_level": WHOLE,
        "humidity": WHOLE,
        "visibility": WHOLE,
        "cloud_percentage": WHOLE,
        "wind_speed": REAL,
        "wind_degree": WHOLE,
        "weather_id": WHOLE,
        "weather_main": TEXT,
        "weather_description": TEXT,
        "weather_icon": TEXT,
        "observation_time": INSTANT,
        "sunrise": INSTANT,
        "sunset": INSTANT,
        "ingestion_timestamp": INSTANT,
    },
    lineage={
        "first_fetched_at": INSTANT,
        "first_origin": ORIGIN,
        "first_poll_id": WHOLE,
        "last_origin": ORIGIN,
        "last_poll_id": WHOLE,
        "revision": WHOLE,
    },
    partitioning=BY_OBSERVATION_DAY,
    subpartitioning=Partitioning("ingestion_day", "ingestion_timestamp"),
    cluster_by=("city_name", "observation_time"),
    revision_key=RevisionKey(("city_name", "observation_time"), nulls_match=False),
)

# Star schema

DIM_CITY = TableSpec(
    "dim_city",
    {
        "city_id": WHOLE,
        "city_name": TEXT,
        "country": TEXT,
        "latitude": REAL,
        "longitude": REAL,
        "timezone": WHOLE,
    },
    lineage={"action": TEXT, "refused_days": ArrayType(DATE), "reported_at": INSTANT},
    cluster_by=("city_name",),
    surrogate_key="city_id",
)

CITY_CONFLICTS = TableSpec(
    "dim_city_refusals",
    {"run_date": DATE, "city_id": WHOLE, "city_name": TEXT, "country": TEXT},
)

DIM_CONDITION = TableSpec(
    "dim_weather_condition",
    {"weather_id": WHOLE, "main": TEXT, "description": TEXT, "icon": TEXT},
)

FACT = TableSpec(
    "fact_weather_observation",
    {
        "observation_id": WHOLE,
        "city_id": WHOLE,
        "observation_time": INSTANT,
        **MEASURES,
    },
    lineage={"run_date": DATE, "poll_id": WHOLE},
    partitioning=BY_OBSERVATION_DAY,
    cluster_by=("city_id", "observation_time"),
    surrogate_key="observation_id",
)

BRIDGE = TableSpec(
    "bridge_observation_weather",
    {"observation_id": WHOLE, "weather_id": WHOLE},
    cluster_by=("observation_id",),
)

STAR_TABLES = (DIM_CITY, DIM_CONDITION, FACT, BRIDGE)

# Marts

DAILY_MART = TableSpec(
    "fact_weather_daily",
    {
        "city_id": WHOLE,
        "date": DATE,
        "avg_temperature": REAL,
        "min_temperature": REAL,
        "max_temperature": REAL,
        "avg_pressure": REAL,
        "avg_humidity": REAL,
        "avg_wind_speed": REAL,
        "avg_cloud_percentage": REAL,
        "avg_visibility": REAL,
        "observation_count": WHOLE,
    },
    lineage={
        "temperature_readings": WHOLE,
        "wind_speed_readings": WHOLE,
        "revision": WHOLE,
    },
    partitioning=Partitioning("date", "date", col),
    cluster_by=("city_id",),
    revision_key=BY_CITY_AND_DATE,
)

ROLLING_MART = TableSpec(
    "mart_weather_7day",
    {
        "city_id": WHOLE,
        "date": DATE,
        "rolling_avg_7day_temperature": REAL,
        "rolling_avg_7day_humidity": REAL,
        "rolling_avg_7day_pressure": REAL,
    },
    lineage={"revision": WHOLE},
    partitioning=BY_MONTH,
    cluster_by=("city_id", "date"),
    revision_key=BY_CITY_AND_DATE,
)

TREND_MART = TableSpec(
    "mart_weather_trend",
    {
        "city_id": WHOLE,
        "date": DATE,
        "avg_temperature": REAL,
        "previous_day_temperature": REAL,
        "average_temp": REAL,
        "temperature_change": REAL,
        "temperature_trend": TEXT,
    },
    lineage={"revision": WHOLE},
    partitioning=BY_MONTH,
    cluster_by=("city_id", "date"),
    revision_key=BY_CITY_AND_DATE,
)

WINDOW_MARTS = (ROLLING_MART, TREND_MART)
MARTS = (DAILY_MART, *WINDOW_MARTS)

REPORTING_TABLE = TableSpec(
    "reporting_observations",
    {
        "observation_id": WHOLE,
        **DIM_CITY.columns,
        "observation_time": INSTANT,
        "date": DATE,
        **MEASURES,
        "conditions": WHOLE,
        "weather_groups": TEXT,
        "weather_descriptions": TEXT,
    },
    partitioning=BY_MONTH,
    cluster_by=("city_id", "observation_time"),
)

# Audit and output tables of maintenance jobs

_OBSERVATION = {"observation_id": WHOLE, "city_id": WHOLE, "observation_time": INSTANT}

FACT_CORRECTIONS = TableSpec(
    "fact_corrections", {**_OBSERVATION, "old_temperature": REAL, **MEASURES}
)

FACT_DUPLICATES = TableSpec(
    "fact_duplicates",
    {**_OBSERVATION, "kept_observation_id": WHOLE, "bridge_rows_moved": WHOLE},
)

CITY_MERGES = TableSpec(
    "dim_city_merges", {"city_id": WHOLE, "canonical_city_id": WHOLE}
)

FACT_MERGES = TableSpec(
    "fact_merges", {**_OBSERVATION, "old_city_id": WHOLE, "kept_observation_id": WHOLE}
)

CLEAN_FACT = TableSpec("fact_clean", FACT.columns)

IMPLAUSIBLE_FACT = TableSpec("fact_implausible", FACT.columns)

CITY_HISTORY = TableSpec(
    "dim_city_history",
    {
        "city_name": TEXT,
        "country": TEXT,
        "version": INT,
        "latitude": REAL,
        "longitude": REAL,
        "timezone": WHOLE,
        "valid_from": INSTANT,
        "valid_to": INSTANT,
    },
)

# Tables maintained by streaming jobs

UNKNOWN_CITY_POLLS = TableSpec(
    "unknown_city_polls",
    {
        "poll_id": WHOLE,
        "fetched_at": INSTANT,
        "city_name": TEXT,
        "country": TEXT,
        "observation_time": INSTANT,
        **MEASURES,
    },
    partitioning=BY_FETCH_DAY,
)

LATEST_CONDITIONS = TableSpec(
    "latest_conditions",
    {
        "city_name": TEXT,
        "country": TEXT,
        "poll_id": WHOLE,
        "observation_time": INSTANT,
        "fetched_at": INSTANT,
        "temperature": REAL,
        "humidity": WHOLE,
        "wind_speed": REAL,
        "weather_id": WHOLE,
        "weather_main": TEXT,
    },
    cluster_by=("city_name",),
)

POLL_OUTCOMES = TableSpec(
    "poll_outcomes",
    {"poll_id": WHOLE, "fetched_at": INSTANT, "outcome": TEXT},
    partitioning=BY_FETCH_DAY,
)

POLL_HEALTH = TableSpec(
    "poll_health",
    {
        "window_start": INSTANT,
        "polls": WHOLE,
        "failed": WHOLE,
        "rejected": WHOLE,
        "loadable": WHOLE,
        "error_share": REAL,
    },
    partitioning=Partitioning("window_day", "window_start"),
    cluster_by=("window_start",),
)

FAILED_POLLS = TableSpec(
    "failed_polls",
    {
        "poll_id": WHOLE,
        "requested_city": TEXT,
        "fetched_at": INSTANT,
        "http_status": INT,
    },
    partitioning=BY_FETCH_DAY,
)

OUTAGES = TableSpec(
    "poll_outages",
    {
        "requested_city": TEXT,
        "first_failure": INSTANT,
        "last_failure": INSTANT,
        "failed_polls": WHOLE,
        "timeouts": WHOLE,
    },
    partitioning=Partitioning("end_day", "last_failure"),
    cluster_by=("requested_city",),
)

# Models

MODEL_SCORES = TableSpec("model_scores", {"run": TEXT, "metric": TEXT, "value": REAL})

ALL_TABLES = tuple(
    value for value in list(globals().values()) if isinstance(value, TableSpec)
)

# Partitioned tables to which every run appends new files.
APPENDED_TABLES = (
    *(STAGING, FACT, *MARTS),
    *(
        QUARANTINE,
        ARCHIVE_LOG,
        SNAPSHOT_LOG,
        UNKNOWN_CITY_POLLS,
        POLL_OUTCOMES,
        FAILED_POLLS,
    ),
)
