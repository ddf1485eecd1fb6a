"""Parse and validate raw API responses into typed staging rows or quarantine rows with a rejection reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, nullif, struct, when

from skyledger.functions.documents import (
    json_field_sql,
    is_json_object,
    with_columns_evaluated_once,
    with_parsed_json,
)
from skyledger.schemas import ORIGIN, QUARANTINE, STAGING

# Valid timestamp range in epoch seconds: from the start of year 1 to the end of year 9999.
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799


@dataclass(frozen=True)
class Conversion:
    """A SQL template that converts a JSON field to a typed value, or to null if it is invalid.

    ``{raw}`` is the placeholder for the field as a VARIANT and ``{json}`` for its JSON text. The text
    preserves the field's type, since strings keep their quotes, and is several times cheaper to cast.
    """

    sql: str
    accepts_null: bool = True


_PLAIN_INTEGER = "try_cast({json} AS bigint)"
_NUMBER = "try_cast({json} AS double)"
_TRUNCATED_NUMBER = f"if({_NUMBER} < {2**63}d AND {_NUMBER} > -{2**63}d, try_cast({{raw}} AS bigint), NULL)"
_WHOLE_NUMBER = (
    f"coalesce({_PLAIN_INTEGER}, if({_NUMBER} % 1 = 0, {_TRUNCATED_NUMBER}, NULL))"
)
_IS_INTEGER_STRING_OR_BOOLEAN = (
    r"""{json} RLIKE r'\A(true|false|" *[+-]?[0-9]+ *")\z'"""
)

TEXT = Conversion(
    "if(schema_of_variant({raw}) = 'STRING', cast({raw} AS string), NULL)"
)
DOUBLE_VALUE = Conversion(_NUMBER)
LONG_VALUE = Conversion(_WHOLE_NUMBER)
EPOCH_SECONDS = Conversion(
    f"if({_NUMBER} BETWEEN {FIRST_SECOND} AND {LAST_SECOND}, timestamp_seconds({_WHOLE_NUMBER}), NULL)"
)
# Numbers are truncated toward zero, booleans map to 1 and 0, and strings must parse as integers.
INTEGER = Conversion(
    f"coalesce({_PLAIN_INTEGER}, if({_IS_INTEGER_STRING_OR_BOOLEAN}, try_cast({{raw}} AS bigint), {_TRUNCATED_NUMBER}))",
    accepts_null=False,
)


@dataclass(frozen=True)
class FieldMapping:
    """A mapping from a JSON path in the response to a staging column. Missing optional fields default to 0."""

    column: str
    path: str
    conversion: Conversion
    optional: bool = False


# Schema mapping for the weather API's current-conditions response.
FIELD_MAPPINGS = (
    FieldMapping("city_name", "name", TEXT),
    FieldMapping("country", "sys.country", TEXT),
    FieldMapping("latitude", "coord.lat", DOUBLE_VALUE),
    FieldMapping("longitude", "coord.lon", DOUBLE_VALUE),
    FieldMapping("timezone", "timezone", LONG_VALUE),
    FieldMapping("temperature", "main.temp", DOUBLE_VALUE),
    FieldMapping("feels_like", "main.feels_like", DOUBLE_VALUE),
    FieldMapping("temp_min", "main.temp_min", DOUBLE_VALUE),
    FieldMapping("temp_max", "main.temp_max", DOUBLE_VALUE),
    FieldMapping("pressure", "main.pressure", INTEGER),
    FieldMapping("sea_level", "main.sea_level", INTEGER, optional=True),
    FieldMapping("grnd_level", "main.grnd_level", INTEGER, optional=True),
    FieldMapping("humidity", "main.humidity", INTEGER),
    FieldMapping("visibility", "visibility", INTEGER, optional=True),
    FieldMapping("cloud_percentage", "clouds.all", INTEGER),
    FieldMapping("wind_speed", "wind.speed", DOUBLE_VALUE),
    FieldMapping("wind_degree", "wind.deg", INTEGER),
    FieldMapping("weather_id", "weather[0].id", INTEGER),
    FieldMapping("weather_main", "weather[0].main", TEXT),
    FieldMapping("weather_description", "weather[0].description", TEXT),
    FieldMapping("weather_icon", "weather[0].icon", TEXT),
    FieldMapping("observation_time", "dt", EPOCH_SECONDS),
    FieldMapping("sunrise", "sys.sunrise", EPOCH_SECONDS),
    FieldMapping("sunset", "sys.sunset", EPOCH_SECONDS),
)

HTTP_ERROR = "http_error"
NOT_JSON_OBJECT = "not_json_object"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"
OUTCOMES = ("failed", "rejected", "loadable")


def has_failed() -> Column:
    """Return true for a timeout or an HTTP error, regardless of the response body."""
    return col("http_status").isNull() | (col("http_status") >= 400)


def poll_order() -> Column:
    """Return the sort key that determines the order in which polls are applied."""
    return struct("fetched_at", "poll_id")


def parse_polls(polls: DataFrame) -> DataFrame:
    """Add ``document``: the parsed body of a successful poll, or null if it isn't valid JSON."""
    return with_parsed_json(polls, when(~has_failed(), col("body")))


def parse_valid_documents(polls: DataFrame) -> DataFrame:
    """Parse successful polls and keep those whose body is valid JSON of any type."""
    return parse_polls(polls).filter(col("document").isNotNull())


def is_archivable() -> Column:
    """Return whether a parsed poll's document has name and country fields, regardless of their values."""
    return expr(
        f"{json_field_sql('name')} IS NOT NULL AND {json_field_sql('sys.country')} IS NOT NULL"
    )


def validate_polls(polls: DataFrame, keep_document: bool = False) -> DataFrame:
    """Add the flattened fields and validation result to every poll. Malformed documents never raise.

    ``reason`` is null for a loadable poll, and ``bad_columns`` lists the invalid fields. VARIANT
    distinguishes a missing field from a JSON null, which are validated differently. Only polls from saved
    files have an ``origin``. Keeping the parsed ``document`` nearly doubles the cached size of the result.
    """
    default_origin = (
        []
        if "origin" in polls.columns
        else [f"cast(NULL AS {ORIGIN.simpleString()}) AS origin"]
    )
    raw_field_exprs = [
        f"{json_field_sql(field.path)} AS raw_{field.column}"
        for field in FIELD_MAPPINGS
    ]
    extracted = parse_polls(polls).selectExpr(
        *polls.columns, "document", *raw_field_exprs
    )
    serialized = extracted.selectExpr(
        "*",
        *[
            f"to_json(raw_{field.column}) AS json_{field.column}"
            for field in FIELD_MAPPINGS
        ],
    )
    converted = serialized.selectExpr(
        "*", *[f"{_value_sql(field)} AS {field.column}" for field in FIELD_MAPPINGS]
    )

    invalid_columns_sql = ", ".join(
        _invalid_column_sql(field)
        for field in sorted(FIELD_MAPPINGS, key=lambda field: field.column)
    )
    is_object = col("document").isNotNull() & is_json_object(col("body"))
    flagged = converted.withColumn(
        "faults", when(is_object, expr(f"concat_ws(',', {invalid_columns_sql})"))
    )
    has_missing_field = expr(
        " OR ".join(
            f"raw_{field.column} IS NULL"
            for field in FIELD_MAPPINGS
            if not field.optional
        )
    )
    reason = (
        when(has_failed(), HTTP_ERROR)
        .when(col("faults").isNull(), NOT_JSON_OBJECT)
        .when(has_missing_field, MISSING_FIELD)
        .when(col("faults") != "", BAD_VALUE)
    )
    validated_polls = with_columns_evaluated_once(
        flagged,
        reason=reason,
        bad_columns=nullif("faults", lit("")),
        archivable=is_archivable(),
    )
    return validated_polls.selectExpr(
        *polls.columns,
        *default_origin,
        *(["document"] if keep_document else []),
        *[field.column for field in FIELD_MAPPINGS],
        "fetched_at AS ingestion_timestamp",
        "reason",
        "bad_columns",
        "archivable",
    )


def _value_sql(field: FieldMapping) -> str:
    value_sql = field.conversion.sql.format(
        raw=f"raw_{field.column}", json=f"json_{field.column}"
    )
    return (
        f"if(raw_{field.column} IS NULL, 0, {value_sql})"
        if field.optional
        else value_sql
    )


def _invalid_column_sql(field: FieldMapping) -> str:
    allowed_null_sql = (
        f"is_variant_null(raw_{field.column})"
        if field.conversion.accepts_null
        else "false"
    )
    return (
        f"if({field.column} IS NOT NULL OR {allowed_null_sql}, NULL, '{field.column}')"
    )


def filter_loadable_polls(validated_polls: DataFrame) -> DataFrame:
    """Keep the polls that passed validation. Duplicate polls are not removed."""
    return validated_polls.filter(col("reason").isNull())


def build_staging_rows(validated_polls: DataFrame) -> DataFrame:
    """Return one staging row per loadable poll, including its ``poll_id``."""
    return (
        filter_loadable_polls(validated_polls)
        .select("poll_id", *STAGING.columns)
        .distinct()
    )


def build_quarantine_rows(validated_polls: DataFrame) -> DataFrame:
    """Return one quarantine row, including the raw body, per poll that can't be loaded."""
    return (
        validated_polls.filter(col("reason").isNotNull())
        .select(*QUARANTINE.columns)
        .distinct()
    )


def poll_outcome() -> Column:
    """Classify a validated poll as one of ``OUTCOMES``."""
    reason = col("reason")
    return (
        when(reason.isNull(), "loadable")
        .when(reason == HTTP_ERROR, "failed")
        .otherwise("rejected")
    )
