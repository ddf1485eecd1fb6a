"""Load the star schema from staging.

Cities are joined on exact name and country, and null keys never match. Key uniqueness is not enforced,
so a staging row is loaded once per matching dimension row.

Staged rows may span several ingestion days. Each function returns the same result as loading those days
sequentially, so backfilling a year takes no more fact table scans than loading a single day.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    translate,
    trim,
    when,
)

from skyledger.functions.utc import utc_date
from skyledger.operators.components import star_edges, with_components
from skyledger.operators.joins import skew_aware_join, never_broadcast, without_match
from skyledger.schemas import CITY_ATTRIBUTES, CITY_KEY, MEASURES

FACT_KEY = ["city_id", "observation_time"]

# The condition groups that count as rain.
RAIN_GROUPS = ("Rain", "Drizzle", "Thunderstorm")


def with_run_date(staging: DataFrame) -> DataFrame:
    """Add ``run_date``, which assigns a row to a load run by its last UTC ingestion date, not its observation time."""
    return staging.withColumn("run_date", utc_date("ingestion_timestamp"))


def upsert_cities(cities: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert coordinates and timezone offsets from ``staged`` into the city dimension, adding an ``action`` per row.

    An existing city is 'updated' if it has one staged attribute set and 'kept' if it has none. A day with
    several sets is a 'conflict' and changes nothing. For a new city, every set from its first day is
    'inserted', with a null ``city_id`` that is assigned on write. The action reflects the city's last
    day, and ``refused_days`` lists all its conflict dates. ``cities`` must include ``reported_at``, the
    ingestion time of its attributes, so that late-arriving older records never overwrite them.
    """
    variants = (
        staged.dropna(subset="city_name")
        .groupBy(*CITY_KEY, "run_date", *CITY_ATTRIBUTES)
        .agg(F.max("ingestion_timestamp").alias("reported_at"))
    )
    update_columns = [*CITY_ATTRIBUTES, "reported_at"]
    daily_updates = variants.groupBy(*CITY_KEY, "run_date").agg(
        count("*").alias("variants"),
        *[F.min(name).alias(name) for name in update_columns],
    )
    is_consistent = col("variants") == 1
    has_conflict = col("variants") > 1
    city_updates = daily_updates.groupBy(*CITY_KEY).agg(
        F.min("run_date").alias("first_day"),
        max_by(struct(*update_columns), when(is_consistent, col("run_date"))).alias(
            "agreed"
        ),
        collect_list(when(has_conflict, col("run_date"))).alias("conflicts"),
        max_by("variants", "run_date").alias("variants"),
    )
    existing = cities.select("city_id", *CITY_KEY, *update_columns)
    candidates = existing.unionByName(
        without_match(variants, cities, CITY_KEY), allowMissingColumns=True
    )
    is_after_first_day = coalesce(col("run_date") > col("first_day"), lit(False))
    is_new = col("city_id").isNull()
    is_stale = expr("agreed IS NULL OR agreed.reported_at < reported_at")
    action = (
        when(is_new, "inserted")
        .when(has_conflict, "conflict")
        .when(is_stale, "kept")
        .otherwise("updated")
    )
    rejected_dates = when(
        is_new, array_remove("conflicts", col("first_day"))
    ).otherwise(col("conflicts"))
    return (
        skew_aware_join(candidates, city_updates, CITY_KEY, "left")
        .filter(~is_after_first_day)
        .select(
            "city_id",
            *CITY_KEY,
            *[
                when(is_stale, col(name)).otherwise(col(f"agreed.{name}")).alias(name)
                for name in update_columns
            ],
            action.alias("action"),
            rejected_dates.alias("refused_days"),
        )
    )


def group_duplicate_cities(cities: DataFrame) -> DataFrame:
    """Return each city's lowest group id and group size, linking a country's rows by normalized name or coordinates."""
    normalized_name = translate(trim("city_name"), ascii_uppercase, ascii_lowercase)
    name_edges = star_edges(
        cities.withColumn("spelling", normalized_name),
        "city_id",
        ["country", "spelling"],
    )
    coordinate_columns = ["latitude", "longitude"]
    coordinate_edges = star_edges(
        cities.dropna(subset=coordinate_columns),
        "city_id",
        ["country", *coordinate_columns],
    )
    return with_components(
        cities.select("city_id"), "city_id", name_edges.union(coordinate_edges)
    ).selectExpr(
        "city_id", "component AS canonical_city_id", "component_size AS group_size"
    )


def find_new_conditions(conditions: DataFrame, staged: DataFrame) -> DataFrame:
    """Return all distinct staged conditions whose ``weather_id`` is not in the dimension."""
    variants = staged.selectExpr(
        "weather_id",
        "weather_main AS main",
        "weather_description AS description",
        "weather_icon AS icon",
    ).distinct()
    return without_match(variants, conditions, ["weather_id"])


def join_city_ids(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Join rows to every ``city_id`` with the same name and country; unmatched rows are dropped."""
    return skew_aware_join(df, cities.select("city_id", *CITY_KEY), CITY_KEY)


def join_city_attributes(df: DataFrame, cities: DataFrame, *columns: str) -> DataFrame:
    """Left join ``columns`` from the city dimension on ``city_id``; they are null for unmatched ids."""
    return skew_aware_join(df, cities.select("city_id", *columns), ["city_id"], "left")


def find_new_facts(facts: DataFrame, cities: DataFrame, staged: DataFrame) -> DataFrame:
    """Return staged observations whose city and timestamp are in neither the fact table nor an earlier run.

    Duplicates within a run date all count as new, as does every row with a null timestamp.
    """
    candidates = join_city_ids(
        staged.select(*CITY_KEY, "observation_time", "run_date", *MEASURES), cities
    )
    keys = candidates.select(*FACT_KEY, "run_date").unionByName(
        facts.select(*FACT_KEY), allowMissingColumns=True
    )
    first_seen = keys.groupBy(*FACT_KEY).agg(
        F.min("run_date").alias("first_day"),
        bool_or(col("run_date").isNull()).alias("stored"),
    )
    is_new = col("observation_time").isNull() | (col("run_date") == col("first_day"))
    joined = skew_aware_join(
        candidates, first_seen.filter(~col("stored")), FACT_KEY, "left"
    )
    return joined.filter(is_new).select(*FACT_KEY, *MEASURES, "run_date")


def build_bridge_rows(
    facts: DataFrame, cities: DataFrame, staged: DataFrame
) -> DataFrame:
    """Build a bridge row for each staged row and fact row that match on city and timestamp, keeping duplicates."""
    observations = join_city_ids(
        staged.select(*CITY_KEY, "observation_time", "weather_id"), cities
    )
    joined = skew_aware_join(
        observations,
        never_broadcast(facts.select("observation_id", *FACT_KEY)),
        FACT_KEY,
    )
    return joined.select("observation_id", "weather_id")


def build_rain_labels(bridge: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return one ``is_rainy`` label per observation in the bridge table: true if any of its conditions is rain."""
    rainy_ids = conditions.filter(col("main").isin(*RAIN_GROUPS)).select(
        "weather_id", lit(True).alias("rainy")
    )
    flagged_bridge = skew_aware_join(
        bridge, rainy_ids.distinct(), ["weather_id"], "left"
    )
    return never_broadcast(
        flagged_bridge.groupBy("observation_id").agg(
            bool_or(col("rainy").isNotNull()).alias("is_rainy")
        )
    )


def denormalize_observations(
    facts: DataFrame, cities: DataFrame, bridge: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return each fact row once, with its date, city attributes, and condition count, groups and descriptions.

    The bridge table is deduplicated before aggregation, so duplicate rows can't inflate the collected arrays.
    """
    source_columns = {"weather_groups": "main", "weather_descriptions": "description"}
    condition_labels = conditions.groupBy("weather_id").agg(
        *[collect_set(name).alias(name) for name in source_columns.values()]
    )

    def concat_distinct_values(name: str) -> Column:
        values = sort_array(array_distinct(flatten(collect_list(source_columns[name]))))
        return when(size(values) > 0, array_join(values, "|")).alias(name)

    by_observation = skew_aware_join(
        bridge.distinct(), condition_labels, ["weather_id"], "left"
    ).groupBy("observation_id")
    weather = by_observation.agg(
        count("weather_id").alias("conditions"),
        *map(concat_distinct_values, source_columns),
    )
    observations = facts.join(
        never_broadcast(weather), "observation_id", "left"
    ).fillna(0, "conditions")
    return join_city_attributes(
        observations, cities, *CITY_KEY, *CITY_ATTRIBUTES
    ).withColumn("date", utc_date("observation_time"))
