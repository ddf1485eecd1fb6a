"""Data quality audits for staging and the star schema, neither of which enforces key constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from skyledger.functions.utc import collect_distinct_days, utc_date, utc_month
from skyledger.operators.joins import skew_aware_join, without_match
from skyledger.plans.polls import validate_polls, filter_loadable_polls
from skyledger.plans.staging import STAGING_KEY
from skyledger.plans.star import FACT_KEY, group_duplicate_cities
from skyledger.schemas import (
    BRIDGE,
    CITY_ATTRIBUTES,
    CITY_KEY,
    DIM_CITY,
    DIM_CONDITION,
    FACT,
    MEASURES,
    STAGING,
)
from skyledger.sources.warehouse import read_polls, read_table

_OBSERVATION_KEY = [*CITY_KEY, "observation_time"]


def staging_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging rows that are missing from the fact table or have unapplied corrections, with the reason.

    The fact table scan is limited to the dates in staging. Rows with an exact match are filtered out
    first, so the joins that classify the mismatches process few rows.
    """
    staging = read_table(spark, data_dir, STAGING)
    cities = read_table(spark, data_dir, DIM_CITY)
    facts = read_table(
        spark, data_dir, FACT, collect_distinct_days(staging, "observation_time")
    )
    loaded = skew_aware_join(
        facts, cities.select("city_id", *CITY_KEY).dropna(), ["city_id"]
    )
    unmatched = without_match(
        staging, loaded, [*_OBSERVATION_KEY, *MEASURES], nulls_match=True
    )
    for flag, table, join_key in (
        ("known", cities, CITY_KEY),
        ("loaded", loaded, _OBSERVATION_KEY),
    ):
        unmatched = skew_aware_join(
            unmatched,
            table.select(*join_key).distinct().withColumn(flag, lit(True)),
            join_key,
            "left",
        )
    problem = (
        when(
            expr("city_name IS NULL OR country IS NULL OR observation_time IS NULL"),
            "null_key",
        )
        .when(col("known").isNull(), "unknown_city")
        .when(col("loaded").isNull(), "missing")
        .otherwise("differs")
    )
    return unmatched.select(
        *_OBSERVATION_KEY,
        "ingestion_timestamp",
        "temperature",
        problem.alias("problem"),
    )


def dim_city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities with conflicting coordinates or timezone offsets on one ingestion day, and the effect on a load.

    The effect is 'refused' for an update to an existing city and 'duplicated' for a new city.
    """
    staging = read_table(spark, data_dir, STAGING).dropna(subset=CITY_KEY)
    variants = staging.groupBy(
        utc_date("ingestion_timestamp").alias("run_date"), *CITY_KEY, *CITY_ATTRIBUTES
    ).count()
    daily_counts = variants.groupBy("run_date", *CITY_KEY).agg(
        count("*").alias("variants"), F.sum("count").alias("staging_rows")
    )
    existing_counts = (
        read_table(spark, data_dir, DIM_CITY)
        .groupBy(*CITY_KEY)
        .agg(count("*").alias("stored_rows"))
    )
    conflicts = (
        daily_counts.filter(col("variants") > 1)
        .join(existing_counts, CITY_KEY, "left")
        .fillna(0, "stored_rows")
    )
    effect = when(col("stored_rows") > 0, "refused").otherwise("duplicated")
    return conflicts.select(
        *daily_counts.columns, "stored_rows", effect.alias("effect")
    )


def staging_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations from different countries that overwrite each other because the staging key omits country."""
    polls = (
        filter_loadable_polls(validate_polls(read_polls(spark, data_dir)))
        .select("poll_id", *_OBSERVATION_KEY)
        .distinct()
    )
    observations = (
        read_table(spark, data_dir, STAGING)
        .select(*_OBSERVATION_KEY)
        .unionByName(polls, allowMissingColumns=True)
    )
    key_stats = (
        observations.dropna(subset=_OBSERVATION_KEY)
        .groupBy(*STAGING_KEY)
        .agg(
            sort_array(collect_set("country")).alias("countries"),
            count_if(col("poll_id").isNull()).alias("stored_rows"),
            count("poll_id").alias("polls"),
        )
    )
    return key_stats.filter(size("countries") > 1).withColumn(
        "countries", array_join("countries", ",")
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows, duplicate keys and missing references, returning one row per check.

    Related tables are unioned and counted per key in a single aggregation. This checks referential
    integrity in both directions and avoids the fan-out that duplicate keys would cause in a join.
    """
    facts = read_table(spark, data_dir, FACT)
    bridge = read_table(spark, data_dir, BRIDGE)
    cities = read_table(spark, data_dir, DIM_CITY)
    conditions = read_table(spark, data_dir, DIM_CONDITION)

    def count_by_key(key_columns: list[str], **tables: DataFrame) -> DataFrame:
        """Count the rows per key in each table."""
        tagged = [
            df.select(*key_columns, lit(name).alias("table"))
            for name, df in tables.items()
        ]
        counts = [count_if(col("table") == name).alias(name) for name in tables]
        return reduce(DataFrame.union, tagged).groupBy(*key_columns).agg(*counts)

    def count_orphans(table: str, other_table: str) -> Column:
        return when(col(other_table) == 0, col(table))

    def count_nulls(table: str, column: str) -> Column:
        return when(col(column).isNull(), col(table))

    def count_duplicates(table: str, last_key_column: str) -> Column:
        return when(col(last_key_column).isNotNull() & (col(table) > 0), col(table) - 1)

    def summarize_checks(counts: DataFrame, **violations: Column) -> DataFrame:
        """Return one row per check. Each check name must be prefixed with the name of the table it checks."""
        check_structs = [
            struct(
                lit(name).alias("check_name"),
                coalesce(F.sum(violation_count), lit(0)).alias("violations"),
                coalesce(F.sum(name.split("_")[0]), lit(0)).alias("rows_checked"),
            )
            for name, violation_count in violations.items()
        ]
        return counts.agg(array(*check_structs).alias("checks")).select(
            inline("checks")
        )

    results = [
        summarize_checks(
            count_by_key(["city_id"], fact=facts, city=cities),
            fact_without_city=count_orphans("fact", "city"),
            city_without_fact=count_orphans("city", "fact"),
        ),
        summarize_checks(
            count_by_key(["observation_id"], fact=facts, bridge=bridge),
            fact_without_bridge=count_orphans("fact", "bridge"),
            bridge_without_fact=count_orphans("bridge", "fact"),
        ),
        summarize_checks(
            count_by_key(["weather_id"], bridge=bridge, condition=conditions),
            bridge_without_condition=count_orphans("bridge", "condition"),
            condition_repeated_id=count_duplicates("condition", "weather_id"),
        ),
        summarize_checks(
            count_by_key(FACT_KEY, fact=facts),
            fact_null_time=count_nulls("fact", "observation_time"),
            fact_repeated_key=count_duplicates("fact", "observation_time"),
        ),
        summarize_checks(
            count_by_key(CITY_KEY, city=cities),
            city_null_country=count_nulls("city", "country"),
            city_repeated_key=count_duplicates("city", "country"),
        ),
        summarize_checks(
            count_by_key(list(BRIDGE.columns), bridge=bridge),
            bridge_repeated_pair=count_duplicates("bridge", "weather_id"),
        ),
    ]
    return reduce(DataFrame.union, results)


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure by month: null count, zero count, range and mean.

    The mean excluding zeros shows how much the default zeros for missing values bias the mean. All
    measures are aggregated in a single pass, and only the result is unpivoted into rows.
    """

    def build_profile_sql(name: str) -> str:
        value = f"double({name})"
        return f"""named_struct(
            'measure', '{name}',
            'row_count', count(*),
            'null_count', count(*) - count({name}),
            'zero_count', count_if({name} = 0),
            'min_value', min({value}),
            'max_value', max({value}),
            'mean_value', try_divide(sum({value}), count({name})),
            'mean_without_zeros', try_divide(sum({value}), count({name}) - count_if({name} = 0))
        )"""

    by_month = read_table(spark, data_dir, FACT).groupBy(
        utc_month("observation_time").alias("month")
    )
    profiles = by_month.agg(
        expr(f"array({', '.join(map(build_profile_sql, MEASURES))})").alias("profiles")
    )
    return profiles.select("month", inline("profiles"))


def city_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dimension rows that represent the same city, using each group's lowest id as the canonical id.

    Within a country, rows match if their names differ only in ASCII case or surrounding spaces, or if
    their coordinates are identical, which catches renamed cities. Matching is transitive.
    """
    return group_duplicate_cities(read_table(spark, data_dir, DIM_CITY))
