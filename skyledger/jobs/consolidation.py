"""Merge duplicate city dimension rows, along with their fact and bridge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from skyledger.functions.utc import utc_date
from skyledger.jobs.maintenance import remap_bridge_links, read_recorded_changes
from skyledger.jobs.marts import published_marts, rebuild_marts, refresh_marts
from skyledger.operators.joins import skew_aware_join, never_broadcast, without_match
from skyledger.plans.marts import MART_KEY
from skyledger.plans.star import FACT_KEY, group_duplicate_cities
from skyledger.schemas import BRIDGE, CITY_MERGES, DIM_CITY, FACT, FACT_MERGES
from skyledger.sources.warehouse import Warehouse

_COUNT_COLUMNS = ["moved_observations", "removed_observations", "bridge_rows"]


def fact_merges(facts: DataFrame, city_merges: DataFrame) -> DataFrame:
    """Find facts to remap to a canonical city or drop as duplicates, keeping the lowest id per city and time."""
    keys = skew_aware_join(
        facts.select("observation_id", *FACT_KEY), city_merges, ["city_id"], "left"
    )
    mapped = keys.withColumns(
        {
            "city_id": coalesce("canonical_city_id", "city_id"),
            "old_city_id": col("city_id"),
        }
    )
    key_stats = mapped.groupBy(*FACT_KEY).agg(
        F.min("observation_id").alias("least_id"), count("*").alias("copies")
    )
    resolved = skew_aware_join(
        mapped, key_stats.filter(col("copies") > 1), FACT_KEY, "left"
    )
    resolved = resolved.withColumn(
        "kept_observation_id", coalesce("least_id", "observation_id")
    )
    return resolved.filter(
        "city_id != old_city_id OR observation_id != kept_observation_id"
    )


def _apply_merges(stored: DataFrame, merges: DataFrame) -> DataFrame:
    id_mapping = merges.select(
        "observation_id", col("city_id").alias("new_city_id"), "kept_observation_id"
    )
    deduplicated = skew_aware_join(
        stored, id_mapping, ["observation_id"], "left"
    ).filter("kept_observation_id IS NULL OR kept_observation_id = observation_id")
    return deduplicated.withColumn("city_id", coalesce("new_city_id", "city_id"))


def _daily_merge_stats(
    facts: DataFrame, bridge: DataFrame, merges: DataFrame
) -> DataFrame:
    """Count remapped facts, removed facts and remaining bridge rows per canonical city and date."""
    is_retained = col("observation_id") == col("kept_observation_id")
    moved = is_retained.cast("int")
    changes = merges.select(
        *FACT_KEY,
        moved.alias("moved_observations"),
        (1 - moved).alias("removed_observations"),
    )
    link_counts = bridge.groupBy("observation_id").agg(count("*").alias("bridge_rows"))
    fact_links = facts.join(never_broadcast(link_counts), "observation_id").select(
        *FACT_KEY, "bridge_rows"
    )
    counts = changes.unionByName(fact_links, allowMissingColumns=True).withColumn(
        "date", utc_date("observation_time")
    )
    return counts.groupBy(*MART_KEY).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def city_consolidation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate cities under a canonical id, deduplicate facts by city and time, and rebuild the marts.

    Planned merges are first recorded in ``dim_city_merges`` and ``fact_merges``, so a resumed run produces the same
    result. They are applied to the bridge, fact and dimension tables in that order to preserve referential integrity.
    Returns the daily mart with this run's merge counts. The job is idempotent.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    cities = warehouse[DIM_CITY]
    fact = warehouse[FACT]
    bridge = warehouse[BRIDGE]
    city_audit = warehouse[CITY_MERGES]
    fact_audit = warehouse[FACT_MERGES]
    with warehouse.run("consolidation") as run:
        city_audit.append(
            group_duplicate_cities(cities.read()).filter(
                "city_id != canonical_city_id"
            ),
            run,
        )
        fact_audit.append(
            fact_merges(fact.read(), read_recorded_changes(city_audit, run)), run
        )
        if fact_audit.metrics_of(run)["rows"]:
            bridge.replace(
                remap_bridge_links(
                    bridge.read(), read_recorded_changes(fact_audit, run)
                ),
                run,
            )
            fact.merge(read_recorded_changes(fact_audit, run), _apply_merges, run)
            rebuild_marts(warehouse, run)
        if city_audit.metrics_of(run)["rows"]:
            canonical = without_match(
                cities.read(lineage=True),
                read_recorded_changes(city_audit, run),
                ["city_id"],
            )
            cities.replace(canonical, run, foreign_ids=fact.read().select("city_id"))
        refresh_marts(warehouse)
    stats = never_broadcast(
        _daily_merge_stats(fact.read(), bridge.read(), fact_audit.written_by(run))
    )
    daily = skew_aware_join(
        published_marts(warehouse), stats, MART_KEY, "left", nulls_match=True
    ).fillna(0, _COUNT_COLUMNS)
    temperature_columns = (
        "avg_temperature",
        "rolling_avg_7day_temperature",
        "temperature_trend",
    )
    return daily.select(
        *MART_KEY, "observation_count", *_COUNT_COLUMNS, *temperature_columns
    )
