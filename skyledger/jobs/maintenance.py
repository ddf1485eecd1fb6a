"""Jobs that repair inconsistencies caused by insert-only loads and overlapping runs.

A repair records its planned changes in an audit table before applying them. This provides an
audit trail and lets an interrupted repair resume with the same set of changes.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from skyledger.jobs.star import ObservationTimes
from skyledger.operators.joins import (
    skew_aware_join,
    broadcast_if_small,
    never_broadcast,
    without_match,
)
from skyledger.operators.runs import collapse_runs, with_row_number
from skyledger.plans.series import COLDEST, HOTTEST
from skyledger.plans.star import FACT_KEY, join_city_ids
from skyledger.schemas import (
    BRIDGE,
    CITY_ATTRIBUTES,
    CITY_HISTORY,
    CITY_KEY,
    CLEAN_FACT,
    DIM_CITY,
    FACT,
    FACT_CORRECTIONS,
    FACT_DUPLICATES,
    IMPLAUSIBLE_FACT,
    MEASURES,
    STAGING,
)
from skyledger.session import run_together
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse, read_table

# Valid ranges for a working instrument, as rule name -> (measure, min, max).
PLAUSIBLE_RANGES = {
    "temperature_range": ("temperature", COLDEST, HOTTEST),
    "pressure_range": ("pressure", 850, 1100),
    "humidity_range": ("humidity", 0, 100),
    "cloud_range": ("cloud_percentage", 0, 100),
    "wind_range": ("wind_speed", 0, 120),
}


def read_recorded_changes(audit_table: Table, run: str) -> DataFrame:
    """Read the changes recorded by ``run``. Broadcast only if small, as they can cover much of the fact table."""
    return broadcast_if_small(
        audit_table.written_by(run), audit_table.metrics_of(run)["rows"]
    )


def find_pending_corrections(
    facts: DataFrame, cities: DataFrame, staging: DataFrame
) -> DataFrame:
    """Return facts that differ from their most recently ingested staging row, with the staged measures."""
    latest = (
        staging.dropna(subset=[*CITY_KEY, "observation_time"])
        .groupBy(*CITY_KEY, "observation_time")
        .agg(
            F.max(struct("ingestion_timestamp", struct(*MEASURES).alias("measures")))[
                "measures"
            ].alias("staged")
        )
    )
    candidates = join_city_ids(latest, cities).select(*FACT_KEY, "staged")
    joined = skew_aware_join(facts, never_broadcast(candidates), FACT_KEY)
    return joined.filter(col("staged") != struct(*MEASURES)).select(
        "observation_id",
        *FACT_KEY,
        col("temperature").alias("old_temperature"),
        "staged.*",
    )


def fact_apply_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply staging corrections to the fact table, which the regular insert-only load never updates.

    Reads only the fact partitions for days present in staging and rewrites only those with corrections.
    Returns the corrected rows with their previous temperature.
    """

    def apply_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
        updates = corrections.select("observation_id", struct(*MEASURES).alias("fix"))
        return skew_aware_join(stored, updates, ["observation_id"], "left").withColumns(
            {name: expr(f"if(fix IS NULL, {name}, fix.{name})") for name in MEASURES}
        )

    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    fact = warehouse[FACT]
    audit_table = warehouse[FACT_CORRECTIONS]
    staging = warehouse[STAGING].read()
    with warehouse.run("corrections") as run:
        staged_facts = ObservationTimes(staging).facts_in(fact)
        audit_table.append(
            find_pending_corrections(staged_facts, warehouse[DIM_CITY].read(), staging),
            run,
        )
        fact.merge(read_recorded_changes(audit_table, run), apply_corrections, run)
    return audit_table.written_by(run)


def find_duplicate_facts(facts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return facts with the same city and time as a lower-id fact, along with their bridge row counts."""
    fact_keys = facts.filter(col("observation_time").isNotNull()).select(
        "observation_id", *FACT_KEY
    )
    key_stats = fact_keys.groupBy(*FACT_KEY).agg(
        F.min("observation_id").alias("kept_observation_id"), count("*").alias("copies")
    )
    candidates = skew_aware_join(
        fact_keys, key_stats.filter(col("copies") > 1), FACT_KEY
    )
    duplicates = candidates.filter(col("observation_id") != col("kept_observation_id"))
    link_counts = bridge.groupBy("observation_id").agg(
        count("*").alias("bridge_rows_moved")
    )
    return duplicates.join(
        never_broadcast(link_counts), "observation_id", "left"
    ).fillna(0, "bridge_rows_moved")


def remap_bridge_links(bridge: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace each bridge ``observation_id`` found in ``id_map`` with its ``kept_observation_id``."""
    links = skew_aware_join(
        bridge,
        id_map.select("observation_id", "kept_observation_id"),
        ["observation_id"],
        "left",
    )
    return links.withColumn(
        "observation_id", coalesce("kept_observation_id", "observation_id")
    )


def fact_deduplication(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove duplicate observations and remap their bridge rows to the retained observation.

    The bridge is rewritten first to avoid temporarily orphaning its rows. Returns the removed observations.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    fact = warehouse[FACT]
    bridge = warehouse[BRIDGE]
    audit_table = warehouse[FACT_DUPLICATES]
    with warehouse.run("deduplication") as run:
        audit_table.append(find_duplicate_facts(fact.read(), bridge.read()), run)
        if audit_table.metrics_of(run)["rows"]:
            duplicates = read_recorded_changes(audit_table, run)
            bridge.replace(remap_bridge_links(bridge.read(), duplicates), run)
            fact.merge(duplicates, partial(without_match, on=["observation_id"]), run)
    return audit_table.written_by(run)


def bridge_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the bridge table, which accumulates duplicates because each run re-appends its whole day.

    Returns each link with its row count before deduplication and its observation's number of weather conditions.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    bridge = warehouse[BRIDGE]
    with warehouse.run("compaction") as run:
        bridge.replace(bridge.read().distinct(), run)
    links = (
        bridge.before(run)
        .read()
        .groupBy("observation_id", "weather_id")
        .agg(count("*").alias("copies"))
    )
    return links.withColumn(
        "conditions", count("*").over(Window.partitionBy("observation_id"))
    )


def plausibility_rules() -> dict[str, tuple[str, Column]]:
    """Map each rule name to the measure it validates and its violation predicate."""
    range_rules = {
        rule: (measure, ~col(measure).between(min_value, max_value))
        for rule, (measure, min_value, max_value) in PLAUSIBLE_RANGES.items()
    }
    return {
        **range_rules,
        "min_above_max": ("temp_min", col("temp_min") > col("temp_max")),
    }


def is_plausible() -> Column:
    """Check whether a fact row passes all plausibility rules. Nulls do not count as violations."""
    return ~coalesce(
        reduce(or_, [is_violated for _, is_violated in plausibility_rules().values()]),
        lit(False),
    )


def violated_rules() -> Column:
    """Return an array of (rule, reading) structs, one for each rule that a fact row violates."""
    violations = [
        when(
            is_violated,
            struct(
                lit(rule).alias("rule"), col(measure).cast("double").alias("reading")
            ),
        )
        for rule, (measure, is_violated) in plausibility_rules().items()
    ]
    return array_compact(array(*violations))


def implausible_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the fact table into a clean table and a quarantine table of physically impossible readings.

    Returns one row per quarantined observation and violated rule.
    """
    warehouse = Warehouse(spark, output_dir)
    facts = read_table(spark, data_dir, FACT)
    for run in warehouse.runs("screening"):
        run_together(
            spark,
            partial(
                warehouse[CLEAN_FACT].replace, facts.filter(is_plausible()), run.id
            ),
            partial(
                warehouse[IMPLAUSIBLE_FACT].replace,
                facts.filter(~is_plausible()),
                run.id,
            ),
        )
    violations = (
        warehouse[IMPLAUSIBLE_FACT]
        .read()
        .select("observation_id", *FACT_KEY, inline(violated_rules()))
    )
    return violations.select("observation_id", "rule", *FACT_KEY, "reading")


def build_attribute_versions(staging: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each city's coordinates and UTC offset, contiguous in ingestion time."""
    snapshots = (
        staging.dropna(subset=CITY_KEY)
        .groupBy(*CITY_KEY, "ingestion_timestamp")
        .agg(F.max(struct(*CITY_ATTRIBUTES)).alias("attributes"))
    )
    versions = collapse_runs(snapshots, CITY_KEY, "ingestion_timestamp", "attributes")
    return with_row_number(versions, CITY_KEY, "start").select(
        *CITY_KEY,
        col("number").cast("int").alias("version"),
        "value.*",
        col("start").alias("valid_from"),
        col("next_start").alias("valid_to"),
    )


def city_attribute_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the history of city coordinates and UTC offsets from staging, since the dimension overwrites them."""
    warehouse = Warehouse(spark, output_dir)
    for run in warehouse.runs("city-history"):
        warehouse[CITY_HISTORY].replace(
            build_attribute_versions(read_table(spark, data_dir, STAGING)), run.id
        )
    return warehouse[CITY_HISTORY].read()
