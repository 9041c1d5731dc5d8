"""Delay models over the curated position store.

Observations are the store reduced to one row per (vehicle_id, event_timestamp)
(NULL ids form one vehicle). When a key was loaded several times, the least row
by (route, destination, latitude, longitude, is_delayed), NULLs last, stands for
it, so reloading history never changes a model.

A *transition* is an observation whose delay flag differs from the vehicle's
previous observation; both flags must be non-NULL, so true, NULL, false is no
change. ``delay_duration_seconds`` is the gap between those two adjacent
observations -- with hourly polling mostly the polling gap -- and not the
length of the delay; ``delay_episode_lengths`` in ``analytics`` measures that.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import seconds_between
from fleetlake.operators.dedup import least_per_key
from fleetlake.operators.series import previous_or_own, with_neighbours
from fleetlake.schemas import POSITION_COLUMNS, POSITION_KEY
from fleetlake.sources.tables import read_table
from fleetlake.workspace import checkpoint_root

# Order that picks the row standing for a repeated (vehicle_id, event_timestamp).
OBSERVATION_ORDER = ["route", "destination", "latitude", "longitude", "is_delayed"]

SHORT_GAP_SECONDS = 300
MEDIUM_GAP_SECONDS = 3600
DURATION_CATEGORIES = ["Short", "Medium", "Long"]


def observations(positions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (vehicle_id, event_timestamp).

    ``columns`` narrows the result (the key and the ordering columns are always
    read); models that do not need the derived time parts leave them out, so
    the de-duplication shuffle moves fewer bytes.
    """
    keep = POSITION_COLUMNS if columns is None else [
        c for c in POSITION_COLUMNS if c in set(columns) | set(POSITION_KEY) | set(OBSERVATION_ORDER)
    ]
    return least_per_key(positions.select(*keep), POSITION_KEY, OBSERVATION_ORDER)


def delay_transitions(positions: DataFrame) -> DataFrame:
    """Observations whose non-NULL delay flag differs from the previous non-NULL one.

    Columns: vehicle_id, current_state, previous_state, curr_timestamp,
    previous_timestamp, delay_duration_seconds.
    """
    obs = observations(positions, []).select("vehicle_id", "event_timestamp", "is_delayed")
    series = with_neighbours(obs, ["vehicle_id"], "event_timestamp", ["is_delayed"])
    changed = (
        F.col("is_delayed").isNotNull()
        & F.col("previous_is_delayed").isNotNull()
        & (F.col("is_delayed") != F.col("previous_is_delayed"))
    )
    return series.filter(changed).select(
        "vehicle_id",
        F.col("is_delayed").alias("current_state"),
        F.col("previous_is_delayed").alias("previous_state"),
        F.col("event_timestamp").alias("curr_timestamp"),
        F.col("previous_event_timestamp").alias("previous_timestamp"),
        seconds_between(F.col("previous_event_timestamp"), F.col("event_timestamp")).alias(
            "delay_duration_seconds"
        ),
    )


def _is_recovery() -> Column:
    return F.col("previous_state") & ~F.col("current_state")


def recovery_counts(transitions: DataFrame) -> DataFrame:
    """Per vehicle, the number of changes from delayed to not delayed; vehicles with none are absent."""
    return (
        transitions.filter(_is_recovery())
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("recovered_from_delay_count"))
    )


def duration_category(gap_seconds: Column) -> Column:
    """'Short' under 5 minutes, 'Medium' under 1 hour, else 'Long' (a NULL gap is 'Long')."""
    return (
        F.when(gap_seconds < SHORT_GAP_SECONDS, F.lit("Short"))
        .when(gap_seconds < MEDIUM_GAP_SECONDS, F.lit("Medium"))
        .otherwise(F.lit("Long"))
    )


def delay_duration_buckets(transitions: DataFrame) -> DataFrame:
    """Recoveries counted by the gap before them; empty categories are absent."""
    return (
        transitions.filter(_is_recovery())
        .groupBy(duration_category(F.col("delay_duration_seconds")).alias("delay_duration_category"))
        .agg(F.count(F.lit(1)).alias("duration_category_count"))
    )


def sort_by_labels(df: DataFrame, column: str, labels: list[str]) -> DataFrame:
    """Order rows by a caller-given order of labels; unknown labels go last."""
    rank = F.lit(len(labels))
    for i, label in reversed(list(enumerate(labels))):
        rank = F.when(F.col(column) == label, F.lit(i)).otherwise(rank)
    return df.orderBy(rank, F.col(column))


def stage_positions(positions: DataFrame, view_name: str = "stg_vehicle_positions") -> DataFrame:
    """Register the store unchanged as the staging view the models read, and return the view."""
    positions.select(*POSITION_COLUMNS).createOrReplaceTempView(view_name)
    return positions.sparkSession.table(view_name)


def build_delay_marts(
    spark: SparkSession,
    positions: DataFrame,
    staging_view: str = "stg_vehicle_positions",
    transitions_view: str = "int_vehicle_delay_events",
    counts_table: str = "fct_vehicle_delay_counts",
    buckets_table: str = "fct_vehicle_delay_durations",
) -> DataFrame:
    """Build the models in order: staging and transitions as views, both marts as saved tables.

    Transitions are checkpointed once (they are much smaller than the store) so
    that both mart tables are computed from the same rows without re-reading
    the store. Returns the two saved tables as (mart, item, n).
    """
    checkpoint_root(spark)
    staging = stage_positions(positions, staging_view)
    transitions = delay_transitions(staging).checkpoint(eager=True)
    transitions.createOrReplaceTempView(transitions_view)
    recovery_counts(spark.table(transitions_view)).write.mode("overwrite").format("parquet").saveAsTable(
        counts_table
    )
    delay_duration_buckets(spark.table(transitions_view)).write.mode("overwrite").format(
        "parquet"
    ).saveAsTable(buckets_table)
    counts = spark.table(counts_table).select(
        F.lit("recovery_counts").alias("mart"),
        F.col("vehicle_id").cast("string").alias("item"),
        F.col("recovered_from_delay_count").alias("n"),
    )
    buckets = spark.table(buckets_table).select(
        F.lit("delay_duration_buckets").alias("mart"),
        F.col("delay_duration_category").alias("item"),
        F.col("duration_category_count").alias("n"),
    )
    return counts.unionByName(buckets)


def delay_state_series(positions: DataFrame) -> DataFrame:
    """Every observation with its flag and the one before; a vehicle's first has its own flag as previous."""
    obs = observations(positions, []).select("vehicle_id", "event_timestamp", "is_delayed")
    series = with_neighbours(obs, ["vehicle_id"], "event_timestamp", [])
    series = previous_or_own(series, ["vehicle_id"], "event_timestamp", "is_delayed", "previous_state")
    return series.select(
        "vehicle_id", F.col("event_timestamp").alias("curr_timestamp"), F.col("is_delayed").alias("current_state"),
        "previous_state", F.col("previous_event_timestamp").alias("previous_timestamp"),
        seconds_between(F.col("previous_event_timestamp"), F.col("event_timestamp")).alias("delay_duration_seconds"),
    )


def delay_bucket_report(transitions: DataFrame) -> DataFrame:
    """The duration buckets with their place in the order Short, Medium, Long, sorted by it."""
    place = F.array_position(F.array(*map(F.lit, DURATION_CATEGORIES)), F.col("delay_duration_category"))
    return sort_by_labels(
        delay_duration_buckets(transitions), "delay_duration_category", DURATION_CATEGORIES
    ).select(place.cast("int").alias("position"), "delay_duration_category", "duration_category_count")


# --- jobs over a folder of tables -------------------------------------------------


def positions_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "vehicle_positions")


def dedup_positions_job(spark: SparkSession, tables: str) -> DataFrame:
    """The position store reduced to one row per vehicle and feed time."""
    return observations(positions_table(spark, tables))


def stage_positions_job(spark: SparkSession, tables: str) -> DataFrame:
    """The store exposed unchanged as the staging view."""
    return stage_positions(positions_table(spark, tables))


def delay_transitions_job(spark: SparkSession, tables: str) -> DataFrame:
    return delay_transitions(positions_table(spark, tables))


def recovery_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return recovery_counts(delay_transitions(positions_table(spark, tables)))


def delay_duration_buckets_job(spark: SparkSession, tables: str) -> DataFrame:
    return delay_duration_buckets(delay_transitions(positions_table(spark, tables)))


def build_delay_marts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Marts saved in a database of their own for this run, so reruns never meet an old table folder."""
    database = f"fleetlake_marts_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return build_delay_marts(
        spark, positions_table(spark, tables),
        counts_table=f"{database}.fct_vehicle_delay_counts",
        buckets_table=f"{database}.fct_vehicle_delay_durations",
    )


def delay_state_series_job(spark: SparkSession, tables: str) -> DataFrame:
    return delay_state_series(positions_table(spark, tables))


def delay_bucket_report_job(spark: SparkSession, tables: str) -> DataFrame:
    return delay_bucket_report(delay_transitions(positions_table(spark, tables)))
