"""Audit of the position store against the landed documents and their markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.keys import object_key_of_marker
from fleetlake.plans.feeds import flatten_vehicles, landed_vehicle_responses
from fleetlake.schemas import POSITION_KEY
from fleetlake.sources.tables import read_table


def audit_store(landed: DataFrame, markers: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per document that has landed or has a marker, with what the store lacks of it.

    elements counts a document's vehicle elements and rejected those without a
    readable feed time. expected_keys counts the distinct (vehicle_id,
    event_timestamp) of the others, missing_keys those that the store has no row
    for; NULL ids are equal. Marker keys of another form are ignored.
    """
    keys = flatten_vehicles(landed).groupBy("object_key", *POSITION_KEY).agg(F.count("*").alias("n"))
    stored = positions.select(F.col("vehicle_id").alias("_vehicle"), F.col("event_timestamp").alias("_time")).distinct()
    same_key = F.col("vehicle_id").eqNullSafe(F.col("_vehicle")) & (F.col("event_timestamp") == F.col("_time"))
    timed = F.col("event_timestamp").isNotNull()
    content = keys.join(stored, same_key, "left").groupBy("object_key").agg(
        F.sum("n").alias("elements"),
        F.sum(F.when(~timed, F.col("n"))).alias("rejected"),
        F.count(F.when(timed, 1)).alias("expected_keys"),
        F.count(F.when(timed & F.col("_time").isNull(), 1)).alias("missing_keys"),
    )
    marked = markers.select(object_key_of_marker(F.col("marker_key")).alias("object_key")).filter("object_key IS NOT NULL")
    documents = landed.select("object_key", F.lit(True).alias("landed"), F.lit(False).alias("marked")).unionByName(
        marked.select("object_key", F.lit(False).alias("landed"), F.lit(True).alias("marked"))
    ).groupBy("object_key").agg(F.max("landed").alias("landed"), F.max("marked").alias("marked"))
    counts = ["elements", "rejected", "expected_keys", "missing_keys"]
    return documents.join(content, "object_key", "left").select(
        "object_key", "landed", "marked", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]
    )


def audit_store_against_raw_job(spark: SparkSession, tables: str) -> DataFrame:
    """Is every landed vehicle document in the store, and does it have its marker?"""
    return audit_store(
        landed_vehicle_responses(read_table(spark, tables, "vehicle_responses")),
        read_table(spark, tables, "done_markers"), read_table(spark, tables, "vehicle_positions"),
    )
