"""Landing of polled feed responses and the first steps of the ingest.

A *slot* is (batch, UTC hour of the poll). Retried polls can put several
responses in one slot; the landed one is the latest poll (ties: larger
response_id). Landing writes one JSON document per slot under
``<raw_root>/year=YYYY/month=MM/day=DD/hour=HH/batch=<batch>/`` and a re-landed
slot replaces its document (dynamic partition overwrite), so re-running a
landing rewrites the same documents. Each landing then adds a manifest of its
slots to ``<raw_root>/_landed``, where the ingest finds them.

Flattening reads every vehicle element with fixed types: the vehicle number
as a base-10 integer, coordinates as plain decimals and the feed time as a
strict 'yyyyMMdd HH:mm' zone-less clock time. Bad values become NULL; an
element whose time cannot be read is quarantined rather than failing a run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import utc_hour_start, utc_wall_clock
from fleetlake.functions.keys import (
    marker_key_for,
    slot_folder,
    slot_parts,
    vehicle_object_key,
    weather_object_key,
)
from fleetlake.functions.parsing import decimal_text, feed_time, integer_text
from fleetlake.operators.global_scan import global_row_number
from fleetlake.plans.routes import current_route_lookup, latest_route_response
from fleetlake.schemas import FEED_ENVELOPE_KEY, HOUR_COLUMNS, REJECT_SCHEMA
from fleetlake.sources.files import write_documents
from fleetlake.sources.tables import read_table
from fleetlake.workspace import scratch_folder, scratch_path

#: Spark skips folders with such names when it reads the tree above them.
MANIFEST_FOLDER = "_landed"
UNKNOWN_ERROR = "Unknown error"
SLOT_FOLDERS = ["year", "month", "day", "hour", "batch"]


def array_length(arr: Column) -> Column:
    """Number of elements, 0 for a NULL array (independent of the size-of-NULL setting)."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def first_error_message(errors: Column) -> Column:
    """The first error's msg, 'Unknown error' when it is NULL; NULL when there is no error."""
    return F.when(
        array_length(errors) > 0, F.coalesce(F.get(errors, 0).getField("msg"), F.lit(UNKNOWN_ERROR))
    )


def landed_vehicle_responses(responses: DataFrame) -> DataFrame:
    """The response landed for each slot, with its object key and zero-padded slot folders.

    Columns: object_key, batch, slot_start, response_id, requested_at, envelope,
    year, month, day, hour (the last four as zero-padded text).
    """
    order = F.struct("requested_at", "response_id")
    picked = responses.groupBy("batch", utc_hour_start(F.col("requested_at")).alias("slot_start")).agg(
        F.max_by(F.struct("response_id", "requested_at", F.col("bustime_response").alias("envelope")), order).alias("r")
    )
    parts = slot_parts(utc_wall_clock(F.col("slot_start")))
    folder = slot_folder(parts["year"], parts["month"], parts["day"], parts["hour"], F.col("batch"))
    return picked.select(
        vehicle_object_key(folder).alias("object_key"),
        "batch", "slot_start", "r.response_id", "r.requested_at", "r.envelope",
        *[parts[p].alias(p) for p in ("year", "month", "day", "hour")],
    )


def landing_manifest(landed: DataFrame) -> DataFrame:
    return landed.select(
        "object_key", "batch", "slot_start", "response_id",
        array_length(F.col("envelope.vehicle")).alias("vehicle_count"),
        first_error_message(F.col("envelope.error")).alias("error_message"),
    )


def land_vehicle_responses(landed: DataFrame, raw_root: str, log_root: str | None = None) -> DataFrame:
    """Write one document per slot (the whole envelope) and return the landing manifest.

    Error envelopes are landed too; their first message is appended to
    ``log_root`` (JSON lines) when given. The manifest is written after the
    documents, so a slot that it lists has its document.
    """
    spark = landed.sparkSession
    own = f"{raw_root.rstrip('/')}/{MANIFEST_FOLDER}/{uuid.uuid4().hex}"
    with scratch_folder(spark, "landing") as scratch:
        landed.write.parquet(f"{scratch}/slots")
        slots = spark.read.schema(landed.schema).parquet(f"{scratch}/slots")
        documents = slots.select(
            *SLOT_FOLDERS,
            F.to_json(F.struct(F.col("envelope").alias(FEED_ENVELOPE_KEY))).alias("value"),
        )
        write_documents(documents, raw_root, SLOT_FOLDERS)
        listed = landing_manifest(slots)
        listed.write.parquet(own)
    manifest = spark.read.schema(listed.schema).parquet(own)
    if log_root:
        manifest.filter(F.col("error_message").isNotNull()).write.mode("append").json(log_root)
    return manifest


def without_vehicle_details(responses: DataFrame) -> DataFrame:
    """Responses whose vehicles are only their ids, for jobs that count vehicles; nothing else of them is read."""
    slim = F.struct(F.col("bustime_response.vehicle.vid").alias("vehicle"), F.col("bustime_response.error").alias("error"))
    return responses.withColumn("bustime_response", slim)


def feed_errors(landed: DataFrame) -> DataFrame:
    """One row per landed response with a non-empty error array; the response itself is kept."""
    return landed.filter(array_length(F.col("envelope.error")) > 0).select(
        "object_key",
        first_error_message(F.col("envelope.error")).alias("message"),
        array_length(F.col("envelope.error")).alias("error_count"),
        (array_length(F.col("envelope.vehicle")) > 0).alias("has_vehicles"),
    )


def vehicle_elements(documents: DataFrame) -> DataFrame:
    """One row per vehicle element of each document: object_key, element_index, v (the raw struct)."""
    return documents.select(
        "object_key", F.posexplode(F.col("envelope.vehicle")).alias("element_index", "v")
    )


def typed_positions(elements: DataFrame) -> DataFrame:
    """Typed position columns from raw vehicle elements; unreadable values become NULL."""
    ts = feed_time(F.col("v.tmstmp"))
    return elements.select(
        "object_key",
        F.col("element_index").cast("int").alias("element_index"),
        integer_text(F.col("v.vid")).alias("vehicle_id"),
        F.col("v.rt").alias("route"),
        F.col("v.des").alias("destination"),
        decimal_text(F.col("v.lat")).alias("latitude"),
        decimal_text(F.col("v.lon")).alias("longitude"),
        F.col("v.dly").alias("is_delayed"),
        ts.alias("event_timestamp"),
        F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"), F.minute(ts).alias("minute"),
    )


def flatten_vehicles(documents: DataFrame) -> DataFrame:
    """Every vehicle element as a typed position row with time parts."""
    return typed_positions(vehicle_elements(documents))


def rejected_elements(documents: DataFrame) -> DataFrame:
    """Vehicle elements whose feed time cannot be read, with the reason."""
    return unreadable_times(vehicle_elements(documents))


def unreadable_times(elements: DataFrame) -> DataFrame:
    raw_time = F.col("v.tmstmp")
    reason = F.when(raw_time.isNull() | (F.trim(raw_time) == ""), F.lit("missing_time")).otherwise(F.lit("bad_time"))
    return elements.filter(feed_time(raw_time).isNull()).select(
        "object_key", F.col("element_index").cast("int").alias("element_index"),
        F.col("v.vid").alias("vid"), raw_time.alias("tmstmp"), reason.alias("reason"),
    )


def unmarked(landed: DataFrame, markers: DataFrame) -> DataFrame:
    """Landed documents whose marker key is not in ``markers`` (exact match)."""
    keyed = landed.withColumn("marker_key", marker_key_for(F.col("object_key")))
    return keyed.join(markers.select("marker_key"), "marker_key", "left_anti")


def pending_slots(landed: DataFrame, markers: DataFrame) -> DataFrame:
    """Unmarked slots with their processing position (1-based, by object_key ascending)."""
    pending = unmarked(landed, markers).select("object_key", "marker_key")
    return global_row_number(pending, [F.col("object_key").asc()], "position")


def touched_hours(accepted: DataFrame) -> DataFrame:
    """Distinct event hours of accepted (parsed-time) position rows."""
    return accepted.select(*HOUR_COLUMNS).distinct()


# --- route lookup, weather and geocoding documents ---------------------------------------


def land_route_lookup(route_responses: DataFrame, lookup_path: str) -> DataFrame:
    """Overwrite the single lookup document with the latest route response; return its routes."""
    latest = latest_route_response(route_responses)
    latest.select(F.to_json(F.struct(F.struct(F.col("routes")).alias(FEED_ENVELOPE_KEY))).alias("value")).coalesce(
        1
    ).write.mode("overwrite").text(lookup_path)
    return current_route_lookup(route_responses)


def landed_weather(weather: DataFrame) -> DataFrame:
    """Per run date the pull with the larger request_id."""
    picked = weather.groupBy("run_date").agg(
        F.max_by(F.struct("request_id", "payload"), F.col("request_id")).alias("w")
    )
    return picked.select("run_date", "w.request_id", "w.payload")


def land_weather_daily(weather: DataFrame, root: str) -> DataFrame:
    """One document per run date under year=/month=/day=; a re-pull replaces its date's document."""
    landed = landed_weather(weather)
    documents = landed.select(
        F.format_string("%04d", F.year("run_date")).alias("year"),
        F.format_string("%02d", F.month("run_date")).alias("month"),
        F.format_string("%02d", F.dayofmonth("run_date")).alias("day"),
        F.to_json("payload").alias("value"),
    )
    write_documents(documents, root, ["year", "month", "day"])
    temps = F.col("payload.hourly.temperature_2m")
    return landed.select(
        "run_date",
        weather_object_key(F.col("run_date")).alias("object_key"),
        "request_id",
        array_length(F.col("payload.hourly.time")).alias("hour_count"),
        array_length(F.filter(temps, lambda t: t.isNull())).alias("null_temperatures"),
    )


def first_geocode_hit(geocodes: DataFrame) -> DataFrame:
    """The first search result of each response; NULLs when nothing was found."""
    first = F.get(F.col("payload.results"), 0)
    return geocodes.select(
        "request_id", "place",
        first.getField("name").alias("name"),
        first.getField("latitude").alias("latitude"),
        first.getField("longitude").alias("longitude"),
    )


def trailing_month_window(weather: DataFrame) -> DataFrame:
    """The calendar month ending on each run date; a shorter month ends on its last day."""
    dates = weather.select("run_date").distinct()
    return dates.select("run_date", F.add_months("run_date", -1).alias("start_date"), F.col("run_date").alias("end_date"))


# --- jobs over a folder of tables ------------------------------------------------------------


def _landed(spark: SparkSession, tables: str) -> DataFrame:
    return landed_vehicle_responses(read_table(spark, tables, "vehicle_responses"))


def _pending_documents(spark: SparkSession, tables: str) -> DataFrame:
    return unmarked(_landed(spark, tables), read_table(spark, tables, "done_markers"))


def land_vehicle_responses_job(spark: SparkSession, tables: str) -> DataFrame:
    root = scratch_path(spark, "landing")
    return land_vehicle_responses(_landed(spark, tables), f"{root}/raw", f"{root}/landing_log")


def land_route_lookup_job(spark: SparkSession, tables: str) -> DataFrame:
    return land_route_lookup(read_table(spark, tables, "route_responses"), scratch_path(spark, "route-lookup"))


def land_weather_daily_job(spark: SparkSession, tables: str) -> DataFrame:
    return land_weather_daily(read_table(spark, tables, "weather_responses"), scratch_path(spark, "weather"))


def pending_slots_job(spark: SparkSession, tables: str) -> DataFrame:
    return pending_slots(_landed(spark, tables), read_table(spark, tables, "done_markers"))


def flatten_vehicles_job(spark: SparkSession, tables: str) -> DataFrame:
    return flatten_vehicles(_landed(spark, tables))


def feed_errors_job(spark: SparkSession, tables: str) -> DataFrame:
    responses = without_vehicle_details(read_table(spark, tables, "vehicle_responses"))
    return feed_errors(landed_vehicle_responses(responses))


def reject_bad_positions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rejects of the pending documents, written to a quarantine folder and read back."""
    quarantine = scratch_path(spark, "quarantine")
    rejected_elements(_pending_documents(spark, tables)).write.mode("append").parquet(quarantine)
    return spark.read.schema(REJECT_SCHEMA).parquet(quarantine)


def touched_hours_job(spark: SparkSession, tables: str) -> DataFrame:
    accepted = flatten_vehicles(_pending_documents(spark, tables)).filter(F.col("event_timestamp").isNotNull())
    return touched_hours(accepted)


def first_geocode_hit_job(spark: SparkSession, tables: str) -> DataFrame:
    return first_geocode_hit(read_table(spark, tables, "geocode_responses"))


def trailing_month_window_job(spark: SparkSession, tables: str) -> DataFrame:
    return trailing_month_window(read_table(spark, tables, "weather_responses"))
