"""Alerts about vehicles that have stopped reporting, kept current while responses arrive.

What a vehicle has reported is kept as active spans: times from a first to a
last report without a silence in between. A late report only widens a span or
joins two of them, so a report of any age finds its place, and the state stays as
small as the number of silences. Every micro-batch writes the spans and the
alerts that follow from them as a new version. One that runs again after a stop
writes the same version once more. Time passes with the polls: an alert is raised
when the latest poll is late enough, whichever vehicle it was about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.functions.clock import feed_clock, seconds_between
from fleetlake.plans.feeds import typed_positions, vehicle_elements
from fleetlake.schemas import POSITION_KEY
from fleetlake.sources.store import glob_folders, path_exists
from fleetlake.sources.tables import read_table, table_source
from fleetlake.streaming.ingest import ANY_AGE
from fleetlake.workspace import scratch_path

SPANS = "vehicle_id int, first timestamp_ntz, last timestamp_ntz, polled timestamp_ntz"
ALERTS = "vehicle_id int, silent_since timestamp_ntz, resumed_at timestamp_ntz"


def active_spans(spans: DataFrame, silence: int) -> DataFrame:
    """Joins spans (vehicle_id, first, last) of a vehicle that lie less than ``silence`` seconds apart."""
    series = Window.partitionBy("vehicle_id").orderBy("first", "last")
    reached = F.max("last").over(series.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(seconds_between(reached, F.col("first")) >= silence, F.lit(True)).cast("int")
    return spans.withColumn("opens", opens).withColumn("span", F.sum("opens").over(series)).groupBy("vehicle_id", "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    ).drop("span")


def report_spans(reports: DataFrame) -> DataFrame:
    """Every distinct report (vehicle_id, event_timestamp) as a span of its own; NULLs are left out."""
    return reports.select(*POSITION_KEY).dropna().distinct().select(
        "vehicle_id", F.col("event_timestamp").alias("first"), F.col("event_timestamp").alias("last")
    )


def silent_vehicles(spans: DataFrame, silence: int) -> DataFrame:
    """The ends of active spans that lie ``silence`` seconds or more before the latest poll, and when reports resumed."""
    following = F.lead("first").over(Window.partitionBy("vehicle_id").orderBy("first"))
    return spans.filter("vehicle_id IS NOT NULL").withColumn("resumed_at", following).filter(seconds_between(F.col("last"), F.col("polled")) >= silence).select(
        "vehicle_id", F.col("last").alias("silent_since"), "resumed_at"
    )


def silent_vehicles_stream(
    spark: SparkSession, history: DataFrame, source: str, schema: StructType, table: str, file_glob: str | None = None,
    silence: int = 24 * 3600,
) -> None:
    """Brings the alerts under ``table`` up to date with every response file not read yet, then stops.

    ``history`` holds the reports known before the first response; it is read once, when the table is new.
    """
    if not path_exists(spark, f"{table}/checkpoint"):
        active_spans(report_spans(history), silence).withColumn("polled", F.lit(None).cast("timestamp_ntz")).write.mode(
            "overwrite"
        ).parquet(f"{table}/spans/version=-1")
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)

    def update(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        before = session.read.schema(SPANS).parquet(f"{table}/spans/version={epoch_id - 1}")
        polls = batch.select(feed_clock(F.col("requested_at")).alias("polled")).unionByName(before.select("polled"))
        latest = polls.agg(F.max("polled").alias("polled"))
        documents = batch.select(F.col("response_id").alias("object_key"), F.col("bustime_response").alias("envelope"))
        new = report_spans(typed_positions(vehicle_elements(documents)))
        known = before.drop("polled").filter("vehicle_id IS NOT NULL")
        spans = active_spans(known.unionByName(new), silence).join(F.broadcast(latest))
        own = f"{table}/spans/version={epoch_id}"
        # the row without a vehicle remembers the latest poll while no vehicle has reported
        spans.unionByName(latest, allowMissingColumns=True).write.mode("overwrite").parquet(own)
        silent_vehicles(session.read.schema(SPANS).parquet(own), silence).write.mode("overwrite").parquet(
            f"{table}/alerts/version={epoch_id}"
        )

    query = (
        reader.parquet(source).writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{table}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_silences(spark: SparkSession, table: str) -> DataFrame:
    """(vehicle_id, silent_since, resumed_at) of the latest complete version."""
    versions = [int(f.rpartition("=")[2]) for f in glob_folders(spark, f"{table}/alerts/version=*") if path_exists(spark, f"{f}/_SUCCESS")]
    if not versions:
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(f"{table}/alerts/version={max(versions)}")


def stream_silent_vehicles_job(spark: SparkSession, tables: str) -> DataFrame:
    """Which vehicles have been silent for 24 hours, going by the stored positions and all responses read as a stream?"""
    schema = read_table(spark, tables, "vehicle_responses").schema
    table = scratch_path(spark, "silent-vehicles")
    silent_vehicles_stream(
        spark, read_table(spark, tables, "vehicle_positions"), table_source(tables, "vehicle_responses"), schema, table
    )
    return read_silences(spark, table)
