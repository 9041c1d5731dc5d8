"""Delay alerts that are kept current while vehicle responses arrive.

The table folder has a part for the reports read so far, one for the alerts and
one for the last report of every vehicle, each with a folder for every day of
feed time, and the stream's checkpoint. A micro-batch adds its reports. Then it
computes the alerts anew from the day of its earliest report on, going by the
last reports before that day. So its work depends on how late its reports are
and not on how long the history is, and a late report of any age takes its place
in time and can add, move or withdraw alerts. A micro-batch that runs again after
a stop replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.operators.dedup import least_per_key
from fleetlake.operators.series import with_neighbours
from fleetlake.plans.feeds import typed_positions, vehicle_elements
from fleetlake.schemas import POSITION_KEY
from fleetlake.sources.store import glob_folders
from fleetlake.sources.tables import read_table, table_source
from fleetlake.streaming.ingest import ANY_AGE
from fleetlake.workspace import scratch_path

REPORT = "vehicle_id int, event_timestamp timestamp_ntz, is_delayed boolean"
REPORTS = REPORT + ", route string, destination string, response_id {response_id}, element_index int, day string"
ALERTS = "vehicle_id int, delayed_since timestamp_ntz, route string, destination string"


def vehicle_reports(responses: DataFrame) -> DataFrame:
    """The vehicle elements of all responses that have an id, a feed time and a flag."""
    documents = responses.select(F.col("response_id").alias("object_key"), F.col("bustime_response").alias("envelope"))
    return typed_positions(vehicle_elements(documents)).select(
        *POSITION_KEY, "is_delayed", "route", "destination", F.col("object_key").alias("response_id"), "element_index"
    ).dropna(subset=[*POSITION_KEY, "is_delayed"])


def delay_alerts(reports: DataFrame) -> DataFrame:
    """The reports that show a delay their vehicle's previous report did not show.

    ``reports`` has one row for each vehicle and time.
    """
    series = with_neighbours(reports, ["vehicle_id"], "event_timestamp", ["is_delayed"])
    return series.filter(F.col("is_delayed") & ~F.coalesce("previous_is_delayed", F.lit(False))).withColumnRenamed(
        "event_timestamp", "delayed_since"
    )


def last_reports(reports: DataFrame, days: list[str]) -> DataFrame:
    """Each vehicle's last report up to the end of each of ``days``, in order, once it has any: vehicle_id, event_timestamp, is_delayed, day.

    ``reports`` has a day for each report; those of days before the first of ``days`` count as known from the start.
    """
    ends = reports.groupBy("vehicle_id", F.greatest("day", F.lit(days[0])).alias("since")).agg(
        F.max_by(F.struct("event_timestamp", "is_delayed"), "event_timestamp").alias("last")
    )
    until = F.lead("since").over(Window.partitionBy("vehicle_id").orderBy("since"))
    valid = F.filter(F.lit(days), lambda day: (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until"))))
    return ends.withColumn("until", until).select("vehicle_id", "last.*", F.explode(valid).alias("day"))


def delay_alerts_stream(
    spark: SparkSession, source: str, schema: StructType, table: str, file_glob: str | None = None
) -> None:
    """Brings the alerts under ``table`` up to date with every response file not read yet, then stops.

    Of reports of one vehicle and time, the least (response_id, element_index) counts.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    kept = REPORTS.format(response_id=schema["response_id"].dataType.simpleString())

    def update(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        new = vehicle_reports(batch).withColumns({"day": _day("event_timestamp"), "batch": F.lit(epoch_id)})
        _replace_days(new, f"{table}/reports", "batch")
        own = _days(session, f"{table}/reports/day=*/batch={epoch_id}")
        if not own:
            return
        known = _days(session, f"{table}/reports/day=*")
        days, before = [day for day in known if day >= own[0]], [day for day in known if day < own[0]]
        reports = session.read.schema(kept).option("basePath", f"{table}/reports").parquet(
            *[f"{table}/reports/day={day}" for day in days]
        )
        reports = least_per_key(reports, POSITION_KEY, ["response_id", "element_index"])
        if before:
            earlier = session.read.schema(REPORT).parquet(f"{table}/last/day={before[-1]}")
            reports = reports.unionByName(earlier.withColumn("day", F.lit("")), allowMissingColumns=True)
        # the rows without a vehicle replace days whose last alert was withdrawn
        rows = delay_alerts(reports).filter("day <> ''").select("vehicle_id", "delayed_since", "route", "destination", "day").unionByName(
            session.createDataFrame([(day,) for day in days], "day string"), allowMissingColumns=True
        )
        _replace_days(rows, f"{table}/alerts")
        _replace_days(last_reports(reports, days), f"{table}/last")

    query = (
        reader.parquet(source).writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{table}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _day(time: str) -> Column:
    return F.date_format(time, "yyyy-MM-dd")


def _days(spark: SparkSession, pattern: str) -> list[str]:
    """The days that have a folder matching the pattern, in order."""
    return sorted(folder.partition("/day=")[2].partition("/")[0] for folder in glob_folders(spark, pattern))


def _replace_days(rows: DataFrame, folder: str, *parts: str) -> None:
    rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "day", *parts
    ).parquet(folder)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(f"{table}/alerts").filter("vehicle_id IS NOT NULL").select(
        "vehicle_id", "delayed_since", "route", "destination"
    )


def stream_delay_alerts_job(spark: SparkSession, tables: str) -> DataFrame:
    """When did each vehicle become delayed, going by all responses read as a stream?"""
    schema = read_table(spark, tables, "vehicle_responses").schema
    table = scratch_path(spark, "delay-alerts")
    delay_alerts_stream(spark, table_source(tables, "vehicle_responses"), schema, table)
    return read_alerts(spark, table)
