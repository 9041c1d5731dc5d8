"""Streaming reports over growing tables: running counts and error responses.

Both read their table as a stream of Parquet files with a declared schema and
keep progress in a checkpoint folder, so a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.plans.feeds import array_length, first_error_message
from fleetlake.schemas import POSITIONS_SCHEMA
from fleetlake.sources.tables import read_table, table_source
from fleetlake.streaming.ingest import ANY_AGE
from fleetlake.workspace import scratch_path


def positions_per_route_hour_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, file_glob: str | None = None
) -> None:
    """Running row counts per (route, year, month, day, hour), rewritten in full after each batch.

    No watermark: a late row of any age is counted in its own hour. The state
    holds one row per route and hour seen, so it grows with the time span,
    not with the number of rows.
    """
    reader = spark.readStream.schema(POSITIONS_SCHEMA).option("maxFileAge", ANY_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    positions = reader.parquet(source)
    counts = positions.groupBy("route", "year", "month", "day", "hour").agg(F.count(F.lit(1)).alias("position_count"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def feed_errors_stream(
    spark: SparkSession, source: str, schema, output: str, checkpoint: str, file_glob: str | None = None
) -> None:
    """Append every response with a non-empty error array to ``output`` as it arrives (exactly once)."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    responses = reader.parquet(source)
    errors = responses.filter(array_length(F.col("bustime_response.error")) > 0).select(
        "response_id", "batch", "requested_at",
        first_error_message(F.col("bustime_response.error")).alias("message"),
        (array_length(F.col("bustime_response.vehicle")) > 0).alias("has_vehicles"),
    )
    query = (
        errors.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- jobs over a folder of tables -------------------------------------------------------------


def stream_positions_per_route_hour_job(spark: SparkSession, tables: str) -> DataFrame:
    """The files of the table vehicle_positions read as a stream."""
    output = scratch_path(spark, "route-hour-counts")
    positions_per_route_hour_stream(
        spark, table_source(tables, "vehicle_positions"), output, scratch_path(spark, "route-hour-checkpoint")
    )
    return spark.read.parquet(output).select("route", "year", "month", "day", "hour", "position_count")


def stream_feed_errors_job(spark: SparkSession, tables: str) -> DataFrame:
    schema = read_table(spark, tables, "vehicle_responses").schema
    output = scratch_path(spark, "feed-errors")
    feed_errors_stream(
        spark, table_source(tables, "vehicle_responses"), schema, output, scratch_path(spark, "feed-errors-checkpoint")
    )
    return spark.read.parquet(output)
