"""Fleet analytics over the position store and the polled responses.

All per-vehicle work runs on observations (one row per vehicle and feed time),
so the window partition of a vehicle is bounded by the time span covered.
Approximate jobs use Spark's sketches: HyperLogLog++ for distinct counts and
the Greenwald-Khanna summary of ``percentile_approx`` for quantiles, both
merged across tasks without collecting a group's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import local_wall_clock_minutes, ntz_minutes, ntz_text, seconds_between
from fleetlake.functions.parsing import feed_time
from fleetlake.operators.dedup import top_per_key
from fleetlake.operators.series import with_neighbours
from fleetlake.plans.delays import observations
from fleetlake.schemas import POSITION_COLUMNS
from fleetlake.sources.tables import read_table

# The feed clock is the transit agency's local time.
FEED_ZONE = "America/Chicago"
# Relative standard deviation of the distinct-vehicle sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def hour_start(clock: Column) -> Column:
    """A zone-less clock time truncated to its hour (stays TIMESTAMP_NTZ)."""
    return clock - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(clock), F.second(clock))


def hourly_weather(weather: DataFrame) -> DataFrame:
    """Per hour text ('yyyy-MM-ddTHH:mm'), the temperature of the latest pull containing it."""
    hours = weather.select(
        "run_date", "request_id",
        F.posexplode(F.col("payload.hourly.time")).alias("i", "hour_text"),
        F.col("payload.hourly.temperature_2m").alias("temps"),
    )
    latest = hours.groupBy("hour_text").agg(
        F.max(F.struct("run_date", "request_id", F.get(F.col("temps"), F.col("i")).alias("t"))).alias("w")
    )
    return latest.select("hour_text", F.col("w.t").alias("temperature"))


def hourly_delay_with_temperature(positions: DataFrame, weather: DataFrame) -> DataFrame:
    obs = observations(positions, [])
    per_hour = obs.groupBy(hour_start(F.col("event_timestamp")).alias("hour_start")).agg(
        F.count("is_delayed").alias("observations"),
        F.count(F.when(F.col("is_delayed"), F.lit(1))).alias("delayed"),
    )
    per_hour = per_hour.withColumn("hour_text", ntz_text(F.col("hour_start")))
    joined = per_hour.join(hourly_weather(weather), "hour_text", "left")
    return joined.select(
        "hour_start", "observations", "delayed",
        F.try_divide(F.col("delayed").cast("double"), F.col("observations")).alias("delay_rate"),
        "temperature",
    )


def delay_episode_lengths(positions: DataFrame) -> DataFrame:
    """Each maximal run of delayed observations, from its first one to the observation showing it clear."""
    obs = observations(positions, []).select("vehicle_id", "event_timestamp", "is_delayed")
    series = with_neighbours(obs, ["vehicle_id"], "event_timestamp", ["is_delayed"], previous=True, following=True)
    delayed = F.coalesce(F.col("is_delayed"), F.lit(False))
    starts = delayed & ~F.coalesce(F.col("previous_is_delayed"), F.lit(False))
    w = Window.partitionBy("vehicle_id").orderBy("event_timestamp").rowsBetween(Window.unboundedPreceding, 0)
    runs = series.withColumn("episode", F.sum(starts.cast("int")).over(w)).filter(delayed)
    episodes = runs.groupBy("vehicle_id", "episode").agg(
        F.min("event_timestamp").alias("started_at"),
        F.count(F.lit(1)).alias("delayed_observations"),
        F.max_by(F.struct("next_is_delayed", "next_event_timestamp"), F.col("event_timestamp")).alias("after"),
    )
    recovered = F.when(F.col("after.next_is_delayed") == F.lit(False), F.col("after.next_event_timestamp"))
    return episodes.select(
        "vehicle_id", "started_at", "delayed_observations", recovered.alias("recovered_at"),
        seconds_between(F.col("started_at"), recovered).alias("duration_seconds"),
    )


def route_daily_delay_rate(positions: DataFrame) -> DataFrame:
    obs = observations(positions, [])
    daily = obs.groupBy("route", F.to_date("event_timestamp").alias("feed_date")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count("is_delayed").alias("flagged"),
        F.count(F.when(F.col("is_delayed"), F.lit(1))).alias("delayed"),
    )
    return daily.withColumn("delay_rate", F.try_divide(F.col("delayed").cast("double"), F.col("flagged")))


def vehicle_latest_position(positions: DataFrame) -> DataFrame:
    """Each vehicle's row with the greatest feed time (ties: least route, destination, coordinates)."""
    order = [
        F.col("event_timestamp").desc(), F.col("route").asc_nulls_last(), F.col("destination").asc_nulls_last(),
        F.col("latitude").asc_nulls_last(), F.col("longitude").asc_nulls_last(), F.col("is_delayed").asc_nulls_last(),
    ]
    latest = top_per_key(positions.filter(F.col("vehicle_id").isNotNull()), ["vehicle_id"], order)
    return latest.select("vehicle_id", "event_timestamp", "route", "destination", "latitude", "longitude", "is_delayed")


def late_row_lag_report(responses: DataFrame, zone: str = FEED_ZONE) -> DataFrame:
    """Histogram of whole hours between the poll (on the feed clock) and each reported feed time."""
    elements = responses.select("requested_at", F.explode(F.col("bustime_response.vehicle")).alias("v"))
    ts = feed_time(F.col("v.tmstmp"))
    lag_minutes = local_wall_clock_minutes(F.col("requested_at"), zone) - ntz_minutes(ts)
    lagged = elements.filter(ts.isNotNull()).select(F.floor(lag_minutes / 60).cast("long").alias("lag_hours"))
    return lagged.groupBy("lag_hours").agg(F.count(F.lit(1)).alias("elements"))


def approx_distinct_vehicles_per_route_day(positions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return positions.groupBy("route", F.to_date("event_timestamp").alias("feed_date")).agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("vehicles")
    )


def observation_gaps(positions: DataFrame) -> DataFrame:
    """Seconds since the vehicle's previous observation, under the observation's own route."""
    obs = observations(positions.filter(F.col("vehicle_id").isNotNull()), []).select(
        "vehicle_id", "route", "event_timestamp"
    )
    series = with_neighbours(obs, ["vehicle_id"], "event_timestamp", [])
    return series.filter(F.col("previous_event_timestamp").isNotNull()).select(
        "vehicle_id", "route",
        seconds_between(F.col("previous_event_timestamp"), F.col("event_timestamp")).alias("gap_seconds"),
    )


def approx_gap_quantiles_per_route(positions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("gap_seconds", [0.5, 0.9], accuracy)
    per_route = observation_gaps(positions).groupBy("route").agg(F.count(F.lit(1)).alias("gaps"), q.alias("q"))
    return per_route.select("route", "gaps", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def missing_feed_slots(responses: DataFrame) -> DataFrame:
    """Per batch, the UTC hours between its first and last response that have none.

    Only the gaps are expanded: each present hour is paired with the next
    present hour of the batch and the hours strictly between them are emitted.
    """
    hours = responses.select("batch", F.floor(F.unix_seconds("requested_at") / 3600).alias("h")).distinct()
    w = Window.partitionBy("batch").orderBy("h")
    gaps = hours.withColumn("next_h", F.lead("h").over(w)).filter(F.col("next_h") > F.col("h") + 1)
    missing = gaps.select("batch", F.explode(F.sequence(F.col("h") + 1, F.col("next_h") - 1)).alias("h"))
    return missing.select("batch", F.timestamp_seconds(F.col("h") * 3600).alias("slot_start"))


# --- jobs over a folder of tables --------------------------------------------------------------


def _positions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "vehicle_positions").select(*POSITION_COLUMNS)


def hourly_delay_with_temperature_job(spark: SparkSession, tables: str) -> DataFrame:
    return hourly_delay_with_temperature(_positions(spark, tables), read_table(spark, tables, "weather_responses"))


def delay_episode_lengths_job(spark: SparkSession, tables: str) -> DataFrame:
    return delay_episode_lengths(_positions(spark, tables))


def route_daily_delay_rate_job(spark: SparkSession, tables: str) -> DataFrame:
    return route_daily_delay_rate(_positions(spark, tables))


def vehicle_latest_position_job(spark: SparkSession, tables: str) -> DataFrame:
    return vehicle_latest_position(_positions(spark, tables))


def late_row_lag_report_job(spark: SparkSession, tables: str) -> DataFrame:
    return late_row_lag_report(read_table(spark, tables, "vehicle_responses"))


def approx_distinct_vehicles_per_route_day_job(spark: SparkSession, tables: str) -> DataFrame:
    return approx_distinct_vehicles_per_route_day(_positions(spark, tables))


def approx_gap_quantiles_per_route_job(spark: SparkSession, tables: str) -> DataFrame:
    return approx_gap_quantiles_per_route(_positions(spark, tables))


def missing_feed_slots_job(spark: SparkSession, tables: str) -> DataFrame:
    return missing_feed_slots(read_table(spark, tables, "vehicle_responses"))


def delay_rate_map(positions: DataFrame) -> DataFrame:
    """Observations and delay share per grid cell of 0.01 degrees, named by its south-west corner.

    Observations without a flag or a possible position are left out. Coordinates
    are rounded down as the decimal numbers they are written as.
    """
    latitude, longitude = F.col("latitude"), F.col("longitude")
    placed = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180) & ((latitude != 0) | (longitude != 0))

    def corner(value: Column) -> Column:
        return F.floor(value.cast("string").cast("decimal(20,15)"), F.lit(2)).cast("decimal(5,2)")

    return (
        observations(positions, []).filter(F.col("is_delayed").isNotNull() & placed)
        .groupBy(corner(latitude).alias("cell_latitude"), corner(longitude).alias("cell_longitude"))
        .agg(F.count("*").alias("observations"), F.count(F.when(F.col("is_delayed"), 1)).alias("delayed"))
        .withColumn("delay_rate", F.col("delayed") / F.col("observations"))
    )


def delay_rate_map_job(spark: SparkSession, tables: str) -> DataFrame:
    return delay_rate_map(read_table(spark, tables, "vehicle_positions"))
