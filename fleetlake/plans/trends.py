"""Questions about spans of days: changes of a route's delay share, and distinct vehicles over any range of dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.plans.analytics import route_daily_delay_rate
from fleetlake.sources.tables import read_table
from fleetlake.workspace import scratch_path

#: Binary logarithm of the slots in a distinct-count sketch; 14 gives a standard error below one per cent.
SKETCH_SIZE = 14
DAILY_VEHICLES = "route string, feed_date date, vehicles binary"


def delay_share_changes(positions: DataFrame, days: int = 7, least: int = 30, limit: float = 5.0) -> DataFrame:
    """Dates from which a route's delay share differs clearly from the days before.

    The score compares the shares of ``days`` days before and from the date on by
    their standard error. Spans with fewer than ``least`` flagged observations say
    nothing. Of dates closer than ``days`` only the one with the strongest score, then the earliest, is returned.
    """
    day = F.datediff("feed_date", F.lit("1970-01-01").cast("date"))
    daily = route_daily_delay_rate(positions).select("route", "feed_date", day.alias("day"), "flagged", "delayed")
    series = Window.partitionBy("route").orderBy("day")
    spans = {"before": series.rangeBetween(-days, -1), "after": series.rangeBetween(0, days - 1)}
    counted = daily.select("route", "feed_date", "day", *[
        F.coalesce(F.sum(c).over(span), F.lit(0)).alias(f"{c}_{name}") for name, span in spans.items() for c in ("flagged", "delayed")
    ])
    p = (F.col("delayed_before") + F.col("delayed_after")) / (F.col("flagged_before") + F.col("flagged_after"))
    shares = [(F.col(f"delayed_{name}") / F.col(f"flagged_{name}")).alias(f"share_{name}") for name in spans]
    error = F.sqrt(F.col("p") * (1 - F.col("p")) * (1 / F.col("flagged_before") + 1 / F.col("flagged_after")))
    scored = counted.filter((F.col("flagged_before") >= least) & (F.col("flagged_after") >= least)).select(
        "*", p.alias("p"), *shares
    ).filter("p > 0 AND p < 1").withColumn("score", (F.col("share_after") - F.col("share_before")) / error)
    strength = F.struct(F.abs("score").alias("size"), (-F.col("day")).alias("day"))
    strongest = F.max(strength).over(series.rangeBetween(1 - days, days - 1))
    return scored.withColumn("strongest", strongest["day"]).filter(
        (F.abs("score") >= limit) & (F.col("strongest") == -F.col("day"))
    ).select("route", F.col("feed_date").alias("changed_on"), "share_before", "share_after", "score")


def save_daily_vehicles(positions: DataFrame, folder: str) -> None:
    """Writes a mergeable sketch of the distinct vehicles for each route and feed date to a new folder."""
    positions.groupBy("route", F.to_date("event_timestamp").alias("feed_date")).agg(
        F.hll_sketch_agg("vehicle_id", SKETCH_SIZE).alias("vehicles")
    ).write.parquet(folder)


def read_daily_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DAILY_VEHICLES).parquet(folder)


def vehicles_between(daily: DataFrame, first: str, last: str) -> DataFrame:
    """(route, vehicles): about how many distinct vehicles served each route from ``first`` to ``last``, both included."""
    return daily.filter(F.col("feed_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy("route").agg(
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles")
    )


def trailing_vehicles(daily: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """For each route and date about how many distinct vehicles served it in the days that end with it."""
    day = F.datediff("feed_date", F.lit("1970-01-01").cast("date"))
    series = Window.partitionBy("route").orderBy("day")

    def estimate(days: int) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("vehicles").over(series.rangeBetween(1 - days, 0)))

    return daily.withColumn("day", day).select(
        "route", "feed_date", *[estimate(days).alias(f"vehicles_{days}_days") for days in spans]
    )


def delay_share_changes_job(spark: SparkSession, tables: str) -> DataFrame:
    return delay_share_changes(read_table(spark, tables, "vehicle_positions"))


def distinct_vehicles_over_dates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct vehicles of each route over the last 7 and 28 days, from saved daily sketches alone."""
    folder = scratch_path(spark, "daily-vehicles")
    save_daily_vehicles(read_table(spark, tables, "vehicle_positions"), folder)
    return trailing_vehicles(read_daily_vehicles(spark, folder))
