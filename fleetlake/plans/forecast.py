"""Forecasts whether a vehicle is delayed from what it reported before.

A vehicle's last two flags and the time since the last one make up a situation.
The history gives the share of delays in each situation; shares of rare ones are
drawn towards the share after the same last flag, and those towards the overall
share. The tables of shares have a fixed number of rows at any amount of data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import seconds_between
from fleetlake.plans.delays import observations
from fleetlake.sources.tables import read_table

#: How many observations the more general share counts as.
PRIOR_WEIGHT = 20.0
LONGEST_GAP_CLASS = 12


def forecast_delays(positions: DataFrame, start: str) -> DataFrame:
    """vehicle_id, event_timestamp, delayed and delay_probability of every observation from ``start`` on.

    Shares are learned from observations before ``start`` only. A forecast uses
    the vehicle's earlier observations, never its own flag or later ones.
    Without any history every forecast is one half.
    """
    series = with_situation(observations(positions, []).filter("vehicle_id IS NOT NULL AND is_delayed IS NOT NULL"))
    later = F.col("event_timestamp") >= F.lit(start).cast("timestamp_ntz")
    counts = series.filter(~later).groupBy("last", "before_last", "gap").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("is_delayed"), 1)).alias("delayed_n")
    )
    overall = counts.agg(_share(F.sum("delayed_n"), F.sum("n"), F.lit(0.5), 1.0).alias("overall"))
    after_last = counts.groupBy("last").agg(F.sum("n").alias("n"), F.sum("delayed_n").alias("delayed_n")).join(
        F.broadcast(overall)
    ).select("last", _share(F.col("delayed_n"), F.col("n"), F.col("overall")).alias("after_last"))
    situations = counts.join(F.broadcast(after_last), "last").select(
        "last", "before_last", "gap", _share(F.col("delayed_n"), F.col("n"), F.col("after_last")).alias("share")
    )
    return (
        series.filter(later)
        .join(F.broadcast(situations), ["last", "before_last", "gap"], "left")
        .join(F.broadcast(after_last), "last", "left")
        .join(F.broadcast(overall))
        .select(
            "vehicle_id", "event_timestamp", F.col("is_delayed").alias("delayed"),
            F.coalesce("share", "after_last", "overall").alias("delay_probability"),
        )
    )


def with_situation(series: DataFrame) -> DataFrame:
    """Adds last and before_last (on time, delayed or none) and gap, the doubling of minutes since the last observation."""
    w = Window.partitionBy("vehicle_id").orderBy("event_timestamp")
    minutes = seconds_between(F.lag("event_timestamp").over(w), F.col("event_timestamp")) / 60
    doubling = F.least(F.floor(F.log2(minutes + 1)), F.lit(LONGEST_GAP_CLASS))
    return series.select(
        "vehicle_id", "event_timestamp", "is_delayed", _flag(F.lag("is_delayed").over(w)).alias("last"),
        _flag(F.lag("is_delayed", 2).over(w)).alias("before_last"), F.coalesce(doubling, F.lit(-1)).alias("gap"),
    )


def _flag(delayed: Column) -> Column:
    return F.when(delayed, "delayed").when(~delayed, "on time").otherwise("none")


def _share(delayed: Column, n: Column, prior: Column, weight: float = PRIOR_WEIGHT) -> Column:
    return (F.coalesce(delayed, F.lit(0)) + weight * prior) / (F.coalesce(n, F.lit(0)) + weight)


def delay_forecast_job(spark: SparkSession, tables: str) -> DataFrame:
    """How likely was each delay from 22 March 2026 on, going by the time before?"""
    return forecast_delays(read_table(spark, tables, "vehicle_positions"), "2026-03-22 00:00:00")
