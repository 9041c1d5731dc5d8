import math

from pyspark.sql import functions as F

from fleetlake.plans.forecast import delay_forecast_job, forecast_delays
from fleetlake.schemas import POSITIONS_SCHEMA
from fleetlake.sources.tables import read_table

START = "2026-03-22 00:00:00"


def test_forecasts_beat_the_overall_share(spark, sf001):
    rows = delay_forecast_job(spark, sf001).collect()
    history = read_table(spark, sf001, "vehicle_positions").filter(F.col("event_timestamp") < F.lit(START).cast("timestamp_ntz"))
    share = history.dropna(subset=["vehicle_id", "is_delayed"]).agg(F.avg(F.col("is_delayed").cast("int"))).first()[0]

    def error(forecasts):
        return -sum(math.log(p if r.delayed else 1 - p) for r, p in zip(rows, forecasts)) / len(rows)

    assert len({(r.vehicle_id, r.event_timestamp) for r in rows}) == len(rows) > 0
    assert error([r.delay_probability for r in rows]) < 0.95 * error([share] * len(rows))


def test_a_forecast_does_not_see_its_own_flag_or_later_ones(spark, odd):
    positions = read_table(spark, odd, "vehicle_positions")
    middle = F.lit("2026-03-24 00:00:00").cast("timestamp_ntz")
    turned = positions.withColumn(
        "is_delayed", F.when(F.col("event_timestamp") >= middle, ~F.col("is_delayed")).otherwise(F.col("is_delayed"))
    )

    def first_after_middle(df):
        late = forecast_delays(df, START).filter(F.col("event_timestamp") >= middle)
        first = late.groupBy("vehicle_id").agg(F.min_by("delay_probability", "event_timestamp").alias("p"))
        return {r.vehicle_id: r.p for r in first.collect()}

    assert first_after_middle(positions) == first_after_middle(turned) != {}


def test_without_history_a_forecast_is_one_half(spark):
    row = (1, "66", "Loop", 41.9, -87.6, True, None, 0, 2026, 3, 23, 8)
    df = spark.createDataFrame([row], POSITIONS_SCHEMA).withColumn(
        "event_timestamp", F.lit("2026-03-23 08:00:00").cast("timestamp_ntz")
    )
    assert [r.delay_probability for r in forecast_delays(df, START).collect()] == [0.5]
    assert forecast_delays(df.limit(0), START).collect() == []
