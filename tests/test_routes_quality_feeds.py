import pytest
from pyspark.sql import functions as F

from fleetlake.plans import feeds, routes
from fleetlake.schemas import POSITION_COLUMNS, POSITIONS_SCHEMA
from tests.plans import plan_text, shuffles

ROUTE_JOBS = [
    "positions_per_route", "select_routes", "delays_over_threshold", "route_allowlist_table",
    "sql_over_view", "check_not_null", "join_inner", "join_left", "join_right", "join_anti",
    "check_relationships",
]
FEED_JOBS = [
    "land_vehicle_responses", "feed_errors", "pending_slots", "flatten_vehicles", "reject_bad_positions",
    "touched_hours", "land_weather_daily", "first_geocode_hit", "trailing_month_window", "land_route_lookup",
]


def test_view_name_taken_is_an_error(spark, odd):
    positions = routes._positions(spark, odd)
    routes.sql_over_view(spark, positions, "positions_taken_name")
    with pytest.raises(Exception):
        routes.sql_over_view(spark, positions, "positions_taken_name")


def test_join_plans_never_shuffle_positions(spark, sf001):
    for job in (routes.join_inner_job, routes.join_left_job, routes.join_anti_job, routes.join_right_job):
        joined = job(spark, sf001)
        assert "BroadcastHashJoin" in plan_text(joined)
        assert not [columns for columns, _ in shuffles(joined) if "vehicle_id" in columns]


def test_feed_errors_read_no_vehicle_details(spark, sf001):
    plan = plan_text(feeds.feed_errors_job(spark, sf001))
    assert "vid" in plan and "tmstmp" not in plan


def test_joins_by_hand(spark):
    positions = spark.createDataFrame(
        [(1, "20"), (2, "20"), (3, "66"), (4, None)], "vehicle_id int, route string"
    ).withColumn("event_timestamp", F.lit("2026-03-02 10:00:00").cast("timestamp_ntz"))
    for c in POSITION_COLUMNS:
        if c not in positions.columns:
            positions = positions.withColumn(c, F.lit(None).cast(POSITIONS_SCHEMA[c].dataType))
    # made-up lookups: the later response counts
    lookup = spark.createDataFrame(
        [(1, "2026-03-01", [("66", "Old", None, None)]),
         (2, "2026-03-02", [("20", "Madison", None, None), ("9", "Ashland", None, None)])],
        "response_id long, day string, routes array<struct<rt:string,rtnm:string,rtclr:string,rtdd:string>>",
    )
    lookup = lookup.select(
        "response_id", F.to_timestamp("day").alias("requested_at"), F.struct("routes").alias("bustime_response")
    )

    def pairs(df):
        return sorted(((r.vehicle_id, r.rtnm) for r in df.collect()), key=repr)

    assert pairs(routes.join_inner(positions, lookup)) == [(1, "Madison"), (2, "Madison")]
    assert pairs(routes.join_left(positions, lookup)) == [(1, "Madison"), (2, "Madison"), (3, None), (4, None)]
    assert pairs(routes.join_right(positions, lookup)) == [(1, "Madison"), (2, "Madison"), (None, "Ashland")]
    assert sorted(r.vehicle_id for r in routes.join_anti(positions, lookup).collect()) == [3, 4]


def test_feed_time_strictness(spark):
    # made-up feed times: valid, skipped DST hour, hour 24, ISO dashes, blank, impossible date
    texts = ["20260308 02:30", "20260326 24:00", "2026-03-26 07:56", "", None, "20260230 10:00", "20260326 10:00 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(feeds.feed_time("t")).collect()]
    assert str(got[0]) == "2026-03-08 02:30:00"
    assert got[1:] == [None] * 6


def test_vehicle_number_parsing(spark):
    # made-up vehicle numbers: zero-padded, signed, blank-padded, letters, overflow
    texts = ["0012", "+7", " 42 ", "A2041", "", None, "99999999999", "1.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(feeds.integer_text("t")).collect()]
    assert got == [12, 7, 42, None, None, None, None, None]
