import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import analytics
from fleetlake.plans.expected_sql import expected_sql
from fleetlake.schemas import POSITIONS_SCHEMA
from tests.oracle import assert_same_rows, duckdb_rows

EXACT = [
    "hourly_delay_with_temperature", "delay_episode_lengths", "route_daily_delay_rate",
    "vehicle_latest_position", "late_row_lag_report", "missing_feed_slots",
]


@pytest.mark.parametrize("name", EXACT)
def test_analytics_against_sql(spark, odd, name):
    assert_same_rows(getattr(analytics, f"{name}_job")(spark, odd), expected_sql(name), odd)


@pytest.mark.parametrize("name", ["delay_episode_lengths", "late_row_lag_report"])
def test_analytics_sf001(spark, sf001, name):
    assert_same_rows(getattr(analytics, f"{name}_job")(spark, sf001), expected_sql(name), sf001)


def test_episode_edges(spark):
    def row(vid, minute, flag):
        ts = dt.datetime(2026, 3, 2, 10, minute)
        return (vid, "20", "N", 1.0, 1.0, flag, ts, minute, 2026, 3, 2, 10)

    rows = [
        row(1, 0, True), row(1, 10, True), row(1, 20, False),   # two delayed, recovered at :20
        row(1, 30, True), row(1, 40, None),                     # a NULL next flag leaves it open
        row(2, 0, True),                                        # delayed at the end of the data
        row(3, 0, True), row(3, 5, None), row(3, 9, True), row(3, 12, False),  # NULL splits runs
    ]
    out = analytics.delay_episode_lengths(spark.createDataFrame(rows, POSITIONS_SCHEMA))
    got = {(r.vehicle_id, r.started_at.minute, r.delayed_observations, r.duration_seconds) for r in out.collect()}
    assert got == {(1, 0, 2, 1200), (1, 30, 1, None), (2, 0, 1, None), (3, 0, 1, None), (3, 9, 1, 180)}


def test_approx_distinct_within_bounds(spark, sf001):
    got = {(r.route, r.feed_date): r.vehicles for r in analytics.approx_distinct_vehicles_per_route_day_job(spark, sf001).collect()}
    _, exact = duckdb_rows(
        "SELECT route, CAST(event_timestamp AS DATE), count(DISTINCT vehicle_id) FROM vehicle_positions GROUP BY 1, 2", sf001
    )
    exact = {(r, d): n for r, d, n in exact}
    assert set(got) == set(exact)
    close = sum(1 for k, n in exact.items() if abs(got[k] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
    assert all(abs(got[k] - n) <= 0.15 * n for k, n in exact.items())


def test_approx_gap_quantiles_rank_error(spark, sf001):
    out = {r.route: r for r in analytics.approx_gap_quantiles_per_route_job(spark, sf001).collect()}
    gaps = analytics.observation_gaps(analytics._positions(spark, sf001))
    exact = {}
    for r in gaps.groupBy("route").agg(F.sort_array(F.collect_list("gap_seconds")).alias("g")).collect():
        exact[r.route] = r.g
    assert set(out) == set(exact)
    for route, values in exact.items():
        n = len(values)
        assert out[route].gaps == n
        tol = max(1, int(0.01 * n))
        for q, got in ((0.5, out[route].p50), (0.9, out[route].p90)):
            lo = values.index(got)
            hi = n - 1 - values[::-1].index(got)
            target = q * n
            assert lo - tol <= target <= hi + 1 + tol, (route, q, got)


def test_missing_slots_by_hand(spark):
    # made-up polls: b1 misses 11 and 12 o'clock, b2 nothing
    polls = [("b1", "10:59"), ("b1", "10:01"), ("b1", "13:00"), ("b2", "10:30"), ("b2", "11:00")]
    responses = spark.createDataFrame(polls, "batch string, clock string").select(
        "batch", F.to_timestamp(F.concat(F.lit("2026-03-02 "), "clock", F.lit("+00:00")), "yyyy-MM-dd HH:mmXXX").alias("requested_at")
    )
    got = analytics.missing_feed_slots(responses).select("batch", F.unix_seconds("slot_start") / 3600 % 24)
    assert sorted(map(tuple, got.collect())) == [("b1", 11), ("b1", 12)]
