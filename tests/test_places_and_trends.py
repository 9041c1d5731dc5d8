"""Jobs about places, spans of days and what held at a position's time. Rows are made up where no table is named."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from fleetlake.operators.components import connected_components
from fleetlake.plans import  trends
from fleetlake.schemas import POSITIONS_SCHEMA
from fleetlake.streaming import silence
from tests.oracle import duckdb_rows


def position(vid, route, ts, delayed=False, lat=41.9, lon=-87.6, destination="Loop"):
    return (vid, route, destination, lat, lon, delayed, ts, ts.minute, ts.year, ts.month, ts.day, ts.hour)


def test_components_of_chains_rings_and_single_nodes(spark):
    links = [(i, i + 1) for i in range(0, 120)] + [(200, 202), (202, 201), (201, 200), (300, 300)]
    nodes = spark.createDataFrame([(i,) for i in [*range(121), 200, 201, 202, 300, 400]], "node long")
    got = {r.node: r.component for r in connected_components(nodes, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(121)} | {200: 200, 201: 200, 202: 200, 300: 300, 400: 400}


def test_share_changes_are_found_where_they_were_planted(spark):
    rows = []
    for day in range(28):
        for n in range(20):
            at = dt.datetime(2026, 3, 1, 5, 0) + dt.timedelta(days=day, minutes=n)
            rows.append(position(n, "20", at, delayed=n % 10 < (7 if day >= 14 else 1)))
            rows.append(position(100 + n, "56", at, delayed=n % 10 < 3))
    found = trends.delay_share_changes(spark.createDataFrame(rows, POSITIONS_SCHEMA)).collect()
    assert [(r.route, r.changed_on) for r in found] == [("20", dt.date(2026, 3, 15))]


def test_vehicle_sketches_stay_within_their_error(spark, sf001, tmp_path):
    spark_rows = trends.distinct_vehicles_over_dates_job(spark, sf001).collect()
    exact = duckdb_rows("""
        WITH d AS (SELECT DISTINCT route, CAST(event_timestamp AS DATE) AS day, vehicle_id FROM vehicle_positions)
        SELECT a.route, a.day, count(DISTINCT b.vehicle_id) FILTER (b.day > a.day - 7), count(DISTINCT b.vehicle_id)
        FROM (SELECT DISTINCT route, day FROM d) a JOIN d b ON a.route IS NOT DISTINCT FROM b.route AND b.day BETWEEN a.day - 27 AND a.day
        GROUP BY 1, 2""", sf001)[1]
    got = {(r.route, r.feed_date): (r.vehicles_7_days, r.vehicles_28_days) for r in spark_rows}
    assert got.keys() == {row[:2] for row in exact} and len(spark_rows) == len(exact)
    errors = [abs(g - e) / max(1, e) for row in exact for g, e in zip(got[row[:2]], row[2:])]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)

    trends.save_daily_vehicles(spark.read.parquet(f"{sf001}/vehicle_positions.parquet"), str(tmp_path / "daily"))
    daily = trends.read_daily_vehicles(spark, str(tmp_path / "daily"))
    one = {r.route: r.vehicles for r in trends.vehicles_between(daily, "2026-03-05", "2026-03-11").collect()}
    assert one.get("66") == got["66", dt.date(2026, 3, 11)][0]


VEHICLE = "vid string, tmstmp string, lat string, lon string, rt string, des string, dly boolean"
RESPONSES = f"response_id long, requested_at timestamp, bustime_response struct<vehicle: array<struct<{VEHICLE.replace(' ', ':').replace(',:', ',')}>>>"


def test_silences_are_raised_filled_and_kept_over_restarts(spark, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "silences")
    history = spark.createDataFrame([position(1, "20", dt.datetime(2026, 3, 1, 8)), position(2, "20", dt.datetime(2026, 3, 1, 9))], POSITIONS_SCHEMA)

    def arrive(response_id, polled, *reports):
        vehicles = [(vid, when, "1", "2", "66", "Loop", False) for vid, when in reports]
        df = spark.createDataFrame([(response_id, dt.datetime.fromisoformat(polled + "+00:00"), (vehicles,))], RESPONSES)
        df.write.mode("append").parquet(source)
        for _ in range(2):  # the second run finds nothing new
            silence.silent_vehicles_stream(spark, history, source, df.schema, table)
        text = lambda t: t and f"{t:%d %H:%M}"
        return sorted((r.vehicle_id, text(r.silent_since), text(r.resumed_at)) for r in silence.read_silences(spark, table).collect())

    assert arrive(1, "2026-03-02T10:00", ("3", "20260302 03:00")) == []
    # nothing is heard of vehicle 1: only the clock moves on
    assert arrive(2, "2026-03-02T14:30", ("3", "20260302 08:00")) == [(1, "01 08:00", None)]
    assert arrive(3, "2026-03-03T15:00", ("1", "20260303 08:00")) == [(1, "01 08:00", "03 08:00"), (2, "01 09:00", None), (3, "02 08:00", None)]
    # a late report fills the silence of vehicle 1, up to a gap of exactly a day
    assert arrive(4, "2026-03-03T15:00", ("1", "20260302 07:59"), ("3", "20260302 09:01")) == [(1, "02 07:59", "03 08:00"), (2, "01 09:00", None)]
