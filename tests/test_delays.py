import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import delays
from fleetlake.schemas import POSITIONS_SCHEMA
from tests.plans import shuffles


def _position(vid, hhmm, flag, route="20", dest="North"):
    if hhmm is None:
        ts = None
    else:
        h, m = hhmm
        ts = dt.datetime(2026, 3, 2, h, m)
    parts = (ts.minute, ts.year, ts.month, ts.day, ts.hour) if ts else (None,) * 5
    return (vid, route, dest, 41.9, -87.6, flag, ts, *parts)


@pytest.fixture(scope="module")
def edge_positions(spark):
    rows = [
        # adjacent gap, not the length of the episode
        _position(1, (10, 0), False), _position(1, (10, 10), True),
        _position(1, (10, 20), True), _position(1, (10, 24), False),
        # both bucket bounds: exactly 300 s and exactly 3600 s
        _position(2, (10, 0), True), _position(2, (10, 5), False),
        _position(2, (11, 0), True), _position(2, (12, 0), False),
        # a NULL flag in between blocks the change
        _position(3, (10, 0), True), _position(3, (10, 10), None), _position(3, (10, 20), False),
        # a single observation is never a transition
        _position(4, (10, 0), True),
        # no recovery, only a change into delay
        _position(5, (10, 0), False), _position(5, (10, 30), True),
        # NULL vehicle ids form one vehicle
        _position(None, (9, 0), True), _position(None, (9, 2), False),
        # the same key loaded again on another route with another flag:
        # the least route ('20' < '66') stands for it
        _position(7, (8, 0), True), _position(7, (8, 30), False, route="66"),
        _position(7, (8, 30), True, route="20"),
    ]
    df = spark.createDataFrame(rows, POSITIONS_SCHEMA)
    return df.unionAll(df)  # every row loaded twice changes nothing


def test_transitions_edge_cases(edge_positions):
    got = {
        (r.vehicle_id, r.curr_timestamp.strftime("%H:%M"), r.previous_state, r.current_state,
         r.delay_duration_seconds)
        for r in delays.delay_transitions(edge_positions).collect()
    }
    assert got == {
        (1, "10:10", False, True, 600), (1, "10:24", True, False, 240),
        (2, "10:05", True, False, 300), (2, "11:00", False, True, 3300),
        (2, "12:00", True, False, 3600), (5, "10:30", False, True, 1800),
        (None, "09:02", True, False, 120),
    }


def test_recoveries_and_buckets(edge_positions):
    t = delays.delay_transitions(edge_positions)
    counts = {r.vehicle_id: r.recovered_from_delay_count for r in delays.recovery_counts(t).collect()}
    assert counts == {1: 1, 2: 2, None: 1}
    buckets = {r[0]: r[1] for r in delays.delay_duration_buckets(t).collect()}
    assert buckets == {"Short": 2, "Medium": 1, "Long": 1}
    assert sum(counts.values()) == sum(buckets.values())


def test_observations_keep_least_row(edge_positions):
    obs = delays.observations(edge_positions)
    assert obs.count() == 18
    row = obs.filter((F.col("vehicle_id") == 7) & (F.minute("event_timestamp") == 30)).collect()
    assert [(r.route, r.is_delayed) for r in row] == [("20", True)]


def test_single_window_shuffle_for_transitions(edge_positions):
    # one shuffle by key for the de-duplication, one by vehicle that the window and the counts share
    found = shuffles(delays.recovery_counts(delays.delay_transitions(edge_positions)))
    assert len(found) == 2 and all("hashpartitioning(vehicle_id" in how for _, how in found)
