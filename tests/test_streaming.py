import pytest

from fleetlake.plans.expected_sql import expected_sql
from fleetlake.streaming import alerts, reports, silence
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["stream_positions_per_route_hour", "stream_feed_errors"])
def test_streaming_reports(spark, odd, name):
    assert_same_rows(getattr(reports, f"{name}_job")(spark, odd), expected_sql(name), odd)


def test_running_counts_restart_from_checkpoint(spark, odd, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    reports.positions_per_route_hour_stream(spark, odd, out, ckpt, "vehicle_positions.parquet")
    first = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    # a second run with the same checkpoint finds no new files and keeps the same counts
    reports.positions_per_route_hour_stream(spark, odd, out, ckpt, "vehicle_positions.parquet")
    assert sorted(map(tuple, spark.read.parquet(out).collect()), key=repr) == first


@pytest.mark.parametrize("module, name", [
    (reports, "stream_positions_per_route_hour"), (reports, "stream_feed_errors"),
    (alerts, "stream_delay_alerts"), (silence, "stream_silent_vehicles"),
])
def test_tables_that_are_folders_of_files(spark, odd, tmp_path, module, name):
    for table in ("vehicle_positions", "vehicle_responses"):
        spark.read.parquet(f"{odd}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    job = getattr(module, f"{name}_job")
    rows = job(spark, str(tmp_path))
    assert rows.count() > 0
    assert_same_rows(rows, expected_sql(name), odd)
