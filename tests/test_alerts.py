"""Delay alerts over responses made up for these tests."""

from fleetlake.plans.expected_sql import expected_sql
from fleetlake.streaming.alerts import delay_alerts_stream, read_alerts, stream_delay_alerts_job
from tests.oracle import assert_same_rows

VEHICLE = "vid string, tmstmp string, lat string, lon string, rt string, des string, dly boolean"
SCHEMA = f"response_id long, bustime_response struct<vehicle: array<struct<{VEHICLE.replace(' ', ':').replace(',:', ',')}>>>"


def test_alerts_match_sql(spark, odd):
    assert_same_rows(stream_delay_alerts_job(spark, odd), expected_sql("stream_delay_alerts"), odd)


def test_late_reports_add_move_and_withdraw_alerts(spark, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "alerts")

    def arrive(response_id, *reports):
        vehicles = [(vid, f"20260301 {clock}", "1", "2", "66", "Loop", late) for vid, clock, late in reports]
        df = spark.createDataFrame([(response_id, (vehicles,))], SCHEMA)
        df.write.mode("append").parquet(source)
        delay_alerts_stream(spark, source, df.schema, table)
        return sorted((r.vehicle_id, f"{r.delayed_since:%H:%M}") for r in read_alerts(spark, table).collect())

    assert arrive(5, ("1", "08:00", False), ("1", "09:00", True), ("2", "09:00", True), ("x", "09:00", True)) == [(1, "09:00"), (2, "09:00")]
    assert arrive(6, ("1", "08:30", True)) == [(1, "08:30"), (2, "09:00")]  # moves
    assert arrive(7, ("2", "09:30", False), ("2", "10:00", True)) == [(1, "08:30"), (2, "09:00"), (2, "10:00")]  # adds
    assert arrive(4, ("2", "09:00", False), ("2", "10:00", False)) == [(1, "08:30")]  # withdraws: the least response_id counts
    delay_alerts_stream(spark, source, spark.read.parquet(source).schema, table)
    assert read_alerts(spark, table).count() == 1


def test_reports_of_earlier_days_are_not_read(spark, tmp_path):
    source, table = str(tmp_path / "in"), tmp_path / "alerts"

    def arrive(response_id, *reports):
        vehicles = [(vid, time, "1", "2", "66", "Loop", late) for vid, time, late in reports]
        df = spark.createDataFrame([(response_id, (vehicles,))], SCHEMA)
        df.write.mode("append").parquet(source)
        delay_alerts_stream(spark, source, df.schema, str(table))
        return sorted((r.vehicle_id, f"{r.delayed_since:%d %H:%M}") for r in read_alerts(spark, str(table)).collect())

    assert arrive(1, ("1", "20260301 08:00", True), ("2", "20260301 08:00", True), ("3", "20260301 08:00", False)) == [(1, "01 08:00"), (2, "01 08:00")]
    assert arrive(2, ("2", "20260303 08:00", False), ("1", "20260305 08:00", True)) == [(1, "01 08:00"), (2, "01 08:00")]
    # a late report for a day between, after which the next one is news again
    assert arrive(3, ("1", "20260302 09:00", False)) == [(1, "01 08:00"), (1, "05 08:00"), (2, "01 08:00")]
    for file in (table / "reports").glob("day=2026-03-0[12]/*/*.parquet"):
        file.write_bytes(b"spoilt for this test, so that reading it fails")
    assert arrive(4, ("3", "20260304 08:00", True), ("2", "20260306 08:00", True)) == [
        (1, "01 08:00"), (1, "05 08:00"), (2, "01 08:00"), (2, "06 08:00"), (3, "04 08:00"),
    ]
