import pytest

from fleetlake.plans import dates
from fleetlake.plans.expected_sql import expected_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", ["current_date_column", "date_shift", "date_difference", "date_to_text"])
def test_dates_against_sql(spark, odd, name):
    assert_same_rows(getattr(dates, f"{name}_job")(spark, odd), expected_sql(name), odd)


def test_month_ends(spark):
    df = spark.createDataFrame([(1, __import__("datetime").date(2026, 2, 28))], "request_id long, run_date date")
    row = dates.date_shift(df).collect()[0]
    assert (str(row.week_after), str(row.week_before)) == ("2026-03-07", "2026-02-21")
