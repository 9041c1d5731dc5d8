"""Sales predictions: their error, their independence of a pair's own sales, and odd rows made up for these tests."""

import math

import pytest
from pyspark.sql import functions as F

from fleetlake.plans.sales import PAIR, predict_item_sales_job, predict_sales

SCHEMA = "Item_Identifier string, Outlet_Identifier string, Item_MRP double, Outlet_Type string, Item_Outlet_Sales double"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_error_is_a_quarter_below_that_of_the_average(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = predict_item_sales_job(spark, folder).collect()
    products = spark.read.parquet(f"{folder}/outlet_products.parquet")
    items, outlets = (products.select(c).distinct().count() for c in PAIR)
    assert len({(r.Item_Identifier, r.Outlet_Identifier) for r in rows}) == len(rows) == items * outlets
    assert all(math.isfinite(r.predicted_sales) for r in rows)
    known = [r for r in rows if r.sales is not None]
    assert len(known) == products.select(*PAIR).distinct().count()
    mean = sum(r.sales for r in known) / len(known)
    assert sum((r.predicted_sales - r.sales) ** 2 for r in known) < 0.7 * sum((mean - r.sales) ** 2 for r in known)


def test_own_sales_do_not_matter(spark, sf001):
    products = spark.read.parquet(f"{sf001}/outlet_products.parquet")
    pair = products.select(*PAIR).orderBy(*PAIR).first()
    own = (F.col(PAIR[0]) == pair[0]) & (F.col(PAIR[1]) == pair[1])
    changed = products.withColumn("Item_Outlet_Sales", F.when(own, 1e9).otherwise(F.col("Item_Outlet_Sales")))
    before, after = (predict_sales(p).filter(own).first().predicted_sales for p in (products, changed))
    assert before == pytest.approx(after, rel=1e-12)


def test_odd_rows(spark):
    def predicted(*rows):
        return {(r[0], r[1]): (r.sales, r.predicted_sales) for r in predict_sales(spark.createDataFrame(rows, SCHEMA)).collect()}

    assert predict_sales(spark.createDataFrame([], SCHEMA)).collect() == []
    assert predicted(("a", "x", 2.0, None, 10.0)) == {("a", "x"): (10.0, 0.0)}
    got = predicted(
        *[(f"i{n}", "x", 2.0, "big", 10.0) for n in range(40)], ("i0", "x", 2.0, "big", 10.0), ("new", "y", None, None, None),
        (None, "x", 1.0, "big", 9.0), ("odd", "x", float("nan"), "big", float("inf")),
    )
    assert len(got) == 42 * 2
    assert got["new", "y"] == (None, pytest.approx(10)) and got["new", "x"] == (None, pytest.approx(10))
    assert got["i0", "x"] == (10.0, pytest.approx(10)) and got["odd", "x"] == (None, pytest.approx(10))
