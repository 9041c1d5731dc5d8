from pyspark.sql import functions as F

from fleetlake.operators.dedup import least_per_key, top_per_key
from fleetlake.plans.delays import sort_by_labels


def test_least_per_key_nulls_last_and_hot_key(spark):
    # one key repeated many times, plus NULL keys that count as equal
    rows = [(1, None, "z")] * 500 + [(1, "b", "y"), (1, "a", None), (None, "q", "x"), (None, "p", "x")]
    df = spark.createDataFrame(rows, "k int, route string, dest string")
    got = {r.k: (r.route, r.dest) for r in least_per_key(df, ["k"], ["route", "dest"]).collect()}
    assert got == {1: ("a", None), None: ("p", "x")}


def test_top_per_key_descending(spark):
    df = spark.createDataFrame([(1, 3, "x"), (1, 5, "b"), (1, 5, "a"), (2, 1, "z")], "k int, t int, r string")
    got = {r.k: (r.t, r.r) for r in top_per_key(df, ["k"], [F.col("t").desc(), F.col("r").asc()]).collect()}
    assert got == {1: (5, "a"), 2: (1, "z")}


def test_sort_by_labels(spark):
    df = spark.createDataFrame([("Long",), ("Short",), ("Other",), ("Medium",)], "c string")
    assert [r.c for r in sort_by_labels(df, "c", ["Short", "Medium", "Long"]).collect()] == ["Short", "Medium", "Long", "Other"]
