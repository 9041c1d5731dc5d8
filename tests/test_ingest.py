import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from fleetlake.schemas import VEHICLE_ENVELOPE
from fleetlake.sources.jdbc import jdbc_ready

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("batch", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("bustime_response", VEHICLE_ENVELOPE),
])


def _stored(vid, hh, mm, route, flag=False, day=2):
    ts = dt.datetime(2026, 3, day, hh, mm)
    return (vid, route, "Loop", 41.9, -87.6, flag, ts, mm, 2026, 3, day, hh)


def _vehicle(vid, tmstmp, route):
    return {"vid": vid, "tmstmp": tmstmp, "lat": "41.88", "lon": "-87.63", "hdg": "90", "pid": 1,
            "rt": route, "des": "Loop", "dly": False, "tablockid": None, "tatripid": None}


def _files(root):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def test_jdbc_ready_drops_intervals(spark):
    df = spark.range(1).select(F.expr("INTERVAL '5' MINUTE").alias("gap"), F.lit("x").alias("route"))
    assert jdbc_ready(df).columns == ["route"]
