"""Explicit schemas, so no job ever pays for (or depends on) schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

# Curated position store: one row per observation, partitioned on disk by
# year/month/day/hour/route (event time on the feed's zone-less clock).
POSITION_COLUMNS = [
    "vehicle_id", "route", "destination", "latitude", "longitude", "is_delayed",
    "event_timestamp", "minute", "year", "month", "day", "hour",
]
POSITION_KEY = ["vehicle_id", "event_timestamp"]
STORE_PARTITION_COLUMNS = ["year", "month", "day", "hour", "route"]
HOUR_COLUMNS = ["year", "month", "day", "hour"]

POSITIONS_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.IntegerType()),
    T.StructField("route", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("is_delayed", T.BooleanType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])

# One vehicle element of a feed response; every field arrives as text except
# the pattern id and the delay flag.
VEHICLE_ELEMENT = T.StructType([
    T.StructField("vid", T.StringType()),
    T.StructField("tmstmp", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("hdg", T.StringType()),
    T.StructField("pid", T.IntegerType()),
    T.StructField("rt", T.StringType()),
    T.StructField("des", T.StringType()),
    T.StructField("dly", T.BooleanType()),
    T.StructField("tablockid", T.StringType()),
    T.StructField("tatripid", T.StringType()),
])

ERROR_ELEMENT = T.StructType([
    T.StructField("rt", T.StringType()),
    T.StructField("vid", T.StringType()),
    T.StructField("msg", T.StringType()),
])

VEHICLE_ENVELOPE = T.StructType([
    T.StructField("vehicle", T.ArrayType(VEHICLE_ELEMENT)),
    T.StructField("error", T.ArrayType(ERROR_ELEMENT)),
])

# The feed wraps the envelope under this key in every landed document.
FEED_ENVELOPE_KEY = "bustime-response"

# A landed vehicle document as read back from the raw folder tree. The folder
# names become the string columns after the envelope.
LANDED_VEHICLE_DOCUMENT = T.StructType([
    T.StructField(FEED_ENVELOPE_KEY, VEHICLE_ENVELOPE),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("batch", T.StringType()),
])

# Processed-file ledger: one row per merged landed file.
LEDGER_SCHEMA = T.StructType([
    T.StructField("marker_key", T.StringType()),
    T.StructField("marked_at", T.TimestampType()),
])

# Quarantined vehicle elements whose feed time could not be read.
REJECT_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("element_index", T.IntegerType()),
    T.StructField("vid", T.StringType()),
    T.StructField("tmstmp", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Retail item-by-outlet export.
PRODUCT_COLUMNS = [
    "Item_Identifier", "Item_Weight", "Item_Fat_Content", "Item_Visibility",
    "Item_Type", "Item_MRP", "Outlet_Identifier", "Outlet_Establishment_Year",
    "Outlet_Size", "Outlet_Location_Type", "Outlet_Type", "Item_Outlet_Sales",
]

PRODUCTS_DDL = (
    "Item_Identifier STRING, Item_Weight STRING, Item_Fat_Content STRING, "
    "Item_Visibility DOUBLE, Item_Type STRING, Item_MRP DOUBLE, "
    "Outlet_Identifier STRING, Outlet_Establishment_Year INT, Outlet_Size STRING, "
    "Outlet_Location_Type STRING, Outlet_Type STRING, Item_Outlet_Sales DOUBLE"
)

PRODUCTS_ALL_TEXT = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in PRODUCT_COLUMNS]
)
