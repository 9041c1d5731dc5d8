"""Date functions over the weather pulls' run dates.

``as_of`` stands for today and is a parameter, so reruns agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.tables import read_table

AS_OF = dt.date(2026, 3, 29)


def _as_of(as_of: dt.date | None):
    return F.current_date() if as_of is None else F.lit(as_of)


def current_date_column(weather: DataFrame, as_of: dt.date | None = AS_OF) -> DataFrame:
    """Each pull stamped with the as-of date (today when ``as_of`` is None)."""
    return weather.select("request_id", "run_date", _as_of(as_of).alias("curr_date"))


def date_shift(weather: DataFrame, days: int = 7) -> DataFrame:
    return weather.select(
        "request_id", "run_date",
        F.date_add("run_date", days).alias("week_after"), F.date_sub("run_date", days).alias("week_before"),
    )


def date_difference(weather: DataFrame, as_of: dt.date | None = AS_OF) -> DataFrame:
    return weather.select("request_id", "run_date", F.datediff(_as_of(as_of), F.col("run_date")).alias("days_to_as_of"))


def date_to_text(weather: DataFrame) -> DataFrame:
    text = F.format_string("%02d-%02d-%04d", F.dayofmonth("run_date"), F.month("run_date"), F.year("run_date"))
    return weather.select("request_id", text.alias("run_text"))


def _weather(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "weather_responses")


def current_date_column_job(spark: SparkSession, tables: str) -> DataFrame:
    return current_date_column(_weather(spark, tables))


def date_shift_job(spark: SparkSession, tables: str) -> DataFrame:
    return date_shift(_weather(spark, tables))


def date_difference_job(spark: SparkSession, tables: str) -> DataFrame:
    return date_difference(_weather(spark, tables))


def date_to_text_job(spark: SparkSession, tables: str) -> DataFrame:
    return date_to_text(_weather(spark, tables))
