"""Warehouse sink over JDBC.

The URL, table and credentials come from configuration (a mapping such as
environment variables or a job config), never from code. The warehouse table
enforces no key; every run appends the rows it is given.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Configuration keys read by warehouse_options.
URL_KEY = "FLEETLAKE_WAREHOUSE_URL"
TABLE_KEY = "FLEETLAKE_WAREHOUSE_TABLE"
USER_KEY = "FLEETLAKE_WAREHOUSE_USER"
PASSWORD_KEY = "FLEETLAKE_WAREHOUSE_PASSWORD"
DRIVER_KEY = "FLEETLAKE_WAREHOUSE_DRIVER"


def warehouse_options(config: Mapping[str, str]) -> dict[str, str]:
    """JDBC writer options from a configuration mapping."""
    options = {"url": config[URL_KEY], "dbtable": config[TABLE_KEY]}
    if config.get(USER_KEY):
        options["user"] = config[USER_KEY]
    if config.get(PASSWORD_KEY):
        options["password"] = config[PASSWORD_KEY]
    if config.get(DRIVER_KEY):
        options["driver"] = config[DRIVER_KEY]
    return options


def jdbc_ready(df: DataFrame) -> DataFrame:
    """Columns a JDBC database accepts: intervals are dropped, zone-less times stay zone-less."""
    keep = [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.DayTimeIntervalType, T.YearMonthIntervalType))]
    return df.select(*[F.col(c) for c in keep])


def append_jdbc(df: DataFrame, options: Mapping[str, str], partitions: int | None = None) -> None:
    """Append every row to the warehouse table.

    ``partitions`` caps the number of concurrent connections; batches are sent
    with the driver's default batch size.
    """
    out = jdbc_ready(df)
    if partitions:
        out = out.coalesce(partitions)
    out.write.format("jdbc").mode("append").options(**options).save()
