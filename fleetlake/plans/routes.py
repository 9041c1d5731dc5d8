"""Route-level views of the position store and the current route lookup.

The route lookup is a single document: the latest route response. Its routes
array is bounded by one response, so it is always broadcast; joins against it
never shuffle the position store. Route values are compared exactly (case,
leading zeros and blanks matter) and a NULL route never matches a lookup row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.operators.dedup import least_per_key
from fleetlake.operators.global_scan import global_row_number
from fleetlake.schemas import POSITION_COLUMNS
from fleetlake.sources.tables import read_table

# Routes the feed is polled for.
POLLED_ROUTES = ["20", "56", "66", "72"]
DELAY_LIMIT = 10


def latest_route_response(route_responses: DataFrame) -> DataFrame:
    """The route response with the latest requested_at (ties: larger response_id), as one row."""
    order = F.struct("requested_at", "response_id")
    return route_responses.agg(
        F.max_by("response_id", order).alias("response_id"),
        F.max_by("requested_at", order).alias("requested_at"),
        F.max_by(F.col("bustime_response.routes"), order).alias("routes"),
    )


def current_route_lookup(route_responses: DataFrame) -> DataFrame:
    """One row per element of the latest response's routes (rt, rtnm, rtclr, rtdd), repeats kept."""
    latest = latest_route_response(route_responses)
    return latest.select("response_id", "requested_at", F.explode("routes").alias("r")).select(
        "response_id", "requested_at", "r.rt", "r.rtnm", "r.rtclr", "r.rtdd"
    )


def positions_per_route(positions: DataFrame) -> DataFrame:
    return positions.groupBy("route").agg(F.count(F.lit(1)).alias("position_count"))


def select_routes(positions: DataFrame, routes: list[str] | None = None) -> DataFrame:
    return positions.filter(F.col("route").isin(*(routes or POLLED_ROUTES)))


def delays_over_threshold(positions: DataFrame, limit: int = DELAY_LIMIT) -> DataFrame:
    """Routes whose count of delayed rows is strictly above ``limit``."""
    per_route = positions.groupBy("route").agg(
        F.count(F.when(F.col("is_delayed"), F.lit(1))).alias("delay")
    )
    return per_route.filter(F.col("delay") > limit)


def route_allowlist_table(spark: SparkSession, positions: DataFrame, routes: list[str] | None = None) -> DataFrame:
    """The literal allow-list as a table, with position counts (0 when none)."""
    allow = spark.createDataFrame([(r,) for r in (routes or POLLED_ROUTES)], "route string")
    counts = positions.filter(F.col("route").isin(*(routes or POLLED_ROUTES))).groupBy("route").agg(
        F.count(F.lit(1)).alias("position_count")
    )
    return allow.join(counts, "route", "left").select(
        "route", F.coalesce("position_count", F.lit(0)).alias("position_count")
    )


def sql_over_view(spark: SparkSession, positions: DataFrame, view_name: str = "vehicle_positions") -> DataFrame:
    """Register the store as a temporary view (a taken name is an error) and query it in SQL."""
    positions.createTempView(view_name)
    return spark.sql(
        f"SELECT route, count(*) AS position_count FROM {view_name} "
        "WHERE hour BETWEEN 7 AND 9 GROUP BY route"
    )


def check_not_null(positions: DataFrame, column: str = "vehicle_id") -> DataFrame:
    """Rows failing the not-null test; the test passes when none come back."""
    return positions.filter(F.col(column).isNull())


def _lookup_pairs(route_responses: DataFrame) -> DataFrame:
    return F.broadcast(current_route_lookup(route_responses).select("rt", "rtnm"))


def join_inner(positions: DataFrame, route_responses: DataFrame) -> DataFrame:
    lookup = _lookup_pairs(route_responses)
    return positions.join(lookup, positions["route"] == lookup["rt"], "inner").select(
        "vehicle_id", "event_timestamp", "route", "rt", "rtnm"
    )


def join_left(positions: DataFrame, route_responses: DataFrame) -> DataFrame:
    lookup = _lookup_pairs(route_responses)
    return positions.join(lookup, positions["route"] == lookup["rt"], "left").select(
        "vehicle_id", "event_timestamp", "route", "rt", "rtnm"
    )


def join_right(positions: DataFrame, route_responses: DataFrame) -> DataFrame:
    """Lookup rows paired with their positions, keeping lookup rows without any.

    Written as matched pairs (broadcast inner join) plus the lookup rows whose
    route has no position (anti join against the distinct position routes),
    so the large side is never shuffled or used as a build side.
    """
    lookup = _lookup_pairs(route_responses)
    matched = positions.join(lookup, positions["route"] == lookup["rt"], "inner").select(
        "vehicle_id", "event_timestamp", "route", "rt", "rtnm"
    )
    used = positions.select(F.col("route").alias("used_route")).filter(F.col("used_route").isNotNull()).distinct()
    unmatched = lookup.join(used, lookup["rt"] == used["used_route"], "left_anti").select(
        F.lit(None).cast("int").alias("vehicle_id"),
        F.lit(None).cast("timestamp_ntz").alias("event_timestamp"),
        F.lit(None).cast("string").alias("route"),
        "rt", "rtnm",
    )
    return matched.unionByName(unmatched)


def join_anti(positions: DataFrame, route_responses: DataFrame) -> DataFrame:
    lookup = _lookup_pairs(route_responses)
    return positions.join(lookup, positions["route"] == lookup["rt"], "left_anti").select(*POSITION_COLUMNS)


def check_relationships(positions: DataFrame, route_responses: DataFrame) -> DataFrame:
    """Non-NULL position routes missing from the current lookup, with their row counts."""
    parents = F.broadcast(current_route_lookup(route_responses).select("rt").distinct())
    orphans = positions.filter(F.col("route").isNotNull()).join(
        parents, positions["route"] == parents["rt"], "left_anti"
    )
    return orphans.groupBy("route").agg(F.count(F.lit(1)).alias("orphan_rows"))


# --- jobs over a folder of tables ----------------------------------------------------------


def _positions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "vehicle_positions").select(*POSITION_COLUMNS)


def _route_responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "route_responses")


def positions_per_route_job(spark: SparkSession, tables: str) -> DataFrame:
    return positions_per_route(_positions(spark, tables))


def select_routes_job(spark: SparkSession, tables: str) -> DataFrame:
    return select_routes(_positions(spark, tables))


def delays_over_threshold_job(spark: SparkSession, tables: str) -> DataFrame:
    return delays_over_threshold(_positions(spark, tables))


def route_allowlist_table_job(spark: SparkSession, tables: str) -> DataFrame:
    return route_allowlist_table(spark, _positions(spark, tables))


def sql_over_view_job(spark: SparkSession, tables: str) -> DataFrame:
    """Registers the store under a name unique to this call, then queries it."""
    return sql_over_view(spark, _positions(spark, tables), f"vehicle_positions_{uuid.uuid4().hex[:8]}")


def check_not_null_job(spark: SparkSession, tables: str) -> DataFrame:
    return check_not_null(_positions(spark, tables))


def join_inner_job(spark: SparkSession, tables: str) -> DataFrame:
    return join_inner(_positions(spark, tables), _route_responses(spark, tables))


def join_left_job(spark: SparkSession, tables: str) -> DataFrame:
    return join_left(_positions(spark, tables), _route_responses(spark, tables))


def join_right_job(spark: SparkSession, tables: str) -> DataFrame:
    return join_right(_positions(spark, tables), _route_responses(spark, tables))


def join_anti_job(spark: SparkSession, tables: str) -> DataFrame:
    return join_anti(_positions(spark, tables), _route_responses(spark, tables))


def check_relationships_job(spark: SparkSession, tables: str) -> DataFrame:
    return check_relationships(_positions(spark, tables), _route_responses(spark, tables))


def route_name_history(responses: DataFrame) -> DataFrame:
    """Each version of a route's name, colour and display code with the time it was valid.

    A version lasts while one lookup after another lists the route unchanged;
    lookups without any routes are skipped.
    """
    lookups = global_row_number(
        responses.filter(F.size("bustime_response.routes") > 0), [F.col("requested_at"), F.col("response_id")], "n"
    )
    texts = ["rtnm", "rtclr", "rtdd"]
    listed = lookups.select("n", F.explode("bustime_response.routes").alias("r")).filter("r IS NOT NULL").select("n", "r.*")
    versions = least_per_key(listed.select("n", "rt", *texts), ["n", "rt"], texts)
    same = Window.partitionBy("rt", *texts).orderBy("n")
    runs = versions.withColumn("run", F.col("n") - F.row_number().over(same)).groupBy("rt", *texts, "run").agg(
        F.min("n").alias("first"), (F.max("n") + 1).alias("after")
    )
    starts = lookups.select(F.col("n").alias("first"), F.col("response_id").alias("first_response_id"), F.col("requested_at").alias("valid_from"))
    ends = lookups.select(F.col("n").alias("after"), F.col("requested_at").alias("valid_to"))
    return runs.join(starts, "first").join(ends, "after", "left").select(
        "rt", "first_response_id", *texts, "valid_from", "valid_to"
    )


def route_name_history_job(spark: SparkSession, tables: str) -> DataFrame:
    return route_name_history(read_table(spark, tables, "route_responses"))
