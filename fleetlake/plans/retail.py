"""Everyday table work on the retail item-by-outlet export.

Projections, filters, NULL handling, string and array functions, grouping,
pivots, global windows, sorts and unions. ``Item_Weight`` arrives as text; jobs
that compare or compute with it read it with :func:`weight`, which yields NULL
for empty or non-numeric text instead of failing.

Money sums are exact: prices are summed as DECIMAL(38,6) and converted to
DOUBLE last, so a total does not depend on how rows were split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.parsing import decimal_text
from fleetlake.operators.global_scan import global_row_number, global_running_sums
from fleetlake.schemas import PRODUCT_COLUMNS
from fleetlake.sources.tables import read_table

MONEY = "decimal(28,10)"
BROADCAST_KEYS = 100_000
# Fat labels as the export spells them, mapped to one spelling (compared
# after trimming and lower-casing).
FAT_LABELS = {"low fat": "Low Fat", "lf": "Low Fat", "regular": "Regular", "reg": "Regular"}
ACCEPTED_FAT_LABELS = ["Low Fat", "Regular"]
OUTLET_SIZES = ["High", "Medium", "Small"]


def products(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "outlet_products").select(*PRODUCT_COLUMNS)


def weight() -> Column:
    return decimal_text("Item_Weight")


def exact_sum(c: str) -> Column:
    return F.sum(F.col(c).cast(MONEY)).cast("double")


def exact_avg(c: str) -> Column:
    return F.try_divide(F.sum(F.col(c).cast(MONEY)).cast("double"), F.count(c))


# --- projections --------------------------------------------------------------


def select_columns(df: DataFrame) -> DataFrame:
    return df.select("Item_Identifier", "Item_Weight", "Item_Fat_Content")


def alias_column(df: DataFrame) -> DataFrame:
    return df.select(F.col("Item_Identifier").alias("ItemID"))


def rename_column(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("Item_Weight", "Item_Wt")


def add_literal(df: DataFrame) -> DataFrame:
    return df.withColumn("flag", F.lit("new"))


def drop_columns(df: DataFrame) -> DataFrame:
    return df.drop("Item_Visibility", "Item_Type")


def cast_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("Item_Weight", weight())


# --- filters and NULL handling --------------------------------------------------


def filter_equals(df: DataFrame) -> DataFrame:
    return df.filter(F.col("Item_Fat_Content") == "Regular")


def filter_compound(df: DataFrame) -> DataFrame:
    return df.filter((F.col("Item_Type") == "Soft Drinks") & (weight() < 10.0))


def filter_null_in(df: DataFrame) -> DataFrame:
    return df.filter(F.col("Outlet_Size").isNull() & F.col("Outlet_Location_Type").isin("Tier 1", "Tier 2"))


def filter_between(df: DataFrame) -> DataFrame:
    return df.filter(weight().between(9.0, 10.0))


def case_when(df: DataFrame) -> DataFrame:
    """First matching rule wins; a NULL condition falls through to the default."""
    not_meat = F.col("Item_Type") != "Meat"
    flag = (
        F.when(not_meat & (F.col("Item_MRP") < 100.0), F.lit("Veg_Inexpensive"))
        .when(not_meat & (F.col("Item_MRP") >= 100.0), F.lit("Veg_Expensive"))
        .otherwise(F.lit("Non_Veg"))
    )
    return df.withColumn("veg_exp_flag", flag)


def drop_nulls_all(df: DataFrame) -> DataFrame:
    return df.dropna(how="all")


def drop_nulls_any(df: DataFrame) -> DataFrame:
    return df.dropna(how="any", subset=["Outlet_Size"])


def fill_nulls(df: DataFrame) -> DataFrame:
    """A string fill value only touches string columns."""
    return df.fillna("NotAvailable")


# --- scalar functions ------------------------------------------------------------


def multiply_columns(df: DataFrame) -> DataFrame:
    return df.select("Item_Identifier", "Outlet_Identifier", (weight() * F.col("Item_MRP")).alias("value"))


def regex_recode(df: DataFrame) -> DataFrame:
    """Every 'Regular' becomes 'Reg', then every 'Low Fat' becomes 'LF' (case-sensitive)."""
    recoded = F.regexp_replace(F.regexp_replace("Item_Fat_Content", "Regular", "Reg"), "Low Fat", "LF")
    return df.withColumn("Item_Fat_Content", recoded)


def string_initcap(df: DataFrame) -> DataFrame:
    return df.select(
        "Item_Identifier", "Outlet_Identifier", "Item_Type", F.initcap("Item_Type").alias("type_initcap")
    )


def string_lower_upper(df: DataFrame) -> DataFrame:
    return df.select(
        "Item_Identifier", "Outlet_Identifier", "Item_Type",
        F.lower("Item_Type").alias("lower_type"), F.upper("Item_Type").alias("upper_type"),
    )


def _type_words() -> Column:
    return F.split(F.col("Outlet_Type"), " ")


def string_split(df: DataFrame) -> DataFrame:
    return df.select("Item_Identifier", "Outlet_Identifier", _type_words().alias("type_words"))


def array_index(df: DataFrame) -> DataFrame:
    return df.select("Item_Identifier", "Outlet_Identifier", F.get(_type_words(), 1).alias("second_word"))


def array_explode(df: DataFrame) -> DataFrame:
    return df.select("Item_Identifier", "Outlet_Identifier", F.posexplode(_type_words()).alias("idx", "word"))


def array_contains(df: DataFrame) -> DataFrame:
    return df.select(
        "Item_Identifier", "Outlet_Identifier", "Outlet_Type",
        F.array_contains(_type_words(), "Type1").alias("type1_flag"),
    )


@F.pandas_udf(T.DoubleType())
def _square(values):
    return values * values


def scalar_udf(df: DataFrame) -> DataFrame:
    """A vectorised Python function with a declared DOUBLE type; NULL stays NULL."""
    return df.select("Item_Identifier", "Outlet_Identifier", "Item_MRP", _square("Item_MRP").alias("mrp_squared"))


# --- grouping ------------------------------------------------------------------------


def group_sum(df: DataFrame) -> DataFrame:
    return df.groupBy("Item_Type").agg(exact_sum("Item_MRP").alias("total_mrp"))


def group_avg(df: DataFrame) -> DataFrame:
    return df.groupBy("Item_Type").agg(exact_avg("Item_MRP").alias("avg_mrp"))


def group_multi_agg(df: DataFrame) -> DataFrame:
    return df.groupBy("Item_Type", "Outlet_Size").agg(
        exact_sum("Item_MRP").alias("total_mrp"), exact_avg("Item_MRP").alias("avg_mrp")
    )


def group_collect_list(df: DataFrame) -> DataFrame:
    """Outlets per item, repeats kept, sorted. A list is bounded by the item's outlet rows."""
    return df.groupBy("Item_Identifier").agg(F.sort_array(F.collect_list("Outlet_Identifier")).alias("outlets"))


def pivot_avg(df: DataFrame) -> DataFrame:
    """Mean price per item type, one column per listed outlet size (no discovery pass)."""
    return df.groupBy("Item_Type").pivot("Outlet_Size", OUTLET_SIZES).agg(exact_avg("Item_MRP"))


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def dedup_by_subset(df: DataFrame) -> DataFrame:
    """One row per item type: the least (Item_Identifier, Outlet_Identifier), then the least row."""
    rest = [c for c in PRODUCT_COLUMNS if c not in ("Item_Type", "Item_Identifier", "Outlet_Identifier")]
    best = df.groupBy("Item_Type").agg(
        F.min(F.struct("Item_Identifier", "Outlet_Identifier", *rest)).alias("_best")
    )
    return best.select(*[F.col("Item_Type") if c == "Item_Type" else F.col(f"_best.{c}").alias(c) for c in PRODUCT_COLUMNS])


# --- global windows, sorts and limits -------------------------------------------------


def window_row_number(df: DataFrame) -> DataFrame:
    return global_row_number(
        df, [F.col("Item_Identifier").asc_nulls_first(), F.col("Outlet_Identifier").asc_nulls_first()], "row_num"
    )


def _join_back(df: DataFrame, keyed: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Attach a per-key value to every row; NULL keys match each other."""
    k = keyed.select(F.col(key).alias("_key"), value.alias(name))
    if k.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS:
        k = F.broadcast(k)
    joined = df.join(k, df[key].eqNullSafe(k["_key"]), "inner")
    return joined.select(*df.columns, name)


def window_rank(df: DataFrame) -> DataFrame:
    """rank(): 1 + the number of rows with a smaller id. Counts per id, then a global running sum."""
    keyed = df.groupBy("Item_Identifier").agg(F.count(F.lit(1)).alias("_n"))
    running = global_running_sums(
        keyed, [F.col("Item_Identifier").asc_nulls_first()], {"_through": F.col("_n")}, scale=0
    )
    value = (F.col("_through") - F.col("_n") + 1).cast("int")
    return _join_back(df, running, "Item_Identifier", value, "item_rank")


def window_dense_rank(df: DataFrame) -> DataFrame:
    """dense_rank() by id descending: number the distinct ids, then attach."""
    ids = df.select("Item_Identifier").distinct()
    numbered = global_row_number(ids, [F.col("Item_Identifier").desc_nulls_last()], "_dense")
    return _join_back(df, numbered, "Item_Identifier", F.col("_dense"), "item_dense_rank")


def running_sum_range(df: DataFrame) -> DataFrame:
    """RANGE frame: rows of one item type share the total through that type."""
    keyed = df.groupBy("Item_Type").agg(F.sum(F.col("Item_MRP").cast(MONEY)).alias("_type_total"))
    running = global_running_sums(keyed, [F.col("Item_Type").asc_nulls_first()], {"_through": F.col("_type_total")})
    return _join_back(df, running, "Item_Type", F.col("_through"), "cumsum")


def running_sum_rows(df: DataFrame) -> DataFrame:
    """ROWS frame in the total order (Item_Type, Item_Identifier, Outlet_Identifier)."""
    order = [
        F.col("Item_Type").asc_nulls_first(),
        F.col("Item_Identifier").asc_nulls_first(),
        F.col("Outlet_Identifier").asc_nulls_first(),
    ]
    return global_running_sums(df, order, {"cumsum": F.col("Item_MRP")})


def sort_single(df: DataFrame) -> DataFrame:
    ordered = df.withColumn("_w", weight())
    order = [F.col("_w").desc_nulls_last(), F.col("Item_Identifier").asc(), F.col("Outlet_Identifier").asc()]
    numbered = global_row_number(ordered, order, "pos")
    return numbered.select("pos", "Item_Identifier", "Outlet_Identifier", F.col("_w").alias("Item_Weight"))


def sort_multi(df: DataFrame) -> DataFrame:
    ordered = df.withColumn("_w", weight())
    order = [
        F.col("_w").desc_nulls_last(), F.col("Item_Visibility").asc_nulls_first(),
        F.col("Item_Identifier").asc(), F.col("Outlet_Identifier").asc(),
    ]
    numbered = global_row_number(ordered, order, "pos")
    return numbered.select(
        "pos", "Item_Identifier", "Outlet_Identifier", F.col("_w").alias("Item_Weight"), "Item_Visibility"
    )


def limit_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` by sales: a per-task top-n then one merge of at most n rows per task."""
    order = [F.col("Item_Outlet_Sales").desc_nulls_last(), F.col("Item_Identifier").asc(), F.col("Outlet_Identifier").asc()]
    top = df.orderBy(*order).limit(n)
    rows = top.select("Item_Identifier", "Outlet_Identifier", "Item_Outlet_Sales")
    # the window runs over the n rows that survived the limit only
    return rows.select(F.row_number().over(Window.orderBy(*order)).alias("pos"), "*")


# --- unions ----------------------------------------------------------------------------


def _items_at(df: DataFrame, outlet: str) -> DataFrame:
    return df.filter(F.col("Outlet_Identifier") == outlet).select(
        F.col("Item_Identifier").alias("id"), F.col("Item_Type").alias("name")
    )


def union_positional(df: DataFrame) -> DataFrame:
    a = _items_at(df, "OUT-A01")
    b = _items_at(df, "OUT-A02").select("name", "id")
    return a.union(b)


def union_by_name(df: DataFrame) -> DataFrame:
    a = _items_at(df, "OUT-A01")
    b = _items_at(df, "OUT-A02").select("name", "id")
    return a.unionByName(b)


def union_missing_columns(df: DataFrame) -> DataFrame:
    a = _items_at(df, "OUT-A01")
    b = df.filter(F.col("Outlet_Identifier") == "OUT-A02").select(
        F.col("Item_Identifier").alias("id"), F.col("Outlet_Size").alias("size")
    )
    return a.unionByName(b, allowMissingColumns=True)


# --- cleaning and checks ----------------------------------------------------------------------


def clean_outlet_products(df: DataFrame) -> DataFrame:
    """Numeric weight, one spelling per fat label, rows repeated after cleaning removed."""
    folded = F.lower(F.trim(F.col("Item_Fat_Content")))
    label = F.col("Item_Fat_Content")
    for raw, clean in FAT_LABELS.items():
        label = F.when(folded == raw, F.lit(clean)).otherwise(label)
    return df.withColumn("Item_Weight", weight()).withColumn("Item_Fat_Content", label).distinct()


def check_accepted_values(df: DataFrame, column: str = "Item_Fat_Content", accepted=None) -> DataFrame:
    """One row per disallowed value with its row count; NULL passes. No rows means the check passes."""
    accepted = ACCEPTED_FAT_LABELS if accepted is None else accepted
    return (
        df.filter(~F.col(column).isin(*accepted))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )


# --- jobs over a folder of tables -------------------------------------------------------------


def select_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    return select_columns(products(spark, tables))


def alias_column_job(spark: SparkSession, tables: str) -> DataFrame:
    return alias_column(products(spark, tables))


def rename_column_job(spark: SparkSession, tables: str) -> DataFrame:
    return rename_column(products(spark, tables))


def add_literal_job(spark: SparkSession, tables: str) -> DataFrame:
    return add_literal(products(spark, tables))


def drop_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    return drop_columns(products(spark, tables))


def cast_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    return cast_columns(products(spark, tables))


def filter_equals_job(spark: SparkSession, tables: str) -> DataFrame:
    return filter_equals(products(spark, tables))


def filter_compound_job(spark: SparkSession, tables: str) -> DataFrame:
    return filter_compound(products(spark, tables))


def filter_null_in_job(spark: SparkSession, tables: str) -> DataFrame:
    return filter_null_in(products(spark, tables))


def filter_between_job(spark: SparkSession, tables: str) -> DataFrame:
    return filter_between(products(spark, tables))


def case_when_job(spark: SparkSession, tables: str) -> DataFrame:
    return case_when(products(spark, tables))


def drop_nulls_all_job(spark: SparkSession, tables: str) -> DataFrame:
    return drop_nulls_all(products(spark, tables))


def drop_nulls_any_job(spark: SparkSession, tables: str) -> DataFrame:
    return drop_nulls_any(products(spark, tables))


def fill_nulls_job(spark: SparkSession, tables: str) -> DataFrame:
    return fill_nulls(products(spark, tables))


def multiply_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    return multiply_columns(products(spark, tables))


def regex_recode_job(spark: SparkSession, tables: str) -> DataFrame:
    return regex_recode(products(spark, tables))


def string_initcap_job(spark: SparkSession, tables: str) -> DataFrame:
    return string_initcap(products(spark, tables))


def string_lower_upper_job(spark: SparkSession, tables: str) -> DataFrame:
    return string_lower_upper(products(spark, tables))


def string_split_job(spark: SparkSession, tables: str) -> DataFrame:
    return string_split(products(spark, tables))


def array_index_job(spark: SparkSession, tables: str) -> DataFrame:
    return array_index(products(spark, tables))


def array_explode_job(spark: SparkSession, tables: str) -> DataFrame:
    return array_explode(products(spark, tables))


def array_contains_job(spark: SparkSession, tables: str) -> DataFrame:
    return array_contains(products(spark, tables))


def scalar_udf_job(spark: SparkSession, tables: str) -> DataFrame:
    return scalar_udf(products(spark, tables))


def group_sum_job(spark: SparkSession, tables: str) -> DataFrame:
    return group_sum(products(spark, tables))


def group_avg_job(spark: SparkSession, tables: str) -> DataFrame:
    return group_avg(products(spark, tables))


def group_multi_agg_job(spark: SparkSession, tables: str) -> DataFrame:
    return group_multi_agg(products(spark, tables))


def group_collect_list_job(spark: SparkSession, tables: str) -> DataFrame:
    return group_collect_list(products(spark, tables))


def pivot_avg_job(spark: SparkSession, tables: str) -> DataFrame:
    return pivot_avg(products(spark, tables))


def distinct_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_rows(products(spark, tables))


def dedup_by_subset_job(spark: SparkSession, tables: str) -> DataFrame:
    return dedup_by_subset(products(spark, tables))


def window_row_number_job(spark: SparkSession, tables: str) -> DataFrame:
    return window_row_number(products(spark, tables))


def window_rank_job(spark: SparkSession, tables: str) -> DataFrame:
    return window_rank(products(spark, tables))


def window_dense_rank_job(spark: SparkSession, tables: str) -> DataFrame:
    return window_dense_rank(products(spark, tables))


def running_sum_range_job(spark: SparkSession, tables: str) -> DataFrame:
    return running_sum_range(products(spark, tables))


def running_sum_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    return running_sum_rows(products(spark, tables))


def sort_single_job(spark: SparkSession, tables: str) -> DataFrame:
    return sort_single(products(spark, tables))


def sort_multi_job(spark: SparkSession, tables: str) -> DataFrame:
    return sort_multi(products(spark, tables))


def limit_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    return limit_rows(products(spark, tables))


def union_positional_job(spark: SparkSession, tables: str) -> DataFrame:
    return union_positional(products(spark, tables))


def union_by_name_job(spark: SparkSession, tables: str) -> DataFrame:
    return union_by_name(products(spark, tables))


def union_missing_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    return union_missing_columns(products(spark, tables))


def complete_product_weights(df: DataFrame) -> DataFrame:
    """The cleaned export, with missing weights taken from the item's rows at other outlets if those agree."""
    cleaned = clean_outlet_products(df)
    known = cleaned.groupBy(F.col("Item_Identifier").alias("_item")).agg(
        F.min("Item_Weight").alias("_least"), F.max("Item_Weight").alias("_most")
    ).filter("_least = _most")
    missing = F.col("Item_Weight").isNull()
    return cleaned.join(known, F.col("Item_Identifier") == F.col("_item"), "left").select(
        *[F.coalesce(c, "_least").alias(c) if c == "Item_Weight" else F.col(c) for c in cleaned.columns],
        (missing & F.col("_least").isNotNull()).alias("weight_completed"),
    )


def complete_product_weights_job(spark: SparkSession, tables: str) -> DataFrame:
    return complete_product_weights(read_table(spark, tables, "outlet_products"))


def clean_outlet_products_job(spark: SparkSession, tables: str) -> DataFrame:
    return clean_outlet_products(products(spark, tables))


def check_accepted_values_job(spark: SparkSession, tables: str) -> DataFrame:
    return check_accepted_values(products(spark, tables))
