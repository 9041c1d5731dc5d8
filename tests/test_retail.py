import pytest
from pyspark.sql import functions as F

from fleetlake.plans import retail
from fleetlake.plans.expected_sql import expected_sql
from tests.oracle import assert_same_rows

NAMES = [
    "select_columns", "alias_column", "rename_column", "add_literal", "drop_columns", "cast_columns",
    "filter_equals", "filter_compound", "filter_null_in", "filter_between", "case_when", "drop_nulls_all",
    "drop_nulls_any", "fill_nulls", "multiply_columns", "regex_recode", "string_initcap",
    "string_lower_upper", "string_split", "array_index", "array_explode", "array_contains", "scalar_udf",
    "group_sum", "group_avg", "group_multi_agg", "group_collect_list", "pivot_avg", "distinct_rows",
    "dedup_by_subset", "window_row_number", "window_rank", "window_dense_rank", "running_sum_range",
    "running_sum_rows", "sort_single", "sort_multi", "limit_rows", "union_positional", "union_by_name",
    "union_missing_columns", "clean_outlet_products", "check_accepted_values",
]


@pytest.mark.parametrize("name", ["window_row_number", "running_sum_rows", "window_rank", "sort_multi"])
def test_global_windows_at_sf001(spark, sf001, name):
    job = getattr(retail, f"{name}_job")
    assert_same_rows(job(spark, sf001), expected_sql(name), sf001)


def test_global_window_has_no_single_partition_exchange_over_rows(spark, sf001):
    df = retail.window_row_number_job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # the only single-partition step is the offset table of one row per partition
    assert "Exchange SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_weight_parsing_edge_rows(spark):
    # made-up weights covering blanks, signs, empty text and non-numbers
    rows = [(" 9.5 ",), ("+10",), ("",), (None,), ("abc",), ("1e3",), (".5",), ("7.",)]
    df = spark.createDataFrame(rows, "Item_Weight string")
    got = [r[0] for r in df.select(retail.weight()).collect()]
    assert got == [9.5, 10.0, None, None, None, None, 0.5, 7.0]


def test_initcap_ignores_hyphens(spark):
    df = spark.createDataFrame([("fruits and vEGETABLES",), ("non-edible goods",)], "Item_Type string")
    got = [r[0] for r in df.select(F.initcap("Item_Type")).collect()]
    assert got == ["Fruits And Vegetables", "Non-edible Goods"]
