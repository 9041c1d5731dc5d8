"""Predicts what an item sells at an outlet, whether or not the outlet carries it yet.

What an item brings in follows its price: an outlet sells about the same multiple
of it for every item. The multiple is learned for each outlet, drawn towards that
of outlets of its type, and that towards the overall one. Pairs of an item and an
outlet are dealt into folds, and a pair's prediction is learned without its fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.sources.tables import read_table

FOLDS = 10
#: How many sold items the more general multiple counts as.
PRIOR_ITEMS = 5.0
PAIR = ["Item_Identifier", "Outlet_Identifier"]


def predict_sales(products: DataFrame) -> DataFrame:
    """One row for every item at every outlet: both identifiers, sales, predicted_sales.

    ``sales`` is NULL where the outlet doesn't carry the item. Repeated rows of a
    pair count once, the largest sales standing for them. Rows without an item or an outlet are left
    out. An item without a price has the average one. Without other sales to learn
    from, predictions are 0. The result has as many rows as there are items times
    outlets, which is what it is for; everything learned has a row per outlet and fold.
    """
    pairs = products.dropna(subset=PAIR).groupBy(*PAIR).agg(
        F.max(_number("Item_Outlet_Sales")).alias("sales"), F.max(_number("Item_MRP")).alias("price"),
        F.max("Outlet_Type").alias("type"),
    )
    items = pairs.groupBy("Item_Identifier").agg(F.avg("price").alias("item_price"))
    outlets = outlet_multiples(pairs)
    everywhere = items.crossJoin(outlets.select("Outlet_Identifier").distinct())
    known = everywhere.join(pairs.drop("type"), PAIR, "left").withColumn("fold", _fold())
    price = F.coalesce("price", "item_price", "mean_price", F.lit(0.0))
    return known.join(outlets, ["Outlet_Identifier", "fold"]).select(
        *PAIR, "sales", (price * F.col("multiple")).alias("predicted_sales")
    )


def outlet_multiples(pairs: DataFrame) -> DataFrame:
    """(Outlet_Identifier, fold, multiple, mean_price): sales per price, learned from all pairs outside the fold."""
    sold = F.col("sales").isNotNull() & F.col("price").isNotNull()

    def outside(fold: int) -> Column:
        counted = sold & (_fold() != fold)
        return F.struct(*[
            F.coalesce(F.sum(F.when(counted, value)), F.lit(0.0)).alias(name)
            for name, value in (("sales", F.col("sales")), ("price", F.col("price")), ("n", F.lit(1.0)))
        ])

    sums = pairs.groupBy("Outlet_Identifier").agg(
        F.coalesce(F.max("type"), F.lit("")).alias("type"), F.array(*[outside(fold) for fold in range(FOLDS)]).alias("folds")
    ).select("Outlet_Identifier", "type", F.posexplode("folds").alias("fold", "own"))
    alike, all_ = Window.partitionBy("fold", "type"), Window.partitionBy("fold")
    sums = sums.select(
        "Outlet_Identifier", "fold", "own",
        *[F.sum(f"own.{name}").over(w).alias(f"{which}_{name}")
          for which, w in (("alike", alike), ("all", all_)) for name in ("sales", "price", "n")],
    )
    mean_price = F.try_divide("all_price", "all_n")
    overall = F.coalesce(F.try_divide("all_sales", "all_price"), F.lit(0.0))

    def drawn(sales: Column, price: Column, prior: Column) -> Column:
        weight = PRIOR_ITEMS * F.coalesce(mean_price, F.lit(0.0))
        return F.coalesce(F.try_divide(sales + weight * prior, price + weight), prior)

    of_type = drawn(F.col("alike_sales"), F.col("alike_price"), overall)
    return sums.select(
        "Outlet_Identifier", "fold", drawn(F.col("own.sales"), F.col("own.price"), of_type).alias("multiple"),
        mean_price.alias("mean_price"),
    )


def _fold() -> Column:
    return F.pmod(F.xxhash64(*PAIR), F.lit(FOLDS)).cast("int")


def _number(column: str) -> Column:
    """The column without values that are no finite number."""
    return F.when(F.abs(column) < float("inf"), F.col(column))


def predict_item_sales_job(spark: SparkSession, tables: str) -> DataFrame:
    """What would every item sell at every outlet?"""
    return predict_sales(read_table(spark, tables, "outlet_products"))
