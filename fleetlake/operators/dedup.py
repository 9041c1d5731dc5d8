"""Keep one row per key, chosen by an explicit order.

``least_per_key`` is an aggregate, not a window: the minimum of a struct
(ordering fields first, then every other column) is computed with a partial
aggregate before the shuffle, so a key repeated millions of times -- a hot
group of copies -- collapses map-side instead of landing in one task.
``top_per_key`` is the window form (``row_number() = 1``), which Spark plans
with a partial ``WindowGroupLimit`` before the shuffle; it is used where the
order mixes descending and NULLs-last directions that a struct minimum cannot
express.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def least_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], also: Sequence[Column] = ()) -> DataFrame:
    """One row per ``key`` (NULLs equal): the least by ``order``, each ascending, NULLs last.

    Strings compare in binary order and ``false`` sorts before ``true``. The
    remaining columns break any tie, so identical rows collapse to one and the
    choice never depends on input order. Column order is preserved. ``also`` adds
    aggregates over all rows of a key, under the names they have.
    """
    key, order = list(key), list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    fields: list[Column] = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"o{i}_null"))
        fields.append(F.col(c).alias(f"o{i}"))
    fields.extend(F.col(c).alias(f"r_{c}") for c in rest)
    best = df.groupBy(*key).agg(F.min(F.struct(*fields)).alias("_best"), *also)
    picked = {c: F.col(f"_best.o{i}") for i, c in enumerate(order)}
    picked.update({c: F.col(f"_best.r_{c}") for c in rest})
    more = [c for c in best.columns if c not in key and c != "_best"]
    return best.select(*[F.col(c) if c in key else picked[c].alias(c) for c in df.columns], *more)


def top_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key`` (NULLs equal): the first row under ``order`` (a list of sort Columns)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return (
        df.withColumn("_rank_in_key", F.row_number().over(w))
        .filter(F.col("_rank_in_key") == 1)
        .drop("_rank_in_key")
    )
