"""Dimension lookups that stay balanced when one key is very hot.

A single courier can own a tenth of all deliveries and a few office
addresses several percent each. A plain shuffle join sends every row of a
hot key to one task. ``lookup`` finds the keys holding at least ``hot_share``
of the rows (at most ``1 / hot_share`` of them, so the list is bounded),
joins their rows against a broadcast of just those dimension rows, and
joins the remaining rows normally, where adaptive execution may still turn
the join into a broadcast once it has measured the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.01


def hot_keys_by_column(df: DataFrame, keys: list[str], hot_share: float = DEFAULT_HOT_SHARE) -> dict[str, list]:
    """``hot_keys`` for several key columns at once: one row count and one
    grouping-sets aggregation (partially aggregated, filtered to the hot
    keys before anything reaches the driver)."""
    total = df.count()
    if total == 0:
        return {k: [] for k in keys}
    threshold = max(1, int(total * hot_share))
    gid = F.grouping_id(*keys).alias("_g")
    counted = df.groupingSets([[k] for k in keys], *keys).agg(F.count(F.lit(1)).alias("_n"), gid)
    rows = counted.where(F.col("_n") >= threshold).collect()
    out: dict[str, list] = {k: [] for k in keys}
    for r in rows:
        for i, k in enumerate(keys):
            # grouping_id has a 1 bit for every key column not grouped in this row
            if not (r["_g"] >> (len(keys) - 1 - i)) & 1 and r[k] is not None:
                out[k].append(r[k])
    return out


def lookup(
    left: DataFrame,
    dim: DataFrame,
    left_key: str,
    dim_key: str,
    dim_value: str,
    out_col: str,
    hot: list | None = None,
) -> DataFrame:
    """``left`` LEFT JOIN ``dim`` on left_key = dim_key, adding dim_value as
    out_col (null where nothing matches). ``dim`` must be unique on dim_key.
    ``hot`` lists keys to route through a broadcast of their dimension rows."""
    small = dim.select(F.col(dim_key).alias("_lk"), F.col(dim_value).alias(out_col))
    if not hot:
        return left.join(small, left[left_key] == small["_lk"], "left").drop("_lk")
    is_hot = F.col(left_key).isin(hot)
    hot_rows = left.where(is_hot)
    cold_rows = left.where(~is_hot | F.col(left_key).isNull())
    hot_dim = small.where(F.col("_lk").isin(hot))
    joined_hot = hot_rows.join(F.broadcast(hot_dim), hot_rows[left_key] == hot_dim["_lk"], "left").drop("_lk")
    joined_cold = cold_rows.join(small, cold_rows[left_key] == small["_lk"], "left").drop("_lk")
    return joined_hot.unionByName(joined_cold)
