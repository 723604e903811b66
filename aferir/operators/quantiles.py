"""Exact quantiles with linear interpolation, computed from a distributed histogram."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float]
) -> DataFrame:
    """Per group of ``keys``: the ``probs`` quantiles of ``value`` (nulls ignored),
    interpolated linearly between closest ranks at position ``p * (n - 1)``.

    The values are first counted per (group, value), which is a map-side-combined
    aggregation, so a group with billions of rows becomes one row per distinct
    value. Only that histogram is ordered within each group to find cumulative
    ranks; no group's rows are ever held by one task. For a decimal ``value`` the
    interpolation is exact decimal arithmetic.
    """
    exact = isinstance(df.schema[value].dataType, DecimalType)
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    group = Window.partitionBy(*keys)
    ordered = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        *keys,
        value,
        (F.sum("__c").over(ordered) - F.col("__c")).alias("__start"),
        F.sum("__c").over(ordered).alias("__end"),
        F.sum("__c").over(group).alias("__n"),
    )
    aggs = []
    for name, p in probs.items():
        share = F.lit(Decimal(str(p))) if exact else F.lit(p)
        pos = share * (F.col("__n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("__start") <= rank) & (rank < F.col("__end"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"__{name}_{side}"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"__{name}_frac"))
    picked = ranked.groupBy(*keys).agg(*aggs)
    return picked.select(
        *keys,
        *[
            (
                F.col(f"__{name}_lo")
                + F.col(f"__{name}_frac") * (F.col(f"__{name}_hi") - F.col(f"__{name}_lo"))
            ).alias(name)
            for name in probs
        ],
    )
