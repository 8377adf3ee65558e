"""Hierarchical subtotals (rollups) and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rollup_totals(df: DataFrame, levels: Sequence[str], sums: dict[str, Column],
                  count_name: str | None = None, level_name: str = "level") -> DataFrame:
    """Subtotals down a hierarchy with a level id.

    ``levels`` lists the hierarchy from the top (e.g. region, nation, year).
    The rows are one per full key, one per every prefix of it and a grand
    total, each only where it covers input rows.  ``level`` is Spark's
    grouping id: bit ``2**(n-1-i)`` is set when ``levels[i]`` is rolled up,
    which tells a subtotal from a group whose key is really null.

    The input is first aggregated to the finest level, so the rollup's
    expansion (one copy per level) runs over one row per finest group instead
    of over every input row.  ``sums`` must therefore be decomposable sums
    (exact decimals keep the subtotals equal to the sums of their children).
    """
    levels = list(levels)
    partial = [F.sum(c).alias(name) for name, c in sums.items()]
    if count_name:
        partial.append(F.count(F.lit(1)).alias(count_name))
    finest = df.groupBy(*levels).agg(*partial)
    totals = [F.sum(F.col(name)).alias(name) for name in sums]
    if count_name:
        totals.append(F.sum(F.col(count_name)).cast("bigint").alias(count_name))
    return finest.rollup(*levels).agg(F.grouping_id().cast("int").alias(level_name), *totals)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (ties broken by ``order``).

    Intended for inputs that are already aggregated to one row per candidate
    (e.g. per zone), so each group's window holds its candidates only.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= k))
