"""Latest row per key.

``latest_per_key`` keeps, for every key, the row that is greatest by a list
of ordering columns.  It is written as a grouped ``max`` over a struct of
(ordering columns, whole row) rather than ``row_number()`` over a window:

* the aggregate runs in two phases, so every map task first reduces its own
  rows to one per key before anything is shuffled -- a key holding a third
  of the table costs one row per map task in the shuffle, not a third of the
  table in one reducer;
* comparing the whole row as the last struct field makes the pick
  deterministic even when ordering columns tie, and exact repeats collapse.

Struct comparison puts null below any value, so a null ordering value ranks
lowest, as "latest" requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BEST = "__best"


def _packed(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> Column:
    order_cols = [(F.col(o) if isinstance(o, str) else o).alias(f"__o{i}")
                  for i, o in enumerate(order)]
    payload = [c for c in df.columns if c not in keys]
    return F.struct(*order_cols, F.struct(*[F.col(c) for c in payload]).alias("__row"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   drop_null_keys: bool = True, earliest: bool = False) -> DataFrame:
    """One row per distinct key: the greatest row by ``order`` (least if ``earliest``).

    Remaining ties are broken by comparing the rest of the row, so the result
    is deterministic.  The output keeps the input's columns and order.
    """
    keys = list(keys)
    if drop_null_keys:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        df = df.where(cond)
    pick = F.min if earliest else F.max
    reduced = df.groupBy(*keys).agg(pick(_packed(df, keys, order)).alias(_BEST))
    out = [F.col(k) if k in keys else F.col(f"{_BEST}.__row.{k}").alias(k) for k in df.columns]
    return reduced.select(*out)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the least row by ``order``."""
    return latest_per_key(df, keys, order, drop_null_keys=drop_null_keys, earliest=True)
