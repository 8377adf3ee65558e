"""Snapshot comparison and change application.

``diff_snapshots`` labels keys inserted, deleted or updated between two
snapshots with unique keys; ``apply_changes`` upserts a change log into a
snapshot.  Both are plain joins on the key (sort-merge, or broadcast when
adaptive execution measures one side as small), so they scale with the
snapshots and never pair rows within a key: the keys are unique on both
sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .latest import latest_per_key


def changed_columns(old_prefix: str, new_prefix: str, cols: Sequence[str]) -> Column:
    """Names of columns whose old and new values differ, null-safe, sorted."""
    flags = [F.when(~F.col(f"{old_prefix}{c}").eqNullSafe(F.col(f"{new_prefix}{c}")), F.lit(c))
             for c in sorted(cols)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str],
                   compare: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Full outer join of two snapshots on ``keys``.

    Returns ``keys``, ``change`` ('inserted', 'deleted' or 'updated'),
    ``changed_columns`` (sorted names of differing ``compare`` columns, empty
    for inserts and deletes) and ``old_<c>`` / ``new_<c>`` for each ``carry``
    column.  Unchanged keys give no row.
    """
    keys = list(keys)
    wanted = list(dict.fromkeys([*compare, *carry]))
    o = old.select(*keys, *[F.col(c).alias(f"__o_{c}") for c in wanted],
                   F.lit(True).alias("__in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"__n_{c}") for c in wanted],
                   F.lit(True).alias("__in_new"))
    j = o.join(n, on=keys, how="full_outer")
    diff = changed_columns("__o_", "__n_", compare)
    in_old = F.col("__in_old").isNotNull()
    in_new = F.col("__in_new").isNotNull()
    change = (F.when(in_old & ~in_new, F.lit("deleted"))
              .when(~in_old & in_new, F.lit("inserted"))
              .when(F.size(diff) > 0, F.lit("updated")))
    empty = F.array().cast("array<string>")
    out = j.select(
        *keys, change.alias("change"),
        F.when(in_old & in_new, diff).otherwise(empty).alias("changed_columns"),
        *[F.col(f"__o_{c}").alias(f"old_{c}") for c in carry],
        *[F.col(f"__n_{c}").alias(f"new_{c}") for c in carry])
    return out.where(F.col("change").isNotNull())


def apply_changes(base: DataFrame, changes: DataFrame, keys: Sequence[str],
                  order: Sequence[str | Column], is_delete: Column,
                  project: Sequence[Column] | None = None) -> DataFrame:
    """Upsert a change log into a snapshot.

    Per key the greatest change by ``order`` wins.  If ``is_delete`` holds on
    the winning change the key is dropped, else the change (projected with
    ``project`` to the snapshot's columns, or taken as is) replaces the base
    row.  Keys without changes keep their base row.
    """
    keys = list(keys)
    last = latest_per_key(changes, keys, order)
    last = last.withColumn("__delete", F.coalesce(is_delete, F.lit(False)))
    kept_base = base.join(last.select(*keys), on=keys, how="left_anti").select(*base.columns)
    upserts = last.where(~F.col("__delete"))
    upserts = upserts.select(*project) if project is not None else upserts.select(*base.columns)
    return kept_base.unionByName(upserts.select(*base.columns))
