"""Data-quality operators: column profiles and rule violation counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import value_text

PROFILE_SCHEMA = ("column_name STRING, null_count BIGINT, distinct_count BIGINT, "
                  "min_value STRING, max_value STRING")


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: nulls, exact distinct non-null values, min and max.

    Each column is profiled by its own single-column aggregate and the
    one-row results are unioned.  Parquet reads only that column for each,
    so the whole profile still reads the table's bytes once, and every exact
    distinct count is a two-phase aggregate (map-side de-duplication before
    the shuffle) instead of one wide expansion of every row.  Min and max
    compare values in the column's own type and are written as text.
    """
    columns = list(columns or df.columns)
    parts = []
    for name in columns:
        dtype = df.schema[name].dataType
        c = F.col(name)
        parts.append(df.select(c).agg(
            F.lit(name).alias("column_name"),
            (F.count(F.lit(1)) - F.count(c)).alias("null_count"),
            F.count_distinct(c).alias("distinct_count"),
            value_text(F.min(c), dtype).alias("min_value"),
            value_text(F.max(c), dtype).alias("max_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_violations(df: DataFrame, rules: dict[str, Column],
                     extra: Sequence[DataFrame] = ()) -> DataFrame:
    """Count rows breaking each rule: ``(rule_name, violations)``.

    ``rules`` maps a rule name to a boolean column that is true on a
    violating row (make null-handling explicit in the column; only true
    counts).  All row-level rules are counted in one pass.  ``extra`` frames
    already shaped ``(rule_name, violations)`` -- rules that need their own
    aggregation, such as uniqueness -- are appended.  Every rule gets a row,
    zero counts included.
    """
    names = list(rules)
    counts = df.agg(*[F.count_if(F.coalesce(rules[n], F.lit(False))).alias(n) for n in names])
    out = counts.unpivot([], names, "rule_name", "violations")
    out = out.select(F.col("rule_name"), F.col("violations").cast("bigint"))
    for e in extra:
        out = out.unionByName(e.select("rule_name", F.col("violations").cast("bigint")))
    return out


def repeated_key_rows(df: DataFrame, keys: Sequence[str], rule_name: str) -> DataFrame:
    """Rows whose key occurs on more than one row, as one rule count.

    A grouped count (combined map-side) rather than a window, so a key held
    by a third of the table is still summed in parallel.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0))
                       .cast("bigint").alias("violations")) \
        .select(F.lit(rule_name).alias("rule_name"), "violations")


def orphan_rows(df: DataFrame, key: str, parents: DataFrame, parent_key: str,
                rule_name: str) -> DataFrame:
    """Rows whose non-null key no parent has, as one rule count.

    Rows are counted per key before the join, so the join sees each key once and
    the rows themselves are not shuffled.
    """
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    orphans = per_key.join(parents.select(F.col(parent_key).alias(key)), key, "left_anti")
    return orphans.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("violations")) \
        .select(F.lit(rule_name).alias("rule_name"), "violations")


def exact_repeat_rows(df: DataFrame, keys: Sequence[str], rule_name: str) -> DataFrame:
    """Rows minus distinct rows, as one rule count.

    A row is compared by its ``keys`` and a SHA-256 of all its values, so long
    texts are not shuffled.
    """
    whole = F.sha2(F.to_json(F.struct(*df.columns), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)
    per_row = df.groupBy(*keys, whole.alias("__row")).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint")
                       .alias("violations")) \
        .select(F.lit(rule_name).alias("rule_name"), "violations")
