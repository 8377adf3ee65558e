"""Labelled rows for fitting a model: which ones, and how many at most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 12  # rows are counted by 4096 ranges of their hashes


def held_out(doc_id: str) -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def lowest_hashes(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """Rows in the lowest ranges of ``hash`` that together hold ``per_label`` rows of
    their label, or all there are.  Counting the ranges needs no task to see all rows
    of a label; beyond ``per_label``, only the rest of the last range comes along."""
    rows = rows.withColumn("range", F.shiftright("hash", 64 - RANGE_BITS))  # rises with the hash
    lower = Window.partitionBy(label).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    wanted = (rows.groupBy(label, "range").agg(F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(lower), F.lit(0)))
              .where(F.col("before") < per_label).select(label, "range"))
    return rows.join(wanted, [label, "range"]).drop("range")


def labelled_sample(labelled: DataFrame, label: str, per_label: int) -> DataFrame:
    """Up to ``per_label`` rows of each label, chosen by a hash of doc_id, so that
    rare labels are not drowned; held-out rows, null ids and labels are left out."""
    order = Window.partitionBy(label).orderBy("hash", "doc_id")
    rows = (labelled.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out("doc_id"))
            .select("doc_id", label).distinct().withColumn("hash", F.xxhash64("doc_id")))
    return (lowest_hashes(rows, label, per_label).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= per_label).select("doc_id", label))
