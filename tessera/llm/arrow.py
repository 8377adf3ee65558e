"""Bounded Arrow batches for operators that work on whole texts in Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = "4m"


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of a few MB.

    The session's own limit counts mostly rows, and ten thousand long texts
    with their results do not fit a worker's memory beside a vocabulary.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
