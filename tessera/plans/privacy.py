"""Erasure of personal data from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path
from ..sources.tables import load_table, table_path
from .drivers import CHANGE_COLUMNS, last_changes

PERSONAL_COLUMNS = ("full_name", "email", "phone")


def drivers_who_left(changes: DataFrame) -> DataFrame:
    """Ids of the drivers whose last change is a deletion."""
    last = last_changes(changes.select("driver_id", "lsn", "op"))
    return last.where("op = 'D'").select("driver_id")


def erase(rows: DataFrame, drivers: DataFrame) -> DataFrame:
    """``rows`` without the personal data of these drivers; all rows and all other
    values stay."""
    gone = F.col("__left").isNotNull()
    marked = rows.join(drivers.select("driver_id", F.lit(True).alias("__left")), "driver_id", "left")
    return marked.select(*[F.when(~gone, F.col(c)).alias(c) if c in PERSONAL_COLUMNS else c for c in rows.columns])


def erase_deleted_drivers(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the driver snapshot and the change log again without the names, e-mails and
    phones of drivers who have left, and return the new change log.

    ``out_path`` then holds both tables under their own names, to take the place of the
    old ones.  Whoever replaces them also has to remove the old files and their backups.
    """
    out_path = out_path or new_work_path(spark, "erased-drivers")
    left = drivers_who_left(load_table(spark, data_dir, "driver_changes"))
    for name in ("drivers", "driver_changes"):
        erase(load_table(spark, data_dir, name), left).write.parquet(table_path(out_path, name))
    return load_table(spark, out_path, "driver_changes").select(*CHANGE_COLUMNS)


ERASE_DELETED_DRIVERS_SQL = """
WITH gone AS (
  SELECT driver_id FROM driver_changes GROUP BY driver_id HAVING arg_max(op, lsn) = 'D')
SELECT lsn, driver_id, op, commit_ts,
       CASE WHEN driver_id NOT IN (SELECT driver_id FROM gone) THEN full_name END AS full_name,
       CASE WHEN driver_id NOT IN (SELECT driver_id FROM gone) THEN email END AS email,
       CASE WHEN driver_id NOT IN (SELECT driver_id FROM gone) THEN phone END AS phone,
       city, tier, status, rating, ingested_at
FROM driver_changes
"""
