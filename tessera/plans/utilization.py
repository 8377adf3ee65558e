"""How drivers spend their time between trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from .trips import _CURRENT_SQL, clean_trips


def idle_gaps(busy: DataFrame) -> DataFrame:
    """(driver_id, idle_from, idle_to) of the gaps between a driver's busy intervals
    (driver_id, start, stop), which may overlap or lie inside one another.

    A gap lies before an interval that starts after all earlier ones have ended.  A
    driver's intervals are scanned day by day, each day starting from the latest end of
    the days before (one row per driver and day), so no task sees all of a busy
    driver's trips.
    """
    days = busy.withColumn("day", utc_date("start"))
    before = Window.partitionBy("driver_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    ends = (days.groupBy("driver_id", "day").agg(F.max("stop").alias("last"))
            .select("driver_id", "day", F.max("last").over(before).alias("carried")))
    earlier = (Window.partitionBy("driver_id", "day").orderBy("start", "stop")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (days.join(ends, ["driver_id", "day"])
            .withColumn("idle_from", F.greatest("carried", F.max("stop").over(earlier)))
            .where(F.col("start") > F.col("idle_from"))
            .select("driver_id", "idle_from", F.col("start").alias("idle_to")))


def driver_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's waits from the end of one completed trip to the next request, under
    the date on which they begin."""
    trips = clean_trips(spark, data_dir).where("status = 'completed' AND dropoff_at >= requested_at")
    gaps = idle_gaps(trips.select("driver_id", F.col("requested_at").alias("start"), F.col("dropoff_at").alias("stop")))
    micros = F.unix_micros("idle_to") - F.unix_micros("idle_from")
    return gaps.select("driver_id", utc_date("idle_from").alias("idle_date"), "idle_from", "idle_to",
                       (micros / 1_000_000).alias("idle_s"))


DRIVER_IDLE_GAPS_SQL = _CURRENT_SQL + """,
trips_before AS (
  SELECT driver_id, requested_at AS idle_to, max(dropoff_at) OVER (
    PARTITION BY driver_id ORDER BY requested_at, dropoff_at
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS idle_from
  FROM silver WHERE status = 'completed' AND dropoff_at >= requested_at)
SELECT driver_id, CAST(idle_from AT TIME ZONE 'UTC' AS DATE) AS idle_date, idle_from, idle_to,
       (epoch_us(idle_to) - epoch_us(idle_from)) / 1000000 AS idle_s
FROM trips_before WHERE idle_to > idle_from
"""
