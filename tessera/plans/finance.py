"""Revenue as it was known at each point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import fare_plus_tip, utc_date
from ..operators.latest import latest_per_key
from ..sources.tables import load_table
from .trips import _with_zone_flags, validation_reasons, zone_ids

_REPORT_COLUMNS = ("trip_id", "received_at", "requested_at", "status", "driver_id", "pickup_zone", "dropoff_zone",
                   "pickup_at", "dropoff_at", "distance_km", "fare", "tip")


def revenue_postings(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """What each report of a trip adds to and takes from revenue on the day it arrives:
    request_date, known_date, trips and amount.

    Of a trip's reports of one day, the last counts.  It is posted under its request
    date, and what the trip's report before it had posted is taken back, under the date
    that one named.  A trip that is not completed or fails validation posts nothing.
    """
    reports = reports.select(*_REPORT_COLUMNS).withColumn("known_date", utc_date("received_at"))
    daily = latest_per_key(reports, ["trip_id", "known_date"], ["received_at"])
    counts = (F.col("status") == "completed") & (F.size(validation_reasons()) == 0)
    posted = _with_zone_flags(daily, zones).select(
        "trip_id", "known_date",
        F.when(counts, F.struct(utc_date("requested_at").alias("request_date"), F.lit(1).alias("trips"),
                                fare_plus_tip().cast("decimal(18,2)").alias("amount"))).alias("new"))
    before = F.lag("new").over(Window.partitionBy("trip_id").orderBy("known_date"))
    taken_back = F.when(F.col("old").isNotNull(), F.struct(
        F.col("old.request_date"), (-F.col("old.trips")).alias("trips"),
        (-F.col("old.amount")).cast("decimal(18,2)").alias("amount")))
    return (posted.withColumn("old", before)
            .select("known_date", F.explode(F.array("new", taken_back)).alias("posting"))
            .where("posting IS NOT NULL").select("known_date", "posting.*"))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request date's completed trips and revenue as known on every UTC day that
    changed them."""
    postings = revenue_postings(load_table(spark, data_dir, "trips"), zone_ids(spark, data_dir))
    changes = postings.groupBy("request_date", "known_date").agg(
        F.sum("trips").alias("more_trips"), F.sum("amount").alias("more")).where("more_trips <> 0 OR more <> 0")
    so_far = Window.partitionBy("request_date").orderBy("known_date")  # one row per day
    return changes.select("request_date", "known_date", F.sum("more_trips").over(so_far).alias("trips"),
                          F.sum("more").over(so_far).cast("double").alias("revenue"),
                          F.col("more").cast("double").alias("revenue_change"))


REVENUE_RESTATEMENTS_SQL = """
WITH days AS (
  SELECT DISTINCT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS known_date FROM trips),
known AS (
  SELECT known_date, trips.*, row_number() OVER (
    PARTITION BY known_date, trip_id ORDER BY received_at DESC) AS rn
  FROM days JOIN trips ON CAST(received_at AT TIME ZONE 'UTC' AS DATE) <= known_date),
figures AS (
  SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS request_date, known_date, count(*) AS trips,
         sum(CAST(coalesce(fare, 0) AS DECIMAL(18, 2)) + CAST(coalesce(tip, 0) AS DECIMAL(18, 2))) AS revenue
  FROM known
  WHERE rn = 1 AND status = 'completed' AND pickup_zone IN (SELECT zone_id FROM zones)
    AND (dropoff_zone IS NULL OR dropoff_zone IN (SELECT zone_id FROM zones))
    AND driver_id IS NOT NULL AND distance_km BETWEEN 0 AND 500 AND fare >= 0 AND coalesce(tip, 0) >= 0
    AND pickup_at <= dropoff_at
  GROUP BY ALL),
every AS (
  SELECT request_date, known_date, coalesce(trips, 0) AS trips, coalesce(revenue, 0) AS revenue
  FROM (SELECT DISTINCT request_date FROM figures) CROSS JOIN days LEFT JOIN figures USING (request_date, known_date)),
compared AS (
  SELECT *, trips - lag(trips, 1, 0) OVER w AS more_trips, revenue - lag(revenue, 1, 0) OVER w AS more
  FROM every WINDOW w AS (PARTITION BY request_date ORDER BY known_date))
SELECT request_date, known_date, trips, CAST(revenue AS DOUBLE) AS revenue, CAST(more AS DOUBLE) AS revenue_change
FROM compared WHERE more_trips <> 0 OR more <> 0
"""
