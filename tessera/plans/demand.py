"""Demand forecasts per pickup zone.

A zone's hourly demand is its share of all requests times what all zones together
request at that hour of the week.  Both the common week and each zone's own week are
learned from the past, and each is trusted as far as its counts go: a slot with few
requests stays near what is usual one level up (weekday and hour taken apart for the
common week, the common week for a zone), a busy one follows its own past.

All zones are fitted side by side by grouped counts.  The trips are read once, into
hourly counts; nothing after that grows with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..operators.writes import written
from ..sources.tables import load_table
from .trips import clean_trips

PRIOR = 30  # requests after which a slot's own past counts as much as the level above
WEEK = dt.timedelta(days=7)


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Requests per pickup_zone and UTC hour, with the hour's date."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("requested_at") / 3600) * 3600)
    return (trips.groupBy("pickup_zone", hour.alias("hour_start")).agg(F.count("*").alias("requests"))
            .withColumn("date", utc_date("hour_start")))


def _slot(hour_start: str) -> Column:
    """The hour of the week, 0 to 167, counted from Thursday 0:00 UTC."""
    return F.floor(F.unix_seconds(hour_start) / 3600) % 168


def _adjusted(usual: Column, seen: Column, expected: Column) -> Column:
    """A usual rate, moved towards what was seen where much was expected."""
    return usual * (seen + PRIOR) / (expected + PRIOR)


def common_week(history: DataFrame, days: list[int]) -> DataFrame:
    """(slot, days, rate): requests in all zones for each hour of the week.  ``days`` has
    the number of past dates for each weekday, Thursday first."""
    spark = history.sparkSession
    slots = spark.range(168).select(
        F.col("id").alias("slot"), F.floor(F.col("id") / 24).alias("weekday"), (F.col("id") % 24).alias("hour"),
        F.array(*map(F.lit, days))[F.floor(F.col("id") / 24).cast("int")].alias("days"))
    seen = history.groupBy(_slot("hour_start").alias("slot")).agg(F.sum("requests").alias("seen"))
    of = lambda *keys: F.sum("seen").over(Window.partitionBy(*keys))  # over the 168 slots
    expected = F.try_divide(of("weekday") * of("hour"), of(F.lit(0)))
    any_day = of("hour") / max(1, sum(days))  # for a weekday without a past
    usual = F.when(F.col("days") > 0, expected / F.col("days")).otherwise(any_day)
    return (slots.join(seen, "slot", "left").fillna(0, ["seen"])
            .select("slot", "days", F.coalesce(_adjusted(usual, F.col("seen"), F.coalesce(expected, F.lit(0))),
                                               F.lit(0)).alias("rate")))


def forecast_week(demand: DataFrame, zones: DataFrame, start: dt.date) -> DataFrame:
    """Expected requests for each zone and hour of the seven days from ``start``:
    zone_id, hour_start, forecast.  Only earlier demand is used; without any, forecasts
    are 0."""
    history = demand.where(F.col("date") < F.lit(start))
    first = history.agg(F.min("date")).first()[0] or start
    past = [(first + dt.timedelta(days=i)).toordinal() for i in range((start - first).days)]
    thursday = dt.date(1970, 1, 1).toordinal()
    week = common_week(history, [sum((day - thursday) % 7 == w for day in past) for w in range(7)])

    own = history.groupBy(F.col("pickup_zone").alias("zone_id"), _slot("hour_start").alias("slot")).agg(
        F.sum("requests").alias("seen"))
    total = history.agg(F.sum("requests").alias("all_requests"))
    share = (history.groupBy(F.col("pickup_zone").alias("zone_id")).agg(F.sum("requests").alias("zone_requests"))
             .join(F.broadcast(total)).select("zone_id", (F.col("zone_requests") / F.col("all_requests")).alias("share")))
    begin = int(dt.datetime.combine(start, dt.time(), dt.timezone.utc).timestamp())
    hours = F.explode(F.sequence(F.lit(0), F.lit(167)))
    grid = (zones.select("zone_id", hours.alias("i"))
            .select("zone_id", F.timestamp_seconds(F.lit(begin) + F.col("i") * 3600).alias("hour_start"))
            .withColumn("slot", _slot("hour_start")))
    usual = F.col("share") * F.col("rate")
    return (grid.join(F.broadcast(week), "slot").join(share, "zone_id", "left").join(own, ["zone_id", "slot"], "left")
            .fillna(0, ["share", "seen"])
            .select("zone_id", "hour_start", _adjusted(usual, F.col("seen"), usual * F.col("days")).alias("forecast")))


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last week of trip requests by zone and hour, beside what the weeks before it
    lead to expect."""
    demand = written(spark, hourly_demand(clean_trips(spark, data_dir)), "hourly-demand")
    zones = load_table(spark, data_dir, "zones").select("zone_id")
    last = demand.agg(F.max("date")).first()[0]
    if last is None:
        return spark.createDataFrame([], "zone_id long, hour_start timestamp, forecast double, actual long")
    start = last + dt.timedelta(days=1) - WEEK
    actual = demand.where(F.col("date") >= F.lit(start)).select(
        F.col("pickup_zone").alias("zone_id"), "hour_start", F.col("requests").alias("actual"))
    return (forecast_week(demand, zones, start).join(actual, ["zone_id", "hour_start"], "left")
            .fillna(0, ["actual"]).select("zone_id", "hour_start", "forecast", "actual"))
