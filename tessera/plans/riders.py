"""Active riders and typical fares over any span of days, from stored daily summaries.

Each request date has one small summary: its number of completed trips, a HyperLogLog
sketch of its riders and a KLL sketch of its fares.  Sketches of several days merge into
that of the whole span, in which a rider of several days counts once.  So reports read
one row per day, however many trips there were, and a late or corrected day rewrites
its own summary only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.writes import read_partitioned, replace_dates, write_partitions
from ..session import new_work_path
from .trips import clean_trips

SPANS = (1, 7, 28)  # days

# 2**16 registers: riders are off by 0.4 % (one standard deviation), in 64 KB a day.
RIDER_SKETCH_LOG2 = 16
# The rank of a fare is off by less than 0.2 %, in about 50 KB a day.
FARE_SKETCH_K = 2000


def daily_summaries(completed: DataFrame) -> DataFrame:
    """One row per request_date: trips, and sketches of rider_ids and fares."""
    return completed.groupBy("request_date").agg(
        F.count("*").alias("trips"), F.hll_sketch_agg("rider_id", RIDER_SKETCH_LOG2).alias("riders"),
        F.kll_sketch_agg_double("fare", FARE_SKETCH_K).alias("fares"))


def store_daily_summaries(completed: DataFrame, path: str, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Write the summaries to ``path``, one partition per request date, and return all
    that are stored there.  With ``dates``, only these days are read, summarized and
    replaced."""
    if dates is None:
        summaries = daily_summaries(completed)
        write_partitions(summaries, path, ["request_date"], replace_all=True)
    else:
        summaries = daily_summaries(completed.where(F.col("request_date").isin(*dates)))
        replace_dates(summaries, path, "request_date", dates)
    columns = [f for f in summaries.schema if f.name != "request_date"]
    schema = type(summaries.schema)([*columns, summaries.schema["request_date"]])
    return read_partitioned(completed.sparkSession, path, schema)


def rolling_figures(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """For every day from the first summary to the last and each span of days that ends
    with it: trips (exact), riders, fare_median and fare_p95 (estimates).  A span
    without trips has no row; one that begins before the first day counts what there is."""
    last = summaries.agg(F.max("request_date").alias("last"))
    ends = F.explode(F.sequence(F.col("request_date"), F.least(
        F.col("last"), F.date_add("request_date", F.col("span_days") - 1))))
    covered = (summaries.join(F.broadcast(last))  # one row
               .withColumn("span_days", F.explode(F.array(*map(F.lit, spans))))
               .select("*", ends.alias("to_date")))
    merged = covered.groupBy("to_date", "span_days").agg(
        F.sum("trips").alias("trips"), F.hll_sketch_estimate(F.hll_union_agg("riders")).alias("riders"),
        F.kll_merge_agg_double("fares").alias("fares"))
    fare_at = lambda rank: F.kll_sketch_get_quantile_double("fares", F.lit(rank))
    return merged.select("to_date", "span_days", "trips", "riders", fare_at(0.5).alias("fare_median"),
                         fare_at(0.95).alias("fare_p95"))


def rolling_active_riders(spark: SparkSession, data_dir: str, out_path: str | None = None,
                          dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Daily, weekly and monthly active riders with typical fares of completed trips.

    The daily summaries are stored in ``out_path``; a later run with ``dates`` renews
    only those of these days, and reads the others as they are.
    """
    completed = clean_trips(spark, data_dir).where("status = 'completed'")
    return rolling_figures(store_daily_summaries(completed, out_path or new_work_path(spark, "rider_days"), dates))
