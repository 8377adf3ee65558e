"""Rolling figures from daily summaries against exact ones."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from tessera.plans import riders
from tessera.plans.trips import clean_trips

DAY = dt.timedelta(days=1)


def _close_to_exact(got, trips):
    """``trips`` are (request_date, rider_id, fare) of completed trips."""
    first, last = min(t[0] for t in trips), max(t[0] for t in trips)
    want = {}
    for i in range((last - first).days + 1):
        for span in riders.SPANS:
            to = first + i * DAY
            inside = [t for t in trips if to - span * DAY < t[0] <= to]
            if inside:
                want[to, span] = inside
    assert {(r.to_date, r.span_days) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        inside = want[r.to_date, r.span_days]
        exact, fares = len({t[1] for t in inside}), [t[2] for t in inside]
        at_or_below = lambda x: sum(f <= x for f in fares) / len(fares)
        at_or_above = lambda x: sum(f >= x for f in fares) / len(fares)
        assert r.trips == len(inside) and abs(r.riders - exact) <= max(1, 0.03 * exact)
        assert at_or_below(r.fare_median) >= 0.49 and at_or_above(r.fare_median) >= 0.49
        assert at_or_below(r.fare_p95) >= 0.94 and at_or_above(r.fare_p95) >= 0.04


def test_figures_of_clean_trips(spark, sf01):
    completed = clean_trips(spark, sf01).where("status = 'completed'")
    trips = [tuple(r) for r in completed.select("request_date", "rider_id", "fare").collect()]
    _close_to_exact(riders.rolling_active_riders(spark, sf01).collect(), trips)


def test_a_corrected_day_rewrites_only_its_own_summary(spark, scratch):
    start = dt.date(2026, 1, 1)
    trips = [(start + (i % 40) * DAY, i % 3000, float(i % 97)) for i in range(20000) if i % 40 not in (5, 6)]
    table = lambda rows: spark.createDataFrame(rows, "request_date date, rider_id long, fare double")
    _close_to_exact(riders.rolling_figures(riders.store_daily_summaries(table(trips), scratch)).collect(), trips)
    files = lambda: set(glob.glob(f"{scratch}/request_date=*/*.parquet"))
    before, gone, more = files(), start + 3 * DAY, start + 5 * DAY
    trips = [t for t in trips if t[0] != gone] + [(more, 9999, 5.0)]
    # the other days could not be read again: their trips are no longer there
    renewed = table([t for t in trips if t[0] in (gone, more)])
    got = riders.rolling_figures(riders.store_daily_summaries(renewed, scratch, [gone, more])).collect()
    _close_to_exact(got, trips)
    assert {f.split("request_date=")[1][:10] for f in before ^ files()} == {str(gone), str(more)}
    assert not riders.rolling_figures(riders.daily_summaries(table([]))).collect()
