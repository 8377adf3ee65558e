"""Demand forecasts, idle time, restated revenue, linked accounts, erasure and alerts on
small made-up tables and against plain searches."""

import datetime as dt
import glob
import os
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import duck, rows as normalized
from tessera.plans import accounts, demand, drivers, finance, privacy, trips, utilization
from tessera.streaming import unanswered

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)


def test_forecast_beats_last_week_and_ignores_the_forecast_week(spark, sf01, scratch):
    got = demand.forecast_zone_demand(spark, sf01).collect()
    assert len(got) == 240 * 168 == len({(r.zone_id, r.hour_start) for r in got})
    assert all(0 <= r.forecast < float("inf") for r in got)
    hourly = demand.hourly_demand(demand.clean_trips(spark, sf01)).cache()
    known = {(r.pickup_zone, r.hour_start): r.requests for r in hourly.collect()}
    assert all(r.actual == known.get((r.zone_id, r.hour_start), 0) for r in got)
    guess = sum((known.get((r.zone_id, r.hour_start - demand.WEEK), 0) - r.actual) ** 2 for r in got)
    assert sum((r.forecast - r.actual) ** 2 for r in got) < 0.6 * guess

    start = min(r.hour_start for r in got).astimezone(dt.timezone.utc).date()
    changed = hourly.withColumn("requests", F.when(F.col("date") < F.lit(start), F.col("requests")).otherwise(99))
    zones = spark.range(240).select(F.col("id").alias("zone_id")).union(spark.range(900, 901))
    again = {(r.zone_id, r.hour_start): r.forecast for r in demand.forecast_week(changed, zones, start).collect()}
    assert all(again.get((r.zone_id, r.hour_start), r.forecast) == pytest.approx(r.forecast) for r in got)
    assert {f for (zone, _), f in again.items() if zone == 900} == {0.0}  # a zone without a past


def test_forecast_with_little_or_no_past(spark):
    zones = spark.createDataFrame([(1,), (2,)], "zone_id long")
    day = spark.createDataFrame([(1, T0, 24, T0.date())], "pickup_zone long, hour_start timestamp, requests long, date date")
    none = demand.forecast_week(day, zones, T0.date()).collect()
    assert len(none) == 336 and {r.forecast for r in none} == {0.0}
    some = demand.forecast_week(day, zones, T0.date() + dt.timedelta(days=1)).collect()
    assert sum(r.forecast for r in some if r.zone_id == 1) == pytest.approx(7 * 24)


def test_idle_gaps_equal_a_minute_by_minute_search(spark):
    rng = random.Random(1)
    busy = []
    for driver in range(6):
        for _ in range(25):
            start = rng.randrange(4 * 1440)
            length = rng.choice([0, 5, 30, 200, 2000 if driver == 5 else 60])
            busy.append((driver, start, start + length))
    busy += [(7, 10, 5000), (7, 20, 30), (7, 5001, 5002), (8, 1, 1), (8, 1, 1)]
    want = set()
    for driver in {t[0] for t in busy}:
        mine = [t[1:] for t in busy if t[0] == driver]
        for _, stop in mine:
            later = [a for a, _ in mine if a > stop]
            if later and not any(a <= stop < b for a, b in mine):
                want.add((driver, stop, min(later)))
    busy = spark.createDataFrame([(d, T0 + a * MINUTE, T0 + b * MINUTE) for d, a, b in busy],
                                 "driver_id long, start timestamp, stop timestamp")
    minute = lambda t: (t.astimezone(dt.timezone.utc) - T0) // MINUTE
    got = [(r.driver_id, minute(r.idle_from), minute(r.idle_to)) for r in utilization.idle_gaps(busy).collect()]
    assert sorted(got) == sorted(want)


def _report(trip, asked, fare, received, status="completed"):
    return (trip, 6, 5, 1, 1, 1, T0 + asked, T0 + asked, T0 + asked + MINUTE, 3.0, fare, None, "cash", status, "app",
            T0 + received, "")


def _write_reports(spark, folder, reports):
    spark.createDataFrame(reports, (
        "trip_id long, rider_id long, driver_id long, vehicle_id long, pickup_zone long, dropoff_zone long, "
        "requested_at timestamp, pickup_at timestamp, dropoff_at timestamp, distance_km double, fare double, "
        "tip double, payment_method string, status string, source string, received_at timestamp, notes string")
    ).write.mode("overwrite").parquet(f"{folder}/trips.parquet")
    spark.createDataFrame([(1,)], "zone_id long").write.mode("overwrite").parquet(f"{folder}/zones.parquet")


@pytest.mark.parametrize("rerun", [0, 1, 2])
def test_rerun_by_date_keeps_moved_trips_in_one_place(spark, scratch, rerun):
    day = dt.timedelta(days=1)
    before = [_report(1, 0 * day, 9.0, MINUTE), _report(2, 0 * day, 9.0, MINUTE), _report(3, 1 * day, 9.0, MINUTE),
              _report(4, 5 * day, 9.0, MINUTE)]
    after = [*before, _report(1, 1 * day, 9.0, day), _report(2, 2 * day, -1.0, day), _report(3, 2 * day, 9.0, day)]
    _write_reports(spark, scratch, before)
    trips.write_silver(spark, scratch, f"{scratch}/out")
    _write_reports(spark, scratch, after)
    trips.write_silver(spark, scratch, f"{scratch}/out", dates=[T0.date() + rerun * day])
    found = [sorted((r.trip_id, (r.request_date - T0.date()).days) for r in
                    spark.read.parquet(f"{scratch}/out/{table}").select("trip_id", "request_date").collect())
             for table in ("silver", "quarantine")]
    assert found == [[(1, 1), (3, 2), (4, 5)], [(2, 2)]]


def test_a_trip_that_moves_to_another_date_moves_its_revenue(spark, scratch):
    day = dt.timedelta(days=1)
    reports = [_report(1, 0 * day, 10.0, MINUTE), _report(1, 0 * day, 10.0, MINUTE),  # received twice
               _report(1, 0 * day, 12.5, 2 * MINUTE), _report(2, 0 * day, 1.0, MINUTE, "no_show"),
               _report(1, 1 * day, 12.5, 2 * day), _report(1, 1 * day, -1.0, 3 * day)]
    _write_reports(spark, scratch, reports)
    got = [((r.request_date - T0.date()).days, (r.known_date - T0.date()).days, r.trips, r.revenue, r.revenue_change)
           for r in finance.revenue_restatements(spark, scratch).collect()]
    assert sorted(got) == [(0, 0, 1, 12.5, 12.5), (0, 2, 0, 0.0, -12.5), (1, 2, 1, 12.5, 12.5), (1, 3, 0, 0.0, -12.5)]


def test_linked_accounts_equal_a_plain_search(spark, sf001):
    con, held = duck(sf001), {}
    people = con.execute("SELECT driver_id, phone, email FROM drivers UNION ALL "
                         "SELECT driver_id, phone, email FROM driver_changes").fetchall()
    for driver, phone, email in people:
        held.setdefault(re.sub("[^0-9]", "", phone or ""), set()).add(driver)
        held.setdefault("@" + (email or "").strip().lower(), set()).add(driver)
    for driver, vehicle in con.execute("SELECT driver_id, vehicle_id FROM vehicle_exports").fetchall():
        held.setdefault(vehicle, set()).add(driver)
    del held[""], held["@"]
    group = {d: {d} for ds in held.values() for d in ds if d is not None}
    for ds in held.values():
        union = set().union(*[group[d] for d in ds if d is not None])
        group.update((d, union) for d in union)
    want = sorted((d, min(g), len(g)) for d, g in group.items() if len(g) > 1)
    assert sorted(map(tuple, accounts.linked_driver_accounts(spark, sf001).collect())) == want


def test_chains_and_one_common_value(spark):
    rows = [("phone", "1", i) for i in range(500, 900)] + [("email", f"{i // 2}", i) for i in range(100)]
    rows += [("phone", f"{(i + 1) // 2}x", i) for i in range(100)] + [("phone", None, 1000), ("phone", "", 1001)]
    links = accounts.shared_value_links(spark.createDataFrame(rows, "kind string, value string, driver_id long"))
    assert links.count() == 399 + 50 + 49  # a star per value, not all pairs
    groups = accounts.connected_components(spark, links).groupBy("component").count().collect()
    assert sorted(map(tuple, groups)) == [(0, 100), (500, 400)]


def test_no_file_keeps_an_erased_value(spark, sf01, scratch):
    out = f"{scratch}/erased"
    privacy.erase_deleted_drivers(spark, sf01, out)
    con = duck(sf01)
    left = ("SELECT driver_id FROM driver_changes GROUP BY driver_id HAVING arg_max(op, lsn) = 'D'")
    both = "(SELECT driver_id, full_name, email, phone FROM drivers UNION ALL SELECT driver_id, full_name, email, phone FROM driver_changes)"
    values = lambda cond: {v for row in con.execute(f"SELECT full_name, email, phone FROM {both} WHERE driver_id {cond} ({left})").fetchall() for v in row}
    erased = values("IN") - values("NOT IN")
    assert erased
    files = glob.glob(f"{out}/**/*.parquet", recursive=True)
    files = [f for f in files if os.path.isfile(f)]
    stored = {v for f in files for c in privacy.PERSONAL_COLUMNS for v in pq.ParquetFile(f).read([c])[c].to_pylist()}
    assert files and not erased & stored
    assert not any(v.encode() in open(f, "rb").read() for f in files for v in list(erased)[:20])

    again = privacy.erase_deleted_drivers(spark, out, f"{scratch}/again")
    log = spark.read.parquet(f"{out}/driver_changes.parquet")
    assert normalized(again.select(*log.columns).collect()) == normalized(log.collect())
    for job in (drivers.driver_history, drivers.merge_driver_changes):
        assert normalized(job(spark, out).collect()) == normalized(job(spark, sf01).collect())


def _requests(n, seed):
    """Made-up requests and acceptances around the limits of all waiting times."""
    rng, events = random.Random(seed), []
    for i in range(n):
        asked = rng.randrange(3000)
        received = asked + rng.choice([0, 1, 30, 31])
        events.append((f"r{i}", i % 40, "requested", asked, received))
        if rng.random() < 0.7:
            accepted = received + rng.choice([-61, -60, -5, 0, 3, 10, 11])
            events.append((f"a{i}", i % 40, "accepted", accepted, accepted))
    events += [(e, t, k, at, received + rng.choice([1, 20, 700])) for e, t, k, at, received in rng.sample(events, n // 4)]
    return events


def test_alerts_read_events_once_and_keep_to_both_limits(spark):
    at = lambda minutes: None if minutes is None else T0 + minutes * MINUTE
    rows = [("early", 1, "requested", 100), ("a1", 1, "accepted", 40),       # 60 minutes before: answered
            ("too early", 2, "requested", 100), ("a2", 2, "accepted", 39),
            ("late", 3, "requested", 100), ("a3", 3, "accepted", 110),       # 10 minutes after: answered
            ("too late", 4, "requested", 100), ("a4", 4, "accepted", 111),
            ("both", 5, "requested", 100), ("a5", 5, "accepted", 39), ("a6", 5, "accepted", 111),
            ("no trip", None, "requested", 100), ("a7", None, "accepted", 101),
            ("no time", 6, "requested", None), ("a8", 7, "accepted", None), ("untimed", 7, "requested", 100),
            ("no type", 8, None, 100), ("not due", 9, "requested", 190), ("due", 9, "requested", 189)]
    events = spark.createDataFrame([(e, t, k, at(m), at(m), 1) for e, t, k, m in rows],
                                   "event_id string, trip_id long, event_type string, event_ts timestamp, "
                                   "received_ts timestamp, zone_id long")
    due = unanswered.unanswered(events, None, at(200))
    assert sorted(r.event_id for r in due.collect()) == ["both", "due", "no trip", "too early", "too late", "untimed"]
    later = unanswered.unanswered(events, at(150), at(200))
    assert [r.event_id for r in later.collect()] == ["due"]
    plan = due._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1


def test_alerts_survive_stops(spark, scratch, monkeypatch):
    events = _requests(150, 3)
    first = {}
    for e in sorted(events, key=lambda e: e[4]):
        first.setdefault(e[0], e)
    end = max(e[4] for e in events)
    accepted = [(t, received) for _, t, kind, _, received in first.values() if kind == "accepted"]
    want = sorted((e, received + 10) for e, t, kind, asked, received in first.values()
                  if kind == "requested" and received <= asked + 30 and received + 10 < end
                  and not any(t == t2 and received - 60 <= a <= received + 10 for t2, a in accepted))
    frame = spark.createDataFrame([(e, t, kind, T0 + asked * MINUTE, T0 + received * MINUTE, 1)
                                   for e, t, kind, asked, received in events],
                                  "event_id string, trip_id long, event_type string, event_ts timestamp, "
                                  "received_ts timestamp, zone_id long")
    run = lambda: unanswered.run_alerts(spark, frame, scratch, rows_per_slice=70)
    real, calls = unanswered._write_batch, []

    def write_then_stop(*args):
        real(*args)
        calls.append(args)
        if len(calls) in (3, 6):  # between alerts and clock, and after both
            raise RuntimeError("stopped")
    monkeypatch.setattr(unanswered, "_write_batch", write_then_stop)
    for _ in range(2):
        with pytest.raises(Exception):
            run()
    for _ in range(2):
        got = [(r.event_id, (r.alert_ts.astimezone(dt.timezone.utc) - T0) // MINUTE) for r in run().collect()]
        assert sorted(got) == want and len(want) > 20
