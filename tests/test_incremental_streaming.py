"""Incremental loads with a saved mark, and streaming de-duplication."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import incremental
from tessera.operators.incremental import last_commit, run_incremental, run_incremental_partitioned
from tessera.operators.latest import latest_per_key
from tessera.streaming import dedupe, jobs

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _reports(spark):
    rows = []
    for i in range(40):
        arrived = T0 + dt.timedelta(hours=7 * i)
        rows.append((i % 9, float(i), arrived))
    rows.append((3, 100.0, T0 + dt.timedelta(days=2)))       # exactly midnight
    rows.append((3, 100.0, T0 + dt.timedelta(days=2)))       # its exact repeat
    return spark.createDataFrame(rows, "k long, v double, received timestamp")


def _merge(snapshot, batch):
    return latest_per_key(snapshot.unionByName(batch), ["k"], ["received", "v"])


def test_snapshots_in_two_runs_equal_one_run(spark, scratch):
    src = _reports(spark)
    want = sorted(_merge(src.limit(0), src).collect())
    target = os.path.join(scratch, "target")
    first = run_incremental(spark, src, "received", target, _merge, src.limit(0),
                            until=dt.datetime(2024, 3, 4))
    assert 0 < first.agg(F.max("received")).first()[0].timestamp() <= dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc).timestamp()
    version, mark = last_commit(spark, target)
    assert version == 1 and mark <= "2024-03-04T00:00:00.000000Z"
    got = run_incremental(spark, src, "received", target, _merge, src.limit(0))
    assert sorted(got.collect()) == want and last_commit(spark, target)[0] == 2
    # a rerun after everything is committed changes nothing
    again = run_incremental(spark, src, "received", target, _merge, src.limit(0))
    assert sorted(again.collect()) == want and last_commit(spark, target)[0] == 2


def test_a_batch_stopped_before_its_mark_loses_nothing(spark, scratch, monkeypatch):
    src = _reports(spark)
    want = sorted(_merge(src.limit(0), src).collect())
    target, part = os.path.join(scratch, "target"), F.col("k") % 3
    run_incremental_partitioned(spark, src, "received", target, part, _merge, max_batches=3)
    before = sorted(run_incremental_partitioned(spark, src, "received", target, part, _merge, max_batches=0).collect())

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as m:
        m.setattr(incremental, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            run_incremental_partitioned(spark, src, "received", target, part, _merge)
    assert last_commit(spark, target)[0] == 3
    unchanged = run_incremental_partitioned(spark, src, "received", target, part, _merge, max_batches=0)
    assert sorted(unchanged.collect()) == before
    got = run_incremental_partitioned(spark, src, "received", target, part, _merge)
    assert sorted(got.collect()) == want
    again = run_incremental_partitioned(spark, src, "received", target, part, _merge)
    assert sorted(again.collect()) == want


def _brute_dedupe(rows, delay):
    kept, last = [], {}
    for r in sorted(rows, key=lambda r: (r[1] is None, r[1] or T0)):
        key, t = r[0], r[1]
        if key is None or t is None:
            kept.append(r)
            continue
        if key not in last or (t - last[key]).total_seconds() > delay:
            kept.append(r)
            last[key] = t
    return kept


def _stop_after(monkeypatch, module, name, calls):
    """Make a function fail once it was called so many times."""
    real, left = getattr(module, name), [calls]

    def stopping(*args, **kwargs):
        if left[0] == 0:
            raise RuntimeError("stopped")
        left[0] -= 1
        return real(*args, **kwargs)
    monkeypatch.setattr(module, name, stopping)


def _user_events(spark):
    rows = []
    for i in range(60):
        base = T0 + dt.timedelta(minutes=37 * i)
        rows.append((i % 13, base, f"r{i}"))
        for every, later in ((3, 30), (5, 180), (7, 61)):
            if i % every == 0:
                rows.append((i % 13, base + dt.timedelta(minutes=later), f"r{i}+{later}m"))
    rows += [(None, T0, "nokey"), (None, T0, "nokey2"), (4, None, "notime")]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp, props string")
    return rows, df.select("event_id", F.col("ts").cast("timestamp_ntz").alias("ts"), F.lit(1).cast("long").alias("user_id"),
                           F.lit("view").alias("event_type"), F.lit(0.5).alias("value"), "props")


def test_dedupe_equals_brute_force_after_a_stop_and_a_rerun(spark, scratch, monkeypatch):
    rows, events = _user_events(spark)
    want = sorted(r[2] for r in _brute_dedupe(rows, 3600))
    run = lambda: jobs.dedupe_event_stream(spark, events, 3600, work=scratch, rows_per_slice=20)
    with monkeypatch.context() as m:
        _stop_after(m, jobs, "dedupe_into", 2)
        with pytest.raises(RuntimeError):
            run()
    for _ in range(2):
        assert sorted(r.props for r in run().collect()) == want


def test_dedupe_of_batches_with_equal_times_chains_and_nulls(spark, scratch):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    first = [("a", at(0), None), ("a", at(0), "x"), ("a", at(0), "x"),   # equal in key and time: the greatest row
             ("b", at(0), "b0"), ("b", at(50), "b50"), ("b", at(100), "b100"),  # 100 is too long after the kept 0
             ("c", at(60), "c60"), ("", at(5), "empty"), (None, at(1), "n"), (None, at(1), "n"), ("a", None, "t")]
    second = [("b", at(160), "b160"), ("b", at(161), "b161"), ("c", at(120), "c120"), ("d", at(125), None), (None, None, None)]
    for batch_id, rows in enumerate([first, second, []]):
        batch = spark.createDataFrame(rows, "event_id string, ts timestamp, v string")
        for _ in range(2):  # the second time as after a stop
            dedupe.dedupe_batch(batch, batch_id, scratch, "event_id", "ts", 3600)
    got = dedupe.read_kept(spark, scratch, batch.schema).collect()
    assert sorted((r.batch_id, str(r.v)) for r in got) == [
        (0, "b0"), (0, "b100"), (0, "c60"), (0, "empty"), (0, "n"), (0, "n"), (0, "t"), (0, "x"),
        (1, "None"), (1, "None"), (1, "b161")]


def test_dedupe_shuffles_whole_rows_once(spark):
    rows = spark.range(9).selectExpr("string(id) event_id", "timestamp_seconds(id) ts", "string(id) payload")
    kept = dedupe.without_repeats(rows, None, "event_id", "ts", 60)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 3  # the rows, their keys and times, and the repeats
    assert "__row" in plan and "__o0" not in plan  # a row is not its own ordering column as well


def _hours_by_hand(rows):
    """Lateness row by row: the greatest ts among rows with a smaller id."""
    hour, two = dt.timedelta(hours=1), dt.timedelta(hours=2)
    counts = {}
    for event_id, ts, kind, value in rows:
        if ts is None:
            continue
        seen = max((t for i, t, *_ in rows if t and None not in (i, event_id) and i < event_id), default=None)
        start = ts.replace(minute=0, second=0, microsecond=0)
        if seen is None or start + hour > seen - two:
            n, total = counts.get((start, kind), (0, 0.0))
            counts[start, kind] = n + 1, total + value
    end = max(t for _, t, *_ in rows if t) - two
    return sorted((start, kind, n, total) for (start, kind), (n, total) in counts.items() if start + hour <= end)


def test_hours_leave_out_rows_late_within_a_batch_however_it_is_cut(spark, scratch, monkeypatch):
    rng = random.Random(1)
    rows = [(i, T0 + dt.timedelta(minutes=11 * i - rng.choice([0, 0, 0, 100, 260])), rng.choice(["click", "view"]), 0.25)
            for i in range(150)] + [(7, T0 + dt.timedelta(hours=9), "view", 0.5), (None, T0, "view", 1.0), (8, None, "view", 1.0)]
    events = spark.createDataFrame(rows, "event_id long, t timestamp, event_type string, value double").select(
        "event_id", F.col("t").cast("timestamp_ntz").alias("ts"), "event_type", "value")
    want = _hours_by_hand(rows)
    got = lambda df: sorted((r.window_start.astimezone(dt.timezone.utc), r.event_type, r.events, r.value_sum) for r in df.collect())
    assert got(jobs.hourly_counts(spark, events, f"{scratch}/one")) == want
    cut = lambda: jobs.hourly_counts(spark, events, f"{scratch}/cut", rows_per_slice=40)
    with monkeypatch.context() as m:
        _stop_after(m, jobs, "replayed_stream", 2)
        with pytest.raises(RuntimeError):
            cut()
    assert got(cut()) == want and got(cut()) == want


def _trip_events(spark):
    rows = []
    for i in range(120):
        at = T0 + dt.timedelta(minutes=4 * i)
        late = dt.timedelta(minutes=50) if i % 17 == 0 else dt.timedelta(seconds=5)
        rows.append((f"e{i}", i // 4, "requested" if i % 2 else "accepted", at, at + late,
                     None if i % 5 == 0 else 100 + i % 3, i % 3, 0.0, 0.0, "{}"))
    # one device clock runs a day ahead, and one event is delivered twice
    rows.append(("ahead", 1, "accepted", T0 + dt.timedelta(days=1), T0, 100, 1, 0.0, 0.0, "{}"))
    rows.append((*rows[5][:4], rows[5][4] + dt.timedelta(hours=2), *rows[5][5:]))
    return rows, spark.createDataFrame(rows, "event_id string, trip_id long, event_type string, event_ts timestamp, "
                                             "received_ts timestamp, driver_id long, zone_id long, lat double, "
                                             "lon double, payload string")


def test_zone_windows_survive_a_clock_ahead_and_a_replayed_batch(spark, scratch, monkeypatch):
    rows, events = _trip_events(spark)
    want = {}
    for r in rows[:-1]:
        start = r[3] - dt.timedelta(minutes=r[3].minute % 15)
        if r[4] <= start + dt.timedelta(minutes=45):
            n, drivers = want.get((start, r[6], r[2]), (0, frozenset()))
            want[start, r[6], r[2]] = n + 1, drivers | ({r[5]} - {None})
    want = {k: (n, len(d)) for k, (n, d) in want.items()}

    def got():
        return {(r.window_start.astimezone(dt.timezone.utc), r.zone_id, r.event_type): (r.events, r.drivers)
                for r in jobs.zone_windows(spark, f"{scratch}/windows").collect()}
    run = lambda: jobs.run_trip_events(spark, events, scratch, windows=True, rows_per_slice=50)
    # stopped after the kept rows and the counts were written, before the batch is committed
    real = jobs.count_zone_windows

    def count_then_stop(*args):
        real(*args)
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(jobs, "count_zone_windows", count_then_stop)
        with pytest.raises(Exception):
            run()
    run()
    assert got() == want
    run()
    assert got() == want


def test_zone_windows_shuffle_the_counts_once(spark, scratch):
    row = (T0, T0 + dt.timedelta(minutes=15), 1, "accepted")
    counts = [[(*row, 7, 2), (*row, 8, 1), (*row, None, 1)], [(*row, 7, 3), (*row[:2], None, None, None, 4)]]
    for batch_id, rows in enumerate(counts):
        jobs._write_batch(spark.createDataFrame(rows, jobs._ZONE_COUNTS), scratch, batch_id)
    windows = jobs.zone_windows(spark, scratch)
    assert windows._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((str(r.zone_id), r.events, r.drivers) for r in windows.collect()) == [("1", 7, 2), ("None", 4, 0)]
