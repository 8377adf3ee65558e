"""Each job against the DuckDB statement of what it returns, on the smallest
tables and on the copy with nulls, repeated rows and repeated keys."""

import datetime as dt
import os

import pytest

from helpers import assert_same, duck
from tessera.plans import (drivers, events, finance, orders, partners, privacy, trip_events, trips,
                           utilization, vehicles)
from tessera.streaming import jobs, unanswered

BATCH_JOBS = [
    (orders.revenue_by_region_year, orders.REVENUE_BY_REGION_YEAR_SQL),
    (orders.region_nation_year_rollup, orders.REGION_NATION_YEAR_ROLLUP_SQL),
    (orders.check_lineitem, orders.CHECK_LINEITEM_SQL),
    (orders.profile_customer, orders.PROFILE_CUSTOMER_SQL),
    (trips.profile_trips, trips.PROFILE_TRIPS_SQL),
    (orders.orders_by_year_write, orders.ORDERS_BY_YEAR_WRITE_SQL),
    (events.latest_event_per_user, events.LATEST_EVENT_PER_USER_SQL),
    (events.event_snapshot_diff, events.EVENT_SNAPSHOT_DIFF_SQL),
    (events.events_change_apply, events.EVENTS_CHANGE_APPLY_SQL),
    (events.event_type_history, events.EVENT_TYPE_HISTORY_SQL),
    (events.purchases_as_of_event_type, events.PURCHASES_AS_OF_EVENT_TYPE_SQL),
    (trips.latest_trip_report, trips.LATEST_TRIP_REPORT_SQL),
    (trips.load_trips_silver, trips.LOAD_TRIPS_SILVER_SQL),
    (trips.trips_quarantine, trips.TRIPS_QUARANTINE_SQL),
    (trips.check_trips, trips.CHECK_TRIPS_SQL),
    (trips.date_dimension, trips.DATE_DIMENSION_SQL),
    (trips.top_pickup_zones_per_city, trips.TOP_PICKUP_ZONES_PER_CITY_SQL),
    (trips.zone_daily_metrics, trips.ZONE_DAILY_METRICS_SQL),
    (trips.driver_daily_activity, trips.DRIVER_DAILY_ACTIVITY_SQL),
    (trips.zone_revenue_rollup, trips.ZONE_REVENUE_ROLLUP_SQL),
    (trips.orphan_trip_keys, trips.ORPHAN_TRIP_KEYS_SQL),
    (trips.write_trips_by_date, trips.WRITE_TRIPS_BY_DATE_SQL),
    (drivers.latest_driver_change, drivers.LATEST_DRIVER_CHANGE_SQL),
    (drivers.driver_history, drivers.DRIVER_HISTORY_SQL),
    (drivers.trips_with_driver_version, drivers.TRIPS_WITH_DRIVER_VERSION_SQL),
    (drivers.build_trip_fact, drivers.BUILD_TRIP_FACT_SQL),
    (vehicles.diff_vehicle_exports, vehicles.DIFF_VEHICLE_EXPORTS_SQL),
    (vehicles.vehicle_history, vehicles.VEHICLE_HISTORY_SQL),
    (vehicles.vehicle_plate_variants, vehicles.VEHICLE_PLATE_VARIANTS_SQL),
    (vehicles.vehicle_plate_conflicts, vehicles.VEHICLE_PLATE_CONFLICTS_SQL),
    (partners.ingest_partner_feed, partners.INGEST_PARTNER_FEED_SQL),
    (partners.partner_reconciliation, partners.PARTNER_RECONCILIATION_SQL),
    (partners.partner_feed_drift, partners.PARTNER_FEED_DRIFT_SQL),
    (partners.recover_partner_trips, partners.RECOVER_PARTNER_TRIPS_SQL),
    (trip_events.trip_lifecycle, trip_events.TRIP_LIFECYCLE_SQL),
    (trip_events.event_lateness_report, trip_events.EVENT_LATENESS_REPORT_SQL),
    (trips.driver_weekly_payouts, trips.DRIVER_WEEKLY_PAYOUTS_SQL),
    (trips.rider_weekly_cohorts, trips.RIDER_WEEKLY_COHORTS_SQL),
    (trip_events.zone_supply_demand_15m, trip_events.ZONE_SUPPLY_DEMAND_15M_SQL),
    (finance.revenue_restatements, finance.REVENUE_RESTATEMENTS_SQL),
    (utilization.driver_idle_gaps, utilization.DRIVER_IDLE_GAPS_SQL),
    (privacy.erase_deleted_drivers, privacy.ERASE_DELETED_DRIVERS_SQL),
    (unanswered.stream_unanswered_requests, unanswered.STREAM_UNANSWERED_REQUESTS_SQL),
]

SLOW_JOBS = [
    (trips.incremental_trips_load, trips.INCREMENTAL_TRIPS_LOAD_SQL),
    (drivers.merge_driver_changes, drivers.MERGE_DRIVER_CHANGES_SQL),
    (jobs.events_hourly_stream, jobs.EVENTS_HOURLY_STREAM_SQL),
    (jobs.stream_trip_events_dedupe, jobs.STREAM_TRIP_EVENTS_DEDUPE_SQL),
    (jobs.stream_trip_event_windows, jobs.STREAM_TRIP_EVENT_WINDOWS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job,sql", BATCH_JOBS, ids=[j.__name__ for j, _ in BATCH_JOBS])
def test_batch_job_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("job,sql", SLOW_JOBS, ids=[j.__name__ for j, _ in SLOW_JOBS])
def test_incremental_and_streaming_jobs_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_revenue_flagship_figures(spark, data_root):
    out = orders.revenue_by_region_year(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(out) == 35 and sum(r.line_count for r in out) == 60000
    africa = [r for r in out if r.region == "AFRICA" and r.order_year == 1995][0]
    assert round(africa.net_revenue, 4) == 90245938.6647


def _profile_sql(table, columns):
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, "
            f"count(DISTINCT {c}) AS distinct_count, CAST(min({c}) AS VARCHAR) AS min_value, "
            f"CAST(max({c}) AS VARCHAR) AS max_value FROM {table}")
    return " UNION ALL ".join(parts)


def test_profile_customer_matches_plain_aggregates(spark, folder):
    got = {r.column_name: tuple(r) for r in orders.profile_customer(spark, folder).collect()}
    con = duck(folder)
    cols = [d[0] for d in con.execute("SELECT * FROM customer LIMIT 0").description]
    want = {r[0]: r for r in con.execute(_profile_sql("customer", cols)).fetchall()}
    assert set(got) == set(cols)
    for c in cols:
        g, w = got[c], want[c]
        assert g[:3] == w[:3], c
        for a, b in zip(g[3:], w[3:]):
            if a is None or b is None:
                assert a is None and b is None
            else:
                try:
                    assert float(a) == float(b), c
                except ValueError:
                    assert a == b, c


def test_profile_trips_counts(spark, folder):
    got = {r.column_name: r for r in trips.profile_trips(spark, folder).collect()}
    con = duck(folder)
    assert len(got) == 17
    for c in ("trip_id", "driver_id", "payment_method", "fare", "notes"):
        n, nulls, distinct = con.execute(
            f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM trips").fetchone()
        assert (got[c].null_count, got[c].distinct_count) == (nulls, distinct)
    lo, hi = con.execute("SELECT min(requested_at), max(requested_at) FROM trips").fetchone()
    fmt = "%Y-%m-%d %H:%M:%S.%f"
    assert got["requested_at"].min_value == lo.astimezone(dt.timezone.utc).strftime(fmt)
    assert got["requested_at"].max_value == hi.astimezone(dt.timezone.utc).strftime(fmt)


def test_mask_driver_pii_laws(spark, folder):
    a = drivers.mask_driver_pii(spark, folder, secret="s1")
    b = drivers.mask_driver_pii(spark, folder, secret="s1")
    c = drivers.mask_driver_pii(spark, folder, secret="s2")
    ra, rb, rc = (sorted(x.collect()) for x in (a, b, c))
    assert ra == rb
    assert all(x.email_token != y.email_token for x, y in zip(ra, rc) if x.email_token)
    raw = {r.driver_id: r for r in
           spark.read.parquet(os.path.join(folder, "drivers.parquet")).collect()}
    by_email = {}
    for r in ra:
        src = raw[r.driver_id]
        email = (src.email or "").strip().lower()
        assert (r.email_token is None) == (email == "")
        if r.email_token:
            assert email not in r.email_token
            assert by_email.setdefault(email, r.email_token) == r.email_token
    tokens = [r.email_token for r in ra if r.email_token]
    assert len(set(tokens)) == len(by_email)


def test_silver_and_quarantine_partition_the_trips(spark, folder):
    silver = {r.trip_id for r in trips.clean_trips(spark, folder).select("trip_id").collect()}
    bad = {r.trip_id for r in trips.trips_quarantine(spark, folder).select("trip_id").collect()}
    every = {r.trip_id for r in spark.read.parquet(os.path.join(folder, "trips.parquet"))
             .select("trip_id").distinct().collect()}
    assert not silver & bad and silver | bad == every


def test_driver_merge_and_trip_load_resume_after_stop(spark, sf001, tmp_path):
    path = str(tmp_path / "d")
    drivers.merge_driver_changes(spark, sf001, out_path=path, until=dt.datetime(2026, 3, 9))
    for _ in range(2):  # the rest, and a rerun that changes nothing
        assert_same(drivers.merge_driver_changes(spark, sf001, out_path=path), sf001, drivers.MERGE_DRIVER_CHANGES_SQL)
    assert sorted(p for p in os.listdir(f"{path}/loads") if p[0] != ".") == ["load=1", "load=2"]
    path = str(tmp_path / "t")
    trips.incremental_trips_load(spark, sf001, out_path=path, max_batches=4)
    assert_same(trips.incremental_trips_load(spark, sf001, out_path=path), sf001, trips.INCREMENTAL_TRIPS_LOAD_SQL)


def test_masking_needs_a_key_and_plans_do_not_show_it(spark, folder, capsys):
    with pytest.raises(ValueError):
        drivers.mask_driver_pii(spark, folder)
    secret = "made up for this test"
    drivers.mask_driver_pii(spark, folder, secret=secret).explain(True)
    plan = capsys.readouterr().out.lower()
    assert "sha2" in plan
    for pad in (0x36, 0x5C):
        assert bytes(b ^ pad for b in secret.encode()).hex() not in plan


def _made_up_trips(spark, folder, fares):
    """A data folder with one zone and a completed trip per fare, one a day."""
    day = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    rows = [(i, 1, 1, 1, 1, 1, *[day + dt.timedelta(days=i)] * 3, 1.0, fare, 0.0, " CARD", "completed", "app",
             day + dt.timedelta(days=i), "note") for i, fare in enumerate(fares)]
    types = ["long"] * 6 + ["timestamp"] * 3 + ["double"] * 3 + ["string"] * 3 + ["timestamp", "string"]
    schema = ", ".join(f"{c} {t}" for c, t in zip(trips.TRIP_COLUMNS, types))
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/trips.parquet")
    spark.createDataFrame([(1,)], "zone_id long").write.mode("overwrite").parquet(f"{folder}/zones.parquet")


@pytest.mark.parametrize("dates", [None, [dt.date(2026, 3, 2), dt.date(2026, 3, 4)]])
def test_a_trip_that_becomes_invalid_moves_to_the_quarantine_alone(spark, tmp_path, dates):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    ids = lambda df: sorted(r.trip_id for r in df.select("trip_id").collect())
    _made_up_trips(spark, data, [5.0, 5.0, -1.0])
    assert ids(trips.load_trips_silver(spark, data, out)) == [0, 1]
    _made_up_trips(spark, data, [-5.0, -5.0, 1.0])
    silver, quarantine = trips.write_silver(spark, data, out, dates)
    read = lambda path, schema: ids(spark.read.schema(schema).parquet(path))
    # without dates all are replaced; with them, the second trip's date stays as it was
    assert read(silver, trips.silver_schema()) == ([2] if dates is None else [1, 2])
    assert read(quarantine, trips.QUARANTINE_SCHEMA) == ([0, 1] if dates is None else [0])


def _apply(old, new, diff, key):
    """Old rows minus deleted and updated keys, plus the new rows of inserted
    and updated keys."""
    changed = diff.select(key, "change")
    kept = old.join(changed, key, "left_anti").select(*old.columns)
    added = new.join(changed.where("change <> 'deleted'"), key, "left_semi").select(*old.columns)
    return kept.unionByName(added)


def test_event_snapshot_diff_applied_to_old_gives_new(spark, folder):
    ev = spark.read.parquet(os.path.join(folder, "events.parquet"))
    old = events._snapshot_before(ev, "2024-01-10 00:00:00")
    new = events._snapshot_before(ev, "2024-01-20 00:00:00")
    diff = events.event_snapshot_diff(spark, folder)
    assert sorted(_apply(old, new, diff, "user_id").collect()) == sorted(new.collect())


def test_vehicle_diff_applied_to_first_export_gives_last(spark, folder):
    from pyspark.sql import functions as F
    ex = spark.read.parquet(os.path.join(folder, "vehicle_exports.parquet"))
    first, last = ex.agg(F.min("export_date"), F.max("export_date")).first()
    cols = ["vehicle_id", *vehicles.COMPARED]
    old = ex.where(F.col("export_date") == first).select(*cols).dropDuplicates()
    new = ex.where(F.col("export_date") == last).select(*cols).dropDuplicates()
    diff = vehicles.diff_vehicle_exports(spark, folder)
    assert sorted(_apply(old, new, diff, "vehicle_id").collect()) == sorted(new.collect())
