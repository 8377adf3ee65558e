"""Operators on small frames built here, odd rows included."""

import datetime as dt
import decimal
import hashlib
import hmac
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import double_text
from tessera.functions.tokens import keyed_token
from tessera.operators.changes import apply_changes, diff_snapshots
from tessera.operators.history import BUCKET_MICROS, attach_as_of, build_history
from tessera.operators.latest import first_per_key, latest_per_key
from tessera.operators.quality import (count_violations, exact_repeat_rows, profile_columns,
                                       repeated_key_rows)
from tessera.operators.summaries import rollup_totals, top_k_per_group
from tessera.plans.vehicles import vehicle_plate_conflicts

T0 = dt.datetime(2024, 1, 1)


def ts(minutes):
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


def test_latest_per_key_nulls_ties_and_repeats(spark):
    df = spark.createDataFrame(
        [(1, ts(5), 10, "a"), (1, ts(5), 11, "b"), (1, None, 99, "c"),
         (2, None, 1, "x"), (2, ts(1), 1, "y"), (2, ts(1), 1, "y"),
         (None, ts(9), 5, "z")],
        "k long, t timestamp, id long, v string")
    got = {r.k: (r.id, r.v) for r in latest_per_key(df, ["k"], ["t", "id"]).collect()}
    assert got == {1: (11, "b"), 2: (1, "y")}
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["t", "id"]).collect()}
    assert first == {1: "c", 2: "x"}


@pytest.mark.parametrize("bucket", [BUCKET_MICROS, 60_000_000, 150_000_000])
def test_build_history_collapses_runs_and_closes(spark, bucket):
    # states of one key: a, a, b, delete, delete, b, then a null state twice
    rows = [(1, 1, "a", False), (1, 2, "a", False), (1, 3, "b", False), (1, 4, None, True),
            (1, 5, None, True), (1, 6, "b", False), (1, 7, None, False), (1, 8, None, False),
            (2, 1, "q", False)]
    df = spark.createDataFrame([(k, ts(m), v, d) for k, m, v, d in rows],
                               "k long, t timestamp, v string, is_delete boolean")
    h = build_history(df, ["k"], "t", ["t"], ["v"], closes=F.col("is_delete"),
                      bucket_micros=bucket)
    got = sorted(((r.k, r.valid_from), (r.v, r.valid_to, r.is_current)) for r in h.collect())
    assert got == [
        ((1, ts(1)), ("a", ts(3), False)),
        ((1, ts(3)), ("b", ts(4), False)),
        ((1, ts(6)), ("b", ts(7), False)),
        ((1, ts(7)), (None, None, True)),
        ((2, ts(1)), ("q", None, True)),
    ]


@pytest.mark.parametrize("bucket", [BUCKET_MICROS, 7 * 60_000_000, 60_000_000])
def test_attach_as_of_matches_brute_force(spark, bucket):
    rnd = random.Random(7)
    versions, facts = [], []
    for k in range(5):
        starts = sorted(rnd.sample(range(0, 200), 6))
        for i, s in enumerate(starts):
            end = starts[i + 1] if i + 1 < len(starts) else None
            if rnd.random() < 0.2 and end is not None:
                end = s + (end - s) // 2  # a gap, as a delete leaves
            versions.append((k, ts(s), ts(end) if end is not None else None, f"v{k}_{i}", i))
        for _ in range(20):
            facts.append((k, ts(rnd.randrange(-10, 220))))
    facts += [(None, ts(50)), (3, None), (99, ts(5))]  # null key, null time, unknown key
    vdf = spark.createDataFrame(versions, "k long, vf timestamp, vt timestamp, label string, n int")
    fdf = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(facts)],
                                "fid long, k long, t timestamp")
    got = {r.fid: r.label for r in
           attach_as_of(fdf, vdf, ["k"], "t", "vf", "vt", take=["label"], tie=["n"],
                        bucket_micros=bucket).collect()}
    for i, (k, t) in enumerate(facts):
        want = None
        for vk, vf, vt, label, n in versions:
            if k is not None and t is not None and vk == k and vf <= t and (vt is None or t < vt):
                want = label
        assert got[i] == want, (i, k, t)
    assert len(got) == len(facts)


def test_diff_then_apply_gives_new(spark):
    old = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "c", 3.0), (4, None, 4.0)],
                                "id long, s string, x double")
    new = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (4, None, 4.0), (5, "e", 5.0)],
                                "id long, s string, x double")
    d = diff_snapshots(old, new, ["id"], compare=["s", "x"])
    got = {r.id: (r.change, r.changed_columns) for r in d.collect()}
    assert got == {2: ("updated", ["x"]), 3: ("deleted", []), 5: ("inserted", [])}
    # Applying the changes (new rows for inserts and updates, deletes) to old gives new.
    changes = d.join(new, "id", "left").select("id", "s", "x", "change").withColumn("seq", F.lit(1))
    applied = apply_changes(old, changes, ["id"], ["seq"], F.col("change") == "deleted")
    assert sorted(applied.collect()) == sorted(new.collect())


def test_rollup_totals_levels_and_law(spark):
    df = spark.createDataFrame(
        [("r1", "n1", 2020, 1.25), ("r1", "n1", 2021, 2.5), ("r1", "n2", 2020, 1.0),
         ("r2", None, 2020, 4.0), ("r2", None, None, 0.25)],
        "region string, nation string, year int, amt double")
    out = rollup_totals(df, ["region", "nation", "year"],
                        {"total": F.col("amt").cast("decimal(12,2)")}, count_name="n")
    rows = out.collect()
    assert sorted({r.level for r in rows}) == [0, 1, 3, 7]
    grand = [r for r in rows if r.level == 7][0]
    assert float(grand.total) == 9.0 and grand.n == 5
    # a real null nation is level 0/1, never mistaken for a subtotal
    r2 = [r for r in rows if r.region == "r2" and r.level == 1]
    assert len(r2) == 1 and r2[0].nation is None and float(r2[0].total) == 4.25
    for r in rows:
        if r.level == 1:
            kids = [c for c in rows if c.level == 0 and c.region == r.region
                    and c.nation == r.nation]
            assert sum(c.total for c in kids) == r.total
            assert sum(c.n for c in kids) == r.n


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("c", 1, 5), ("c", 2, 5), ("c", 3, 9), ("d", 4, 1)],
                               "city string, zone long, trips long")
    top = top_k_per_group(df, ["city"], [F.col("trips").desc(), F.col("zone").asc()], 2)
    assert sorted((r.city, r.rank, r.zone) for r in top.collect()) == [
        ("c", 1, 3), ("c", 2, 1), ("d", 1, 4)]


def test_profile_columns_handles_all_null_and_types(spark):
    df = spark.createDataFrame([(1, None, " b", 2.5), (3, None, "A", None), (3, None, "a", 1e-5)],
                               "i long, n string, s string, d double")
    got = {r.column_name: tuple(r)[1:] for r in profile_columns(df).collect()}
    assert got["i"] == (0, 2, "1", "3")
    assert got["n"] == (3, 0, None, None)
    assert got["s"] == (0, 3, " b", "a")
    assert got["d"] == (1, 2, "0.00001", "2.5")


def test_count_violations_zero_rows_and_uniqueness(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 1)], "k long, v long")
    rules = {"v_null": F.col("v").isNull(), "never": F.lit(False)}
    extra = [repeated_key_rows(df, ["k"], "dup_k"), exact_repeat_rows(df, ["k"], "repeats")]
    got = {r.rule_name: r.violations for r in count_violations(df, rules, extra).collect()}
    assert got == {"v_null": 1, "never": 0, "dup_k": 2, "repeats": 1}


def test_keyed_token_is_hmac_sha256(spark):
    df = spark.createDataFrame([("alice",), (None,), ("bob",)], "v string")
    key = "k" * 70  # longer than a block, hashed first as HMAC requires
    out = df.select(keyed_token(F.col("v"), key, "name").alias("t"),
                    keyed_token(F.col("v"), "other", "name").alias("t2")).collect()
    want = hmac.new(key.encode(), b"name\x1falice", hashlib.sha256).hexdigest()
    assert out[0].t == want
    assert out[1].t is None
    assert out[0].t != out[2].t and out[0].t != out[0].t2


def _brute_history(rows):
    """Expected versions: rows are (key, minute, value, is_delete) in order."""
    out = []
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        open_v, prev = None, None  # prev: ("close",) or ("state", value)
        for _, m, v, d in rs:
            if d:
                if prev is not None and prev[0] == "state":
                    open_v[2] = m
                    out.append(tuple(open_v))
                    open_v = None
                prev = ("close",)
                continue
            if prev is None or prev[0] == "close" or prev[1] != v:
                if open_v is not None:
                    open_v[2] = m
                    out.append(tuple(open_v))
                open_v = [k, m, None, v]
            prev = ("state", v)
        if open_v is not None:
            out.append(tuple(open_v))
    return sorted(out, key=str)


@pytest.mark.parametrize("bucket", [BUCKET_MICROS, 5 * 60_000_000])
def test_build_history_matches_brute_force(spark, bucket):
    rnd = random.Random(11)
    rows = []
    for k in range(6):
        minutes = sorted(rnd.sample(range(0, 400), 30))
        for m in minutes:
            d = rnd.random() < 0.12
            rows.append((k, m, None if d else rnd.choice(["a", "b", None]), d))
    df = spark.createDataFrame([(k, ts(m), v, d) for k, m, v, d in rows],
                               "k long, t timestamp, v string, is_delete boolean")
    h = build_history(df, ["k"], "t", ["t"], ["v"], closes=F.col("is_delete"),
                      bucket_micros=bucket)
    got = sorted(((r.k, r.valid_from, r.valid_to, r.v) for r in h.collect()), key=str)
    want = [(k, ts(a), ts(b), v) for k, a, b, v in _brute_history(rows)]
    assert got == sorted(want, key=str)


def test_utc_reading_and_formatting_ignore_session_zone(spark):
    from tessera.functions.columns import to_utc_instant, utc_date, value_text
    from pyspark.sql import types as T
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.sql("SELECT timestamp_ntz'2024-01-01 23:30:00' AS t")
        row = df.select(to_utc_instant("t").alias("i")).select(
            F.unix_micros("i").alias("us"), utc_date("i").alias("d"),
            value_text(F.col("i"), T.TimestampType()).alias("txt")).first()
        assert row.us == int(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp()) * 10**6
        assert row.d == dt.date(2024, 1, 1)
        assert row.txt == "2024-01-01 23:30:00.000000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hot_key_spreads_over_window_partitions(spark):
    # One key holds most facts over 30 days; its window work must not land in one task.
    facts = [(i, 1 if i % 4 else 2 + i % 7, ts(60 * (i % 720))) for i in range(4000)]
    versions = [(k, ts(0), None, f"v{k}", 0) for k in range(1, 9)]
    fdf = spark.createDataFrame(facts, "fid long, k long, t timestamp")
    vdf = spark.createDataFrame(versions, "k long, vf timestamp, vt timestamp, label string, n int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = attach_as_of(fdf, vdf, ["k"], "t", "vf", "vt", take=["label"], tie=["n"])
        spread = (out.where("k = 1").select(F.spark_partition_id().alias("p")).distinct().count())
        assert spread > 1
        assert out.where("k = 1 AND label = 'v1'").count() == 3000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_plates_conflict_across_registers_however_written(spark, tmp_path):
    # made up for the test
    own = [("2024-01-01", "ab-12", 1), ("2024-01-01", "AB 12", 1), ("2024-01-01", "- -", 3),
           ("2024-01-01", "-", 4), ("2024-01-02", "CD34", 1), ("2024-01-03", "CD34", 2), ("2024-01-03", None, 5)]
    partners = [("2024-01-01", "AB12", 9), ("2024-01-02", "AB12", 9)]
    for name, rows in {"vehicle_exports": own, "partner_vehicle_exports": partners}.items():
        (spark.createDataFrame(rows, "export_date string, plate string, vehicle_id long")
         .write.parquet(str(tmp_path / f"{name}.parquet")))
    found = vehicle_plate_conflicts(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("2024-01-01", "AB12", [1, 9])]


def test_doubles_of_every_size_in_plain_digits(spark):
    rng = random.Random(7)
    values = [0.0, -0.5, 1e7, 123456789.5, 0.0012345678901234567, 1e-5, -1.5e-300, 1e22, 2.5e300, 1.7e19]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-30, 30) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "v double")
    got = [r.t for r in df.select(double_text("v").alias("t")).collect()]
    for value, text in zip(values, got):
        plain = format(decimal.Decimal(repr(value)), "f")
        assert text == (plain if "." in plain else plain + ".0")
    assert got[-2:] == [None, "NaN"]
