"""Landing-file parsing, flagged CSV reads and partition-replacing writes."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.writes import read_partitioned, write_partitions
from tessera.plans.partners import parse_partner_lines
from tessera.sources.csv_ingest import read_csv_flagged

GOOD = ('{"ref":"A-1","trip_id":11,"partner":"p","pickup_zone":1,"dropoff_zone":2,'
        '"start":"2026-03-02T10:00:00-03:00","end":"2026-03-02T10:30:00Z","km":3,'
        '"amount":12.5,"currency":"BRL","pay":"card","promo":"x"}')


def test_partner_lines_reasons(spark):
    # Landing lines made up for the test, one per kind of damage.
    lines = [
        ("f", 1, "﻿" + GOOD + " \r"),
        ("f", 2, "   "),
        ("f", 3, GOOD[:40]),
        ("f", 4, "<html>502 Bad Gateway</html>"),
        ("f", 5, "[1, 2]"),
        ("f", 6, GOOD.replace('"trip_id":11,', "")),
        ("f", 7, GOOD.replace('"pay":"card"', '"pay":null')),
        ("f", 8, GOOD.replace('"amount":12.5', '"amount":"12,50"')),
        ("f", 9, GOOD.replace('"trip_id":11', '"trip_id":"11"')),
        ("f", 10, GOOD.replace("-03:00", "")),
        ("f", 11, GOOD.replace('"start":"2026-03-02T10:00:00-03:00"', '"start":"yesterday"')),
        ("f", 12, GOOD),
        ("f", 12, GOOD),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    out = parse_partner_lines(df).orderBy("line_no").collect()
    assert [r.error for r in out] == [None, "empty", "not_json", "not_json", "not_json",
                                      "missing_field", "missing_field", "bad_type", "bad_type",
                                      "bad_type", "bad_type", None, None]
    first = out[0]
    assert (first.trip_id, first.km, first.amount, first.pay) == (11, 3.0, 12.5, "card")
    assert first.start_ts.isoformat().startswith("2026-03-02T13:00:00")
    assert first.end_ts.isoformat().startswith("2026-03-02T10:30:00")
    assert all(r.trip_id is None and r.is_malformed for r in out[1:11])


def test_csv_flagged_keeps_bad_lines(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    # Made-up export lines: good, short, bad number, bad date, empty fields.
    with open(path, "w") as f:
        f.write("1,2,F,3.5,2024-01-01 00:00:00.000000,1-URGENT\n"
                "2,3,O\n"
                "3,x,F,1.0,2024-01-01 00:00:00.000000,2-HIGH\n"
                "6,7,F,1.0,2024-13-01 00:00:00.000000,2-HIGH\n"
                "5,,,,,\n")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType()),
                           T.StructField("c", T.StringType()), T.StructField("d", T.DoubleType()),
                           T.StructField("e", T.TimestampNTZType()),
                           T.StructField("f", T.StringType())])
    rows = {r.a: r for r in read_csv_flagged(spark, path, schema).collect()}
    assert len(rows) == 5
    assert rows[1].corrupt_record is None and rows[1].d == 3.5
    assert rows[2].corrupt_record == "2,3,O"
    assert rows[3].corrupt_record is not None and rows[6].corrupt_record is not None
    assert rows[5].corrupt_record is None and rows[5].b is None


def test_write_partitions_replaces_only_written_partitions(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.createDataFrame([(1, 2020), (2, 2021), (3, 2021), (4, None)], "id long, y int")
    write_partitions(df, path, ["y"])
    write_partitions(df.where("y = 2021"), path, ["y"])
    write_partitions(df.where("y = 2021"), path, ["y"])
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("y", T.IntegerType())])
    back = read_partitioned(spark, path, schema)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)
    # a rerun with changed rows replaces that partition only
    write_partitions(spark.createDataFrame([(9, 2021)], "id long, y int"), path, ["y"])
    assert sorted(r.id for r in read_partitioned(spark, path, schema).collect()) == [1, 4, 9]
    assert read_partitioned(spark, path, schema).where(F.col("y").isNull()).count() == 1


def test_partner_lines_must_be_one_object(spark):
    lines = [(GOOD, None), (GOOD + " " + GOOD, "not_json"), (GOOD + "]}", "not_json"), (GOOD + ",{}", "not_json"),
             (GOOD[:-1] + ',"promo":1,"promo":2}', None), (GOOD + "x}", "not_json"), ("[" + GOOD + "]", "not_json"),
             (GOOD.replace("Z\"", "+00\""), None), (GOOD.replace("Z\"", "-0300\""), None)]
    df = spark.createDataFrame([("a.jsonl", i, text) for i, (text, _) in enumerate(lines)],
                               "file_name string, line_no long, line string")
    assert [r.error for r in parse_partner_lines(df).orderBy("line_no").collect()] == [e for _, e in lines]


def test_partner_feed_sent_again_leaves_nothing_behind(spark, scratch):
    from tessera.plans.partners import ingest_partner_feed
    name = "landing/partner=p/dt=2026-03-02/batch-1.jsonl"

    def ingest(*texts):
        rows = [(name, i + 1, t) for i, t in enumerate(texts)]
        (spark.createDataFrame(rows, "file_name string, line_no long, line string")
         .write.mode("overwrite").parquet(f"{scratch}/data/partner_feed.parquet"))
        got = ingest_partner_feed(spark, f"{scratch}/data", f"{scratch}/out").collect()
        return sorted((r.line_no, r.error) for r in got)

    assert ingest(GOOD, "oops", "") == [(1, None), (2, "not_json"), (3, "empty")]
    assert ingest(GOOD, GOOD) == [(1, None), (2, None)]      # corrected: no bad line
    assert ingest("oops") == [(1, "not_json")]               # no good line


