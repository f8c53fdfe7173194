"""Column expressions: rounding, UTC calendar fields, time parsing, hashing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from salesmart.functions import (
    is_order_time_text,
    parse_utc_time,
    ratio,
    round2,
    row_hash,
    utc_date,
    whole_seconds,
)


def test_round2_ties_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got == [0.12, 0.14, 2.5, -0.12]


def test_ratio_with_zero_divisor_is_null(spark):
    df = spark.createDataFrame([(1, 0), (1, 3), (None, 2)], "a int, b int")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [None, 0.33, None]


def test_utc_calendar_ignores_session_zone(spark):
    # Session zone is America/Sao_Paulo; 01:30 UTC there is still the previous day.
    ts = datetime(2024, 3, 1, 1, 30, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    r = df.select(utc_date("t").alias("d"), F.unix_seconds(whole_seconds("t")).alias("s")).first()
    assert r.d.isoformat() == "2024-03-01"
    assert r.s == int(ts.timestamp())


def test_three_time_forms_are_one_instant(spark):
    texts = ["2024-01-31T23:59:00", "2024-01-31T23:59:00.000000", "2024-01-31T23:59:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    secs = {r[0] for r in df.select(F.unix_seconds(parse_utc_time("t"))).collect()}
    assert secs == {int(datetime(2024, 1, 31, 23, 59, tzinfo=timezone.utc).timestamp())}


def test_bad_time_text(spark):
    texts = ["2024-02-30T00:00:00", "2024-01-31 23:59:00", "yesterday", "2024-01-31T23:59:00.123", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_order_time_text("t")).collect()]
    assert got == [False, False, False, False, False]


def test_row_hash_separates_null_empty_and_text_null(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (1, "null"), (1, None), (1, "Null")], "a int, b string")
    hashes = [r[0] for r in df.select(row_hash("a", "b")).collect()]
    assert hashes[0] == hashes[3]
    assert len({hashes[0], hashes[1], hashes[2], hashes[4]}) == 4
    assert {len(h) for h in hashes} == {32}  # every stored row has one
