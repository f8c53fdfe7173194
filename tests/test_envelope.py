"""Raw envelopes and normalization: lossless round trip and JSON rules."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

import pytest

from salesmart.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from salesmart.sources import normalize, normalize_orders, read_source, to_raw
from salesmart.sources.envelope import classify_raw_orders

T0 = datetime(2027, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_raw_then_normalize_returns_the_source(spark, odd, name):
    src = read_source(spark, odd, name)
    raw = to_raw(src, T0).cache()
    back = normalize(raw, SOURCE_SCHEMAS[name], T0).select(*src.columns)
    assert raw.select("_row_id").distinct().count() == src.count()
    assert back.exceptAll(src).count() == 0
    assert src.exceptAll(back).count() == 0
    generic = normalize(raw, SOURCE_SCHEMAS[name], T0).select("_row_id", "_row_hash")
    canonical = normalize(raw, SOURCE_SCHEMAS[name], T0, canonical=True).select("_row_id", "_row_hash")
    assert generic.exceptAll(canonical).count() == 0
    raw.unpersist()


def test_row_ids_are_new_uuids_that_take_little_room(spark, tmp_path):
    rows = 20_000
    raw = to_raw(spark.range(0, rows, 1, 4), T0)
    first, second = ({r._row_id for r in df.collect()} for df in (raw, to_raw(spark.range(rows), T0)))
    assert len(first | second) == 2 * rows
    assert all(str(uuid.UUID(i)) == i and uuid.UUID(i).version == 8 for i in first)
    raw.select("_row_id").write.parquet(f"{tmp_path}/ids", compression="zstd")
    assert sum(f.stat().st_size for f in (tmp_path / "ids").glob("*.parquet")) < 4 * rows


def test_payload_keeps_nulls_case_and_microseconds(spark):
    df = spark.createDataFrame(
        [(7, None, datetime(2001, 2, 3, 4, 5, 6, 789012))], "code bigint, Name string, BirthDate timestamp_ntz"
    )
    payload = json.loads(to_raw(df, T0).first()._payload)
    assert payload == {"code": 7, "Name": None, "BirthDate": "2001-02-03T04:05:06.789012"}


def test_normalize_order_records(spark):
    # Made-up payloads, including broken and oddly keyed ones.
    rows = [
        ("a", '{"code": 1, "customer": 2, "orderdate": "2024-01-31T23:59:00"}'),
        ("b", '{"code": 1, "orderdate": "2024-01-31T23:59:00.000000"}'),
        ("c", '{"code": 1, "customer": null, "orderdate": "2024-01-31T23:59:00Z", "x": 5}'),
        ("d", '{"Code": 1, "customer": 2, "orderdate": "2024-01-31T23:59:00"}'),
        ("e", '{"code": 9785, '),
        ("f", '[1, 2]'),
    ]
    raw = spark.createDataFrame([(i, p, T0) for i, p in rows], "_row_id string, _payload string, _emitted_at timestamp")
    out = {r._row_id: r for r in normalize_orders(raw, T0).collect()}
    assert (out["a"].code, out["a"].customer) == (1, 2)
    assert out["a"].orderdate == out["b"].orderdate == out["c"].orderdate
    assert out["b"].customer is None and out["c"].customer is None
    assert out["d"].code is None and out["d"].customer == 2
    for bad in ("e", "f"):
        assert (out[bad].code, out[bad].customer, out[bad].orderdate) == (None, None, None)
    assert out["a"]._row_hash != out["b"]._row_hash
    assert out["b"]._row_hash == out["c"]._row_hash
    reasons = {r._row_id: r._reason for r in classify_raw_orders(raw).collect()}
    assert reasons == {"a": None, "b": None, "c": None, "d": "missing_code", "e": "invalid_json",
                       "f": "invalid_json"}
