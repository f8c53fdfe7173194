"""Only strictly valid JSON objects count as records."""

from __future__ import annotations

import pytest

from salesmart.operators.history import latest_per_code, load_stats
from salesmart.sources.envelope import classify_raw_orders, parsed_orders, with_parsed_orders
from salesmart.sources.snapshot import read_source

ORDER = '"code": 1, "customer": 2, "orderdate": "2024-01-31T23:59:00"'


@pytest.mark.parametrize("payload, valid", [
    ("{%s}" % ORDER, True),
    (" \n{%s} " % ORDER, True),
    # Deliberately broken or odd payloads.
    ("{%s} trailing" % ORDER, False),
    ("{%s}}" % ORDER, False),
    ("{%s}, {}" % ORDER, False),
    ("{%s" % ORDER, False),
    ("[{%s}]" % ORDER, False),
    ("{%s}" % ORDER.replace('"', "'"), False),
    ("{%s, %s}" % (ORDER, ORDER), False),  # which of the repeated keys holds?
    ("1", False), ("", False), (None, False),
])
def test_payload(spark, payload, valid):
    raw = spark.createDataFrame([("a", payload)], "_row_id string, _payload string").selectExpr("*", "current_timestamp() _emitted_at")
    row, reason = parsed_orders(raw).first(), classify_raw_orders(raw).first()["_reason"]
    assert (row["code"], row["customer"], row["orderdate"] is not None) == ((1, 2, True) if valid else (None, None, False))
    assert reason == (None if valid else "invalid_json")


def test_payloads_are_parsed_once(spark, small):
    raw = read_source(spark, small, "raw_tborders")
    for df in (latest_per_code(parsed_orders(raw)), classify_raw_orders(raw).where("_reason is null"),
               load_stats(with_parsed_orders(raw))):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
