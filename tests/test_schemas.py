"""Every silver table, mart and check report has its declared columns and types."""

from __future__ import annotations

import pytest

from salesmart import jobs
from salesmart.operators import quality as Q
from salesmart.schemas import CHECK_REPORT, GOLD_SCHEMAS, SILVER_SCHEMAS


def _shape(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


@pytest.mark.parametrize("name", sorted(SILVER_SCHEMAS))
def test_silver_schema(spark, small, name):
    assert _shape(jobs.silver_in_memory(spark, small)[name].schema) == _shape(SILVER_SCHEMAS[name])


@pytest.mark.parametrize("name", sorted(GOLD_SCHEMAS))
def test_gold_schema(spark, small, name):
    assert _shape(jobs.gold_in_memory(spark, small)[name].schema) == _shape(GOLD_SCHEMAS[name])


def test_check_report_schema(spark, small):
    report = Q.quality_silver(jobs.silver_in_memory(spark, small))
    assert _shape(report.schema) == _shape(CHECK_REPORT)


def test_normalized_bronze_is_source_plus_load_metadata(spark, small):
    from salesmart.schemas import BRONZE_META, SOURCE_SCHEMAS
    from salesmart.sources import normalize, read_source, to_raw

    for name, schema in SOURCE_SCHEMAS.items():
        raw = to_raw(read_source(spark, small, name), jobs.EMITTED_AT)
        got = normalize(raw, schema, jobs.NORMALIZED_AT).schema
        assert _shape(got) == _shape(schema) + _shape(BRONZE_META)
