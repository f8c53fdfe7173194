"""Column expressions shared by the jobs; all are built-in Spark functions."""

from .numeric import (
    as_double,
    growth_pct,
    line_revenue,
    money_sum,
    ratio,
    round2,
    share_pct,
    zero_money,
)
from .records import JSON_WRITE_OPTIONS, is_json_object, row_hash, row_json, text_hash
from .timefields import (
    epoch,
    is_order_time_text,
    parse_local_time,
    parse_utc_time,
    period_text,
    utc_date,
    utc_month,
    utc_year,
    whole_seconds,
)

__all__ = [
    "JSON_WRITE_OPTIONS",
    "as_double",
    "epoch",
    "growth_pct",
    "is_json_object",
    "is_order_time_text",
    "line_revenue",
    "money_sum",
    "parse_local_time",
    "parse_utc_time",
    "period_text",
    "ratio",
    "round2",
    "row_hash",
    "row_json",
    "text_hash",
    "share_pct",
    "utc_date",
    "utc_month",
    "utc_year",
    "whole_seconds",
    "zero_money",
]
