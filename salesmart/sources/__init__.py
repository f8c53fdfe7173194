"""Source snapshots, raw envelopes, bronze normalization and cursor extracts."""

from .envelope import (
    classify_raw_orders,
    normalize,
    normalize_orders,
    parsed_orders,
    to_raw,
    with_fingerprint,
)
from .snapshot import conform, read_jdbc_source, read_source, read_sources, source_path

__all__ = [
    "classify_raw_orders",
    "conform",
    "normalize",
    "normalize_orders",
    "parsed_orders",
    "read_jdbc_source",
    "read_source",
    "read_sources",
    "source_path",
    "to_raw",
    "with_fingerprint",
]
