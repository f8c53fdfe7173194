"""JSON record and fingerprint expressions.

Rows are written to JSON with every field present (NULL as ``null``), times
with all six fractional digits in UTC, and decimals as exact numbers, so that
parsing the text with the source schema gives the row back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timefields import JSON_NTZ_FORMAT, JSON_TIME_FORMAT

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": JSON_TIME_FORMAT,
    "timestampNTZFormat": JSON_NTZ_FORMAT,
    "timeZone": "UTC",
}


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def row_json(*cols: str) -> Column:
    """The named columns as one JSON object, keys in the given order."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_WRITE_OPTIONS)


def text_hash(text: Column | str) -> Column:
    """The first 128 bits of a text's SHA-256, as hex.

    That tells any number of stored rows apart, and random digits are what
    compresses least in a stored table.
    """
    return F.left(F.sha2(_c(text), 256), F.lit(32))


def row_hash(*cols: str) -> Column:
    """Hash of the columns' JSON form.

    Equal exactly when all columns are equal: NULL is written as ``null``
    and text as a quoted string, so NULL, '' and 'null' all differ.  The value
    depends only on the row, not on its partition or the run.
    """
    return text_hash(row_json(*cols))


_LAST = "end of record"


def is_json_object(text: Column | str) -> Column:
    """True when the text is one valid JSON object, strictly: no single quotes, nothing after it.

    An object that repeats a key does not say which value holds, so it is not valid either.
    """
    text = _c(text)
    # The parser ignores what follows a value.  In a list with a last element
    # of its own, anything after the object would come before or replace that.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_LAST}"]')))
    whole = F.try_variant_get(listed, "$[1]", "string") == F.lit(_LAST)
    return F.coalesce(F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & whole, F.lit(False))
