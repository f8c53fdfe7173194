"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from .storage import documents

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match of the split pattern runs from a visible character into white space,
# and what follows such a place does not depend on what precedes it.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \n]")

# White space as the split pattern sees it.  Its matcher overflows on very long runs.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_BLANK = re.compile(f"(?<![{_BLANK}])[{_BLANK}]{{1000,}}+")


@lru_cache(maxsize=4)
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank on each line), loaded once per process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int = 100_000) -> Iterator[str]:
    """Cut a text into parts of at least ``size`` characters whose tokens, in a row, are those of the text."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def _between_long_blanks(text: str) -> Iterator[tuple[str, str]]:
    """Pieces of text, each with the long match of white space that follows it.

    Before a visible character, the split pattern leaves the last blank of a
    run to the next match.
    """
    start = 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        yield text[start:run.start()], text[run.start():end]
        start = end
    yield text[start:] if start else text, ""


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids as little-endian unsigned 32-bit integers, for texts and runs of white space of any length."""
    parts = []
    for visible, blank in _between_long_blanks(text):
        parts += [np.array(encoding.encode_ordinary(part), dtype="<u4") for part in safe_parts(visible)]
        if blank:
            parts.append(np.array(encoding._encode_single_piece(blank), dtype="<u4"))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def decode(encoding: tiktoken.Encoding, ids: np.ndarray) -> bytes:
    return encoding.decode_bytes(ids.tolist())


def _small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker never holds the results of a large one."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit) of every document.

    An empty text has no ids.  Repeated rows are encoded once each.
    """

    def run(batches):
        encoding = load_encoding(rank_file)
        for batch in _small(batches):
            ids = [encode(encoding, text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, ids), pa.int64()), pa.array((x.tobytes() for x in ids), pa.binary())],
                names=["doc_id", "n_tokens", "ids"])

    return documents(docs, id_col, text_col).mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the raw bytes of each row's ``ids``, which need not be valid UTF-8."""

    def run(batches):
        encoding = load_encoding(rank_file)
        for batch in _small(batches):
            texts = (decode(encoding, np.frombuffer(ids.as_buffer(), "<u4")) for ids in batch["ids"])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))
