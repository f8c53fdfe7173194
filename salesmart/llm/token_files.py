"""Token ids in binary shards with constant-time access by document id.

A folder of token files holds, for each shard,

``<name>.ids``
    the ids of its documents in ascending document id order, back to back, as
    little-endian unsigned integers of ``width`` bytes;
``<name>.index``
    an ``npz`` archive: a minimal perfect hash over the document ids
    (``sizes``, ``bits``), at each hash number the document's ``fingerprint``
    and its ``entry`` in the shard, and ``ends``, where each entry's ids end;
``<name>.keys``
    the document ids in the same order, for reading everything in turn.

and ``manifest``, a small Parquet table with a row for each shard.  A task
writes under a name of its own and only the manifest makes a shard count, so a
task that is lost or runs twice leaves nothing that readers see.
"""

from __future__ import annotations

import io
import re
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.plans.files import Files

from .perfect_hash import PerfectHash, mix
from .storage import documents

_PIECE = 1 << 22
_CACHED_WORDS = 1_500_000
# Lower-case letters that every Unicode normal form leaves alone, then ASCII punctuation.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class WordEncoder(dict):
    """Encodes texts with a lower-casing word BPE, whose tokens never cross white space.

    Each word between ASCII white space is encoded once and remembered, which
    gives the ids that the tokenizer gives for the whole text, many times
    faster.  Plain words go straight to the tokenizer's BPE model, anything
    else through all of its steps.  At most 1.5 million words are held.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._letters = str.maketrans({c: split(c)[0][0] for c in map(chr, range(256)) if _PLAIN.fullmatch(c)})
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._type = np.dtype(f"<u{self.width}")

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = _PLAIN.fullmatch(text)
        if plain is None:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        elif plain[2]:
            ids = None
        else:
            ids = [token.id for token in self._model.tokenize(text.translate(self._letters))]
        found = self[plain[1].encode()] + self[plain[2].encode()] if ids is None else np.array(ids, self._type).tobytes()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if len(self) > _CACHED_WORDS:
            self.clear()
        data = text.encode()
        if b"<|" not in data:  # the names of special tokens are the only text in which case matters
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every document, append ``end_id``, and write the shards; returns the manifest.

    ``folder`` must be one that all executors reach.  Shards cover ascending
    ranges of ids.  Documents without an id come first and can be read in turn
    only.  Of documents that share an id, all are written, and the index leads
    to the first.  An empty text has ``end_id`` alone.
    """

    folder = Files(docs.sparkSession).full_path(folder)

    def write(batches):
        encoder = _encoder(tokenizer_file)
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        shard, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        store, path = _open(folder)
        keys, sizes = [], []
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                keys.append(batch["doc_id"])
                for text in batch["text"]:
                    ids = encoder.encode(text.as_py()) + end
                    sizes.append(len(ids) // encoder.width)
                    out.write(ids)
        if not sizes:
            store.delete_file(f"{path}/{name}.ids")
            return
        keys = pa.chunked_array(keys)
        nulls, keys = keys.null_count, keys.drop_null().to_numpy()
        ends = np.cumsum(sizes)
        distinct, entry = np.unique(keys, return_index=True)
        table = PerfectHash.build(distinct)
        at = table(distinct)
        fingerprint, entries = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
        fingerprint[at], entries[at] = mix(distinct, 0).astype(np.uint32), entry + nulls
        packed = io.BytesIO()
        np.savez(packed, sizes=table.sizes, bits=table.bits, fingerprint=fingerprint, entry=entries, ends=ends)
        for suffix, data in (("index", packed.getvalue()), ("keys", keys.astype("<i8").tobytes())):
            with store.open_output_stream(f"{path}/{name}.{suffix}") as out:
                out.write(data)
        first, last = (int(keys[0]), int(keys[-1])) if len(keys) else (None, None)
        yield pa.RecordBatch.from_pylist([{
            "name": name, "shard": shard, "documents": len(ends), "tokens": int(ends[-1]), "width": encoder.width,
            "nulls": nulls, "first_id": first, "last_id": last}], schema=_SHARD)

    rows = documents(docs, id_col, text_col)
    shards = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "name string, shard int, documents long, tokens long, width int, nulls long, first_id long, last_id long")
    shards.write.parquet(f"{folder}/shards")
    spark = docs.sparkSession
    # One row for each shard: few enough for a single window.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema(shards.schema).parquet(f"{folder}/shards").withColumn(
        "start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0).cast("long")))
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


_SHARD = pa.schema([("name", pa.string()), ("shard", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64()),
                    ("width", pa.int32()), ("nulls", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64())])


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


class Shard:
    """One shard's files; ``row`` is its row of the manifest."""

    def __init__(self, folder: str, row: dict):
        self.row = row
        self._store, self._path = _open(folder)
        with np.load(io.BytesIO(self._read("index"))) as index:
            self._hash = PerfectHash(index["sizes"], index["bits"])
            self._fingerprint, self._entry = index["fingerprint"], index["entry"]
            self.starts = np.concatenate([[0], index["ends"]])
        self._ids = self._store.open_input_file(f"{self._path}/{row['name']}.ids")

    def _read(self, suffix: str) -> bytes:
        with self._store.open_input_stream(f"{self._path}/{self.row['name']}.{suffix}") as file:
            return file.read()

    def keys(self) -> np.ndarray:
        return np.frombuffer(self._read("keys"), "<i8")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The entry of each document id, or -1 if the shard does not hold it."""
        if not len(self._entry):
            return np.full(len(keys), -1)
        at = self._hash(keys)
        known = (at >= 0) & (self._fingerprint[at] == mix(keys, 0).astype(np.uint32))
        return np.where(known, self._entry[at], -1)

    def ids(self, first: int, last: int | None = None) -> np.ndarray:
        """The ids of an entry, or of the entries from ``first`` up to ``last``."""
        width, start = self.row["width"], int(self.starts[first])
        end = int(self.starts[first + 1 if last is None else last])
        return np.frombuffer(self._ids.read_at((end - start) * width, start * width), f"<u{width}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit) of every document.

    ``start`` counts the ids of all documents before it.  Every document with
    an id is looked up in its shard's index; those that share an id come with
    the entries that follow the first.  One task reads a shard, a few megabytes
    at a time.
    """
    manifest, folder = read_manifest(spark, folder), Files(spark).full_path(folder)

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(folder, row)
                keys = shard.keys()
                entry = shard.find(keys)
                repeats = np.arange(len(keys)) - np.searchsorted(keys, keys)
                entry = np.concatenate([np.arange(row["nulls"]), entry + repeats])
                names = [None] * row["nulls"] + keys.tolist()
                first = 0
                while first < len(entry):
                    last = max(first + 1, int(np.searchsorted(shard.starts, shard.starts[first] + _PIECE, "right")) - 1)
                    piece, base = shard.ids(first, last).astype("<u4"), shard.starts[first]
                    starts, ends = shard.starts[entry[first:last]], shard.starts[entry[first:last] + 1]
                    ids = [piece[a:b].tobytes() for a, b in zip((starts - base).tolist(), (ends - base).tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[first:last], pa.int64()), pa.array(row["start"] + starts), pa.array(ends - starts),
                         pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])
                    first = last

    # A task for each shard: the rows of the manifest alone would fit one.
    spread = manifest.repartitionByRange(max(1, manifest.count()), "shard")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, through the manifest and one shard's index; None if there is no such document."""
    rows = read_manifest(spark, folder).where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)).collect()
    for row in rows:
        shard = Shard(Files(spark).full_path(folder), row.asDict())
        entry = int(shard.find(np.array([doc_id]))[0])
        if entry >= 0:
            return shard.ids(entry)
    return None
