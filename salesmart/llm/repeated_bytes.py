"""Removal of byte strings of a fixed length that occur earlier in the collection.

Every string of ``LENGTH`` bytes is represented by its anchor, the smallest
hash among the short grams inside it, so equal strings have equal anchors
wherever they lie.  Neighbouring strings mostly share an anchor and travel as
one piece, which keeps the shuffle well below the size of the text:

1. Pieces are compared by hash.  All but the first of equal pieces repeat.
   Where text repeats itself at a short distance, a piece may also hold one
   string twice; such strings are found as the text is cut.
2. Different pieces with one anchor may still share some strings.  Their bytes
   are gathered by anchor, their suffixes sorted column by column, and equal
   strings found as neighbours with a long common prefix.  An anchor with very
   many different pieces, such as the edge of a passage that a third of all
   documents quote, is split by string instead, so no task holds all of it.
3. Each document drops the bytes that repeated strings cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.workspace import Scratch

from .storage import documents
from .suffix_order import join_strings, same_prefix, sorted_suffixes

LENGTH = 100
_GRAM = 32  # bytes of an anchor; a power of two
_GRAMS = LENGTH - _GRAM + 1  # in a string
_LONGEST = 128  # strings of a piece at most
_BUFFER = 1 << 18
_TOGETHER = 2000  # pieces whose suffixes are sorted together
_CROWD = 4096  # different pieces of one anchor that one task may have to hold

_random = np.random.default_rng(1)
_BYTE = _random.integers(0, 2 ** 63, 256, np.uint64)
_FACTORS = _random.integers(0, 2 ** 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each gram, and for each string of ``LENGTH`` bytes the smallest among its grams."""
    value, step = _BYTE[data], 1
    while step < _GRAM:
        value = value[:-step] * _FACTORS[step.bit_length()] + value[step:]
        step *= 2
    value ^= value >> np.uint64(32)
    value *= _FACTORS[7]
    value ^= value >> np.uint64(29)
    least, width = value, 1
    while 2 * width <= _GRAMS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return value, np.minimum(least[:len(least) - (_GRAMS - width)], least[_GRAMS - width:])


def _recurring(data: bytes, grams: np.ndarray, anchor: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Where strings start that also start earlier in their own piece.

    Both hold the anchor, so such a piece has it twice: at the start of one of
    its strings, and later at the end of one.
    """
    at_start = np.append(np.flatnonzero(grams[:len(anchor)] == anchor), len(grams))
    at_end = np.append(-1, np.flatnonzero(grams[_GRAMS - 1:] == anchor))
    earliest = at_start[np.searchsorted(at_start, first)]
    latest = at_end[np.searchsorted(at_end, first + size) - 1]
    twice = (earliest < first + size) & (latest >= first) & (earliest < latest + _GRAMS - 1)
    found = []
    for start, end in zip(first[twice].tolist(), (first + size)[twice].tolist()):
        seen = set()
        for at in range(start, end):
            string = data[at:at + LENGTH]
            if string in seen:
                found.append(at)
            seen.add(string)
    return np.array(found, np.int64)


def _pieces(data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor, none across ``bounds``: anchor, content hash, start, number of strings.

    Last come the starts of strings that also start earlier in their own run.
    """
    grams, anchor = _anchors(np.frombuffer(data, np.uint8))
    inside = np.zeros(len(data) + 1, np.int32)
    starts, ends = bounds[:-1], np.maximum(bounds[1:] - LENGTH + 1, bounds[:-1])
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    inside = np.cumsum(inside)[:len(anchor)] > 0
    new = np.ones(len(anchor), bool)
    new[1:] = anchor[1:] != anchor[:-1]
    new[starts[starts < len(anchor)]] = True
    new[1:] |= inside[1:] != inside[:-1]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(anchor)))
    if (size > _LONGEST).any():
        parts = -(-size // _LONGEST)
        inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, size = np.repeat(first, parts) + inner * _LONGEST, np.minimum(np.repeat(size, parts) - inner * _LONGEST, _LONGEST)
    keep = inside[first]
    first, size = first[keep], size[keep]
    view, digest = memoryview(data), xxhash.xxh3_64_intdigest
    content = np.fromiter((digest(view[a:b]) for a, b in zip(first.tolist(), (first + size + LENGTH - 1).tolist())),
                          np.uint64, len(first))
    return anchor[first].view(np.int64), content.view(np.int64), first, size, _recurring(data, grams, anchor, first, size)


def _buffers(ids: np.ndarray, texts: pa.Array) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to buffers of bounded size: bytes, bounds, and the document and offset of each part.

    A longer text is cut into parts that overlap by all but one byte of a
    string, so each of its strings lies in exactly one part.
    """
    parts, size = [], 0
    for doc_id, text in zip(ids.tolist(), texts):
        data = text.as_buffer().to_pybytes()
        for start in range(0, max(1, len(data) - LENGTH + 1), _BUFFER):
            part = data[start:start + _BUFFER + LENGTH - 1]
            if len(part) < LENGTH:
                continue
            parts.append((part, doc_id, start))
            size += len(part)
            if size >= _BUFFER:
                yield _joined(parts)
                parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    texts, ids, starts = zip(*parts)
    return b"".join(texts), np.cumsum([0, *map(len, texts)]), np.array(ids, np.int64), np.array(starts, np.int64)


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join ranges of string starts that follow each other without a gap."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != end[:-1])
    first = np.flatnonzero(new)
    return doc[first], start[first], end[np.append(first[1:], len(doc)) - 1] if len(doc) else end


_PIECE = "anchor long, content long, doc_id long, start long, end long"


def _cut(batches):
    """Pieces of the texts of a batch.

    Of equal pieces in a batch only the first goes on.  The strings of the
    others repeat for certain, as do those that a piece holds twice; they are
    joined to long ranges with the content NULL, under an anchor of their own.
    """
    for batch in batches:
        columns, again = [], []
        for data, bounds, ids, offsets in _buffers(batch["doc_id"].to_numpy(), batch["text"]):
            anchor, content, first, size, recurring = _pieces(data, bounds)
            part = np.searchsorted(bounds, first, "right") - 1
            start = first - bounds[part] + offsets[part]
            columns.append((anchor, content, ids[part], start, start + size))
            part = np.searchsorted(bounds, recurring, "right") - 1
            start = recurring - bounds[part] + offsets[part]
            again.append(np.stack([ids[part], start, start + 1], axis=1))
        if not columns:
            continue
        anchor, content, doc, start, end = map(np.concatenate, zip(*columns))
        rows = np.stack([anchor, content, doc, start, end], axis=1)[np.lexsort((start, doc, content, anchor))]
        new, repeats = _compare(rows, 2)
        yield _batch(*rows[new].T)
        doc, start, end = _merged(*np.concatenate([rows[repeats, 2:], *again]).T)
        yield _batch(doc * np.int64(-7046029254386353131) + start, pa.nulls(len(doc), pa.int64()), doc, start, end)


def _batch(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
                                      names=["anchor", "content", "doc_id", "start", "end"])


def _compare(rows: np.ndarray, keys: int) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted rows: which are the first with their keys, and which repeat the first at another place.

    The place is the two columns after the keys.  Only a repeated row of the
    input has a second row at the place of the first.
    """
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :keys] != rows[:-1, :keys]).any(axis=1)
    first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
    return new, (rows[:, keys:keys + 2] != rows[first, keys:keys + 2]).any(axis=1)


def _judge(batches):
    """Of pieces sorted by anchor, content and place: repeated ones, and first ones that share an anchor.

    The former come out with the anchor NULL.  The last first piece waits for
    the next batch, which shows whether it is alone with its anchor.
    """
    held, held_shares = np.zeros((0, 5), np.int64), False
    for batch in batches:
        sure = batch["content"].is_null().to_numpy(zero_copy_only=False)
        rows = np.stack([batch[name].fill_null(0).to_numpy() for name in batch.schema.names], axis=1)
        known, rows = rows[sure], np.concatenate([held, rows[~sure]])
        new, repeats = _compare(rows, 2)
        known = np.concatenate([known, rows[repeats]])
        yield _batch(pa.nulls(len(known), pa.int64()), *known.T[1:])
        firsts = rows[new]
        if not len(firsts):
            continue
        alike = firsts[1:, 0] == firsts[:-1, 0]
        shares = np.append(alike, False) | np.append(False, alike)
        shares[0] |= held_shares
        yield _batch(*firsts[:-1][shares[:-1]].T)
        held, held_shares = firsts[-1:], bool(shares[-1])
    if held_shares:
        yield _batch(*held.T)


def _gather(batches):
    """The bytes of the pieces that each document was asked for."""
    for batch in batches:
        for doc_id, text, pieces in zip(batch["doc_id"].to_pylist(), batch["text"], batch["pieces"]):
            data, table = text.as_buffer(), pieces.values
            anchor, start, end, crowded = (table.field(name) for name in ("anchor", "start", "end", "crowded"))
            content = [data[a:b + LENGTH - 1].to_pybytes() for a, b in zip(start.to_pylist(), end.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [anchor, pa.array([doc_id] * len(start), pa.int64()), start, pa.array(content, pa.binary()), crowded],
                names=["anchor", "doc_id", "start", "content", "crowded"])


def _hash_strings(batches):
    """A 128-bit hash and the place of every string of the given pieces."""
    for batch in batches:
        for doc_id, start, content in zip(*(batch[name].to_pylist() for name in ("doc_id", "start", "content"))):
            n, view = len(content) - LENGTH + 1, memoryview(content)
            hashes = np.frombuffer(b"".join(xxhash.xxh3_128_digest(view[i:i + LENGTH]) for i in range(n)), "<i8")
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[::2]), pa.array(hashes[1::2]), pa.array(np.full(n, doc_id)), pa.array(start + np.arange(n))],
                names=["h1", "h2", "doc_id", "start"])


def _repeats_in_crowds(pieces: DataFrame, scratch: Scratch) -> DataFrame:
    """Strings that also start earlier, found by hash: any number of pieces may share an anchor."""
    strings = pieces.mapInArrow(_hash_strings, "h1 long, h2 long, doc_id long, start long")
    # Stored, so that the join can split a string that very many documents hold.
    first = scratch.store(strings.groupBy("h1", "h2").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-strings")
    return strings.join(first, ["h1", "h2"]).where(F.struct("doc_id", "start") != F.col("first")).select(
        "doc_id", "start", (F.col("start") + 1).alias("end"))


def repeated_strings(strings: list[bytes], places: np.ndarray) -> np.ndarray:
    """Ranges (document, start, end) of strings of ``LENGTH`` bytes that also start at an earlier place.

    ``places`` has the document and offset of each of the given byte strings.
    """
    data, begins, ends = join_strings(strings)
    suffixes = sorted_suffixes(data, begins, ends)
    owner = np.searchsorted(begins, suffixes, "right") - 1
    long = ends[owner] - suffixes >= LENGTH
    suffixes, owner = suffixes[long], owner[long]
    group = np.cumsum(~same_prefix(data, suffixes, LENGTH))
    rows = np.stack([group, places[owner, 0], places[owner, 1] + suffixes - begins[owner]], axis=1)
    _, repeats = _compare(rows[np.lexsort(rows.T[::-1])], 1)
    rows = rows[np.lexsort(rows.T[::-1])][repeats]
    return np.stack(_merged(rows[:, 1], rows[:, 2], rows[:, 2] + 1), axis=1)


def _settle(batches):
    """Compare the pieces of each anchor, which arrive together, in groups of bounded size where anchors allow."""
    anchors, strings, places = [], [], []

    def flush(n):
        found = repeated_strings(strings[:n], np.array(places[:n], np.int64).reshape(-1, 2))
        del anchors[:n], strings[:n], places[:n]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], names=["doc_id", "start", "end"])

    for batch in batches:
        for anchor, doc_id, start, content in zip(*(column.to_pylist() for column in batch.columns)):
            if len(strings) >= _TOGETHER and anchor != anchors[-1]:
                yield flush(len(strings))
            anchors.append(anchor)
            strings.append(content)
            places.append((doc_id, start))
    if strings:
        yield flush(len(strings))


def _cover(batches):
    """What is left of each text, and the spans of bytes that went."""
    for batch in batches:
        spans, kept = [], []
        for text, found in zip(batch["text"], batch["found"]):
            data, gone = text.as_buffer().to_pybytes(), []
            for start, end in sorted((r["start"], r["end"] + LENGTH - 1) for r in found.as_py() or ()):
                if gone and start <= gone[-1][1]:
                    gone[-1][1] = max(end, gone[-1][1])
                else:
                    gone.append([start, end])
            edges = [0, *(edge for span in gone for edge in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "end": b} for a, b in gone])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(t.as_buffer()) for t in batch["text"]], pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "spans", "kept"])


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowd: int = _CROWD) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` and ``kept`` of every row.

    A byte of the UTF-8 text goes if a string of ``LENGTH`` bytes covers it
    that also starts earlier: in a document with a smaller id, or further ahead
    in the same one.  Strings are judged on the input, not on what is left.
    ``spans`` lists what went (start, end), ``kept`` is the rest.  Shorter,
    empty and NULL texts stay whole, and so do rows without an id.  Rows that
    repeat both id and text are one document; ids with several texts are not
    supported and lose the spans of all of them.  ``crowd`` is how many
    different pieces of one anchor are sorted in one task; the result does not
    depend on it.
    """
    scratch = Scratch(docs.sparkSession, "repeated-bytes")
    texts = documents(docs, id_col, text_col)
    pieces = texts.where("doc_id is not null").mapInArrow(_cut, _PIECE)
    judged = scratch.store(
        pieces.repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "start").mapInArrow(_judge, _PIECE),
        "judged")
    shared = judged.where("anchor is not null")
    crowds = scratch.store(
        shared.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("anchor", F.lit(True).alias("crowded")),
        "crowds")
    wanted = shared.join(crowds, "anchor", "left").groupBy("doc_id").agg(F.collect_list(
        F.struct("anchor", "start", "end", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("pieces"))
    contents = scratch.store(texts.join(wanted, "doc_id").select("doc_id", "text", "pieces").mapInArrow(
        _gather, "anchor long, doc_id long, start long, content binary, crowded boolean"), "contents")
    alone = contents.where("not crowded").select("anchor", "doc_id", "start", "content")
    inner = scratch.store(
        alone.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_settle, "doc_id long, start long, end long")
        .unionByName(_repeats_in_crowds(contents.where("crowded"), scratch)), "inner")
    found = judged.where("anchor is null").select("doc_id", "start", "end").unionByName(inner).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("found"))
    return texts.join(found, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        _cover, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
