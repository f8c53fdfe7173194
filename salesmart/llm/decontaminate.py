"""Copies of benchmark items in documents, exact, edited or paraphrased.

The short word sequences of an item are its seeds.  Where a document holds a
seed, the surrounding words are aligned with the item by Smith-Waterman, which
scores the best local match with replaced, missing and added words.  Only
where a bound on that score is too low is the alignment left out, so what is
found in a document does not depend on the others.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import documents

_WORD = re.compile(r"[^\W_]+")
_MATCH, _EDIT = 2, 1  # gained for an equal word; lost for a replaced, missing or added one


def align(item: np.ndarray, region: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment: its score as a share of a full match, and where it starts and ends in ``region``."""
    steps = _EDIT * np.arange(len(region) + 1)
    score = np.zeros(len(region) + 1, np.int64)
    start = np.arange(len(region) + 1)
    best = (0, 0, 0)
    for word in item:
        across = score[:-1] + np.where(region == word, _MATCH, -_EDIT)
        down = score[1:] - _EDIT
        value = np.concatenate([[0], np.maximum(across, down)])
        origin = np.concatenate([[0], np.where(across >= down, start[:-1], start[1:])])
        origin = np.where(value > 0, origin, np.arange(len(value)))
        value = np.maximum(value, 0)
        # Words added in the document: carry the best value to the right, less one edit a word.
        lifted = value + steps
        top = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == top, np.arange(len(top)), 0))
        score, start = top - steps, origin[source]
        at = int(score.argmax())
        if score[at] > best[0]:
            best = (int(score[at]), int(start[at]), at)
    return best[0] / (_MATCH * max(1, len(item))), best[1], best[2]


class _Items:
    """A bounded block of benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[int, str]], seed_words: int):
        self.size = seed_words
        self.vocabulary: dict[str, int] = {}
        self.items = []
        keys: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, (item_id, text) in enumerate(items):
            words = _WORD.findall(text.lower())
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int64)
            self.items.append((item_id, ids))
            for at, key in enumerate(self.keys(ids).tolist()):
                keys[key].append((number, at))
        self.seeds = np.array(sorted(keys), np.int64)
        self.places = [keys[k] for k in self.seeds.tolist()]

    def keys(self, ids: np.ndarray) -> np.ndarray:
        """A hash of each run of ``size`` words; alignment settles the rare collision."""
        n = len(ids) - self.size + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        key = np.zeros(n, np.uint64)
        for i in range(self.size):
            key = (key ^ ids[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        return key.view(np.int64)

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word ids of a document (0: in no item), and where which seeds occur."""
        words = _WORD.findall(text.lower())
        get = self.vocabulary.get
        ids = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        known = np.flatnonzero(np.convolve(ids > 0, np.ones(self.size, np.int64), "valid") == self.size) \
            if len(ids) >= self.size else np.zeros(0, np.int64)
        if not len(known) or not len(self.seeds):
            return ids, known[:0], known[:0]
        keys = self.keys(ids)[known]
        seed = np.minimum(np.searchsorted(self.seeds, keys), len(self.seeds) - 1)
        hit = self.seeds[seed] == keys
        return ids, known[hit], seed[hit]


def highest_score(item: np.ndarray, region: np.ndarray) -> float:
    """A bound that no alignment exceeds, from the words that both sides hold in any order.

    A word of the region gains a match at most, and costs an edit if the item lacks it.
    """
    equal = region[:, None] == item
    total = np.concatenate([[0], np.cumsum(np.where(equal.any(axis=1), _MATCH, -_EDIT))])
    gained = min((total - np.minimum.accumulate(total)).max(), _MATCH * equal.any(axis=0).sum())
    return gained / (_MATCH * max(1, len(item)))


def _leaks(block: _Items, text: str, least: float) -> list[tuple[int, float, int, int]]:
    ids, at, seeds = block.read(text)
    regions: dict[int, list[list[int]]] = defaultdict(list)
    for position, seed in zip(at.tolist(), seeds.tolist()):
        for number, offset in block.places[seed]:
            size = len(block.items[number][1])
            # With more added words than this, even a full copy scores too little.
            slack = 1 + int(_MATCH * size * max(0, 1 - least) / _EDIT)
            start, end = max(0, position - offset - slack), min(len(ids), position - offset + size + slack)
            known = regions[number]
            if known and start <= known[-1][1]:
                known[-1] = [min(start, known[-1][0]), max(end, known[-1][1])]
            else:
                known.append([start, end])
    found = []
    for number, parts in regions.items():
        item_id, words = block.items[number]
        # A short run of common words is no copy, however short the item; one replaced word is allowed.
        one_replaced = len(words) - 1 - _EDIT / _MATCH
        enough = max(least, min(8, one_replaced) / max(1, len(words)))
        parts = [(a, b) for a, b in parts if highest_score(words, ids[a:b]) >= enough]
        if not parts:
            continue
        score, first, last, offset = max((*align(words, ids[a:b]), a) for a, b in parts)
        if score >= enough:
            found.append((item_id, score, offset + first, offset + last))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, seed_words: int = 4,
               block_items: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``first_word`` and ``end_word`` of every document that copies an item.

    ``benchmark`` has ``item_id`` and ``text``.  ``score`` is the alignment
    score as a share of a full copy, at least ``least``; the words are counted
    from 0 and say where the best copy lies.  A copy has ``seed_words``
    successive words of the item at least.  Items with fewer words, empty and
    NULL texts match nothing.  Short items need a higher score: that of 8 equal
    words, or of a copy with one replaced word if that is lower.

    The benchmark is searched for in blocks of about ``block_items`` items, so
    what a task holds does not grow with it.  Each block takes one pass over the
    documents, and none of them is shuffled.
    """
    texts = documents(docs, id_col, text_col)
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = -(-items.count() // block_items)
    schema = "doc_id long, item_id long, score double, first_word long, end_word long"
    result = docs.sparkSession.createDataFrame([], schema)
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).orderBy("item_id", "text").collect()
        block = _Items([(r["item_id"], r["text"]) for r in rows], seed_words)
        result = result.unionByName(_search(texts, block, least, schema))
    return result


def _search(texts: DataFrame, block: _Items, least: float, schema: str) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(block)

    def search(batches):
        for batch in batches:
            found = [(doc_id, *leak) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                     for leak in _leaks(shared.value, text.as_py(), least)]
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))),
                                                 names=["doc_id", "item_id", "score", "first_word", "end_word"])

    return texts.mapInArrow(search, schema)
