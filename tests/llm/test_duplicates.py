"""Exact, line and byte-string deduplication against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm import exact_dedup, line_dedup, repeated_bytes
from salesmart.llm.suffix_order import join_strings, same_prefix, sorted_suffixes

from .conftest import frame, made_up_text

BLANKS = " \t\n\v\f\r"


def test_exact_groups(spark, odd_docs, odd_texts, tmp_path):
    path = str(tmp_path / "documents.parquet")
    odd_docs.write.parquet(path)
    groups = defaultdict(list)
    for doc_id, text in odd_texts:
        groups[text or ""].append(doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    found = exact_dedup.deduplicate_files(spark, path).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(odd_texts)


def test_state_continues_with_new_files(spark, tmp_path):
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    for ids, expected in (([1, 2], {"a": (2, 2)}), ([9], {"a": (9, 3)}), ([3], {"a": (9, 4)})):
        spark.createDataFrame([(i, "a") for i in ids], "doc_id long, text string").write.mode("append").parquet(source)
        stream = spark.readStream.schema("doc_id long, text string").parquet(source)
        seen = exact_dedup.update_digests(stream, state).collect()
        assert [(r["keep_id"], r["copies"]) for r in seen] == list(expected.values())


def test_equal_digests_are_compared_by_text(spark, monkeypatch, tmp_path):
    """With a digest of the first letter alone, different texts collide and must stay apart."""
    monkeypatch.setattr(exact_dedup, "digest", lambda text: F.encode(F.substring(text, 1, 1), "utf-8"))
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "ac"), (4, "b"), (5, "b"), (6, None)], "doc_id long, text string").write.parquet(path)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.deduplicate_files(spark, path).collect()}
    assert found == {1: (2, 2), 2: (2, 2), 3: (3, 1), 4: (5, 2), 5: (5, 2), 6: (6, 1)}


def brute_lines(texts, min_chars=20, min_docs=3):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))

    holders = defaultdict(set)
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def check_lines(docs, texts):
    found = line_dedup.drop_shared_lines(docs).selectExpr("row.doc_id", "coalesce(row.text, '')", "n_lines", "n_dropped").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == brute_lines(texts) and len(found) == len(texts)


def test_shared_lines(odd_docs, odd_texts):
    check_lines(odd_docs, odd_texts)


def test_shared_lines_in_a_document_of_many_lines(spark):
    shared = "this line is in every document"
    texts = [(1, "\n".join([shared if i % 1000 == 7 else str(i) for i in range(70_000)])), (2, shared.upper() + " \n" + shared),
             (3, f"\t{shared}\nown\n"), (4, "own")]
    check_lines(frame(spark, texts), texts)


def brute_bytes(texts, length=100):
    first, out = {}, {}
    for doc_id, text in sorted(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if first.setdefault(data[i:i + length], (doc_id, i)) != (doc_id, i):
                gone[i:i + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int), [0]])))
        out[doc_id] = (np.frombuffer(data, np.uint8)[~gone].tobytes(), [tuple(x) for x in edges.reshape(-1, 2).tolist()])
    return out


def check_bytes(docs, texts, **options):
    found = repeated_bytes.drop_repeated_bytes(docs, **options).collect()
    got = {r["doc_id"]: (bytes(r["kept"]), [(s["start"], s["end"]) for s in r["spans"]]) for r in found}
    assert got == brute_bytes(texts) and len(found) == len(texts)


def test_repeated_byte_strings(odd_docs, odd_texts):
    check_bytes(odd_docs, odd_texts)


def test_passages_cut_at_any_place(spark):
    rng = random.Random(11)
    source = made_up_text(rng, 400)
    texts = []
    for i in range(60):
        start = rng.randrange(len(source) - 300)
        texts.append((i, made_up_text(rng, 5) + source[start:start + rng.randint(60, 300)] + made_up_text(rng, 5)))
    check_bytes(frame(spark, texts), texts)
    check_bytes(frame(spark, texts), texts, crowd=3)


def test_strings_repeated_at_a_short_distance(spark):
    rng = random.Random(5)
    texts = [(i, made_up_text(rng, 10) + (made_up_text(rng, 60)[:period] * 300)[:period + 150] + made_up_text(rng, 10))
             for i, period in enumerate((1, 2, 8, 9, 30, 67, 68, 69, 70, 90, 100, 127, 128, 129, 200))]
    check_bytes(frame(spark, texts), texts)


def test_suffix_order_and_common_prefixes():
    rng = random.Random(2)
    strings = [bytes(rng.choices(b"ab", k=rng.randint(0, 40))) for _ in range(50)]
    data, begins, ends = join_strings(strings)
    suffixes = sorted_suffixes(data, begins, ends)
    owner = np.searchsorted(begins, suffixes, "right") - 1
    found = [data[s:ends[o]].tobytes() for s, o in zip(suffixes, owner)]
    assert Counter(found) == Counter(s[i:] for s in strings for i in range(len(s) + 1))
    assert found == sorted(found)
    long = np.array([len(f) >= 10 for f in found])
    same = same_prefix(data, suffixes[long], 10)
    texts = [f for f in found if len(f) >= 10]
    assert same.tolist() == [i > 0 and texts[i][:10] == texts[i - 1][:10] for i in range(len(texts))]


def test_no_documents(spark, no_docs, tmp_path):
    assert line_dedup.drop_shared_lines(no_docs).collect() == []
    assert repeated_bytes.drop_repeated_bytes(no_docs).collect() == []
    no_docs.write.parquet(str(tmp_path / "none.parquet"))
    assert exact_dedup.deduplicate_files(spark, str(tmp_path / "none.parquet")).collect() == []
