"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

import corpus_pipeline
from salesmart.llm import simhash
from salesmart.operators.components import connected_components

from .conftest import frame, made_up_text


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: list[tuple[int, int]], radius: int) -> dict[int, int]:
    root = {i: i for i, _ in prints}
    for (i, a), (j, b) in combinations(prints, 2):
        if (a ^ b).bit_count() <= radius:
            low, high = sorted((root[i], root[j]))
            root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_documents_against_all_pairs(odd_docs, odd_texts):
    prints = [(i, brute_fingerprint(t)) for i, t in odd_texts]
    found = simhash.near_duplicates(odd_docs).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2 ** 64 for r in found} == dict(prints)
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_components(prints, 3)
    assert len(found) == len(odd_texts)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_leave_out_every_choice_of_positions(radius):
    masks = simhash.covering_masks(radius)
    rng = random.Random(radius)
    for _ in range(2000):
        differing = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(mask & differing == 0 for mask in masks)


@pytest.mark.parametrize("direct", [1, 1000])
def test_links_join_what_all_pairs_join(spark, direct):
    """Both ways of comparing a bucket: within one task, and at values halfway."""
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for seed in list(prints)[:4]:  # chains and clusters around some fingerprints
        for _ in range(12):
            seed ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(seed)
    signed = sorted(p - (p >> 63 << 64) for p in prints)
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = [tuple(r) for r in simhash.near_links(df, 3, direct).collect()]
    root = {p: p for p in signed}
    for a, b in links:
        root = {k: min(root[a], root[b]) if r in (root[a], root[b]) else r for k, r in root.items()}
    assert root == brute_components([(p, p % 2 ** 64) for p in signed], 3)


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(200 - i, 199 - i) for i in range(40)] + [(5, 5), (300, 301), (300, 301)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(1, 61), 0), **dict.fromkeys(range(161, 201), 160), 301: 300}


def test_no_documents(no_docs):
    assert simhash.near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize("copies, kept", [({10: True, 900: True}, {5, 6, 900}), ({900: True, 1000: False}, {5, 6, 900, 1000})])
def test_last_copy_of_a_shared_line_stays(spark, copies, kept):
    """``copies`` are near-duplicates, with or without a line that documents 5 and 6 have as well."""
    rng = random.Random(2)
    shared, long = "a line that several documents share", made_up_text(rng, 12_000)
    texts = [(i, f"{made_up_text(rng, 50)}\n{shared}") for i in (5, 6)]
    texts += [(i, f"{long}\n{shared if has_line else ''}") for i, has_line in copies.items()]
    docs = frame(spark, texts)
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.keep_one_of_near_duplicates):
        docs = stage(spark, docs, "")
    found = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(found) == kept and [i for i, text in found.items() if shared in text] == [900]
