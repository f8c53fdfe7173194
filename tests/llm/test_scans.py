"""Secrets, benchmark copies, quality and shards."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import decontaminate, quality, secret_scan, shard_ring
from salesmart.llm.automaton import alt, chars, compile_patterns, repeat, seq, text

from salesmart.llm.rule_text import parse_rule

from .conftest import frame, made_up_text

PATTERNS = {
    "assign": re.compile(r"""((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
                         re.IGNORECASE | re.ASCII),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}


def brute_secrets(value: str) -> list[tuple[int, str, int]]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in pattern.finditer(value):
            if len(m[2]) >= 6 if kind == "assign" else m.end() - m.start() >= {"access": 20, "hex": 24}[kind]:
                out.append((m.start(), kind, m.end()))
    return sorted(out, key=lambda s: (s[0], secret_scan.KINDS.index(s[1])))


def test_secrets_against_regular_expressions(spark):
    # All credentials here are random strings made up for the test.
    rng = random.Random(8)
    pieces = ["password", "Passwd", "SECRET", "token", "api_key", "apikey", "AKIA", '"', "'", " ", "  ", ":", "=", "==", "\n", "é", "ab1",
              "deadbeef" * 3, "0123456789ABCDEF", "ABCDEFGHIJKLMNOP", "value.x", "x", "f", "日本"]
    texts = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 60)))) for i in range(400)] + [(1000, None), (1001, "a" * 9000)]
    texts += [(1002, "secret: token: password=hunter22")]
    found = {r["doc_id"]: r["spans"] for r in secret_scan.find_secrets(frame(spark, texts)).collect()}
    assert len(found) == len(texts)
    for doc_id, value in texts:
        assert [(s["start"], s["kind"], s["end"]) for s in found[doc_id] if s["base"]] == brute_secrets(value or ""), value


def test_assignment_behind_a_short_value_is_added():
    # Made-up credential.
    spans = secret_scan.SecretScanner().scan(b"secret: token = abcdef1")
    assert [(s.kind, s.start, s.end, s.base) for s in spans] == [(0, 8, 23, False)]


def test_base_assignment_inside_an_added_one():
    # Made-up credential.
    spans = secret_scan.SecretScanner().scan(b"secret: token: password=hunter22")
    assert [(s.start, s.end, s.base) for s in spans] == [(8, 32, False), (15, 32, True)]


def test_automaton_accepts_what_the_patterns_say():
    letters = chars(b"ab")
    patterns = [seq(text(b"ab"), repeat(letters, 1, 3)), alt(text(b"ba", any_case=True), repeat(chars(b"c"), 2))]
    machine = compile_patterns(patterns, anywhere=False)
    rng = random.Random(1)
    for _ in range(3000):
        word, state = bytes(rng.choices(b"abcAB", k=rng.randint(0, 6))), 0
        for byte in word:
            state = machine.table[state][machine.classes[byte]]
        expected = bool(re.fullmatch(b"ab[ab]{1,3}", word)) | bool(re.fullmatch(b"[bB][aA]|c{2,}", word)) << 1
        assert machine.accepts[state] == expected


RULE_TEXTS = ["a(?:b|é)+", r"[^b\n]a{1,2}", r"(?i)B[a-c]?|\x20\d", "[é日]b?.", r"(?i:a|é)[^\W\d]", "aab?|aab?c"]


def test_rule_texts_mean_what_regular_expressions_do():
    machine = compile_patterns([parse_rule(rule) for rule in RULE_TEXTS], anywhere=False)
    rng = random.Random(10)
    for _ in range(6000):
        word, state = "".join(rng.choices("aabbcAB 1é日\n", k=rng.randint(1, 4))), 0
        for byte in word.encode():
            state = machine.table[state][machine.classes[byte]]
        expected = [bool(re.fullmatch(rule, word, re.ASCII)) for rule in RULE_TEXTS]
        assert [bool(machine.accepts[state] >> i & 1) for i in range(len(RULE_TEXTS))] == expected, word


@pytest.mark.parametrize("rule", ["a*", "", "^a", "a$", r"(a)\1", "a(?=b)", "a+?b", "[^é]"])
def test_rules_that_no_automaton_can_follow(rule):
    with pytest.raises(ValueError):
        parse_rule(rule)


def test_secrets_by_rules_of_the_caller(spark):
    # Made-up credentials; more rules than an integer of 64 bits can number.
    rules = [secret_scan.Rule("key", r"sk_(?:live|test)_\w{4,}"), secret_scan.Rule("pin", r"(?i)pin: \d+", r"(?i)pin: \d{4}")]
    rules += [secret_scan.Rule(f"code{i}", f"<{i}>") for i in range(70)]
    found = secret_scan.find_secrets(frame(spark, [(1, "é sk_live_abc1 PIN: 123 pin: 98765 <69> AKIA"), (2, "sk_test_a <70>")]), rules=rules)
    assert {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in found.collect()} == {
        1: [("key", 2, 14), ("pin", 24, 34), ("code69", 35, 39)], 2: []}


def test_benchmark_copies(spark):
    rng = random.Random(4)
    items = [(i, made_up_text(rng, 30)) for i in range(20)] + [(50, None), (51, "ba"), (52, "")]

    def edited(value, every):
        words = value.split()
        words[3::every] = ["changed"] * len(words[3::every])
        return " ".join(words)

    texts = [(i, made_up_text(rng, 200)) for i in range(40)]
    texts += [(100 + i, made_up_text(rng, 50) + " " + items[i][1].upper() + " " + made_up_text(rng, 50)) for i in range(10)]
    texts += [(200 + i, made_up_text(rng, 50) + " " + edited(items[i][1], 6)) for i in range(10)]
    texts += [(300, None), (301, ""), (302, items[0][1] + made_up_text(rng, 20_000) + items[1][1])]
    found = decontaminate.find_leaks(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {(base + i, i) for base in (100, 200) for i in range(10)} | {(302, 0), (302, 1)}
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected)
    assert all(r["score"] == 1 and r["end_word"] - r["first_word"] == 30 for r in found if 100 <= r["doc_id"] < 110)


def test_benchmark_in_blocks_and_leaked_everywhere(spark):
    """A copied item stays found when its words are the most frequent ones of all."""
    rng = random.Random(6)
    items = [(i, made_up_text(rng, 20)) for i in range(5)]
    texts = [(i, items[i % 2][1] + " " + made_up_text(rng, 20)) for i in range(60)]
    found = decontaminate.find_leaks(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"), block_items=2)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i % 2) for i in range(60)}


def test_copy_whose_only_seed_also_begins_the_item(spark):
    """The words around a seed are searched for every place that it has in the item."""
    rng = random.Random(8)
    phrase, middle = made_up_text(rng, 4), made_up_text(rng, 60).split()
    item = " ".join([phrase, *middle, phrase])
    middle[3::4] = ["changed"] * len(middle[3::4])
    copy = " ".join([made_up_text(rng, 80), *middle, phrase, made_up_text(rng, 80)])
    found = decontaminate.find_leaks(frame(spark, [(1, copy)]), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(1, 7)]


@pytest.mark.parametrize("copies", [1, 5, 60])
def test_edited_and_partial_copies_in_many_documents(spark, copies):
    """A copy is found however many documents hold the same one."""
    rng = random.Random(11)
    edited, partial, padded = (made_up_text(rng, n).split() for n in (30, 20, 30))
    items = list(enumerate(" ".join(words) for words in (edited, partial, padded)))
    edited[3::6] = ["changed"] * len(edited[3::6])
    found_in = [edited, partial[:11], padded[:15] + ["added"] * 25 + padded[15:]]
    texts = [(3 * i + j, " ".join([made_up_text(rng, 40), *words, made_up_text(rng, 40)]))
             for i in range(copies) for j, words in enumerate(found_in)]
    found = decontaminate.find_leaks(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i % 3) for i in range(3 * copies)]


@pytest.mark.parametrize("size", [8, 9])
def test_short_item_with_one_replaced_word(size):
    words = made_up_text(random.Random(size), size).split()
    block = decontaminate._Items([(1, " ".join(words))], 4)
    words[3] = "changed"
    assert [leak[0] for leak in decontaminate._leaks(block, " ".join(words), 0.5)] == [1]


def brute_alignment(item, region):
    score = np.zeros((len(item) + 1, len(region) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(region, 1):
            score[i, j] = max(0, score[i - 1, j - 1] + (2 if a == b else -1), score[i - 1, j] - 1, score[i, j - 1] - 1)
    return score.max() / (2 * max(1, len(item)))


def test_alignment_score():
    rng = np.random.default_rng(3)
    for _ in range(200):
        item, region = rng.integers(1, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(0, 25))
        score, start, end = decontaminate.align(item, region)
        assert score == pytest.approx(brute_alignment(item, region))
        assert score == pytest.approx(brute_alignment(item, region[start:end]))
        assert decontaminate.highest_score(item, region) >= score


def test_quality_on_held_out_rows(spark):
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(900):
        good = rng.random() < 0.8
        value = made_up_text(rng, rng.randint(20, 200))
        if not good:
            value = value.upper().replace(" ", "!! ") if i % 2 else " ".join([value.split()[0]] * 80)
        texts.append((i, value))
        labels.append((i, int(good)))
    texts += [(1000, None), (1001, ""), (1002, " \n")]
    docs, table = frame(spark, texts), spark.createDataFrame(labels + [(5000, 1), (None, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, table)
    found = quality.score_quality(docs, model).withColumn("held_out", quality.held_out()).collect()
    truth = dict(labels)
    right = [(r["score"] >= 0.5) == truth[r["doc_id"]] for r in found if r["held_out"] and r["doc_id"] in truth]
    assert len(found) == len(texts) and len(right) > 200 and np.mean(right) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in found if r["score"] >= 0.5}
    again = quality.score_quality(docs, quality.fit_quality(docs.repartition(7, "text"), table.repartition(3)))
    assert {r["doc_id"]: r["score"] for r in again.collect()} == {r["doc_id"]: r["score"] for r in found}


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_share_of_good_texts_is_estimated_without_bad_examples(share):
    draw = np.random.default_rng(1)
    bad = draw.random(6000) >= share
    mixed = draw.normal(size=(6000, 4)) + 3 * bad[:, None]
    assert abs(quality.estimate_prior(draw.normal(size=(2000, 4)), mixed) - share) < 0.06


def test_one_good_text_is_enough_to_fit(spark):
    docs = frame(spark, [(0, "One good text."), (3, "!!!! |||| !!!!")])
    model = quality.fit_quality(docs, spark.createDataFrame([(0, 1)], "doc_id long, quality int"))
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(docs, model).collect())


def test_nothing_to_learn_quality_from(spark, no_docs, odd_docs, odd_texts):
    labels = spark.createDataFrame([(0, 0), (7, 0), (5000, 1), (5001, 1), (5002, 1)], "doc_id long, quality int")
    for docs, known in ((odd_docs, labels), (odd_docs, labels.where("false")), (no_docs, labels)):
        model = quality.fit_quality(docs, known)
        assert {r["score"] for r in quality.score_quality(docs, model).collect()} <= {0.5}
        assert quality.keep_good(docs, model).count() == docs.count()


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_full_and_numbered(odd_docs, odd_texts, shards):
    rows = shard_ring.assign_shards(odd_docs, shards).collect()
    texts = dict(odd_texts)
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    assert all(r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1 for r in rows)
    counts = Counter(r["shard"] for r in rows)
    assert max(counts.values()) - min(counts.values()) <= 1 and len(counts) == shards
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, i) for s in range(shards) for i in range(counts[s])]


def test_one_more_shard_moves_few_documents(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'' as text")
    before, after = ({r["doc_id"]: r["shard"] for r in shard_ring.assign_shards(docs, n).collect()} for n in (8, 9))
    moved = sum(before[i] != after[i] for i in before) / len(before)
    assert 1 / 9 <= moved + 0.001 and moved < 0.15


def test_only_overflowing_keys_move():
    arcs = [(0, 5), (1, 1), (0, 2), (2, 1)]
    runs = shard_ring.place(arcs, [3, 3, 3])
    assert runs == [(0, 3, 0), (3, 2, 1), (5, 1, 1), (6, 2, 2), (8, 1, 2)]


def test_no_documents(spark, no_docs):
    assert shard_ring.assign_shards(no_docs).collect() == []
    assert secret_scan.find_secrets(no_docs).collect() == []
    assert decontaminate.find_leaks(no_docs, spark.createDataFrame([], "item_id long, text string")).collect() == []
