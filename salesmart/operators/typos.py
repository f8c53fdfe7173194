"""Accounts of one customer whose name and email were typed differently.

Accounts are compared only within small blocks: those with the same letters in
their email in any order, with the same phone and birth date, or with the same
birth date and a name that is equal but for one letter.  How much an agreement
counts is learned, not set: chance agreement from accounts paired at random,
and agreement within one customer by expectation maximisation over the
compared pairs, of which only counts per pattern reach the driver.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import Scratch

FIELDS = ("name", "email", "phone", "birth")
_EQUAL, _SIMILAR, _DIFFERENT, _UNKNOWN = range(4)


def _text(column: str) -> Column:
    return F.nullif(F.lower(F.trim(F.col(column))), F.lit(""))


def _agreement(field: str) -> Column:
    """How well a field of two accounts agrees: equal, at most two typing errors apart, different or not known."""
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    similar = F.levenshtein(a, b, 2) >= 0 if field in ("name", "email") else F.lit(False)
    return (F.when(a.isNull() | b.isNull(), _UNKNOWN).when(a == b, _EQUAL).when(similar, _SIMILAR).otherwise(_DIFFERENT)).alias(field)


def _block_keys() -> Column:
    """The blocks of an account; a NULL key is no block."""
    letters = F.array_join(F.array_sort(F.split("email", "")), "")
    # Two names that differ by one left-out letter share a form with a letter less, or the shorter one itself.
    forms = F.transform(F.sequence(F.lit(0), F.char_length("name")), lambda i: F.concat(
        F.substring("name", F.lit(1), i), F.substring("name", i + 2, F.char_length("name"))))
    return F.array_compact(F.array_union(
        F.array(F.concat(F.lit("e"), letters), F.concat(F.lit("p"), "phone", F.lit("|"), "birth")),
        F.coalesce(F.transform(F.array_distinct(forms), lambda form: F.concat(F.lit("n"), "birth", F.lit("|"), form)),
                   F.array().cast("array<string>"))))


def _patterns(pairs: DataFrame) -> dict[tuple[int, ...], int]:
    """How many pairs agree in each way: 4^4 patterns at most."""
    return {tuple(r)[:-1]: r["count"] for r in pairs.groupBy(*FIELDS).count().collect()}


def _shares(weights: dict[tuple[int, ...], float]) -> list[list[float]]:
    """Per field, the share of each kind of agreement among pairs where the field is known."""
    shares = []
    for i in range(len(FIELDS)):
        sums = [1e-3 + sum(w for pattern, w in weights.items() if pattern[i] == kind) for kind in range(_UNKNOWN)]
        shares.append([s / sum(sums) for s in sums] + [1.0])
    return shares


def match_scores(found: dict[tuple[int, ...], int], chance: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a pair with a given pattern is one customer's, learned from the patterns alone."""
    by_chance = _shares(chance)
    same = [[0.8, 0.15, 0.05, 1.0] for _ in FIELDS]
    prior, scores = 0.5, {}
    for _ in range(rounds):
        for pattern in found:
            yes = prior * prod(f[kind] for f, kind in zip(same, pattern))
            no = (1 - prior) * prod(f[kind] for f, kind in zip(by_chance, pattern))
            scores[pattern] = yes / (yes + no)
        weights = {pattern: n * scores[pattern] for pattern, n in found.items()}
        prior = min(0.999, max(0.001, sum(weights.values()) / max(1, sum(found.values()))))
        same = _shares(weights)
    return scores


def match_mistyped_accounts(customers: DataFrame, least: float = 0.9, sample: int = 20_000) -> DataFrame:
    """Pairs of accounts that belong to one customer: ``code``, the smaller one, ``other_code`` and ``match_score``.

    Codes are never compared.  Of accounts that agree in everything, an email
    or a phone included, each is paired with the first one only, and that one stands for all of them in
    other pairs.  Chance agreement is measured on at most ``sample`` accounts.
    """
    spark, scratch = customers.sparkSession, Scratch(customers.sparkSession, "typos")
    accounts = customers.where("code is not null").select(
        F.col("code").cast("bigint").alias("code"), _text("Name").alias("name"), _text("Email").alias("email"),
        _text("Phone").alias("phone"), F.col("BirthDate").cast("date").cast("string").alias("birth"))
    first = F.min("code").over(Window.partitionBy(*FIELDS))
    known = accounts.where("name is not null or email is not null")
    same = scratch.store(known.withColumn("first", first), "same")
    texts = same.where("code = first").drop("first")

    blocks = scratch.store(texts.select("code", F.explode(_block_keys()).alias("block")).withColumn("block", F.xxhash64("block")), "blocks")
    other = blocks.select(F.col("code").alias("other_code"), "block")
    pairs = blocks.join(other, "block").where("code < other_code").select("code", "other_code").distinct()
    a, b = texts.alias("a"), texts.alias("b")
    compared = scratch.store(
        pairs.join(a, pairs["code"] == F.col("a.code")).join(b, pairs["other_code"] == F.col("b.code"))
        .select(pairs["code"], "other_code", *map(_agreement, FIELDS)), "compared")

    # Neighbours in the order of a hash are strangers.
    drawn = scratch.store(texts.orderBy(F.xxhash64(*FIELDS), "code").limit(sample).withColumn(
        "n", F.row_number().over(Window.orderBy(F.xxhash64(*FIELDS), "code"))), "drawn")
    strangers = drawn.alias("a").join(drawn.alias("b"), F.col("b.n") == F.col("a.n") + 1).select(*map(_agreement, FIELDS))
    scores = match_scores(_patterns(compared), _patterns(strangers))
    rated = spark.createDataFrame([(*pattern, score) for pattern, score in scores.items() if score >= least],
                                  ", ".join(f"{f} int" for f in FIELDS) + ", match_score double")
    matched = compared.join(F.broadcast(rated), list(FIELDS)).select("code", "other_code", "match_score")  # 256 rows at most
    equal = same.where("code > first and (email is not null or phone is not null)").select(F.col("first").alias("code"), F.col("code").alias("other_code"), F.lit(1.0).alias("match_score"))
    return matched.unionByName(equal)
