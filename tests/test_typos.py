"""Mistyped accounts among many different ones, all of them made up."""

from __future__ import annotations

import random
from datetime import datetime

from salesmart.operators.typos import match_mistyped_accounts

SCHEMA = "code long, Name string, Address string, Phone string, Email string, BirthDate timestamp"


def test_planted_typing_errors_are_found(spark):
    rng = random.Random(12)

    def word():
        return "".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(4, 8)))

    people = []
    for code in range(1, 1200):
        first, last = word(), word()
        people.append((code, f"{first} {last}", word(), rng.choice([None, str(rng.randrange(10 ** 8))]),
                       rng.choice([None, f"{first}.{last}@example.com", f"{first}.{last}@example.com"]),
                       datetime(rng.randint(1950, 2005), rng.randint(1, 12), rng.randint(1, 28))))
    wrong, expected = [], set()
    for code, name, _, phone, email, birth in people[::6]:
        at = rng.randrange(1, 6)
        mail = email and email[:at] + email[at + 1] + email[at] + email[at + 2:]
        wrong.append((5000 + code, name[:at] + name[at + 1:], None, phone, mail, birth))
        expected.add((code, 5000 + code))
    wrong += [(9000, None, None, None, None, None), (9001, None, "x", None, None, None), (None, "a b", None, None, None, None)]
    found = match_mistyped_accounts(spark.createDataFrame(people + wrong, SCHEMA)).collect()
    pairs = [(r["code"], r["other_code"]) for r in found]
    assert len(pairs) == len(set(pairs)) and all(0 <= r["match_score"] <= 1 for r in found)
    assert len(expected & set(pairs)) >= 0.9 * len(expected) and len(expected & set(pairs)) >= 0.95 * len(pairs)


def test_no_accounts(spark):
    assert match_mistyped_accounts(spark.createDataFrame([], SCHEMA)).collect() == []
