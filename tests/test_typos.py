"""Misspelt names against comparing every pair."""

import random

from dropledger.operators.typos import known_partners, typed_name_matches


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aabé ") for _ in range(rng.randint(1, 9))).strip()
    names = [w for w in (word() for _ in range(120)) if w]
    typed = [w for w in (word() for _ in range(120)) if w]
    orders = spark.createDataFrame([(n.upper() + " ",) for n in names] + [(None,), ("  ",)], "PartnerName string")
    found = typed_name_matches(spark.createDataFrame([(t,) for t in [*typed, *typed, "", None]], "typed string"), known_partners(orders)).collect()
    want = set()
    for t in set(typed):
        near = {p: edits(t, p) for p in set(names)}
        want |= {(t, p, n, names.count(p), n == min(near.values())) for p, n in near.items() if n <= 2}
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 500
