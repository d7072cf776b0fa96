"""Periodic runs against a search that tries every period at every word."""

import random
import re

import numpy as np

from dropledger.llm.periodic_runs import find_runs, periodic_runs
from tests.llm.corpus import frame, rows


def every_run(words, least_words):
    """(start, length, period) by definition: every maximal stretch of every period that has no smaller one."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - period:
            if words[i] != words[i + period]:
                i += 1
                continue
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if length >= max(least_words, 3 * period):
                found.setdefault((start, length), period)
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up(rng):
    """Words of a small alphabet with planted repetitions, some broken by a changed word, some within each other."""
    letters = "ab" if rng.random() < 0.4 else "abcdefgh"
    words = [rng.choice(letters) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 4)):
        unit = [rng.choice(letters) for _ in range(rng.randint(1, rng.choice((4, 12, 60))))]
        if rng.random() < 0.3:
            unit = unit * 3 + ["x"]
        part = (unit * rng.randint(2, 9))[:rng.randint(1, 400)]
        if rng.random() < 0.3:
            part[rng.randrange(len(part))] = "y"
        words += part + [rng.choice(letters) for _ in range(rng.randint(0, 3))]
    return words


def test_all_runs_are_found():
    rng, names, total = random.Random(5), {}, 0
    values = np.random.default_rng(1)
    for _ in range(150):
        docs = [made_up(rng) for _ in range(rng.randint(1, 4))]
        for w in {w for d in docs for w in d}:
            names.setdefault(w, values.integers(0, 2**63, dtype=np.uint64))
        flat = np.array([names[w] for d in docs for w in d], np.uint64)
        doc = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        starts = np.cumsum([0, *map(len, docs)])
        want = [(s + at, n, p) for at, d in zip(starts, docs) for s, n, p in every_run(d, 24)]
        assert list(zip(*(x.tolist() for x in find_runs(flat, doc, 24)))) == want
        total += len(want)
    assert total > 200


def test_texts(spark):
    line = "Buy now and save !"
    made = [*rows(), (900, f"start\t{(line + ' ') * 30}end", None, None, 0, None), (901, "la " * 24, None, None, 0, None), (902, "la " * 23, None, None, 0, None)]
    got = {(r["doc_id"], r["collapsed"]): r for r in periodic_runs(frame(spark, made)).collect()}
    for doc_id, text, *_ in made:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words, 24) if len(words) < 5000 else []
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        row = got[doc_id, " ".join(w for i, w in enumerate(words) if i not in gone)]
        assert [tuple(r) for r in row["runs"]] == runs
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert row["strongest"] == best if best is None else tuple(row["strongest"]) == best
    assert got[900, f"start {line} end"]["strongest"]["period"] == 5
    assert periodic_runs(frame(spark, [])).count() == 0
