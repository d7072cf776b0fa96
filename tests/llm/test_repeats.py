"""Repeated bytes and words against searches that compare everything."""

import re

from dropledger.llm.repeated_bytes import remove_repeated_bytes
from dropledger.llm.repeated_words import remove_repeated_words, without_repeated_words
from tests.llm.corpus import frame, rows


def kept_units(documents, length):
    """What is left of each document, given as (id, units), and which units go."""
    first = {}
    for doc_id, units in documents:
        for i in range(len(units) - length + 1):
            key = tuple(units[i:i + length])
            first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, units in documents:
        gone = [False] * len(units)
        for i in range(len(units) - length + 1):
            if first[tuple(units[i:i + length])] < doc_id:
                gone[i:i + length] = [True] * length
        yield doc_id, [u for u, g in zip(units, gone) if not g], sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


def test_bytes(spark):
    small = [r for r in rows() if len(r[1] or "") < 10_000]
    got = remove_repeated_bytes(frame(spark, small)).collect()
    want = [(i, bytes(k), n, s) for i, k, n, s in kept_units([(r[0], list((r[1] or "").encode())) for r in small], 50)]
    assert sorted((r["doc_id"], bytes(r["kept"]), r["n_bytes"] - len(r["kept"]), len(r["removed"])) for r in got) == sorted(want)
    assert sum(w[2] for w in want) > 1000


def test_words(spark):
    got = remove_repeated_words(frame(spark)).collect()
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    want = [(i, " ".join(k), n, s) for i, k, n, s in kept_units([(r[0], split(r[1])) for r in rows()], 13)]
    assert sorted((r["doc_id"], r["kept"], sum(s["to"] - s["from"] for s in r["removed"]), len(r["removed"])) for r in got) == sorted(want)


def test_other_columns_stay(spark):
    docs = frame(spark)
    assert without_repeated_words(docs).schema == docs.schema
    assert sorted(without_repeated_words(docs).drop("text").collect(), key=str) == sorted(docs.drop("text").collect(), key=str)


def test_no_documents(spark):
    assert remove_repeated_bytes(frame(spark, [])).count() == 0
    assert without_repeated_words(frame(spark, [])).count() == 0
