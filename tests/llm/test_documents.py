"""Similar texts, fingerprints, mixing, decontamination, archives and token files on small made-up rows."""

import base64
import hashlib
import re

import numpy as np
import pytest

from dropledger.llm.decontaminate import contaminated, without_benchmark
from dropledger.llm.mixing import mix_sources, mixed
from dropledger.llm.similar import one_of_each_group, similar_texts
from dropledger.llm.spots import fingerprints_of_edits, similar_pairs
from dropledger.llm.token_scan import document_lengths
from dropledger.llm.warc import read_archives, write_archives
from dropledger.session import new_run_folder
from tests.llm.corpus import frame, rows, words


def test_similar_texts(spark):
    unique = list({r[0]: r for r in reversed(rows())}.values())
    split = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in unique}
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()) for i, w in split.items()}
    near = lambda a, b: a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    got = {r["doc_id"]: r for r in similar_texts(frame(spark, unique)).collect()}
    assert {i: r["links"] for i, r in got.items()} == {i: sum(bool(near(i, j)) for j in sets) for i in sets}
    assert one_of_each_group(frame(spark, unique)).count() == sum(r["group_id"] == i for i, r in got.items()) < len(unique)
    assert similar_texts(frame(spark, [])).count() == 0


def test_fingerprints(spark):
    unique = sorted({r[0]: r for r in reversed(rows())}.values())
    texts = [r[1] or "" for r in unique]
    got = {r["doc_id"]: r for r in fingerprints_of_edits(frame(spark, unique)).collect()}
    for (doc_id, *_), text, after in zip(unique, texts, [*texts[1:], texts[0]], strict=True):
        quarter = len(text) // 4
        assert got[doc_id]["edited"] == text[:len(text) - quarter] + after[:quarter]
        assert got[doc_id]["n_chars"] == len(text) and 0 <= got[doc_id]["near_edited"] <= 1
    prints = spark.createDataFrame([(1, "0000000100000002"), (2, "000000010000000200000003"), (3, "00000009"), (4, "")], "doc_id long, fingerprint string")
    assert [r["likeness"] for r in similar_pairs(prints, 0.6).collect()] == [pytest.approx(2 / 3)]


def test_mix(spark):
    made = [(i, " ".join(["w"] * (i % 7)), None, ("a", "b", "c", None)[i % 4 if i % 3 else 0], 0, "x") for i in range(2000)]
    got = mix_sources(frame(spark, made)).collect()
    total = {}
    for r in got:
        total.setdefault(r["row"]["source"], [r["source_size"], r["target"], 0])[2] += r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"]) and r["size"] == r["row"]["doc_id"] % 7
    assert sum(t for _, t, _ in total.values()) == pytest.approx(1.5 * sum(s for s, _, _ in total.values()))
    assert all(abs(taken - target) <= 7 and target <= 2 * size + 1e-6 for size, target, taken in total.values())
    assert mixed(frame(spark, made)).count() == sum(r["times"] for r in got)
    assert mixed(frame(spark)).schema == frame(spark).schema and mixed(frame(spark, [])).count() == 0


def test_decontamination(spark):
    question = "a train leaves the station at {} and runs {} km with {} on board until it stops at the old bridge for {} minutes"
    items = spark.createDataFrame([(1, question.format(9, 40, "Anna", 12)), (2, None), (3, "")], "item_id long, text string")
    filler = " ".join(words(8, 40))
    made = [(1, f"{filler}. {question.format(9, 40, 'Anna', 12)}. {filler}"), (2, f"{filler} {question.format(7, 55, 'Boris', 30)} {filler}"), (3, filler), (4, None), (5, "")]
    docs = frame(spark, [(i, t, None, None, 0, "own") for i, t in made])
    assert {(r["doc_id"], r["item_id"], r["same_values"]) for r in contaminated(docs, items).collect()} == {(1, 1, True), (2, 1, False)}
    assert sorted(r["doc_id"] for r in without_benchmark(docs, items).collect()) == [3, 4, 5]


def test_items_of_a_few_words_drop_no_document(spark):
    filler = " ".join(words(5, 40))
    docs = spark.createDataFrame([(1, f"{filler} 42 {filler}", "x"), (2, f"{filler} why is the sky blue {filler}", "y"), (3, filler, None)], "doc_id long, text string, _leak string")
    items = spark.createDataFrame([(1, "42"), (2, "why is the sky blue"), (3, None), (4, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contaminated(docs, items).collect()} == {(1, 1), (2, 2)}
    kept = without_benchmark(docs, items)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def leaks(spark, items, texts):
    """(document, item, share, same_values) for made-up texts numbered from 0."""
    docs = frame(spark, [(i, t, None, None, 0, "own") for i, t in enumerate(texts)])
    found = contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return sorted((r["doc_id"], r["item_id"], round(r["share"], 2), r["same_values"]) for r in found.collect())


def test_copies_beside_other_values(spark):
    question = "a train leaves the station at {} and runs {} km until it stops at the old bridge for {} minutes"
    own, other, third = question.format(9, 40, 12), question.format(7, 55, 30), question.format(5, 60, 20)
    numbers = "add the numbers 4 8 15 16 23 42 7 9 11 3 and 5"
    mixed_up = "a box of {} pens and {} cups and {} pens and {} cups and {} pens was sold"
    items = [own, numbers, mixed_up.format(2, 3, 2, 3, 2)]
    texts = [f"{own}. {other}", f"{other}. {third}", numbers, mixed_up.format(4, 6, 4, 6, 4), mixed_up.format(4, 6, 5, 7, 8), "17 18 19 20 21 22 23 24 25 26 27 28"]
    assert leaks(spark, items, texts) == [(0, 0, 1, True), (1, 0, 1, False), (2, 1, 1, True), (3, 2, 1, False)]


def test_short_items(spark):
    items = ["What is the capital of France?", "Who wrote the old song?", "42"]
    filler = " ".join(words(8, 40))
    texts = [f"{filler}. {items[0]} {filler}", f"{filler}: {items[1]}", items[1], f"{filler} 42 {filler}", f"{filler} 43 {filler}", filler, "old song"]
    assert leaks(spark, items, texts) == [(0, 0, 1, True), (1, 1, 1, True), (2, 1, 1, True), (3, 2, 1, True)]
    assert leaks(spark, [None, ""], texts) == []


def test_common_values(spark):
    prices = "a shop sells tea for {} euros and rice for {} euros from {} on and has sold {} bags of both since it opened"
    names = "{0} has four red apples. {0} gives two of them away. {0} then buys seven more at the market. {0} wants to know how many there are."
    opener = "The old clock is slow. Compute the time that it shows when the bell rings"
    items = [prices.format("2.5", "1,250", "12:30", "3/4"), names.format("Anna"), opener]
    texts = [prices.format("3.75", "2,400", "9:15", "1/2"), names.format("Maria"), items[1], opener.lower(), f"A heading {opener}", "Maria has the four red apples. Anna gives none of them away."]
    assert leaks(spark, items, texts) == [(0, 0, 1, False), (1, 1, 1, False), (2, 1, 1, True), (3, 2, 1, True), (4, 2, 1, True)]
    assert leaks(spark, ["What is the capital of France?"], ["Page 5 What is the capital of France?", "Page 5 Paris is the capital of France."]) == [(0, 0, 1, True)]


def test_archives(spark):
    long = "é<p>WARC/1.1\r\n\r\n" * 9000  # a payload that looks like records and needs several segments
    pages = [(1, "http://a.example/", long), (2, None, "x"), (3, "u", None), (4, "u", ""), (5, "u", long), (6, "u\r\nv", "y")]
    folder = new_run_folder(spark, "warc-test") + "/archives"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r["page_id"]: r for r in read_archives(spark, folder).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {1: None, 2: None, 3: None, 4: 3, 5: 1, 6: None}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert got[i]["complete"] and got[i]["payload_bytes"] == len(payload)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i]["payload"] == (None if got[i]["refers_to"] else payload)


def test_token_files(spark):
    rng = np.random.default_rng(3)
    blocks, want = [], []
    for name in ("a", "b"):
        tokens = rng.integers(0, 6, 500).astype(np.uint16)
        tokens[100:260] = 1  # a document over several blocks
        blocks += [(name, i, tokens[at:at + 37].tobytes()) for i, at in enumerate(range(0, 500, 37))]
        ends = [*np.flatnonzero(tokens == 5).tolist(), 500]
        starts = [0, *(e + 1 for e in ends[:-1])]
        want += [(name, i, s, e - s) for i, (s, e) in enumerate(zip(starts, ends)) if e < 500 or e > s]
    blocks += [("c", 0, None), ("c", 1, b""), blocks[0]]
    got = document_lengths(spark.createDataFrame(blocks, "file string, block long, tokens binary"), 5)
    assert sorted(tuple(r) for r in got.collect()) == want
