"""Language identification and text scores on held-out texts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dropledger.llm.context_tree import score_texts
from dropledger.llm.language import identify, known_language, learn
from dropledger.llm.textarrays import Texts, grams
from tests.llm.corpus import frame, rows


def test_languages(spark):
    import random

    rng = random.Random(5)
    vocabulary = {"en": "the and of that with from this have".split(), "fr": "les des une avec dans pour était où".split()}
    made = [(i, " ".join(rng.choices(vocabulary[lang], k=30)), lang, "s", 0, "own") for i, lang in enumerate(["en", "fr"] * 20)]
    docs = frame(spark, made)
    found = identify(docs.where("doc_id >= 20").select("doc_id", "text"), learn(docs.where("doc_id < 20"))).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {r[0]: r[2] for r in made[20:]}
    assert all(0.99 < r["score"] <= 1 for r in found)


def test_languages_learned_from_copies(spark):
    texts = [("the cat and the dog", "en"), ("le chat et le chien", "fr"), ("un été avec des amis", "fr")]
    model = lambda times: learn(spark.createDataFrame([r for r in texts for _ in range(times)], "text string, lang string"), sample=4)
    once, often = model(1), model(200)
    assert once.languages == often.languages == ["en", "fr"]
    assert all((a == b).all() for x, y in zip(once.trees, often.trees, strict=True) for c, d in zip(x, y, strict=True) for a, b in zip(c, d, strict=True))


def test_language_by_definition(spark):
    known = [("abba abca", "en"), ("cab", "en"), ("bacca bac", "fr"), ("é cc", "fr")]  # made up, like the texts below
    texts = ["abba", "abba", None, "", "7", "bac bac bac", "xyz É", "a" * 40]
    grams = lambda t: [(p[i:i + 3], p[i + 3]) for p in [b"   " + t.lower().encode() + b" "] for i in range(len(p) - 3)]

    def log_probability(text: str, lang: str) -> float:
        total, seen = 0.0, [g for t, x in known if x == lang for g in grams(t)]
        for context, byte in grams(text):
            for n in range(4):  # from the longest context to none
                after = Counter(b for c, b in seen if c[n:] == context[n:])
                if after:
                    total += math.log((after[byte] or len(after)) / (after.total() + len(after)))
                if after[byte]:
                    break
            else:
                total -= math.log(256)
        return total

    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: r for r in identify(docs, learn(spark.createDataFrame(known, "text string, lang string"))).collect()}
    for i, text in enumerate(texts):
        if not text or text == "7":
            assert (found[i]["lang_pred"], found[i]["score"]) == ("und", 0)
        else:
            cost = {x: log_probability(text, x) for x in ("en", "fr")}
            best = max(cost, key=cost.get)
            assert found[i]["lang_pred"] == best
            assert found[i]["score"] == pytest.approx(1 / sum(math.exp(c - cost[best]) for c in cost.values()))


@pytest.mark.parametrize("order, kind", [(3, np.uint32), (5, np.uint64)])
def test_contexts_stay_in_their_text_and_are_small(order, kind):
    texts = ["", "a", None, "ab", "abc", "", "", "abcdefgh", "é", ""]
    for some in (texts, texts[1:], [""], [None], ["abcdefgh"], []):
        key, doc = grams(Texts(pa.array(some, pa.string())), order, 32)
        found = []
        for i, text in enumerate(some):
            padded = b" " * order + (text or "").encode() + b" "
            found += [(i, int.from_bytes(bytes([*padded[at - order:at][::-1], padded[at]]))) for at in range(order, len(padded))]
        assert [*zip(doc.tolist(), key.tolist(), strict=True)] == found
        assert key.dtype == kind


def test_texts_without_letters(spark):
    docs = frame(spark)
    found = identify(docs.select("doc_id", "text"), learn(docs)).collect()
    assert len(found) == len(rows())
    assert all((r["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", r["text"] or "")) for r in found)
    kept = known_language(docs)
    assert kept.schema == docs.schema and kept.count() == sum(r["lang_pred"] != "und" for r in found)
    assert known_language(frame(spark, [])).count() == 0


def test_scores(spark):
    got = score_texts(frame(spark), F.col("doc_id") % 2 == 1).collect()
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"]
    counts = Counter(w for r in rows() if r[0] % 2 for w in tokens(r[1]))
    want = [(r[0], len(t := tokens(r[1])), sum(w in counts for w in t), sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in t)) for r in rows()]
    for a, b in zip(sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["base_score"]) for r in got), sorted(want), strict=True):
        assert a == pytest.approx(b)
    assert all(r["score"] < 0 and r["train_tokens"] == counts.total() for r in got)


def test_scores_mix_all_context_lengths(spark):
    texts = ["abab cab", "Cabba", "", "xbq", None, "é a", "bbbbb"]  # made up; the last three bring contexts that training lacks
    training, end = range(4), b"\xff"
    data = [(t or "").lower().encode() + end for t in texts]
    decisions = lambda x: [((end * 5 + x)[i:i + 5], f"{x[i]:08b}"[:b], int(f"{x[i]:08b}"[b])) for i in range(len(x)) for b in range(8)]
    seen = [d for i in training for d in decisions(data[i])]

    def probability(bits: list, length: int = 0) -> float:
        """Of bits with their contexts, by the definition: half an own estimate, half the product of the longer contexts'."""
        own, n = 1.0, [0, 0]
        for _, bit in bits:
            own *= (n[bit] + 0.5) / (sum(n) + 1)
            n[bit] += 1
        longer = {c[4 - length:] for c, _ in bits} if length < 5 else []
        return (own + math.prod(probability([x for x in bits if x[0][4 - length:] == c], length + 1) for c in longer)) / 2 if longer else own

    def cost(context: bytes, before: str, bit: int) -> float:
        known = [(c, x) for c, b, x in seen if b == before]
        return math.log10(probability([*known, (context, bit)]) / (probability(known) if known else 1))

    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("doc_id").isin(*training)).collect()}
    assert got == pytest.approx({i: sum(cost(*d) for d in decisions(x)) for i, x in enumerate(data)}, rel=1e-5)


def test_probabilities_add_up():
    import numpy as np

    from dropledger.llm.context_tree import DEPTH, code

    rng = np.random.default_rng(1)
    seen = np.unique(rng.integers(97, 100, (60, DEPTH + 1)) @ (1 << 8 * np.arange(DEPTH + 1))).astype(np.uint64)
    every = np.unique(np.concatenate([seen, (seen[0] >> np.uint64(8) << np.uint64(8)) + np.arange(256, dtype=np.uint64)]))
    total = 10 ** code(every, np.isin(every, seen).astype(float) * 3)
    assert total[every >> np.uint64(8) == seen[0] >> np.uint64(8)].sum() == pytest.approx(1)
