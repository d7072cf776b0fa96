"""Made-up documents that the tests of the corpus operators share."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, chunk int, score string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(1, 9))) for _ in range(n)]


def rows() -> list[tuple]:
    """Copies, near copies, shared passages, and odd rows: null, empty, blank, short, very long, accents, ids that repeat."""
    base, passage = words(1, 120), words(2, 40)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:60], "changed", *base[61:]]), " ".join([*words(3, 50), *passage, *words(4, 30)]),
             "\t".join([*words(5, 20), *passage]) + "\n", None, "", " \n ", "short", "short", "Été où ça naïve " * 12, " ".join(words(6, 30_000)), "?! 123 ...",
             " ".join(passage[:12]), " ".join(passage[:13]), "x" * 200, "x" * 49, "x" * 50]
    found = [(3 * i + 7, t, ("en", "fr", None)[i % 3], ("b", "a", None)[i % 3], i, "own") for i, t in enumerate(texts)]
    return [*found, (found[0][0], "the same id again " * 5, "en", "a", 0, None), found[3]]


def frame(spark, some=None):
    return spark.createDataFrame(rows() if some is None else some, SCHEMA)
