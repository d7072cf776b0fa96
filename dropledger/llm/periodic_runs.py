"""Runs of words that repeat themselves, such as a line that a page has a hundred times over.

A run is a stretch of words with a smallest period q, the distance at which its words come
again, that holds at least three periods and that no neighbouring word extends. Short periods
are found by comparing the words with those q further on. Longer ones have scales: a scale names
all strings of k words and keeps the smallest name of every window of starts (its minimizer).
Within a run whose period lies between k / 1.5 and k, windows a period apart hold the same
names, so a minimizer's next equal one is exactly a period away. Such pairs are the seeds; the
words around them are compared one by one to find where the run begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dropledger.llm.textarrays import Texts, Words, doubled, slices, sliding_min

#: Periods up to this one are found by comparing words directly.
SHORT = 8
#: Periods that a run holds at least. The windows of a scale are fitted to it.
TURNS = 3
RUN = StructType().add("start", "long").add("length", "long").add("period", "long")


def stretches(equal: np.ndarray, opens: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """[from, to) of the longest stretches of true values; none goes on across a place in ``opens``."""
    starts, ends = equal.copy(), equal.copy()
    starts[1:] &= ~equal[:-1]
    ends[:-1] &= ~equal[1:]
    if opens is not None:
        starts[opens] = equal[opens]
        ends[opens[1:] - 1] = equal[opens[1:] - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def seeds(names: np.ndarray, doc: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Chains of minimizers that come again after the same number of words, between ``least`` and ``most``:
    each chain's first and last minimizer and its number of words, and the width of the windows."""
    grams, width = doubled(names, most), 2 * least - most + 1
    if len(grams) < width:
        return *[np.zeros(0, np.int64)] * 3, width
    smallest = ~sliding_min(grams, width)
    smallest = ~sliding_min(np.pad(smallest, width - 1, constant_values=np.iinfo(np.uint64).max), width)
    chosen = np.flatnonzero(smallest == grams)  # the smallest of at least one window
    chosen = chosen[np.argsort(grams[chosen], kind="stable")]
    at, again = chosen[:-1], chosen[1:]
    lag = again - at
    pairs = np.flatnonzero((grams[at] == grams[again]) & (lag >= least) & (lag <= most) & (doc[at] == doc[again + most - 1]))
    pairs = pairs[np.lexsort((at[pairs], lag[pairs]))]
    at, lag = at[pairs], lag[pairs]
    new = np.ones(len(at), bool)
    new[1:] = (lag[1:] != lag[:-1]) | (at[1:] > at[:-1] + width) | (doc[at[1:]] != doc[at[:-1]])
    first = np.flatnonzero(new)
    return at[first], at[np.append(first[1:], len(at)) - 1] if len(at) else at, lag[first], width


def extended(names: np.ndarray, doc: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) around the seeds of a scale."""
    first, last, lag, width = seeds(names, doc, least, most)
    starts = np.searchsorted(doc, np.arange(doc[-1] + 2))
    low, high = np.maximum(first - width, starts[doc[first]]), np.minimum(last + most + width, starts[doc[first] + 1] - lag)
    size = high - low
    opens = np.cumsum(size) - size
    here = np.arange(size.sum()) + np.repeat(low - opens, size)
    a, b = stretches(names[here] == names[here + np.repeat(lag, size)], opens)
    chain = np.searchsorted(opens, a, side="right") - 1
    a, b = a + (low - opens)[chain], b + (low - opens)[chain]
    # a run ends within a window's width of its outermost seeds; what goes on beyond has a smaller period
    whole = (a > low[chain]) | (low[chain] == starts[doc[first[chain]]])
    whole &= (b < high[chain]) | (high[chain] == starts[doc[first[chain]] + 1] - lag[chain])
    return a[whole], (b + lag[chain])[whole], lag[chain][whole]


def find_runs(names: np.ndarray, doc: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run among the words of several documents, by start and period."""
    found = []
    for period in range(1, min(SHORT, len(names) - 1) + 1):
        a, b = stretches((names[:-period] == names[period:]) & (doc[:-period] == doc[period:]))
        found.append((a, b + period, np.full(len(a), period)))
    place, least = np.arange(len(names)), SHORT + 1
    while True:
        long_enough = np.bincount(doc, minlength=1)[doc] >= TURNS * least
        if not long_enough.any():
            break
        names, doc, place = names[long_enough], doc[long_enough], place[long_enough]
        most = (least - 1) * 3 // 2
        a, b, period = extended(names, doc, least, most)
        found.append((place[a], place[b - 1] + 1, period))
        least = most + 1
    start, end, period = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
    runs = np.flatnonzero(end - start >= np.maximum(least_words, TURNS * period))
    runs = runs[np.lexsort((period[runs], end[runs], start[runs]))]  # of a stretch's periods the smallest counts
    new = np.ones(len(runs), bool)
    new[1:] = (start[runs][1:] != start[runs][:-1]) | (end[runs][1:] != end[runs][:-1])
    runs = runs[new]
    runs = runs[np.lexsort((period[runs], start[runs]))]
    return start[runs], (end - start)[runs], period[runs]


def joined(texts: Texts, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    doc, size = words.doc[keep], words.end[keep] - words.start[keep] + 1  # each with a blank after it
    ends = np.cumsum(size)
    data = np.append(texts.data, np.uint8(32))[np.arange(size.sum()) + np.repeat(words.start[keep] - ends + size, size)]
    data[ends - 1] = 32
    last = np.flatnonzero(np.diff(doc, append=-1))
    lengths = np.bincount(doc, weights=size, minlength=len(texts)).astype(np.int64)
    lengths[doc[last]] -= 1
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(data, ends[last] - 1))])


def structs(*columns: np.ndarray, mask: np.ndarray | None = None) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["start", "length", "period"], mask=None if mask is None else pa.array(mask))


def periodic_runs(docs: DataFrame, least_words: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of at least ``least_words`` words in each whole text, and the text with each run cut to its first period.

    Words are ``[^\\x20\\x09-\\x0D]+``, numbered from 0. Returns for every row the id under its own name,
    runs (start, length and period in words, by start, then period), strongest (the run with the most
    periods; of several the first, then that with the shortest period; null without a run) and collapsed
    (the words that no run has after its first period, joined by one space). Null, empty and blank texts
    have no runs and collapse to an empty text. Rows with equal ids have a result each; other columns are
    not looked at. A text is worked on as a whole and takes some 30 bytes of memory for each of its bytes.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = Texts(batch["text"])
            words = Words(texts)
            start, length, period = find_runs(words.name, words.doc, least_words)
            steps = np.zeros(len(words.doc) + 1, np.int64)
            np.add.at(steps, start + period, 1)
            np.add.at(steps, start + length, -1)
            keep = np.flatnonzero(np.cumsum(steps[:-1]) == 0)

            doc = words.doc[start]
            start = start - np.searchsorted(words.doc, doc)
            best = np.lexsort((period, start, -length / period, doc))
            best = best[np.diff(doc[best], prepend=-1) > 0]
            strongest, none = np.zeros((3, len(texts)), np.int64), np.ones(len(texts), bool)
            strongest[:, doc[best]], none[doc[best]] = (start[best], length[best], period[best]), False
            offsets = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(offsets, structs(start, length, period)),
                                              structs(*strongest, mask=none), joined(texts, words, keep)], ["id", "runs", "strongest", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([rows.schema["id"]]).add("runs", ArrayType(RUN)).add("strongest", RUN).add("collapsed", "string")
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def runs_report(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the strongest of them, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    best = F.col("strongest")
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*", F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
