"""Finding strings that a document with a smaller id has too.

:class:`Repeats` runs two rounds of questions to the whole corpus
(:mod:`dropledger.llm.exchange`). A string that repeats has a repeated part, so
the first round names only the smallest part of each string and leaves the few
strings worth comparing; it also finds documents whose whole text a smaller id
has, which need no further look. The second round compares the strings
themselves. What the units are (bytes, words), how strings are dealt out and how
they are compared is up to the subclasses.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dropledger.llm.exchange import bits, by_bucket, groups, ids_of, in_order, unbits
from dropledger.llm.textarrays import Texts, covered, doubled, mix, sliding_min, within_one

BINARY = {"chunk": pa.int64(), "bucket": pa.int32()}


def rows_table(rows: list[tuple], names: str) -> pa.Table:
    """Rows as a table; all columns but chunk and bucket are binary."""
    names = names.split()
    schema = pa.schema([(n, BINARY.get(n, pa.binary())) for n in names])
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * len(names), schema.types, strict=True)], schema)


def ddl(names: str) -> str:
    return ", ".join(f"{n} {'long' if n == 'chunk' else 'int' if n == 'bucket' else 'binary'}" for n in names.split())


def spread(values: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """One value for each run, repeated over the runs' members."""
    return np.repeat(values, np.diff(np.append(starts, n)))


def distinct_names(names: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's distinct names, whether two of its documents have them, and the index of each name among them."""
    run = np.ones(len(names), bool)  # neighbours often share a name
    run[1:] = (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(run)
    order = np.argsort(names[at], kind="stable")
    first = groups(names[at][order])
    last = np.append(first[1:], len(order)) - 1
    docs = doc[at][order]
    index = np.empty(len(order), np.int64)
    index[order] = spread(np.arange(len(first)), first, len(order))
    return mix(names[at][order][first]), docs[first] != docs[last], index[np.cumsum(run) - 1]


def first_in_chunk(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of each distinct name's first occurrence, ascending, and for every name the index into these."""
    order = np.argsort(names, kind="stable")
    start = groups(names[order])
    first = order[start]
    by_place = np.argsort(first)
    place = np.empty(len(first), np.int64)
    place[by_place] = np.arange(len(first))
    index = np.empty(len(order), np.int64)
    index[order] = spread(place, start, len(order))
    return first[by_place], index


def digests(texts: Texts) -> np.ndarray:
    """128 bits of each whole text, as two integers."""
    data, s = memoryview(np.ascontiguousarray(texts.data)), texts.starts
    joined = b"".join(hashlib.blake2b(data[s[i]:s[i + 1]], digest_size=16).digest() for i in range(len(texts)))
    return np.frombuffer(joined, np.uint64).reshape(-1, 2)


def split_bits(flags: np.ndarray, sizes: list[int]) -> Iterator[bytes]:
    """The flags of each of several arrays that were joined, packed."""
    at = 0
    for n in sizes:
        yield bits(flags[at:at + n])
        at += n


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Ids of which neighbours are often equal: the runs' ids, and a bit for each start of a run."""
    starts = groups(ids)
    flags = np.zeros(len(ids), bool)
    flags[starts] = True
    return ids[starts].tobytes(), bits(flags)


def unpack_ids(runs: bytes, flags: bytes, n: int) -> np.ndarray:
    return np.frombuffer(runs, np.int64)[np.cumsum(unbits(flags, n)) - 1] if n else np.zeros(0, np.int64)


class Repeats:
    """Strings of ``length`` units that a document with a smaller id has too."""

    #: bytes of a packed string
    width: int

    def __init__(self, length: int, part: int, buckets: int):
        self.length, self.part, self.buckets = length, part, buckets

    def units(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The name and the document of every unit."""
        raise NotImplementedError

    def names(self, units: np.ndarray, at: np.ndarray) -> np.ndarray:
        """64-bit names of the strings that start at the given units."""
        raise NotImplementedError

    def packed(self, units: np.ndarray, at: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each string a name by which strings are dealt out, and its ``width`` bytes to compare."""
        raise NotImplementedError

    def classes(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """An order of the packed strings in which equal ones are neighbours, and where each class starts."""
        raise NotImplementedError

    def _parts(self, units: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        one = within_one(doc, self.length)
        return sliding_min(doubled(units, self.part), self.length - self.part + 1)[one], doc[:len(one)][one]

    def _ask_parts(self, table: pa.Table) -> pa.Table:
        chunk, table = table["chunk"][0].as_py(), in_order(table)
        texts = Texts(table["text"])
        names, local, _ = distinct_names(*self._parts(*self.units(texts)))
        order, bound = by_bucket(names, self.buckets)
        digest, ids = digests(texts), ids_of(table)
        order2, bound2 = by_bucket(digest[:, 0], self.buckets)
        rows = []
        for b in range(self.buckets):
            i, j = order[bound[b]:bound[b + 1]], order2[bound2[b]:bound2[b + 1]]
            if len(i) or len(j):
                rows.append((chunk, b, names[i].astype(np.uint32).tobytes(), bits(local[i]), digest[j].tobytes(), ids[j].tobytes()))
        return rows_table(rows, "chunk bucket names local digests ids")

    def _answer_parts(self, table: pa.Table) -> pa.Table:
        each = [np.frombuffer(x, np.uint32) for x in table["names"].to_pylist()]
        sizes, names = [len(x) for x in each], np.concatenate(each)
        local = np.concatenate([unbits(x, n) for x, n in zip(table["local"].to_pylist(), sizes, strict=True)])
        order = np.argsort(names, kind="stable")
        first = groups(names[order])
        shared = np.zeros(len(names), bool)
        if len(first):
            several = (np.diff(np.append(first, len(order))) > 1) | np.logical_or.reduceat(local[order], first)
            shared[order] = spread(several, first, len(order))

        digest = np.concatenate([np.frombuffer(x, np.uint64).reshape(-1, 2) for x in table["digests"].to_pylist()])
        each = [np.frombuffer(x, np.int64) for x in table["ids"].to_pylist()]
        ids = np.concatenate(each)
        order = np.lexsort((ids, digest[:, 1], digest[:, 0]))
        new = np.ones(len(order), bool)
        new[1:] = (digest[order][1:] != digest[order][:-1]).any(axis=1)
        first, copies = np.flatnonzero(new), np.empty(len(ids), bool)
        copies[order] = ids[order] > spread(ids[order][first], first, len(order))
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "shared": pa.array(split_bits(shared, sizes), pa.binary()),
                         "copies": pa.array(split_bits(copies, [len(x) for x in each]), pa.binary())})

    def _ask_strings(self, table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, table = table["chunk"][0].as_py(), in_order(table)
        texts = Texts(table["text"])
        units, doc = self.units(texts)
        names, _, index = distinct_names(*self._parts(units, doc))
        order, bound = by_bucket(names, self.buckets)
        order2, bound2 = by_bucket(digests(texts)[:, 0], self.buckets)
        shared, copies = np.zeros(len(names), bool), np.zeros(len(texts), bool)
        for b, s, c in zip(*(answers[x].to_pylist() for x in ("bucket", "shared", "copies")), strict=True):
            i, j = order[bound[b]:bound[b + 1]], order2[bound2[b]:bound2[b + 1]]
            shared[i], copies[j] = unbits(s, len(i)), unbits(c, len(j))
        at = np.flatnonzero(within_one(doc, self.length))[shared[index]]
        at = at[~copies[doc[at]]]
        ids, names = ids_of(table), self.names(units, at)
        at_first = at[first := first_in_chunk(names)[0]]
        key, strings = self.packed(units, at_first, names[first])
        order, bound = by_bucket(key, self.buckets)
        rows = [(chunk, b, strings[i].tobytes(), *pack_ids(ids[doc[at_first[i]]]), None, None)
                for b in range(self.buckets) if len(i := order[bound[b]:bound[b + 1]])]
        mask = np.zeros(len(doc), bool)
        mask[at] = True
        rows.append((chunk, chunk % self.buckets, b"", b"", b"", bits(mask), bits(copies)))  # what it has learnt, for the last step
        return rows_table(rows, "chunk bucket strings ids turns mask copies")

    def _answer_strings(self, table: pa.Table) -> pa.Table:
        each = [np.frombuffer(x, np.uint8).reshape(-1, self.width) for x in table["strings"].to_pylist()]
        sizes = [len(x) for x in each]
        ids = np.concatenate([unpack_ids(*x) for x in zip(table["ids"].to_pylist(), table["turns"].to_pylist(), sizes, strict=True)])
        smaller = np.zeros(len(ids), bool)
        if len(ids):
            order, first = self.classes(np.concatenate(each))
            smaller[order] = ids[order] > spread(np.minimum.reduceat(ids[order], first), first, len(order))
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "smaller": pa.array(split_bits(smaller, sizes), pa.binary()),
                         "mask": table["mask"], "copies": table["copies"]})

    def answers(self, dealt: DataFrame) -> DataFrame:
        """For every chunk, what :meth:`repeated` needs to know of the rest of the corpus."""
        first = dealt.groupBy("chunk").applyInArrow(lambda t: self._ask_parts(t), ddl("chunk bucket names local digests ids"))
        first = first.groupBy("bucket").applyInArrow(lambda t: self._answer_parts(t), ddl("chunk bucket shared copies"))
        second = dealt.groupBy("chunk").cogroup(first.groupBy("chunk")).applyInArrow(
            lambda t, answers: self._ask_strings(t, answers), ddl("chunk bucket strings ids turns mask copies"))
        return second.groupBy("bucket").applyInArrow(lambda t: self._answer_strings(t), ddl("chunk bucket smaller mask copies"))

    def repeated(self, ids: np.ndarray, units: np.ndarray, doc: np.ndarray, answers: pa.Table) -> np.ndarray:
        """Which units of a chunk lie in a string that a smaller id has."""
        own = next(r for r in answers.select(["mask", "copies"]).to_pylist() if r["mask"] is not None)
        at, copies = np.flatnonzero(unbits(own["mask"], len(doc))), unbits(own["copies"], len(ids))
        names = self.names(units, at)
        first, index = first_in_chunk(names)
        order, bound = by_bucket(self.packed(units, at[first], names[first])[0], self.buckets)
        smaller = np.zeros(len(first), bool)
        for b, s, m in zip(*(answers[x].to_pylist() for x in ("bucket", "smaller", "mask")), strict=True):
            if m is None:
                i = order[bound[b]:bound[b + 1]]
                smaller[i] = unbits(s, len(i))
        again = smaller[index] | (ids[doc[at]] > ids[doc[at[first]]][index])
        long_enough = np.bincount(doc, minlength=len(ids)) >= self.length
        return covered(at[again], self.length, len(doc)) | (copies & long_enough)[doc]


def removed_spans(gone: np.ndarray, doc: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """For every document its maximal runs of removed units, as [from, to) counted from its start."""
    n = len(gone)
    edge = np.zeros(n + 1, bool)  # where a run of removed or kept units begins or ends, or a document does
    edge[1:n] = (gone[1:] != gone[:-1]) | (doc[1:] != doc[:-1])
    edge[[0, n]] = True
    cut = np.flatnonzero(edge)
    out = gone[cut[:-1]] if n else np.zeros(len(cut) - 1, bool)
    opens, closes = cut[:-1][out], cut[1:][out]
    spans = pa.StructArray.from_arrays([pa.array(x - starts[doc[opens]], pa.int64()) for x in (opens, closes)], ["from", "to"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, starts), pa.int32()), spans)
