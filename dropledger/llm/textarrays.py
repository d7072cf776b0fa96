"""A batch of texts as one byte array, and 64-bit names for strings in it.

All operators that look at every byte or word of a corpus work on whole Arrow
batches with numpy: the texts of a batch lie end to end in one ``uint8`` array
and `doc` boundaries are kept beside it, so no Python code runs per byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xD1B54A32D192ED03)
#: one random 64-bit value for each byte value
_BYTE_NAMES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that any of their bits can be used."""
    x = x ^ (x >> np.uint64(32))
    x *= _ODD
    x ^= x >> np.uint64(29)
    return x


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The name of string ab from the names of a and b."""
    x = a * _GOLDEN
    x += b
    x ^= x >> np.uint64(31)
    x *= _ODD
    return x


class Texts:
    """Texts end to end. ``starts`` has len(texts) + 1 offsets; null texts are empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
        column = column.cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64) if len(column) else np.zeros(1, np.int64)
        offsets = offsets[column.offset:column.offset + len(column) + 1]
        buffer = column.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        self.starts = offsets - offsets[0]
        if column.null_count:  # a null may still own bytes
            lengths = np.diff(self.starts)
            null = np.asarray(column.is_null())
            if lengths[null].any():
                self.data = self.data[np.repeat(~null, lengths)]
                self.starts = np.concatenate([[0], np.cumsum(np.where(null, 0, lengths))])

    def __len__(self) -> int:
        return len(self.starts) - 1

    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    def doc_of_byte(self) -> np.ndarray:
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths())


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of a batch: byte spans, 64-bit names and documents."""

    def __init__(self, texts: Texts, data: np.ndarray | None = None):
        x = texts.data if data is None else data
        n = len(x)
        blank = (x == 32) | ((x >= 9) & (x <= 13))
        first = np.zeros(n + 1, bool)
        first[texts.starts] = True  # a document's first byte opens a word, the byte before ends one
        before = np.ones(n, bool)
        before[1:] = blank[:-1]
        before |= first[:n]
        after = np.ones(n, bool)
        after[:-1] = blank[1:]
        after |= first[1:]
        self.start = np.flatnonzero(~blank & before)
        self.end = np.flatnonzero(~blank & after) + 1
        self.doc = (np.searchsorted(texts.starts, self.start, side="right") - 1).astype(np.int32)
        self.blank = blank
        if not len(self.start):
            self.name = np.zeros(0, np.uint64)
            return
        size = self.end - self.start
        powers = np.full(int(size.max()), _GOLDEN, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers)
        inside = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
        values = _BYTE_NAMES[x[~blank]] * powers[inside]
        self.name = mix(np.add.reduceat(values, np.cumsum(size) - size))


def byte_names(data: np.ndarray) -> np.ndarray:
    return _BYTE_NAMES[data]


def doubled(names: np.ndarray, length: int) -> np.ndarray:
    """Names of all strings of ``length`` units, from those of one unit, by doubling:
    a string of 2h units is named after its two halves, one of another length after
    the two overlapping strings of the largest power of two. Starts beyond
    len(names) - length have no string and are left out."""
    h = 1
    while 2 * h <= length:
        names = pair(names[:max(0, len(names) - h)], names[h:])
        h *= 2
    if h < length:
        off = length - h
        names = pair(names[:max(0, len(names) - off)], names[off:])
    return names


def within_one(doc: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of ``length`` units from each start lies in one document."""
    m = max(0, len(doc) - length + 1)
    return doc[:m] == doc[length - 1:length - 1 + m]


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by doubling."""
    h = 1
    while 2 * h <= width:
        x = np.minimum(x[:max(0, len(x) - h)], x[h:])
        h *= 2
    if h < width:
        off = width - h
        x = np.minimum(x[:max(0, len(x) - off)], x[off:])
    return x


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` units lie in a string of ``length`` units from one of the distinct ``starts``."""
    steps = np.zeros(n + 1, np.int32)
    steps[starts] += 1
    steps[starts + length] -= 1
    return np.cumsum(steps[:n]) > 0


def slices(batches, text: str = "text", size: int = 4 << 20):
    """Cuts Arrow batches so that each holds some ``size`` bytes of text, or a single longer text."""
    for batch in batches:
        ends = Texts(batch.column(text)).starts[1:]
        at = 0
        while at < len(ends):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def grams(texts: Texts, order: int, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and one end mark after each text: the byte below its ``order`` preceding bytes, the last
    one highest, as one integer, and its document. ``edge`` is the end mark, and stands before a text too.
    The integers have 32 bits if that is enough."""
    kind = np.uint32 if order < 4 else np.uint64
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), texts.lengths() + 1)
    x = np.insert(texts.data, texts.starts[1:], edge).astype(kind)
    starts, ends = (at + np.arange(len(texts)) for at in (texts.starts[:-1], texts.starts[1:]))
    key = x.copy()
    for back in range(1, order + 1):
        before = np.full(len(x), edge, kind)
        before[back:] = x[:-back]
        for place in range(back - 1):  # reaches beyond the end mark of the text before
            before[np.minimum(starts + place, ends)] = edge
        before <<= kind(8 * (order - back + 1))
        key |= before
    return key, doc
