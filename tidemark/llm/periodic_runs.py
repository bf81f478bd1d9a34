"""Finds stretches of words that repeat with a period, and collapses them to their first period.

A run of period q that is at least four periods long holds an aligned block of
``b`` words, ``b / 2 <= q < b``, and that block's nearest other occurrence, before or
after it, is exactly q words away. So for each dyadic length ``b`` the aligned blocks are
looked up in a suffix array, where the suffixes that begin with a block stand together.
A wavelet matrix over the array finds the next and the previous occurrence among
them, however many there are. Their distance is the step of the progression in which a
periodic block recurs: it is the candidate period, which is then extended both ways.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A run has this many words at least, and this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Words of several documents that are searched together; a longer document is searched alone.
BLOCK_WORDS = 250_000


class WaveletMatrix:
    """Counts and selects values within ranges of an array, for many ranges at once."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for bit in reversed(range(max(int(values.max()).bit_length(), 1))):
            one = values >> bit & 1
            zeros = np.concatenate([[0], np.cumsum(1 - one)])
            self.levels.append((bit, zeros, int(zeros[-1])))
            values = np.concatenate([values[one == 0], values[one == 1]])

    def below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many entries of each range are smaller than ``value``."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros, total in self.levels:
            a, b = zeros[low], zeros[high]
            one = (value >> bit & 1).astype(bool)
            found += np.where(one, b - a, 0)
            low, high = np.where(one, total + low - a, a), np.where(one, total + high - b, b)
        return found

    def select(self, low: np.ndarray, high: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The ``nth`` smallest entry of each range, from 0."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros, total in self.levels:
            a, b = zeros[low], zeros[high]
            one = nth >= b - a
            nth = np.where(one, nth - (b - a), nth)
            found |= one.astype(np.int64) << bit
            low, high = np.where(one, total + low - a, a), np.where(one, total + high - b, b)
        return found


def _regroup(suffixes: np.ndarray, keys: np.ndarray, places: np.ndarray, order: np.ndarray, rank: np.ndarray, size: np.ndarray) -> None:
    """Sorts the suffixes at ``places`` of the array by their keys; equal keys share the place of the first as their rank."""
    by = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[by], keys[by]
    order[places] = suffixes
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(first, len(keys)))
    rank[suffixes], size[suffixes] = np.repeat(places[first], sizes), np.repeat(sizes, sizes)


def candidates(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of two equal blocks in each run. ``words`` are numbers that differ between documents, ``ends`` where each word's document ends."""
    n = len(words)
    order, rank, size = np.empty(n, np.int64), np.empty(n, np.int64), np.empty(n, np.int64)
    _regroup(np.arange(n), words, np.arange(n), order, rank, size)
    length, blocks = 1, []
    while True:
        places = np.flatnonzero(size[order] > 1)  # suffixes that share their first words with others
        if not len(places):
            break
        suffixes = order[places]
        after = suffixes + length
        following = np.where(after < ends[suffixes], rank[np.minimum(after, n - 1)], -1)
        _regroup(suffixes, rank[suffixes] * (n + 1) + following + 1, places, order, rank, size)
        length *= 2
        aligned = suffixes[(suffixes % length == 0) & (size[suffixes] > 1)]
        blocks.append((aligned, rank[aligned], rank[aligned] + size[aligned], np.full(len(aligned), length)))
    if not blocks:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, low, high, length = (np.concatenate(x) for x in zip(*blocks))
    matrix = WaveletMatrix(order)
    before = matrix.below(low, high, at)
    found = []
    for nth, has in ((before - 1, before > 0), (before + 1, before + 1 < high - low)):
        other = matrix.select(low[has], high[has], nth[has])
        step = np.abs(other - at[has])
        near = (step < length[has]) & (2 * step >= length[has])
        found.append((np.minimum(other, at[has])[near], step[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning."""
    most, at, step = min(len(a), len(b)), 0, 32
    while at < most:
        differ = a[at:at + step][:most - at] != b[at:at + step][:most - at]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return most


def runs(words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs by start, then period, for words as in :func:`candidates`."""
    at, period = candidates(words, ends)
    known: dict[tuple[int, int], int] = {}
    order, start, end, last = np.lexsort((at, period)), 0, 0, 0
    for s, q in zip(at[order].tolist(), period[order].tolist()):
        if q == last and start <= s and s + q < end:
            continue  # in the run just found
        start, end, last = s - _agree(words[:s][::-1], words[:s + q][::-1]), s + q + _agree(words[s:], words[s + q:]), q
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * q):
            known.setdefault((start, end), q)  # periods ascend, so the smallest stays
    return sorted(((start, end - start, q) for (start, end), q in known.items()), key=lambda r: (r[0], r[2]))


def _collapse(texts: list[str | None]) -> tuple[list[list[dict[str, int]]], list[bytes]]:
    split = [(t or "").encode().split() for t in texts]
    numbers = defaultdict(count().__next__)
    sizes = np.array([len(w) for w in split])
    ends = np.cumsum(sizes)
    words = np.concatenate([np.fromiter(map(numbers.__getitem__, w), np.int64, len(w)) for w in split])
    words += np.repeat(np.arange(len(split)), sizes) * len(numbers)
    found: list[list[dict[str, int]]] = [[] for _ in texts]
    gone: dict[int, np.ndarray] = {}
    for start, length, period in runs(words, np.repeat(ends, sizes)) if len(words) else []:
        doc = int(np.searchsorted(ends, start, "right"))
        start -= int(ends[doc] - sizes[doc])
        found[doc].append({"start": start, "length": length, "period": period})
        gone.setdefault(doc, np.zeros(sizes[doc], bool))[start + period:start + length] = True
    for doc, dropped in gone.items():
        split[doc] = [w for w, drop in zip(split[doc], dropped.tolist()) if not drop]
    return found, [b" ".join(w) for w in split]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``, one row per input row.

    Words are what stands between ASCII white space. A run is a stretch of at least six
    words and four periods that cannot be extended; ``runs`` lists start (in words, from
    0), length and smallest period by start, then period. ``collapsed`` is the text
    without the words that any run repeats from its first period, joined by single
    spaces. NULL and empty texts have no words, further columns are ignored, and
    no row depends on others, so repeated rows get equal results. A text of any length
    is searched whole, in memory that grows with its number of words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            room = np.cumsum([(len(t.as_buffer() or b"") if t.is_valid else 0) // 6 + 1 for t in batch.column("text")])
            i = 0
            while i < batch.num_rows:
                j = max(i + 1, int(np.searchsorted(room, (room[i - 1] if i else 0) + BLOCK_WORDS, "right")))
                part = batch.slice(i, j - i)
                found, texts = _collapse(part.column("text").to_pylist())
                kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                                                 ["doc_id", "runs", "collapsed"])
                i = j

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
