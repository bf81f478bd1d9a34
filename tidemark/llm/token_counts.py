"""Token counts under a unigram model, with words that begin alike scored once.

The best segmentation of a prefix does not depend on what follows it. Distinct
pre-tokens are therefore put in a trie, each node gets its forward score once,
and the nodes where a pre-token ends keep its count.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How the vocabulary's text is split before pieces are looked up.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose counts a task remembers; beyond that it starts afresh.
REMEMBERED = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and ranks from a file with a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def unigram_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probabilities by Zipf's law, under which frequency falls as one over rank."""
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


class TrieCounter:
    """Counts the pieces in the best segmentation of pre-tokens. A byte without a piece of its own counts as one."""

    def __init__(self, scores: dict[bytes, float]) -> None:
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.known: dict[str, int] = {}

    def add(self, words: Iterable[str]) -> None:
        """Walks the trie of the given pre-tokens in order; a node's forward score serves all words below it."""
        scores, longest, unknown = self.scores.get, self.longest, self.unknown
        best, pieces, before = [0.0], [0], b""
        for raw, word in sorted((w.encode(), w) for w in words):
            shared = 0
            for a, b in zip(before, raw):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], pieces[shared + 1:]
            for end in range(shared + 1, len(raw) + 1):
                top, count = best[end - 1] + unknown, pieces[end - 1] + 1
                for start in range(max(0, end - longest), end):
                    score = scores(raw[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, pieces[start] + 1
                best.append(top)
                pieces.append(count)
            self.known[word] = pieces[len(raw)]
            before = raw

    def count(self, texts: Iterable[str | None]) -> list[int]:
        split = regex.compile(PRE_TOKEN).findall
        found = [split(t or "") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self.add(set().union(*found) - self.known.keys())
        return [sum(map(self.known.__getitem__, f)) for f in found]


def count_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, n_tokens``, one row per input row, for the vocabulary in ``ranks_file``.

    The file is read on the driver and sent with the tasks. NULL and empty texts have no tokens.
    """
    scores = unigram_scores(read_ranks(ranks_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TrieCounter(scores)
        for b in batches:
            for i in range(0, b.num_rows, 1000):
                part = b.slice(i, 1000)
                counts = pa.array(counter.count(part.column("text").to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), counts], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long")
