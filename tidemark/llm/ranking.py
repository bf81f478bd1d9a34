"""Ranks all documents for many queries at once and does the work that queries share only once.

Each query is a list of terms. Neighbouring terms that several queries hold are
merged into a shared node, round by round, so that the queries become sums over a
graph of shared parts. For a block of documents, the score of every term is
computed once, then every shared node from its two parts, then the queries.

A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``, where ``N`` counts the
documents with terms and ``df`` those with this term. It is worth its weight times
``10^9 tf div (1000 tf + 8m)`` in a document, where ``m`` is 25 plus 75 times the
document's length over the mean length. All of it is integer arithmetic, so that sums
do not depend on their order.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.text import words
from tidemark.llm.topk import best

#: Terms, repeats included, of the queries that are evaluated together. Each block of queries reads the documents once.
BLOCK_TERMS = 50_000
#: Documents whose scores are held at once.
BLOCK_DOCS = 512
#: Stands for a missing document id, which comes after all others.
LAST = (1 << 63) - 1
#: Lower-cases A-Z and turns every ASCII character that is neither a letter nor a digit into a space.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass
class SharedPlan:
    """Queries as sums over shared nodes. Numbers below ``len(terms)`` are terms; each round's nodes follow."""

    terms: dict[bytes, int]
    rounds: list[np.ndarray]  # two parts of each new node
    queries: list[np.ndarray]

    @property
    def size(self) -> int:
        return len(self.terms) + sum(r.shape[1] for r in self.rounds)


def share(queries: list[list[str]]) -> SharedPlan:
    """Finds the parts that queries share. Terms go from the most to the least common one, so that shared ones meet."""
    held = Counter(t for q in queries for t in set(q))
    terms = {t.encode(): i for i, t in enumerate(sorted(held, key=lambda t: (-held[t], t)))}
    lists, size, rounds = [sorted(terms[t.encode()] for t in q) for q in queries], len(terms), []
    while True:
        counts = Counter(pair for parts in lists for pair in set(zip(parts, parts[1:])))
        nodes: dict[tuple[int, int], int] = {}
        for n, parts in enumerate(lists):
            merged, i = [], 0
            while i < len(parts):
                here, after = counts[tuple(parts[i:i + 2])], counts[tuple(parts[i + 1:i + 3])]
                if here > 1 and here >= after:
                    merged.append(nodes.setdefault((parts[i], parts[i + 1]), size + len(nodes)))
                    i += 2
                else:
                    merged.append(parts[i])
                    i += 1
            lists[n] = merged
        if not nodes:
            return SharedPlan(terms, rounds, [np.array(parts, np.int64) for parts in lists])
        rounds.append(np.array(list(nodes), np.int64).T)
        size += len(nodes)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[list[bytes]]]]:
    """Ids and words of up to ``BLOCK_DOCS`` documents at a time."""
    for i in range(0, batch.num_rows, BLOCK_DOCS):
        part = batch.slice(i, BLOCK_DOCS)
        yield part.column("doc").to_numpy(), [(t or "").encode().translate(TO_WORDS).split() for t in part.column("text").to_pylist()]


def _found(split: list[list[bytes]], terms: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term, document and number of occurrences of the given terms."""
    hits = [np.array([i for i in map(terms.get, w) if i is not None], np.int64) for w in split]
    places = np.concatenate(hits) * len(split) + np.repeat(np.arange(len(split)), [len(h) for h in hits])
    places, tf = np.unique(places, return_counts=True)
    return places // len(split), places % len(split), tf


def count_terms(docs: DataFrame, terms: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their length in terms, and documents that hold each of ``terms``. One row a task and term is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for _, split in _texts(batch):
                np.add.at(totals, _found(split, terms)[0], 1)
                totals[-2:] += sum(1 for w in split if w), sum(map(len, split))
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["place", "n"])

    counts = np.zeros(len(terms) + 2, np.int64)
    for place, n in docs.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        counts[place] = n
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def _rank_block(docs: DataFrame, item_ids: pa.Array, queries: list[list[str]], k: int) -> DataFrame:
    plan = share(queries)
    n_docs, length, df = count_terms(docs, plan.terms)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in df], np.int64)

    def scores(split: list[list[bytes]]) -> np.ndarray:
        """One row a query, one column a document."""
        values = np.zeros((plan.size, len(split)), np.int64)
        term, doc, tf = _found(split, plan.terms)
        m = np.array([25 + 75 * len(w) * n_docs // max(length, 1) for w in split], np.int64)
        values[term, doc] = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
        at = len(plan.terms)
        for left, right in plan.rounds:
            np.add(values[left], values[right], out=values[at:at + len(left)])
            at += len(left)
        return np.array([values[parts].sum(0) for parts in plan.queries]).reshape(len(plan.queries), len(split))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, score, doc = (np.zeros(0, np.int64) for _ in range(3))
        floor = np.ones(len(plan.queries), np.int64)  # what a document must reach to be among the best so far
        for batch in batches:
            for ids, split in _texts(batch):
                found = scores(split)
                more, column = np.nonzero(found >= floor[:, None])
                item, score, doc = np.append(item, more), np.append(score, found[more, column]), np.append(doc, ids[column])
                top = best(item, score, doc, k)
                item, score, doc = item[top], score[top], doc[top]
                full = np.flatnonzero(np.bincount(item, minlength=len(floor)) == k)
                floor[full] = score[np.searchsorted(item, full, "right") - 1]
        yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(item)), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])

    kind = "long" if pa.types.is_int64(item_ids.type) else "string"
    return docs.mapInArrow(run, f"item_id {kind}, doc_id long, score long")


def rank(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` highest-scoring documents of each item, best first.

    ``docs`` has an integer ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Equal scores go by ascending ``doc_id``, without an id last. Documents that share no
    term with an item are not ranked for it. NULL and empty texts have no terms, repeated
    documents are ranked one by one, repeated items count once, and different texts of one
    item count as one text. Further columns are ignored.

    Items are dealt into blocks of bounded size; each block reads the documents twice.
    """
    kind = items.schema["item_id"].dataType
    keyed = items.select("item_id", "text").distinct().select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    keyed = keyed.groupBy("item_id").agg(F.flatten(F.collect_list("words")).alias("words"))
    blocks = math.ceil((keyed.agg(F.sum(F.size("words"))).first()[0] or 0) / BLOCK_TERMS) or 1
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), "text")
    found = None
    for block in range(blocks):
        queries = keyed.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).sort("item_id").collect()
        if not queries and block:
            continue
        ids = pa.array([q.item_id for q in queries], to_arrow_type(kind)).cast(pa.int64() if kind.simpleString() in ("int", "bigint") else pa.string())
        part = _rank_block(rows, ids, [q["words"] for q in queries], k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").cast(kind), "rank", F.nullif("doc_id", F.lit(LAST)).alias("doc_id"), "score")
