"""Nearest vectors by inner product, through cross-polytope hashing.

Several pseudo-rotations (random signs and fast Hadamard transforms) turn each unit
vector, and its table entry is the signed axis that it then points to most. A query
looks into the entries of the axes that it points to most itself, and everything found
there is compared exactly. How many axes a query probes is measured: a bounded
sample of queries is compared with all vectors, and enough axes are taken to find
the wanted share of their true neighbours.

Vectors are dealt to tasks by table and a range of axes. Ranges with many vectors are
split by a hash, and a query visits each part, so no task holds more than a bounded
number of vectors. Of equal vectors only as many stay as a query can return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import stored
from tidemark.llm.topk import best

TABLES = 2
TURNS = 3
#: Ranges of axes in each table.
RANGES = 16
#: Vectors that a task compares at once, and products that it holds.
PART_ROWS = 100_000
BLOCK_PRODUCTS = 8_000_000
#: Queries whose true neighbours tell how many axes to probe, and the share of these neighbours to find.
SAMPLE = 256
RECALL = 0.96


def axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """How far each vector points along each signed axis after the table's pseudo-rotation. Columns: all axes, then all reversed."""
    n, size = vectors.shape
    width = 1 << max(size - 1, 1).bit_length()
    turned = np.zeros((n, width))
    turned[:, :size] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (TURNS, width))
    for turn in signs:
        turned = turned * turn
        half = 1
        while half < width:
            pairs = turned.reshape(n, width // (2 * half), 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
            half *= 2
    return np.concatenate([turned, -turned], 1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of each pair of rows, summed from the first component to the last."""
    total = np.zeros(len(a))
    for x, y in zip(a.T, b.T):
        total += x * y
    return total


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    values, lengths = vectors.flatten().to_numpy(zero_copy_only=False), np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < lengths[:, None]] = values
    return out


class Nearest:
    """The best ``k`` items of some queries so far. Fast products choose the pairs, exact ones decide on them."""

    def __init__(self, k: int) -> None:
        self.k, self.query, self.score, self.item = k, np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, fast: np.ndarray) -> None:
        """``fast`` holds the products of all pairs, with rounding errors; pairs to leave out have minus infinity."""
        fast[query_ids[:, None] == ids] = -np.inf
        if len(ids) > self.k:
            last = np.partition(fast, len(ids) - self.k, axis=1)[:, len(ids) - self.k]
            slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
            fast[fast < (last - slack)[:, None]] = -np.inf
        row, column = np.nonzero(fast > -np.inf)
        pieces = range(0, len(row), 50_000)
        score = [products(queries[row[i:i + 50_000]], vectors[column[i:i + 50_000]]) for i in pieces]
        query, score, item = np.append(self.query, query_ids[row]), np.concatenate([self.score, *score]), np.append(self.item, ids[column])
        top = best(query, score, item, self.k)
        self.query, self.score, self.item = query[top], score[top], item[top]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.query), pa.array(self.item), pa.array(self.score)], ["query_id", "vec_id", "score"])


FOUND = "query_id long, vec_id long, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` items of each query. An item found several times counts once, by its best score."""
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def probes_needed(items: DataFrame, queries: DataFrame, size: int, k: int) -> int:
    """Axes per table that a query has to probe to find the share ``RECALL`` of its true neighbours.

    Measured on at most ``SAMPLE`` queries, each compared with all items. More than there are means all axes.
    """
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    ids, asked = sample.column("vec_id").to_numpy(), _matrix(sample.column("vector").combine_chunks(), size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(k)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), size)
            nearest.add(ids, asked, batch.column("vec_id").to_numpy(), vectors, asked @ vectors.T)
        yield nearest.rows()

    true = _ranked(items.select("vec_id", "vector").mapInArrow(run, FOUND), k)
    true = true.join(items.select("vec_id", "vector"), "vec_id").select("query_id", "vector").toArrow()
    if not len(ids) or true.num_rows < k * len(ids):
        return 4 * size  # all axes: each query returns all items
    vectors, order = _matrix(true.column("vector").combine_chunks(), size), np.argsort(ids)
    query = order[np.searchsorted(ids[order], true.column("query_id").to_numpy())]
    before = []  # axes that the query would probe earlier
    for table in range(TABLES):
        along, own = axes(asked, table)[query], axes(vectors, table).argmax(1)
        before.append((along > along[np.arange(len(own)), own][:, None]).sum(1))
    return int(np.quantile(np.min(before, 0), RECALL, method="higher")) + 1


def _probed(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """Whether each vector, as a query, looks into each axis of the table."""
    along = axes(vectors, table)
    last = np.partition(along, -probes, axis=1)[:, -probes] if probes <= along.shape[1] else along.min(1)
    return along >= last[:, None]


def nearest(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` items with the largest inner product for each query, nearest first.

    ``vectors`` has an integer ``vec_id`` and ``embedding``, an array of numbers;
    ``is_query`` is the condition that picks the queries. Candidates are all items but the
    query itself, and equal scores go by ascending id. Rows without an id, and vectors
    that are NULL, zero or hold a component that is NULL or not finite, take no
    part. Rows that share an id count as one item, as near as the nearest of them. A
    vector shorter than others counts as followed by zeros. Further columns are ignored.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                          F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"))
    kept = kept.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    nth = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    queries = stored(kept.where("asks").distinct())
    items = stored(kept.withColumn("nth", nth).where(F.col("nth") <= k + 1).select("vec_id", "vector").distinct())
    size = items.agg(F.max(F.size("vector"))).first()[0] or 1
    probes = probes_needed(items, queries, size, k)
    n_axes = axes(np.zeros((1, size)), 0).shape[1]
    per_range = -(-n_axes // RANGES)

    def place(batches: Iterator[pa.RecordBatch], asks: bool) -> Iterator[pa.RecordBatch]:
        """``cell``: the table and range of axes where an item is stored or a query looks."""
        for batch in batches:
            matrix = _matrix(batch.column("vector"), size)
            for table in range(TABLES):
                if asks:
                    wanted = np.add.reduceat(_probed(matrix, table, probes), np.arange(0, n_axes, per_range), axis=1) > 0
                    row, cell = np.nonzero(wanted)
                else:
                    row, cell = np.arange(len(matrix)), axes(matrix, table).argmax(1) // per_range
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table * RANGES + cell), *(batch.column(c).take(pa.array(row)) for c in ("vec_id", "vector"))], ["cell", "vec_id", "vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by cell and part, items before queries."""
        here, held, ready = None, [], None
        for batch in batches:
            place_of = batch.column("cell").to_numpy() << 32 | batch.column("part").to_numpy() << 1 | batch.column("asks").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.concatenate([[True], place_of[1:] != place_of[:-1]]))
            for i, j in zip(starts, np.append(starts[1:], len(place_of))):
                key, ids, matrix = int(place_of[i]), batch.column("vec_id").to_numpy()[i:j], _matrix(batch.column("vector").slice(i, j - i), size)
                if key >> 1 != here:
                    here, held, ready = key >> 1, [], None
                table = (key >> 32) // RANGES
                if not key & 1:
                    held.append((ids, matrix))
                elif held:
                    if ready is None:
                        ids_, vectors_ = (np.concatenate(x) for x in zip(*held))
                        own = axes(vectors_, table).argmax(1)
                        order = np.argsort(own, kind="stable")
                        ready = ids_[order], vectors_[order], own[order]
                    step = max(1, BLOCK_PRODUCTS // len(ready[0]))
                    for a in range(0, len(ids), step):
                        yield _compare(ids[a:a + step], matrix[a:a + step], *ready, table)

    def _compare(query_ids: np.ndarray, asked: np.ndarray, ids: np.ndarray, matrix: np.ndarray, own: np.ndarray, table: int) -> pa.RecordBatch:
        looks, fast = _probed(asked, table, probes), np.full((len(asked), len(ids)), -np.inf)
        starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        for i, j in zip(starts, np.append(starts[1:], len(own))):
            rows = np.flatnonzero(looks[:, own[i]])
            fast[rows, i:j] = asked[rows] @ matrix[i:j].T
        found = Nearest(k)
        found.add(query_ids, asked, ids, matrix, fast)
        return found.rows()

    placed = "cell long, vec_id long, vector array<double>"
    stored_items = items.mapInArrow(lambda b: place(b, False), placed)
    parts = F.broadcast(stored(stored_items.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))))  # a row a cell
    stored_items = stored_items.join(parts, "cell").withColumns({"part": F.pmod(F.xxhash64("vec_id"), "parts"), "asks": F.lit(False)})
    asking = queries.select("vec_id", "vector").mapInArrow(lambda b: place(b, True), placed).join(parts, "cell")
    asking = asking.withColumns({"part": F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)), "asks": F.lit(True)})
    rows = stored_items.unionByName(asking).select("cell", "part", "asks", "vec_id", "vector")
    rows = rows.repartition("cell", "part").sortWithinPartitions("cell", "part", "asks")
    return _ranked(rows.mapInArrow(search, FOUND), k)
