"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.text import row_key, stored
from tidemark.operators.joins import bounded_broadcast

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
#: Fingerprints compared with each other in one group; larger buckets are split into pairs of blocks.
BLOCK = 4096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles, repeats included; A-Z are lower-cased, words end at ASCII white space.

    A text with fewer words is one shingle; without words the fingerprint is 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    k = min(shingle_words, len(found))
    starts = [0, *(ends[: len(found) - k] + 1).tolist()]
    digest = xxhash.xxh64_digest
    total, counts = len(starts), np.zeros(64, np.int64)
    stops = ends[k - 1:].tolist()
    for i in range(0, total, 1 << 16):
        raw = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[i:i + (1 << 16)], stops[i:i + (1 << 16)])])
        counts += np.unpackbits(np.frombuffer(raw, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, key, fingerprint`` (signed 64-bit) for each row; NULL counts as the empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([fingerprint(t.as_py(), shingle_words) for t in b.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("key"), found], ["doc_id", "key", "fingerprint"])

    rows = docs.select("doc_id", row_key().alias("key"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, key string, fingerprint long")


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` bits agree under at least one of them.

    Each bit gets a non-zero vector of ``radius + 1`` bits. A mask keeps the bits
    whose vector has odd overlap with the mask's own. The vectors of ``radius``
    differing bits never span the whole space, so some mask leaves all of them out.
    """
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(64)]
    masks = [sum(1 << i for i, v in enumerate(vectors) if (v & m).bit_count() % 2) for m in range(1, 2 ** (radius + 1))]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; counted unsigned, as numpy drops the sign of negative numbers."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(found: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected within ``radius`` bits: one fewer than the members of each part."""
    left, a, b = found, [], []
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            x, front = front[0], front[1:]
            near = distance(left, x) <= radius
            if near.any():
                a.append(np.full(near.sum(), x))
                b.append(left[near])
                front, left = np.concatenate([front, left[near]]), left[~near]
    none = np.zeros(0, np.int64)
    return (np.concatenate(a), np.concatenate(b)) if a else (none, none)


def links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``a, b``: links between the given distinct fingerprints that join all within ``radius`` bits of each other.

    Fingerprints meet in the buckets of every mask. A bucket above ``BLOCK``
    members is dealt into blocks, and every two blocks form a group, so no
    task holds more than about two blocks of one bucket and no link is lost.
    """
    tables = distinct.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in covering_masks(radius)])).alias("mask", "bucket"))
    sizes = tables.groupBy("mask", "bucket").agg(F.count(F.lit(1)).alias("members"))
    large = stored(sizes.where(F.col("members") > BLOCK).select("mask", "bucket", F.ceil(F.col("members") / BLOCK).alias("blocks")))
    dealt = tables.join(bounded_broadcast(large), ["mask", "bucket"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.least(o, mine) * F.col("blocks") + F.greatest(o, mine))
    grouped = dealt.select("mask", "bucket", "fingerprint", F.explode(pairs).alias("pair"))
    keys = ["mask", "bucket", "pair"]
    ordered = grouped.repartition(*keys).sortWithinPartitions(*keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((4, 0), np.int64)
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
            rows = np.concatenate([rest, rows], axis=1)
            cuts = np.flatnonzero((rows[[0, 1, 3], 1:] != rows[[0, 1, 3], :-1]).any(axis=0)) + 1
            last = cuts[-1] if len(cuts) else 0
            rest = rows[:, last:]
            yield from emit(rows[2, :last], cuts[:-1] if len(cuts) else cuts)
        yield from emit(rest[2], np.zeros(0, np.int64))

    def emit(found: np.ndarray, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        bounds = np.concatenate([[0], cuts, [len(found)]]).astype(np.int64)
        sizes = np.diff(bounds)
        two = bounds[:-1][sizes == 2]
        near = two[distance(found[two], found[two + 1]) <= radius] if len(two) else two
        parts = [(found[near], found[near + 1])]
        parts += [spanning_links(found[s:s + n], radius) for s, n in zip(bounds[:-1][sizes > 2], sizes[sizes > 2])]
        a, b = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return ordered.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, key, fingerprint, root, component_id``, one row per input row.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included. Equal fingerprints are compared once. Texts without
    words share fingerprint 0. Rows with a NULL id take part; a component of only
    such rows has a NULL ``component_id``, and components that hold the same id share
    theirs. ``root``, a fingerprint, tells all components apart.
    """
    rows = stored(fingerprints(docs, shingle_words))
    first = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(links(first.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    joined = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    lookup = joined.join(named, "root").select("fingerprint", "root", "component_id")
    return rows.join(lookup, "fingerprint").select("doc_id", "key", "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near duplicates, unchanged: the one with the smallest id.

    Repeated rows are near duplicates too, so one copy stays.
    """
    found = stored(near_duplicates(docs, shingle_words, radius))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    copies = stored(found.groupBy("root", "key").agg(F.count(F.lit(1)).alias("copies"), F.min(rank).alias("rank")))
    kept = copies.groupBy("root").agg(F.min("rank").alias("best")).select("root", F.col("best.key").alias("key"))
    name = max(docs.columns, key=len) + "_key"  # no column of the documents
    fate = stored(copies.join(kept.withColumn("stays", F.lit(True)), ["root", "key"], "left").select(F.col("key").alias(name), "copies", "stays"))
    keyed = docs.withColumn(name, row_key())
    once = keyed.join(bounded_broadcast(fate.where("stays is null or copies > 1").select(name)), name, "left_anti")
    repeated = keyed.join(bounded_broadcast(fate.where("stays and copies > 1").select(name)), name, "left_semi")
    return once.union(repeated.dropDuplicates([name])).select(docs.columns)
