"""Removes passages that an earlier document already has.

Every 50-byte string holds one smallest hashed 20-byte gram, its anchor. Runs of
strings with the same anchor form a piece of at most 80 bytes, and equal strings
always lie in pieces with equal anchors, in the same place around it. Pieces
whose anchor occurs in one document only are left out. The others are gathered by
anchor and ordered column by column: each round takes in one symbol of every
piece, next to those already read, and ranks the pieces by their rank so far and
the new symbol. Two pieces keep a common rank for as long as their common prefix
lasts, so ranks 50 bytes apart tell which strings are equal, and the smallest
document of each rank keeps the string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from tidemark.llm.text import stored

MATCH = 50
GRAM = 20
SIDE = MATCH - GRAM
#: Bytes of text and number of pieces that a task works on at once.
CHUNK_BYTES = 4 << 20
CHUNK_PIECES = 200_000
#: Part of an anchor's hash that groups pieces. Ranks compare the anchors themselves, so grams that share it do no harm.
GROUP = (1 << 40) - 1
#: Order of rows whose document has no id: after all others.
LAST = (1 << 63) - 1


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def _gram_order(text: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the gram at each place."""
    base = 0x01000193
    h = {1: text.astype(np.uint32) + np.uint32(7)}
    for n in (2, 4, 8, 16):
        half = n // 2
        h[n] = h[half][:-half] * np.uint32(pow(base, half, 1 << 32)) + h[half][half:]
    out = h[16][:-4] * np.uint32(pow(base, 4, 1 << 32)) + h[4][16:]
    out = (out ^ (out >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return out ^ (out >> np.uint32(13))


def pieces(text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of texts laid end to end: start, number of strings, distance to the anchor and anchor hash of each piece."""
    none = np.zeros(0, np.int64)
    if len(text) < MATCH:
        return none, none, none, none
    order = _gram_order(text).astype(np.uint64) << np.uint64(32) | np.arange(len(text) - GRAM + 1, dtype=np.uint64)
    for step in (1, 2, 4, 8, SIDE + 1 - 16):  # smallest of the SIDE + 1 grams from each place on, leftmost on ties
        order = np.minimum(order[:-step], order[step:])
    ends = np.cumsum(lengths)
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, np.maximum(ends - MATCH + 1, ends - lengths), 1)
    np.add.at(change, ends, -1)
    whole = np.flatnonzero(np.cumsum(change)[: len(order)] == 0)  # strings that end within their text
    if not len(whole):
        return none, none, none, none
    anchor = (order[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1] + 1)]))
    start, at = whole[first], anchor[first]
    grams = np.zeros((len(at), 24), np.uint8)
    grams[:, :GRAM] = np.lib.stride_tricks.sliding_window_view(text, GRAM)[at]
    a, b, c = grams.view(np.uint64).T
    return start, np.diff(np.append(first, len(whole))), at - start, _mix(_mix(_mix(a) ^ b) ^ c).view(np.int64)


def _chunks(batch: pa.RecordBatch, name: str) -> Iterator[tuple[int, int]]:
    """Slices of a batch with about ``CHUNK_BYTES`` of text, or one longer text."""
    sizes = np.cumsum([0, *(len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(name))])
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(sizes, sizes[i] + CHUNK_BYTES, "right")) - 1)
        yield i, j
        i = j


def _raw(texts: pa.Array) -> list[bytes]:
    return [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts]


def _spread(key: np.ndarray, row: np.ndarray, start: np.ndarray, doubled: np.ndarray) -> np.ndarray:
    """A key of their own for pieces that are settled already, so that frequent ones never meet in one task."""
    own = _mix(_mix(row.astype(np.int64).view(np.uint64)) ^ start.astype(np.uint64)).view(np.int64)
    return np.where(doubled, own, key)


def _side_hash(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Ten bits over the half side that begins at each place."""
    side = np.zeros((len(at), 16), np.uint8)
    side[:, :SIDE // 2] = np.lib.stride_tricks.sliding_window_view(text, SIDE // 2)[at]
    a, b = side.view(np.uint64).T
    return (_mix(_mix(a) ^ b) >> np.uint64(54)).astype(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``anchor, row, piece``; ``piece`` packs the start, ten bits each over the bytes left and right of the anchor,
    and whether the anchor is known to be shared.

    Equal strings agree on the anchor and at least one of its sides. Of pieces that
    agree on both in several documents of a chunk, one each of two documents stand for
    the rest, so that a further piece of either document still meets the other.
    """
    for batch in batches:
        for i, j in _chunks(batch, "bytes"):
            texts = _raw(batch.column("bytes")[i:j])
            lengths = np.array([len(t) for t in texts], np.int64)
            text = np.frombuffer(b"".join(texts), np.uint8)
            start, _, at, key = pieces(text, lengths)
            padded = np.concatenate([np.zeros(SIDE, np.uint8), text, np.zeros(SIDE, np.uint8)])
            left, right = _side_hash(padded, start + at + SIDE // 2), _side_hash(padded, start + at + SIDE + GRAM)
            ends = np.cumsum(lengths)
            owner = np.searchsorted(ends, start, "right")
            row = batch.column("row")[i:j].to_numpy()[owner]
            inside = start - (ends - lengths)[owner]
            shared, nth, again = _alike(_mix(key.view(np.uint64) ^ (left << 10 | right).astype(np.uint64)), row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_spread(key, row, inside, shared & (again | (nth > 1)))), pa.array(row), pa.array(inside << 21 | left << 11 | right << 1 | shared)],
                ["anchor", "row", "piece"])


def _alike(key: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which entries share their key with another owner, how many smaller owners the key has, and which repeat one of their own owner's."""
    order = np.lexsort((owner, key))
    k, o = key[order], owner[order]
    new_key = np.concatenate([[True], k[1:] != k[:-1]])[: len(k)]
    new_owner = new_key | np.concatenate([[True], o[1:] != o[:-1]])[: len(k)]
    begin = np.flatnonzero(new_key)
    size = np.diff(np.append(begin, len(k)))
    owners = np.cumsum(new_owner)
    shared, nth, again = np.empty(len(k), bool), np.empty(len(k), np.int64), np.empty(len(k), bool)
    shared[order] = np.repeat(o[begin] != o[begin + size - 1], size)
    nth[order], again[order] = owners - np.repeat(owners[begin], size), ~new_owner
    return shared, nth, again


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``anchor, row, doc, piece, symbols`` for the pieces that start at the listed places; symbols are 80 bytes around the anchor.

    Pieces of which a smaller document in the chunk has an exact copy are settled and
    need no comparison. A run of them travels as one row without symbols, with its
    number of strings in ``doc``.
    """
    for batch in batches:
        for i, j in _chunks(batch, "bytes"):
            texts, listed = _raw(batch.column("bytes")[i:j]), batch.column("starts")[i:j]
            lengths = np.array([len(t) for t in texts], np.int64)
            begins = np.cumsum(lengths) - lengths
            text = np.frombuffer(b"".join(texts), np.uint8)
            start, n, at, key = pieces(text, lengths)
            wanted = np.isin(start, listed.flatten().to_numpy() + np.repeat(begins, np.diff(listed.offsets.to_numpy())))
            start, n, at, key = start[wanted], n[wanted], at[wanted], key[wanted]
            owner = np.searchsorted(begins + lengths, start, "right")
            row, doc = (batch.column(x)[i:j].to_numpy()[owner] for x in ("row", "doc"))
            padded = np.concatenate([np.zeros(SIDE, np.uint8), text, np.zeros(MATCH, np.uint8)])
            symbols = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, MATCH + SIDE)[start + at])
            column = np.arange(MATCH + SIDE)
            first = (SIDE - at)[:, None]
            symbols *= (column >= first) & (column < first + n[:, None] + MATCH - 1)  # zeros beyond the piece take no room
            whole = n.astype(np.uint64) << np.uint64(8) | at.astype(np.uint64)
            for word in symbols.view(np.uint64).T:
                whole = _mix(whole ^ word)
            inside = start - begins[owner]
            settled = _alike(whole, doc)[1] > 0
            sent, done = np.flatnonzero(~settled), np.flatnonzero(settled)
            first = np.flatnonzero(np.concatenate([[True], start[done][1:] != (start + n)[done][:-1]])[: len(done)])
            runs, strings = done[first], np.add.reduceat(n[done], first) if len(done) else first
            both = np.concatenate([sent, runs])
            offsets = np.minimum(np.arange(len(both) + 1), len(sent)).astype(np.int32) * np.int32(MATCH + SIDE)
            sent_symbols = pa.Array.from_buffers(pa.binary(), len(both), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(symbols[sent]))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(_spread(key, row, inside, settled)[both] & GROUP), pa.array(row[both]), pa.array(np.concatenate([doc[sent], strings])),
                 pa.array(np.concatenate([(inside << 16 | n << 8 | at)[sent], inside[runs] << 16])), sent_symbols],
                ["anchor", "row", "doc", "piece", "symbols"])


def _rank(before: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Ranks after one more symbol of each piece."""
    both = before.astype(np.int64) << 32 | symbol
    order = np.argsort(both)
    new = np.concatenate([[0], np.cumsum(both[order][1:] != both[order][:-1])])
    out = np.empty(len(both), np.int64)
    out[order] = new
    return out


def repeated(anchor: np.ndarray, doc: np.ndarray, piece: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Bit i of each piece: its string i also starts in a smaller document."""
    n, at = piece >> 8 & 255, piece & 255
    rank = _rank(np.zeros(len(doc), np.int64), np.unique(anchor, return_inverse=True)[1])
    for column in range(SIDE, MATCH):
        rank = _rank(rank, symbols[:, column])
    right, left = [rank], [np.zeros(len(doc), np.int64)]
    for column in range(SIDE):
        right.append(_rank(right[-1], symbols[:, MATCH + column]))
        left.append(_rank(left[-1], symbols[:, SIDE - 1 - column]))
    found = np.zeros(len(doc), np.int64)
    for before in range(SIDE + 1):
        has = np.flatnonzero((at >= before) & (at - before < n))
        if len(has):
            string = left[before][has] << 32 | right[SIDE - before][has]
            order = np.argsort(string)
            begin = np.flatnonzero(np.concatenate([[True], string[order][1:] != string[order][:-1]]))
            least = np.repeat(np.minimum.reduceat(doc[has][order], begin), np.diff(np.append(begin, len(has))))
            late = has[order][doc[has][order] > least]
            found[late] |= np.int64(1) << (at[late] - before)
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row, piece, repeats`` from pieces ordered by anchor; a settled run has minus its number of strings in ``repeats``."""
    rest: list[pa.RecordBatch] = []

    def work(rows: pa.Table) -> pa.RecordBatch:
        anchor, row, doc, piece = (rows.column(c).to_numpy() for c in ("anchor", "row", "doc", "piece"))
        sent = rows.column("symbols").to_pylist()
        open_ = np.array([len(s) > 0 for s in sent], bool)
        found = -doc
        if open_.any():
            symbols = np.frombuffer(b"".join(sent), np.uint8).reshape(-1, MATCH + SIDE)
            found[open_] = repeated(anchor[open_], doc[open_], piece[open_], symbols)
        has = found != 0
        return pa.RecordBatch.from_arrays([pa.array(row[has]), pa.array(piece[has]), pa.array(found[has])], ["row", "piece", "repeats"])

    for batch in batches:
        rest.append(batch)
        if sum(b.num_rows for b in rest) >= CHUNK_PIECES:
            rows = pa.Table.from_batches(rest)
            anchor = rows.column("anchor").to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))
            if last:
                yield work(rows.slice(0, last))
            rest = rows.slice(last).to_batches()
    if sum(b.num_rows for b in rest):
        yield work(pa.Table.from_batches(rest))


def _remove(texts: list[bytes], found: pa.Array) -> tuple[list[bytes], pa.Array]:
    """What is left of each text, and the removed runs."""
    kept, spans = [], []
    for text, pieces_found in zip(texts, found):
        raw, change = np.frombuffer(text, np.uint8), np.zeros(len(text) + 1, np.int64)
        if pieces_found.is_valid:
            piece, repeats = (pieces_found.values.field(i).to_numpy() for i in (0, 1))
            run = repeats < 0
            which, bit = np.nonzero(np.where(run, 0, repeats)[:, None] >> np.arange(SIDE + 1) & 1)
            single, first = (piece[which] >> 16) + bit, piece[run] >> 16
            np.add.at(change, np.concatenate([single, first]), 1)
            np.add.at(change, np.concatenate([single, first - repeats[run] - 1]) + MATCH, -1)
        gone = np.cumsum(change[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).reshape(-1, 2)
        kept.append(raw[~gone].tobytes())
        spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
    return kept, pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def judge(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """``rest, kept, spans, n_removed``, one row per input row; ``rest`` holds all columns but the text.

    ``kept`` is the UTF-8 text without every byte that lies in a 50-byte string
    which also starts in a document with a smaller id; ``spans`` are the removed
    runs. With ``as_text`` it is a string, without characters that lost some of their bytes.

    Strings are judged on the input. NULL counts as the empty text, a row
    without an id comes after all others, and rows that share an id do not
    remove anything from each other.
    """
    rest = [c for c in docs.columns if c != "text"]
    # Both uses below take the same columns, so that texts are shuffled once.
    rows = docs.select(
        F.xxhash64("doc_id", "text").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"), F.struct(*rest).alias("rest"))
    anchors = rows.select("row", "bytes").mapInArrow(_anchors, "anchor long, row long, piece long").repartition("anchor")
    sides = [Window.partitionBy("anchor", F.shiftright("piece", n).bitwiseAND(1023)) for n in (11, 1)]
    several = [F.min("row").over(side) != F.max("row").over(side) for side in sides]
    anchors = anchors.withColumns({"left": several[0], "right": several[1]})
    shared = anchors.where(F.col("left") | F.col("right") | (F.col("piece") % 2 == 1))
    listed = stored(shared.groupBy("row").agg(F.collect_set(F.shiftright("piece", 21)).alias("starts")))
    placed = rows.repartition("row")
    pieces_of = placed.join(listed, "row").mapInArrow(_cut, "anchor long, row long, doc long, piece long, symbols binary")
    found = pieces_of.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, "row long, piece long, repeats long")
    found = found.distinct().groupBy("row").agg(F.collect_list(F.struct("piece", "repeats")).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in _chunks(batch, "bytes"):
                part = batch.slice(i, j - i)
                kept, spans = _remove(_raw(part.column("bytes")), part.column("found"))
                texts = pa.array([k.decode(errors="ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("rest"), texts, spans], ["rest", "kept", "spans"])

    joined = placed.join(found, "row", "left")
    out = joined.mapInArrow(run, StructType([
        joined.schema["rest"], StructField("kept", StringType() if as_text else BinaryType()),
        StructField("spans", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
    ]))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select("rest", "kept", "spans", removed.alias("n_removed"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, spans, n_removed`` (see :func:`judge`)."""
    return judge(docs.select("doc_id", "text")).select("rest.doc_id", "kept", "spans", "n_removed")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``, and ``n_chars`` adjusted if there is one.

    A document of which nothing is left goes; one that was empty before stays. NULL texts become empty.
    """
    found = judge(docs, as_text=True).where("n_removed = 0 or kept != ''")
    new = {"text": F.col("kept"), "n_chars": F.char_length("kept")}
    return found.select(*(new.get(c, F.col("rest")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))
