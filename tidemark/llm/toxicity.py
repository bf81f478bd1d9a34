"""Toxicity scores from a bidirectional gated recurrent network with attention over words and their characters."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.gru import PAD, Adam, both_ways, both_ways_back, sigmoid, sum_rows
from tidemark.operators.joins import bounded_broadcast

#: Labelled documents of each class that the model learns from at most.
SAMPLE_PER_CLASS = 1000
WINDOW_WORDS = 48
STEP_WORDS = 36
#: Steps of a training round at least. Few texts are gone through more often: their number divides what is added.
LEAST_STEPS = 30
MORE_STEPS = 20_000
#: Bytes of a word at most. Text in scripts without gaps is read in pieces of this length.
LONGEST = 24
STATE = 8
WORD_SIZE = 4
GRAM_SIZE = 12
GRAM_BUCKETS = 1 << 14
#: ASCII letters in lower case, every other ASCII character a space, other bytes as they are.
LETTERS = bytes(ord(chr(i).lower()) if chr(i).isalpha() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))


def split_words(text: str | None) -> list[bytes]:
    found = (text or "").encode().translate(LETTERS).split()
    if max(map(len, found), default=0) <= LONGEST:
        return found
    return [w[i:i + LONGEST] for w in found for i in range(0, len(w), LONGEST)]


def gram_ids(found: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed four-byte runs of all words, each word with a space around it, and where each word's runs begin."""
    text = np.frombuffer(b" " + b"  ".join(found) + b"   ", np.uint8).astype(np.uint32)
    h = ((text[:-3] * 31 + text[1:-2]) * 131 + text[2:-1]) * 137 + text[3:]
    starts = np.concatenate([[0], np.cumsum([len(w) + 2 for w in found])])[:-1]
    return ((h * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64)[: starts[-1] + len(found[-1])], starts


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (step, window) of all overlapping windows over texts laid end to end, -1 beyond a text's end; each window's text."""
    count = np.maximum(0, -(-(lengths - WINDOW_WORDS) // STEP_WORDS)) + 1
    count[lengths == 0] = 0
    owner = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    begins = (np.cumsum(lengths) - lengths)[owner]
    inside = nth * STEP_WORDS + np.arange(WINDOW_WORDS)[:, None]
    return np.where(inside < lengths[owner], begins + inside, -1), owner


class ToxicityModel:
    """Scores windows of words; a text is as toxic as its most toxic window."""

    def __init__(self, vocabulary: dict[bytes, int], seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        size, wide = STATE, WORD_SIZE + GRAM_SIZE

        def make(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.vocabulary = vocabulary
        self.p = {
            "words": make(len(vocabulary) + 1, WORD_SIZE, scale=0.1), "grams": make(GRAM_BUCKETS, GRAM_SIZE, scale=0.3),
            "w": make(wide, 6 * size, scale=0.4), "b": np.zeros(6 * size, np.float32),
            "u": make(size, 3 * size, scale=0.3), "v": make(size, 3 * size, scale=0.3),
            "look": make(2 * size, scale=0.3), "out": make(2 * size, scale=0.5), "bias": np.zeros(1, np.float32),
        }
        self.scale, self.shift = 1.0, 0.0

    def inputs(self, found: Sequence[bytes]) -> tuple[np.ndarray, tuple]:
        """A vector for each word: its own, if the vocabulary has it, and the mean over its character runs."""
        ids = np.array([self.vocabulary.get(w, 0) for w in found])
        grams, starts = gram_ids(found)
        counts = np.diff(np.append(starts, len(grams))).astype(np.float32)[:, None]
        mean = np.add.reduceat(self.p["grams"][grams], starts, axis=0) / counts
        return np.concatenate([self.p["words"][ids] * (ids > 0)[:, None], mean], axis=1), (ids, grams, counts)

    def forward(self, table: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logits of windows whose steps are rows of the gate table; -1 is padding."""
        half = 3 * STATE
        gates = table[places]
        states, kept = both_ways(gates[:, :, :half], gates[:, :, half:], self.p["u"], self.p["v"])
        look = np.where(places >= 0, states @ self.p["look"], np.float32(-1e4))
        weight = np.exp(look - look.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return pooled @ self.p["out"] + self.p["bias"], (states, kept, weight, pooled)

    def gate_table(self, vectors: np.ndarray) -> np.ndarray:
        """Projected input of each word, and a last row for padding."""
        pad = np.zeros((1, 6 * STATE), np.float32)
        pad[0, :STATE] = pad[0, 3 * STATE:4 * STATE] = PAD
        return np.concatenate([vectors @ self.p["w"] + self.p["b"], pad])

    def learn(self, found: Sequence[bytes], places: np.ndarray, truth: np.ndarray, optimiser: Adam) -> None:
        vectors, (ids, grams, counts) = self.inputs(found)
        table = self.gate_table(vectors)
        logits, (states, kept, weight, pooled) = self.forward(table, places)
        d = ((sigmoid(logits) - truth) / len(truth)).astype(np.float32)
        d_pooled = d[:, None] * self.p["out"]
        d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
        d_look = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_states = weight[:, :, None] * d_pooled + d_look[:, :, None] * self.p["look"]
        d_a, d_b, d_u, d_v = both_ways_back(d_states, kept, self.p["u"], self.p["v"])
        real = places.ravel() >= 0
        d_gates = sum_rows(np.concatenate([d_a, d_b], axis=2).reshape(-1, 6 * STATE)[real], places.ravel()[real], len(found))
        d_vectors = d_gates @ self.p["w"].T
        d_mean = np.repeat(d_vectors[:, WORD_SIZE:] / counts, counts[:, 0].astype(int), axis=0)
        optimiser.step({
            "words": sum_rows(d_vectors[:, :WORD_SIZE] * (ids > 0)[:, None], ids, len(self.p["words"])),
            "grams": sum_rows(d_mean, grams, GRAM_BUCKETS), "w": vectors.T @ d_gates, "b": d_gates.sum(axis=0),
            "u": d_u, "v": d_v, "look": np.einsum("tn,tnh->h", d_look, states), "out": pooled.T @ d, "bias": d.sum(keepdims=True),
        })

    def window_logits(self, found: Sequence[bytes], at: np.ndarray, group: int = 1024) -> np.ndarray:
        table = self.gate_table(self.inputs(found)[0])
        return np.concatenate([self.forward(table, at[:, i:i + group])[0] for i in range(0, at.shape[1], group)])

    def best_windows(self, found: Sequence[bytes], at: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """The highest window logit of each of ``n`` texts; texts without words get a very low one."""
        out = np.full(n, -30, np.float32)
        if len(owner):
            np.maximum.at(out, owner, self.window_logits(found, at))
        return out

    def place_threshold(self, logits: np.ndarray, truth: np.ndarray) -> None:
        """Puts a score of one half in the middle of the gap where the fewest texts fall on the wrong side."""
        order = np.argsort(logits)
        x, y = logits[order], truth[order]
        wrong = np.append(0, np.cumsum(y)) + np.append(np.cumsum((1 - y)[::-1])[::-1], 0)
        ends = np.concatenate([x[:1] - 1, x, x[-1:] + 1])
        cuts = np.flatnonzero(wrong == wrong.min())
        cut = cuts[np.argmax(ends[cuts + 1] - ends[cuts])]
        self.shift = -float(ends[cut] + ends[cut + 1]) / 2

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """A score from 0 to 1 for each text."""
        known: dict[bytes, int] = {}
        ids, lengths = [], []
        for text in texts:
            found = split_words(text)
            lengths.append(len(found))
            ids.extend([known.setdefault(w, len(known)) for w in found])
        places, owner = windows(np.array(lengths, np.int64))
        best = self.best_windows(list(known), np.array([*ids, -1])[places], owner, len(lengths))
        return sigmoid((best * self.scale + self.shift).astype(np.float32)).astype(np.float64)


def fit(texts: Sequence[str | None], truth: Sequence[int], rounds: int = 6, first: int = 6000, batch: int = 128,
        seed: int = 5) -> ToxicityModel:
    """Learns from whole texts and their labels (0 or 1).

    The first round takes windows of either class at random, as not every window
    of a toxic text is toxic. Later rounds learn from the window of each text that
    the model so far finds most toxic. A fifth of the texts is left out to place the threshold.
    """
    split = [split_words(t) for t in texts]
    counts = Counter(w for found in split for w in set(found))
    model = ToxicityModel({w: i + 1 for i, w in enumerate(sorted(w for w, n in counts.items() if n >= 5))}, seed)
    truth = np.asarray(truth, np.float32)
    rng, optimiser = np.random.default_rng(seed), Adam(model.p, 0.01)
    aside = rng.permutation(len(split)) % 5 == 0
    places, owner = windows(np.array([len(found) for found in split], np.int64))
    sides = [np.flatnonzero((truth[owner] == y) & ~aside[owner]) for y in (0, 1)]
    if min(map(len, sides)) == 0:  # one class at most: its share is all there is to learn
        model.scale, model.shift = 0.0, 4.0 if len(truth) and truth.min() > 0 else -4.0
        return model
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for found in split for w in found] + [-1])
    at, spelled = ids[places], np.array(list(known), object)
    for turn in range(rounds):
        if turn == 0:
            chosen = np.concatenate([rng.choice(s, min(first, 2 * len(s))) for s in sides])
        else:
            order = np.lexsort((-model.window_logits(list(known), at), owner))
            top = order[np.concatenate([[True], owner[order][1:] != owner[order][:-1]])]
            top = top[~aside[owner[top]]]
            rare = top[truth[owner[top]] == (truth[owner[top]].mean() < 0.5)]
            chosen = np.concatenate([top, rng.choice(rare, max(0, len(top) - 2 * len(rare))), rng.choice(sides[0], len(top) // 2)])
        chosen = rng.permutation(np.tile(chosen, -(-(LEAST_STEPS + MORE_STEPS // len(split)) * batch // len(chosen))))
        for i in range(0, len(chosen), batch):
            group = at[:, chosen[i:i + batch]]
            used = np.unique(group)
            local = np.searchsorted(used, group) - (used[0] < 0)
            model.learn(list(spelled[used[used >= 0]]), local, truth[owner[chosen[i:i + batch]]], optimiser)
    model.place_threshold(model.best_windows(list(known), at, owner, len(split))[aside], truth[aside])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``text, toxic`` of at most ``per_class`` labelled documents of each class, drawn by a hash of the id."""
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = labels.withColumn("_n", F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")))
    drawn = drawn.where(F.col("_n") <= per_class)
    return docs.select("doc_id", "text").join(bounded_broadcast(drawn), "doc_id").select("doc_id", "text", "toxic")


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fits a model on the driver to a bounded sample of labelled documents."""
    sample = labelled_sample(docs, labels, per_class).toPandas().sort_values(["doc_id", "text"])
    return fit(sample["text"].tolist(), sample["toxic"].tolist())


def score(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Adds the column ``name`` (0 to 1) from all overlapping windows of the whole text. Texts without words score lowest.

    A column of that name is replaced; all others, repeated rows included, stay as they are.
    """
    docs = docs.drop(name)
    kept = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, b.num_rows, 500):
                part = b.slice(i, 500)
                found = pa.array(model.scores(part.column("text").to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*kept, name])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(name, DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half, unchanged, by a model learnt from those of them that have labels.

    Repeated rows share their fate, NULL and empty texts stay, and an empty table stays empty.
    """
    name = max(docs.columns, key=len) + "_toxicity"  # no column of the documents
    return score(docs, train(docs, labels), name).where(F.col(name) < 0.5).drop(name)
