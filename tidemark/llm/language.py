"""Language identification with a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.llm.gru import PAD, Adam, both_ways, both_ways_back
from tidemark.operators.joins import bounded_broadcast

#: Documents of each language that the model learns from at most.
SAMPLE_PER_LANGUAGE = 300
#: Bytes that the network reads in one piece: a word with a space before it, or part of a longer run.
PIECE = 16
STATE = 8
#: Pieces whose labels a task remembers; beyond that it starts afresh.
REMEMBERED = 300_000
UNKNOWN = "und"
#: Capitals in lower case; ASCII characters other than letters are spaces.
LETTERS = bytes(ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)) + bytes(range(128, 256))


def pieces(text: str | None) -> list[bytes]:
    found = (text or "").encode().translate(LETTERS).split()
    if max(map(len, found), default=0) < PIECE:
        return found
    step = PIECE - 1
    return [w[i:i + step] for w in found for i in range(0, len(w), step)]


def as_steps(found: Sequence[bytes]) -> np.ndarray:
    """Bytes by (step, piece), each piece after a space; 256 is padding."""
    out = np.full((len(found), PIECE), 256, np.int64)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    row = np.repeat(np.arange(len(found)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
    out[:, 0] = 32
    out[row, column] = np.frombuffer(b"".join(found), np.uint8)
    return out[:, : sizes.max(initial=0) + 1].T


class LanguageModel:
    """Labels every byte of a piece with a language; a text gets the mean of its positions."""

    def __init__(self, languages: Sequence[str], seed: int = 3) -> None:
        rng = np.random.default_rng(seed)

        def make(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.languages = list(languages)
        self.known: dict[bytes, int] = {}
        self.sums = np.zeros((0, len(self.languages) + 1), np.float32)
        self.p = {"bytes": make(256, 6 * STATE, scale=0.3), "u": make(STATE, 3 * STATE, scale=0.3),
                  "v": make(STATE, 3 * STATE, scale=0.3), "out": make(2 * STATE, len(self.languages), scale=0.3),
                  "bias": np.zeros(len(self.languages), np.float32)}

    def label(self, steps: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probabilities by (step, piece, language)."""
        pad = np.zeros((1, 6 * STATE), np.float32)
        pad[0, :STATE] = pad[0, 3 * STATE:4 * STATE] = PAD
        gates = np.concatenate([self.p["bytes"], pad])[steps]
        half = 3 * STATE
        states, kept = both_ways(gates[:, :, :half], gates[:, :, half:], self.p["u"], self.p["v"])
        logits = states @ self.p["out"] + self.p["bias"]
        odds = np.exp(logits - logits.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True), (states, kept)

    def learn(self, steps: np.ndarray, truth: np.ndarray, optimiser: Adam) -> None:
        shares, (states, kept) = self.label(steps)
        real = (steps < 256)[:, :, None]
        d = np.where(real, shares - np.eye(len(self.languages), dtype=np.float32)[truth], 0).astype(np.float32) / real.sum()
        d_a, d_b, d_u, d_v = both_ways_back(d @ self.p["out"].T, kept, self.p["u"], self.p["v"])
        d_gates = np.concatenate([d_a, d_b], axis=2).reshape(-1, 6 * STATE)
        one_hot = np.eye(257, dtype=np.float32)[steps.ravel()]
        optimiser.step({"bytes": (one_hot.T @ d_gates)[:256], "u": d_u, "v": d_v,
                        "out": np.einsum("tnh,tnl->hl", states, d), "bias": d.sum(axis=(0, 1))})

    def read(self, found: Sequence[bytes], group: int = 2048) -> np.ndarray:
        """Probabilities summed over the bytes of each piece, and in a last column the number of bytes."""
        order = np.argsort([len(w) for w in found], kind="stable")
        sums = np.zeros((len(found), len(self.languages) + 1), np.float32)
        for i in range(0, len(order), group):
            steps = as_steps([found[j] for j in order[i:i + group]])
            real = steps < 256
            sums[order[i:i + group], :-1] = (self.label(steps)[0] * real[:, :, None]).sum(axis=0)
            sums[order[i:i + group], -1] = real.sum(axis=0)
        return sums

    def shares(self, texts: Sequence[str | None]) -> np.ndarray:
        """Mean probabilities over all byte positions of each text. Equal pieces are read once."""
        if len(self.known) > REMEMBERED:
            self.known, self.sums = {}, self.sums[:0]
        known, ids, counts = self.known, [], []
        for text in texts:
            found = pieces(text)
            counts.append(len(found))
            ids.extend([known.setdefault(w, len(known)) for w in found])
        if len(known) > len(self.sums):
            self.sums = np.concatenate([self.sums, self.read(list(islice(known, len(self.sums), None)))])
        out = np.zeros((len(counts), len(self.languages)))
        used = np.flatnonzero(counts)
        if len(used):
            total = np.add.reduceat(self.sums[ids], (np.cumsum(counts) - counts)[used], axis=0, dtype=np.float64)
            out[used] = total[:, :-1] / total[:, -1:]
        return out

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """A language and its probability for each text; ``und`` and 0 without letters or without anything learnt."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        shares = self.shares(texts)
        has = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        best = shares.argmax(axis=1) if len(texts) else np.zeros(0, int)
        return ([self.languages[b] if h else UNKNOWN for b, h in zip(best, has)],
                np.where(has, np.clip(shares.max(axis=1, initial=0), 0, 1), 0.0))


def fit(texts: Sequence[str | None], languages: Sequence[str], steps: int = 300, batch: int = 256, seed: int = 3) -> LanguageModel:
    """Learns from texts and their languages; every byte of a text takes its language."""
    found: dict[str, Counter] = {}
    for text, language in zip(texts, languages):
        found.setdefault(language, Counter()).update(pieces(text))
    names = sorted(language for language, bag in found.items() if bag)  # nothing can be learnt of the others
    model = LanguageModel(names, seed)
    if len(names) < 2:
        return model
    rng, optimiser = np.random.default_rng(seed), Adam(model.p, 0.01)
    each = -(-batch // len(names))
    draws = []
    for name in names:
        words, n = list(found[name]), np.array(list(found[name].values()), float)
        draws.append([words[j] for j in rng.choice(len(words), steps * each, p=n / n.sum())])
    truth = np.repeat(np.arange(len(names)), each)
    for s in range(steps):
        model.learn(as_steps([w for draw in draws for w in draw[s * each:(s + 1) * each]]), truth, optimiser)
    return model


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fits a model on the driver to at most ``per_language`` documents (``doc_id, text, lang``) of each language,
    drawn by a hash of the id. Rows without a language are left out."""
    known = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang").distinct()
    drawn = known.withColumn("_n", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
    drawn = drawn.where(F.col("_n") <= per_language).drop("_n")
    sample = docs.select("doc_id", "lang", "text").join(bounded_broadcast(drawn), ["doc_id", "lang"]).toPandas()
    sample = sample.sort_values(["doc_id", "text"])
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``lang_score`` from the whole text; columns of those names are replaced."""
    docs = docs.drop("lang_pred", "lang_score")
    kept = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, b.num_rows, 2000):
                part = b.slice(i, 2000)
                names, shares = model.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(shares, pa.float64())],
                                                 [*kept, "lang_pred", "lang_score"])

    return docs.mapInArrow(run, StructType([
        *docs.schema, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]))
