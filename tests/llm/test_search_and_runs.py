"""Ranked search, vector search and periodic runs against brute force. All rows are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import periodic_runs, ranking, vector_search

DOCS = "doc_id long, text string, score string, runs long"


def ranked_terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_documents(docs, items, k):
    terms = [(i, Counter(ranked_terms(t))) for i, t in docs]
    terms = [(i, c) for i, c in terms if c]
    n_docs, length = len(terms), sum(c.total() for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, held in terms:
            m = 100 - 75 + 75 * held.total() * n_docs // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1000000000 * held[t] // (1000 * held[t] + 8 * m))
                                for t in ranked_terms(text) if t in held), math.inf if doc is None else doc))
        top = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(item, n + 1, None if doc == math.inf else doc, -score) for n, (score, doc) in enumerate(top)]
    return sorted(out, key=str)


def test_ranking_matches_brute_force(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "éa", "Ab", "x_y", "a-b"]

    def say(n):
        return " ".join(vocabulary[min(int(rng.expovariate(0.1)), 64)] for _ in range(n))

    docs = [(i, say(rng.randint(1, 80))) for i in range(700)]
    docs += [(800, docs[3][1]), (801, docs[3][1]), (802, None), (803, ""), (804, "!?"), (805, "w1 " * 5000), (None, docs[3][1]), docs[5]]
    shared = say(12)
    items = [(f"i{n}", f"{say(6)} {shared}") for n in range(8)] + [("same", docs[3][1]), ("none", "unseen"), ("null", None), ("twice", "w1 w1 W1 w2")]
    found = ranking.rank(spark.createDataFrame([(*d, "s", 1) for d in docs], DOCS).repartition(5),
                         spark.createDataFrame([(*i, 7) for i in items + items[:1]], "item_id string, text string, rank int"), 10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == best_documents(docs, items, 10)


def test_ranking_in_several_blocks(spark, monkeypatch):
    docs, items = [(i, f"a b{i % 7} c{i}") for i in range(50)], [(i, f"a b{i} b{i + 1}") for i in range(9)]
    monkeypatch.setattr(ranking, "BLOCK_TERMS", 5)
    found = ranking.rank(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"), 3)
    assert found.schema["item_id"].dataType.simpleString() == "int"
    assert sorted(map(tuple, found.collect()), key=str) == best_documents(docs, items, 3)


def test_shared_parts_are_computed_once():
    plan = ranking.share([["a", "b", "c", "x"], ["a", "b", "c", "y"], ["a", "b", "c", "a"], []])
    assert sum(map(len, plan.queries)) < 8 and plan.rounds
    weights = {t: 10 ** i for t, i in plan.terms.items()}
    values = list(weights.values())
    for left, right in plan.rounds:
        values += [values[a] + values[b] for a, b in zip(left, right)]
    sums = [sum(values[p] for p in parts) for parts in plan.queries]
    assert sums == [sum(weights[t.encode()] for t in q) for q in (["a", "b", "c", "x"], ["a", "b", "c", "y"], ["a", "b", "c", "a"], [])]


def test_ranking_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank(docs.limit(0), items).count() == ranking.rank(docs, items.limit(0)).count() == 0


def nearest_by_scan(rows, k):
    kept = [(i, np.array(v, float)) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    width = max(len(v) for _, v in kept)
    ids, matrix = np.array([i for i, _ in kept]), np.array([np.pad(v, (0, width - len(v))) for _, v in kept])
    out = {}
    for q in np.unique(ids[ids % 20 == 0]):
        scores = {}
        for i, s in zip(np.tile(ids, (ids == q).sum()), vector_search.products(np.repeat(matrix[ids == q], len(ids), 0), np.tile(matrix, ((ids == q).sum(), 1)))):
            if i != q:
                scores[i] = max(s, scores.get(i, -math.inf))
        out[int(q)] = sorted((-s, int(i)) for i, s in scores.items())[:k]
    return out


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 24))
    rows = [(i, (centres[i % 12] * rng.uniform(0.5, 2) + 0.4 * rng.standard_normal(24)).tolist()) for i in range(1500)]
    hot = rng.standard_normal(24).tolist()
    rows += [(i, hot) for i in range(2000, 2900)]
    bad = [(3000, None), (3020, []), (3040, [0.0] * 24), (3060, [math.nan] * 24), (3080, [None] * 24), (3100, [math.inf] * 24), (None, hot)]
    return rows + bad + [(3120, [1.0, 2.0]), rows[40], rows[40], (60, hot)]


def test_nearest_vectors(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "PART_ROWS", 200)
    df = spark.createDataFrame([(*v, 1.0, 2) for v in vectors], "vec_id long, embedding array<double>, score double, part int").repartition(4)
    found = {}
    for query, rank, item, score in vector_search.nearest(df, "vec_id % 20 = 0", 20).collect():
        found.setdefault(query, {})[rank] = (-score, item)
    expected = nearest_by_scan(vectors, 20)
    assert found.keys() == expected.keys()
    assert all(sorted(f) == list(range(1, 21)) and [f[r] for r in sorted(f)] == sorted(f.values()) for f in found.values())
    hits = [pair in found[q].values() for q, pairs in expected.items() for pair in pairs]
    assert np.mean(hits) >= 0.9
    assert [found[2000][r][1] for r in range(1, 21)] == [60, *range(2001, 2020)]  # copies: the smallest ids


def test_few_vectors_return_all_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 3.0])], "vec_id int, embedding array<float>")
    assert [tuple(r) for r in vector_search.nearest(df, "vec_id = 0").sort("rank").collect()] == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)]
    assert vector_search.nearest(df.limit(0), "vec_id = 0").count() == vector_search.nearest(df, "vec_id = 9").count() == 0


def runs_by_scan(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period - start), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \t ", "a", "a " * 5, "a " * 6, "é b " * 9, "x y " * 40_000]
    for _ in range(400):
        words = []
        for _ in range(rng.randint(1, 5)):
            part = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 9))]
            words += (part * rng.randint(1, 7))[:rng.randint(1, 60)]
        texts.append(rng.choice([" ", "\n", "\x0b "]).join(words))
    texts += texts[-3:]
    df = spark.createDataFrame([(i % 300, t, "s", i) for i, t in enumerate(texts)], DOCS).repartition(3)
    expected = []
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        found = runs_by_scan(words) if len(words) < 1000 else [(0, len(words), 2)]
        gone = {w for s, n, p in found for w in range(s + p, s + n)}
        expected.append((i % 300, found, " ".join(w for n, w in enumerate(words) if n not in gone)))
    rows = periodic_runs.collapse_runs(df).collect()
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in rows) == sorted(expected)
    assert periodic_runs.collapse_runs(df.limit(0)).count() == 0
