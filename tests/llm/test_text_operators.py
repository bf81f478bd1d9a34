"""Corpus operators against brute force on small rows. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import decontamination, licenses, mixing, passages, simhash, winnowing

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, key string, row long, kept string"


def word_list(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]

    def say(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    shared = say(40)
    texts = [say(rng.randint(1, 60)) for _ in range(20)]
    texts += [f"{say(9)} {shared} {say(5)}" for _ in range(8)] + [shared] * 3 + [shared + " more"]
    texts += [None, "", "   ", "!!!", "x", "ÉÀ ß", "na " * 400, say(3000), "under the MIT  License, or the apache-license", "mit"]
    out = [(i, t, f"s{i % 3}" if i % 5 else None, "k", 1, "z") for i, t in enumerate(texts)]
    return [*out, out[3], (None, texts[4], "s1", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_contamination_matches_brute_force(spark, docs, rows):
    items = [(1, rows[20][1]), (2, "w1 W2"), (3, None), (4, ""), (5, rows[2][1])]
    windows = {}
    for item, text in items:
        w = word_list(text)
        for i in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    expected = []
    for doc_id, text, *_ in rows:
        w, hit, found = word_list(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= owners
        expected.append((doc_id, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(docs, benchmark).select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == sum(not e[-1] for e in expected)


def test_near_phrases_allow_slack(spark):
    docs = spark.createDataFrame([(1, "alpha one two beta"), (2, "alpha beta"), (3, "alpha " + "x " * 30 + "beta")], "doc_id long, text string")
    from tidemark.llm.positional_index import near

    phrases = spark.createDataFrame([(0, ["alpha", "one", "beta"])], "phrase_id long, words array<string>")
    found = {r.key.split(":")[0] for r in near(docs, phrases.withColumn("words", F.expr("array('alpha', 'beta')")), 3).collect()}
    assert found == {"1", "2"}


def test_fingerprints_follow_the_winnowing_rule(spark, docs):
    found = winnowing.fingerprint(docs, "text", "own").select("text", "own_positions").collect()
    for r in found:
        w = word_list(r.text)
        grams = spark.createDataFrame([(w,)], "w array<string>").select(winnowing.hashes(winnowing.grams(F.col("w"))).alias("g")).first().g if len(w) < 12 else None
        if grams is None:
            assert all(b - a <= winnowing.WINDOW for a, b in zip(r.own_positions, r.own_positions[1:]))
            continue
        width = min(len(grams), winnowing.WINDOW)
        expected = [max(range(i, i + width), key=lambda k: (-grams[k], k)) for i in range(len(grams) - width + 1)] if grams else []
        assert r.own_positions == list(dict.fromkeys(expected))


def test_edited_texts(spark, rows, empty):
    unique = [r for r in rows if r[0] is not None][:-1]
    got = {r.doc_id: r for r in winnowing.compare_with_edit(spark.createDataFrame(unique, SCHEMA)).collect()}
    ordered = sorted(unique, key=lambda r: -r[0])
    for i, r in enumerate(ordered):
        text, after = r[1] or "", ordered[(i + 1) % len(ordered)][1] or ""
        n = len(text) // 3
        assert got[r[0]].edited_text == text[:len(text) - n] + after[:n]
        assert got[r[0]].next_id == ordered[(i + 1) % len(ordered)][0]
        assert 0 <= got[r[0]].near_edited <= 1
    assert winnowing.compare_with_edit(empty).count() == 0


def test_texts_without_gaps_are_compared_by_character(spark):
    rng = random.Random(8)
    for first, last in (("一", "龥"), ("ก", "ฮ"), ("ぁ", "ん")):
        texts = ["".join(chr(rng.randint(ord(first), ord(last))) for _ in range(300)) for _ in range(2)]
        got = winnowing.compare_with_edit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
        assert all(0.4 < r.near_edited < 0.7 and r.near_next < 0.1 for r in got)


def test_repeated_passages_match_brute_force(spark, docs, rows, empty):
    rng, twice = random.Random(7), []
    for i in range(100, 140, 2):  # the later text has the passage a second time, with another end
        before, passage, end, other = ("".join(rng.choices("abcdefghij", k=n)) for n in (20, 54, 40, 40))
        twice += [(i, before + passage + end, "s", "k", 1, "z"), (i + 1, f"{before}{passage}{end} and {before[::-1]}{passage}{other}", "s", "k", 1, "z")]
    docs, rows = docs.union(spark.createDataFrame(twice, SCHEMA).coalesce(1)), rows + twice
    expected = []
    order = sorted(rows, key=lambda r: (r[0] is None, r[0]))
    first = {}
    for r in order:
        raw = (r[1] or "").encode()
        for i in range(len(raw) - 49):
            first.setdefault(raw[i:i + 50], r[0])
    for r in rows:
        raw = (r[1] or "").encode()
        gone = set()
        for i in range(len(raw) - 49):
            if first[raw[i:i + 50]] != r[0]:
                gone.update(range(i, i + 50))
        expected.append((r[0], bytes(c for i, c in enumerate(raw) if i not in gone)))
    found = passages.remove_repeats(docs)
    assert sorted(((r.doc_id, bytes(r.kept)) for r in found.collect()), key=str) == sorted(expected, key=str)
    assert passages.drop_repeats(docs).columns == docs.columns
    assert passages.remove_repeats(empty).count() == 0


def test_simhash_groups_match_brute_force(spark, empty):
    rng = random.Random(9)
    base = [f"t{rng.randint(0, 500)}" for _ in range(200)]
    texts = [" ".join(base[:i] + ["new"] + base[i:]) for i in range(0, 200, 9)] + ["", None, "one", "one two", " ".join(reversed(base))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = []
    for text in texts:
        w = (text or "").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(len(w) - 2, 1))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    root[i] = min(root[i], root[j])
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in range(len(texts))}
    assert simhash.drop_near_duplicates(docs.union(docs)).count() == len(set(root))
    assert simhash.near_duplicates(empty).count() == 0


def test_unrelated_texts_stay_whatever_their_ids(spark):
    rng = random.Random(12)
    texts = [" ".join(f"t{rng.randint(0, 500)}" for _ in range(60)) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (9, texts[4])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts) and {r.doc_id for r in kept} == {None, 7, 9}


def test_covering_masks_miss_no_pair():
    masks = simhash.covering_masks(3)
    rng = random.Random(1)
    for _ in range(2000):
        flips = sum(1 << b for b in rng.sample(range(64), 3))
        assert any((m % (1 << 64)) & flips == 0 for m in masks)


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    found = spark.createDataFrame([(i,) for i in range(40)], "fingerprint long")
    from tidemark.llm.components import components

    roots = {r.root for r in components(simhash.links(found, 1)).collect()}
    assert roots == {0}


def test_mix_meets_targets(docs, rows, empty):
    got = mixing.mix(docs, block_tokens=2).collect()
    sizes = [len(re.findall("[^\x20\x09-\x0d]+", r[1] or "")) for r in rows]
    assert sorted(r["size"] for r in got) == sorted(sizes)
    assert all(0 <= r.taken <= 2 * r["size"] for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 6
    assert mixing.mix(docs, block_tokens=2).exceptAll(mixing.mix(docs, block_tokens=2)).count() == 0
    assert mixing.mix(empty).count() == 0


def test_mix_gives_small_sources_their_share(spark):
    rng = random.Random(6)
    rows = [(100 * s + i, "w " * rng.choice([0, 1, 3, 20]) + "v " * (s % 9), f"s{s}") for s in range(60) for i in range(1 + s % 4)]
    rows += [(10_000 + i, "w " * 2000, "large") for i in range(40)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(0 <= r.taken <= 2 * r["size"] for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(1, own[0].target / 100), source


def test_seats_go_by_highest_quotients(spark):
    rng = random.Random(2)
    for seats in (0, 3, 11, 250):
        votes = {i: rng.randint(1, 1000) for i in range(12)}
        won = dict.fromkeys(votes, 0)
        for _ in range(seats):
            won[max(votes, key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        parties = spark.createDataFrame(list(votes.items()), "party long, votes long")
        got = mixing.sainte_lague(parties, F.col("votes"), F.lit(seats), [], ["party"])
        assert {r.party: r.quota for r in got.collect()} == won


def test_license_names_and_notices(docs, rows, spark, empty):
    got = licenses.scan_licenses(docs).collect()
    assert len(got) == len(rows)
    places = [(p.label, p.start) for r in got for p in r["places"] if p.name]
    assert sorted(places) == [("apache", 6), ("mit", 2)]
    notice = "x y Permission is hereby granted, free of charge, to all persons obtaining a copy of this software and documentation files"
    found = licenses.scan_licenses(spark.createDataFrame([(1, notice), (2, "permission granted")], "doc_id long, text string"))
    assert {r.doc_id: [p.label for p in r["places"]] for r in found.collect()} == {1: ["mit"], 2: []}
    intact = licenses.NOTICES[0][1]
    longer = notice.replace("Permission", "Note: permission").replace("a copy", "one copy")
    found = licenses.scan_licenses(spark.createDataFrame([(1, notice), (2, intact), (3, longer), (4, intact[:45])], "doc_id long, text string"))
    assert {r.doc_id: [(p.label, p.start) for p in r["places"]] for r in found.collect()} == {
        1: [("mit", 2)], 2: [("mit", 0)], 3: [("mit", 3)], 4: []}
    assert licenses.scan_licenses(empty).count() == 0


def test_digest_is_stable(docs):
    found = winnowing.fingerprint(docs, "text", "own").select("text", winnowing.digest("own").alias("d")).distinct().collect()
    assert len({r.text for r in found}) == len(found) and all(re.fullmatch("[0-9a-f]{16}", r.d) for r in found)
    assert hashlib.sha256(b"").hexdigest() and np.bitwise_count(np.int64(3)) == 2
