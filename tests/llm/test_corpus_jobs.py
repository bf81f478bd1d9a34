"""What the registered corpus jobs return, against plain definitions, and the pipeline as a whole. All texts are made up."""

import hashlib
import random
import re

import pytest
import xxhash

from tests.llm.test_text_operators import word_list
from tidemark.llm import queries

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    vocabulary = [f"w{i}é" if i % 9 == 0 else f"W{i}" for i in range(400)]

    def say(n):
        return " ".join(rng.choices(vocabulary, k=n))

    shared, item = say(60), say(20)
    out = [say(rng.randint(20, 90)) for _ in range(40)] + [f"{say(30)} {shared} {say(25)}" for _ in range(4)]
    out += [item + " " + say(9), say(500) + " " + item, "Under the MIT License, or MIT license and the GNU General Public-License", None, "", "!", "short"]
    return out + [out[0], out[0] + " w1"] + [f"{say(30)} zzkrax {say(5)}" for _ in range(30)], item


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, f"s{i % 3}", "en") for i, t in enumerate(texts[0])]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(7, texts[1]), (10, "w1 W2"), (3, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, int("zzkrax" in (t or ""))) for i, t in enumerate(texts[0])], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_contamination_columns(spark, folder, texts):
    windows = {tuple(word_list(texts[1])[i:i + 13]): "7" for i in range(8)} | {("w1", "w2"): "10"}
    for r in queries.benchmark_contamination(spark, folder).collect():
        w, hit, items = word_list(texts[0][r.doc_id]), set(), set()
        for window, item in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    items.add(item)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(w), len(hit), len(items), sha(",".join(sorted(items))))
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(w))


def test_fingerprint_columns(spark, folder, texts):
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, folder).collect()}
    for i, text in enumerate(texts[0]):
        text, after = text or "", texts[0][i - 1] or ""  # the next by descending id; after the first, the last
        n = len(text) // 3
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), sha(text[:len(text) - n] + after[:n]))
        assert 0 <= found[i].near_next <= 1 and (len(text) < 200 or 0.3 < found[i].near_edited < 1)
    same = {r.fingerprint for r in found.values() if texts[0][r.doc_id] == texts[0][0]}
    assert len(same) == 1


def test_near_duplicate_columns(spark, folder, texts):
    found = {r.doc_id: r for r in queries.near_duplicate_groups(spark, folder).collect()}
    for i, text in enumerate(texts[0]):
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[j:j + 3]).encode(), 42) for j in range(max(len(w) - 2, 1))] if w else []
        assert found[i].fingerprint == f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"
        assert found[i].component_id <= i


def test_license_columns(spark, folder, texts):
    names = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for r in queries.license_scan(spark, folder).collect():
        w = word_list(texts[0][r.doc_id])
        places = [(i, label) for name, label in names.items() for i in range(len(w)) if tuple(w[i:i + len(name)]) == name]
        starts = [i for i, _ in places] or [None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(places), min(starts), max(starts))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and set(r.base_labels.split(",")) <= set(r.labels.split(","))


def test_passage_columns(spark, folder, texts):
    seen, expected = {}, {}
    for i, text in enumerate(texts[0]):
        raw, gone = (text or "").encode(), set()
        for j in range(len(raw) - 49):
            if seen.setdefault(raw[j:j + 50], i) < i:
                gone.update(range(j, j + 50))
        spans = sum(j - 1 not in gone for j in gone)
        expected[i] = (len(raw), len(gone), spans, sha(bytes(b for j, b in enumerate(raw) if j not in gone)))
    assert {r.doc_id: tuple(r)[1:] for r in queries.repeated_passages(spark, folder).collect()} == expected


def test_pipeline_keeps_clean_documents(spark, folder, texts):
    """Toxic texts, near copies and benchmark texts go; every stage but the last returns whole documents."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.names == docs.columns, name
        docs = spark.createDataFrame(out.collect(), docs.schema)
    ids = {r.doc_id for r in docs.collect()}
    assert set(range(1, 44)) <= ids and not ids & {44, 51}  # the benchmark item and the copy
    mixed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in mixed.collect()} <= ids and mixed.where("taken <= 0").count() == 0
