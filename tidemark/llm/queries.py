"""Registered jobs over the text tables: each reads its whole table and applies one operator to it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language, licenses, main_text, mixing, passages, ranking, simhash, token_counts, toxicity, vector_search, winnowing


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it holds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.contamination(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "items")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowing fingerprints of each document, of an edited copy of it, and how alike they are."""
    found = winnowing.compare_with_edit(table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
                        winnowing.digest("own").alias("fingerprint"), winnowing.digest("edited").alias("edited_fingerprint"),
                        "near_edited", "near_next", F.size("own_positions").alias("n_kept"), "next_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix(table(spark, folder, "documents"))


def _labels(places: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in each document."""
    found = licenses.scan_licenses(table(spark, folder, "documents"))
    starts = F.transform(F.filter("places", lambda p: p["name"]), lambda p: p["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _labels(F.filter("places", lambda p: p["name"])).alias("base_labels"), _labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _remainder(parts: int) -> Column:
    """Assigns each document to one of ``parts`` folds by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model that learns from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(_remainder(5) != 0)
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, by a model that learns from two thirds of them."""
    docs = table(spark, folder, "documents")
    model = language.train(docs.where(_remainder(3) != 1))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents already have, and a digest of what is left."""
    found = passages.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    found = main_text.extract(table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens in each document, for the byte-level vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.count_tokens(table(spark, folder, "documents"), vocabulary)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest(table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranking.rank(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
