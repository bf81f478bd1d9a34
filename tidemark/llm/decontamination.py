"""Finds benchmark passages in a training corpus with a positional inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.positional_index import align, texts_of, word_counts
from tidemark.llm.text import count_words, row_key, stored, words
from tidemark.operators.joins import bounded_broadcast

WINDOW_WORDS = 13
#: A document is contaminated if benchmark passages cover at least one word in this many.
ONE_WORD_IN = 20


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``item_id, words``: each run of ``window_words`` words of an item; a shorter item is one window.

    Items without words (NULL, empty or punctuation only) have no window.
    """
    w = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    last = F.greatest(F.size("w") - window_words, F.lit(0))
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(F.col("w"), i + 1, window_words))
    return w.select("item_id", F.explode(runs).alias("words"))


def find_phrases(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Exact matches ``key, phrase_id, start, length`` of phrases (``phrase_id, words``) in the texts.

    ``key`` is :func:`tidemark.llm.text.row_key`, ``start`` counts words from 0.
    """
    vocabulary = phrases.select(F.explode("words").alias("word")).distinct()
    counts = stored(word_counts(docs, vocabulary))
    # A phrase with a word that no text has cannot occur.
    places = phrases.select("phrase_id", F.size("words").alias("n"), F.explode("words").alias("word"))
    possible = (places.join(counts, "word").groupBy("phrase_id", "n").count().where("count = n").select("phrase_id"))
    candidates = stored(align(docs, phrases.join(possible, "phrase_id", "left_semi"), counts))
    sized = candidates.join(phrases.select("phrase_id", F.size("words").alias("length")), "phrase_id")
    places = sized.where("start >= 0").groupBy("key").agg(F.collect_list(F.struct("phrase_id", "start", "length")).alias("places"))
    read = F.transform("places", lambda p: F.struct(
        p.phrase_id.alias("phrase_id"), p.start.alias("start"), p.length.alias("length"),
        F.slice(F.col("words"), p.start + 1, p.length).alias("words")))
    texts = texts_of(docs, candidates).join(places, "key").select("key", F.inline(read))
    return texts.join(phrases, ["phrase_id", "words"], "left_semi").select("key", "phrase_id", "start", "length")


def _found(docs: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame:
    """``key, n_hit, items`` of the texts that hold benchmark windows."""
    windows = benchmark_windows(benchmark, window_words)
    phrases = stored(windows.select("words").distinct().withColumn("phrase_id", F.monotonically_increasing_id()))
    matches = stored(find_phrases(docs, phrases))
    covered = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r.start, r.start + r.length - 1))))
    hits = matches.groupBy("key").agg(F.collect_set(F.struct("start", "length")).alias("runs")).select(
        "key", F.size(covered).cast("long").alias("n_hit"))
    owners = windows.join(phrases, "words").select("phrase_id", F.col("item_id").cast("string").alias("item_id")).distinct()
    items = (matches.select("key", "phrase_id").distinct().join(owners, "phrase_id")
             .groupBy("key").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return hits.join(items, "key", "left")


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Adds ``n_words, n_hit, items, contaminated`` to the documents, one row per input row.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, each
    once; ``items`` lists the ids of the items that occur, as sorted text. A
    document is contaminated if at least one word in 20 is hit. NULL and empty
    texts have no words and are clean; repeated rows get equal results; columns
    of ``docs`` with one of the added names are replaced.
    """
    added = ("n_words", "n_hit", "items", "contaminated")
    out = docs.drop(*added).withColumns({"_row_key": row_key(), "n_words": count_words(F.col("text"))})
    out = out.join(_found(docs, benchmark, window_words).withColumnRenamed("key", "_row_key"), "_row_key", "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return out.withColumns({
        "n_hit": n_hit,
        "items": F.coalesce("items", F.array().cast("array<string>")),
        "contaminated": (n_hit > 0) & (n_hit * ONE_WORD_IN >= F.col("n_words")),
    }).drop("_row_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated (see :func:`contamination`), unchanged."""
    found = stored(_found(docs, benchmark, WINDOW_WORDS).select("key", "n_hit"))
    rows = docs.select(row_key().alias("key"), "text").join(bounded_broadcast(found), "key")  # words are counted only where some are hit
    bad = rows.where(F.col("n_hit") * ONE_WORD_IN >= count_words(F.col("text")))
    keys = stored(bad.select(F.col("key").alias("_contaminated")).distinct())
    return docs.join(bounded_broadcast(keys), row_key() == keys["_contaminated"], "left_anti")
