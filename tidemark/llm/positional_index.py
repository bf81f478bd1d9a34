"""Positional inverted index over a corpus, searched from the rarest words of each phrase.

Only the words that a search needs are posted, so the index stays small next
to the corpus: the words of all phrases are counted over the whole corpus, each
phrase keeps its rarest words, and postings ``(word, document, position)`` are
stored for those alone. Every posting, less the word's offset in the phrase,
names a possible start of the phrase; starts on which all rare words agree are
the candidates that callers then verify against the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import row_key, stored, words
from tidemark.operators.joins import bounded_broadcast


def word_counts(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``word, total``: occurrences in all texts of the words in ``vocabulary`` (column ``word``, distinct)."""
    found = docs.select(F.explode(words(F.col("text"))).alias("word")).join(bounded_broadcast(vocabulary), "word")
    return found.groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def rarest_words(phrases: DataFrame, counts: DataFrame, anchors: int) -> DataFrame:
    """``phrase_id, needed, offset, word``: the ``anchors`` rarest places of each phrase.

    Phrases with a word that the corpus lacks are kept as long as the missing
    words are not among ``needed``; missing words count as unusable, not as rare.
    """
    places = phrases.select("phrase_id", F.posexplode("words").alias("offset", "word")).join(counts, "word")
    ranked = places.groupBy("phrase_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("total", "offset", "word"))), 1, anchors).alias("rare"))
    return ranked.select("phrase_id", F.size("rare").alias("needed"), F.inline("rare")).drop("total")


def post(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings ``word, key, position`` of the words in ``vocabulary``; positions count words from 0."""
    placed = docs.select(row_key().alias("key"), F.posexplode(words(F.col("text"))).alias("position", "word"))
    return placed.join(bounded_broadcast(vocabulary), "word")


def align(docs: DataFrame, phrases: DataFrame, counts: DataFrame, anchors: int = 2) -> DataFrame:
    """Candidates ``key, phrase_id, start``: places where the rarest words of a phrase stand as in the phrase.

    ``phrases`` has ``phrase_id`` and ``words`` (array, not empty). A candidate
    agrees on the ``anchors`` rarest words only; ``start`` may lie outside the text.
    """
    rare = stored(rarest_words(phrases, counts, anchors))
    postings = post(docs, rare.select("word").distinct())
    starts = postings.join(bounded_broadcast(rare), "word").select(
        "key", "phrase_id", "needed", "offset", (F.col("position") - F.col("offset")).alias("start"))
    agreed = starts.groupBy("key", "phrase_id", "start").agg(
        F.count_distinct("offset").alias("found"), F.first("needed").alias("needed"))
    return agreed.where("found = needed").select("key", "phrase_id", "start")


def near(docs: DataFrame, phrases: DataFrame, slack: int = 5) -> DataFrame:
    """Proximity matches ``key, phrase_id, start``: the two rarest words of a phrase stand in a text at
    most ``slack`` words closer together or further apart than in the phrase. Phrases of one word match exactly.

    Starts are dealt into ranges of ``slack + 1`` words, and one list looks into the neighbouring ranges too,
    so no document's postings are paired with each other beyond that distance.
    """
    vocabulary = phrases.select(F.explode("words").alias("word")).distinct()
    rare = stored(rarest_words(phrases, word_counts(docs, vocabulary), 2))
    starts = stored(post(docs, rare.select("word").distinct()).join(bounded_broadcast(rare), "word").select(
        "key", "phrase_id", "needed", "offset", (F.col("position") - F.col("offset")).alias("start")))
    lead = rare.groupBy("phrase_id").agg(F.min("offset").alias("lead"))
    starts = starts.join(bounded_broadcast(lead), "phrase_id")
    cell = F.floor(F.col("start") / (slack + 1))
    first = starts.where("offset = lead").withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    second = starts.where("offset != lead").select("key", "phrase_id", cell.alias("cell"), F.col("start").alias("other"))
    pairs = first.join(second, ["key", "phrase_id", "cell"]).where(F.abs(F.col("start") - F.col("other")) <= slack)
    single = starts.where("needed = 1").select("key", "phrase_id", "start")
    return pairs.select("key", "phrase_id", "start").union(single).distinct()


def texts_of(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """``key, words`` of the distinct documents that have candidates, each once.

    The other texts are filtered out before anything is shuffled, as long as
    the keys are few enough to broadcast.
    """
    wanted = candidates.select("key").distinct()
    kept = docs.select(row_key().alias("key"), "text").join(bounded_broadcast(wanted), "key", "left_semi")
    return kept.dropDuplicates(["key"]).select("key", words(F.col("text")).alias("words"))
