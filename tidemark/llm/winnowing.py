"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed; of every ``WINDOW`` consecutive hashes the
smallest is kept, the rightmost one on ties. Two texts that share a run of
``GRAM + WINDOW - 1`` words therefore share a kept hash, and hashes kept by
chance need at least ``GRAM`` words in common. In scripts that put no gaps
between words, each character counts as a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import row_key, stored, words
from tidemark.operators.expand import stable_row_number

GRAM = 3
WINDOW = 4
LAST = (1 << 31) - 1
#: A character of a script without gaps between words.
GAPLESS = "([" + "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan")) + "])"


def grams(tokens: Column) -> Column:
    """Each run of three words as one number: its 32-bit hash above, and below it a part that falls with the run's position.

    The smallest of several is thus the one with the smallest hash, rightmost on
    ties. A shorter text is one run; no words give none.
    """
    runs = F.transform(F.slice(tokens, 1, F.greatest(F.size(tokens) - GRAM + 1, F.lit(0))), lambda word, i: _ranked(
        F.hash(word, *(F.get(tokens, i + k) for k in range(1, GRAM))), i))
    return (F.when(F.size(tokens) >= GRAM, runs).when(F.size(tokens) > 0, F.array(_ranked(F.hash(tokens), F.lit(0))))
            .otherwise(F.array().cast("array<long>")))


def _ranked(hashed: Column, position: Column) -> Column:
    return F.shiftleft(hashed.cast("long"), 32) + (F.lit(LAST) - position)


def hashes(runs: Column) -> Column:
    return F.transform(runs, lambda r: F.shiftright(r, 32).cast("int"))


def positions(runs: Column) -> Column:
    return F.transform(runs, lambda r: (F.lit(LAST) - r.bitwiseAND(LAST)).cast("int"))


def kept(runs: Column) -> Column:
    """The smallest run of each window, each once and in order. Fewer runs than a window holds are one window."""
    windows = F.greatest(F.size(runs) - WINDOW + 1, F.least(F.size(runs), F.lit(1)))
    return F.array_distinct(F.transform(F.slice(runs, 1, windows), lambda run, i: F.least(
        run, *(F.get(runs, i + k) for k in range(1, WINDOW)))))


def keep_runs(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the kept runs of a text as the column ``name``."""
    spaced = F.when(F.octet_length(text) == F.char_length(text), F.col(text)).otherwise(F.regexp_replace(text, GAPLESS, " $1 "))
    df = df.withColumn("_spaced", spaced)
    df = df.withColumn("_words", words(F.col("_spaced"))).drop("_spaced")
    df = df.withColumn("_grams", grams(F.col("_words"))).drop("_words")
    return df.withColumn(name, kept(F.col("_grams"))).drop("_grams")


def unpack(df: DataFrame, name: str) -> DataFrame:
    """Replaces the kept runs in ``name`` by ``<name>_positions`` (their word positions) and ``<name>_hashes``."""
    runs = F.col(name)
    return df.withColumns({f"{name}_positions": positions(runs), f"{name}_hashes": hashes(runs)}).drop(name)


def fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``<name>_positions`` and ``<name>_hashes``, the fingerprint of a text."""
    return unpack(keep_runs(df, text, name), name)


def likeness(a: str, b: str) -> Column:
    """Shared part of two sets of kept hashes, 0 to 1. Two texts without words are alike."""
    both = F.size(F.array_union(a, b))
    return F.when(both == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / both)


def digest(name: str) -> Column:
    """Sixteen hex digits over the kept hashes and their positions."""
    return F.lower(F.lpad(F.hex(F.xxhash64(f"{name}_hashes", f"{name}_positions")), 16, "0"))


def following(docs: DataFrame) -> DataFrame:
    """``key, next_key, borrowed``: for each distinct row its successor in descending ``doc_id``, the
    first row following the last, and ``borrowed``, a third of its characters.

    Rows are numbered over range slices, so no task orders all ids. NULL ids
    come last; rows that share an id are ordered by a hash of their text.
    """
    ids = docs.select(row_key().alias("key"), (-F.col("doc_id")).alias("rank"), (F.char_length("text") / 3).cast("int").alias("borrowed"))
    ids = ids.withColumn("unknown", F.col("rank").isNull()).dropDuplicates(["key"])
    numbered = stored(stable_row_number(ids, ["unknown", "rank", "key"], "n").select("key", "n", "borrowed"))
    last = numbered.select(F.max("n")).scalar()
    previous = numbered.select(F.col("key").alias("next_key"), F.when(F.col("n") == 1, last).otherwise(F.col("n") - 1).alias("n"))
    return numbered.join(previous, "n").select("key", "next_key", "borrowed")


def compare_with_edit(docs: DataFrame) -> DataFrame:
    """Fingerprints each text, its successor's, and an edited copy that takes its last third from the successor.

    Returns ``doc_id, next_id, n_chars, edited_text``, positions and hashes named
    ``own_*`` and ``edited_*``, and ``near_edited`` and ``near_next``, one row per
    input row. NULL counts as the empty text. A table of one row follows itself.

    Texts are shuffled once; a successor sends only the
    characters that are borrowed from it and its kept hashes.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = stored(following(docs))
    # Both uses below take the same columns, so that Spark makes this exchange once. Runs are made after it: they take
    # half the room of a text.
    keyed = keep_runs(docs.withColumn("key", row_key()).repartition("key"), "text", "own")
    owners = order.select(F.col("next_key").alias("key"), F.col("key").alias("owner"), F.col("borrowed").alias("lent"))
    lent = keyed.join(owners, "key").select(
        F.col("owner").alias("key"), F.col("doc_id").alias("next_id"), F.left("text", F.col("lent")).alias("tail"),
        hashes(F.col("own")).alias("next_hashes"))
    lent = lent.withColumn("_copy", F.row_number().over(Window.partitionBy("key").orderBy("tail"))).where("_copy = 1").drop("_copy")
    pairs = keyed.join(order.select("key", "borrowed"), "key").join(lent, "key")
    edited = F.concat(F.left("text", F.char_length("text") - F.col("borrowed")), "tail")
    pairs = fingerprint(unpack(pairs, "own").withColumn("edited_text", edited), "edited_text", "edited")
    return pairs.select(
        "doc_id", "next_id", F.char_length("text").cast("long").alias("n_chars"), "edited_text",
        "own_positions", "own_hashes", "edited_positions", "edited_hashes",
        likeness("own_hashes", "edited_hashes").alias("near_edited"), likeness("own_hashes", "next_hashes").alias("near_next"))
