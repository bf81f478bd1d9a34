"""Erasing the rows that name given people, in tables and in unparsed text.

Ids are compared trimmed and upper-cased. In text an id counts where it stands as a
whole word, without a letter of any script, a digit or an underscore next to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import norm_code

WORD = r"[\p{L}\p{Nd}_]+"
NOT_IN_WORD = r"(?<![\p{L}\p{Nd}_])", r"(?![\p{L}\p{Nd}_])"
#: Id patterns that are broadcast at most.
MAX_SHAPES = 10_000


def _shape(word: str) -> Column:
    """A word with every digit as 9, to leave out words that look like no id before any are shuffled."""
    return F.regexp_replace(word, r"\p{Nd}", "9")


def ids_in_text(texts: DataFrame, text: str, ids: DataFrame) -> DataFrame:
    """Adds ``id`` to the rows of ``texts``: one row per row and id of ``ids`` (column ``id``, normalised) that ``text`` names.

    The words of each text are joined with the ids, so the work grows with the text
    and not with texts times ids. An id of several words is looked up by its first
    one and then compared as a whole. Ids without a letter or digit are never found.
    """
    first = F.regexp_extract("id", WORD, 0)
    keyed = ids.where(first != "").select("id", first.alias("_word")).distinct()
    found = texts.withColumn("_text", F.upper(F.col(text)))
    found = found.withColumn("_word", F.explode(F.array_distinct(F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)))))
    shapes = keyed.select(_shape("_word").alias("_shape")).distinct()
    if shapes.limit(MAX_SHAPES + 1).count() <= MAX_SHAPES:
        found = found.withColumn("_shape", _shape("_word")).join(F.broadcast(shapes), "_shape", "left_semi").drop("_shape")
    single = found.drop("_text").join(keyed.where("id = _word"), "_word").drop("_word")
    several = keyed.where("id != _word")
    if several.isEmpty():
        return single
    escaped = F.regexp_replace("id", r"([^\p{L}\p{Nd}_])", r"\\$1")
    whole = F.concat(F.lit(NOT_IN_WORD[0]), escaped, F.lit(NOT_IN_WORD[1]))
    return single.unionByName(found.join(several, "_word").where(F.regexp_like("_text", whole)).drop("_text", "_word"))


def rows_of(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """How many rows each id has: ``id, rows``. Rows are counted per id before they meet the ids."""
    counted = table.groupBy(norm_code(key).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(ids, "id", "left_semi")


def without_rows_of(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of everyone else, unchanged; rows without a key stay."""
    gone = ids.select(F.col("id").alias("_id"))
    return table.join(gone, norm_code(key) == F.col("_id"), "left_anti")


def clear_column(table: DataFrame, key: str, column: str, ids: DataFrame) -> DataFrame:
    """All rows, with ``column`` NULL where the key is one of ``ids`` (distinct)."""
    gone = ids.select(F.col("id").alias("_id"))
    joined = table.join(gone, norm_code(key) == F.col("_id"), "left")
    return joined.withColumn(column, F.when(F.col("_id").isNull(), F.col(column))).select(*table.columns)
