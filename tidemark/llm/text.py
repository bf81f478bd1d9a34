"""Column expressions shared by the text operators. All of them run inside the JVM."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Runs of ASCII characters that are neither digits nor lower-case letters; everything between them is a word.
WORD_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word in text that still has its capitals.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A run of characters other than ASCII white space.
TOKEN = r"[^\x20\x09-\x0D]+"
#: Spark's setting that deletes a query's shuffle files when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the faster built-in, which does the same there."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased, in order. NULL has no words."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), WORD_GAPS), "")


def count_words(text: Column) -> Column:
    """``size(words(text))`` without building the array."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key that tells rows with the same id but another text apart; exact copies of a row share it."""
    return F.concat_ws(":", F.coalesce(F.col(doc_id).cast("string"), F.lit("null")), F.hex(F.xxhash64(F.col(text))))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query within as soon as it is done.

    Without this they stay until the driver's garbage collector finds them unused.
    """
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there from now on."""
    ensure_checkpoint_dir(df.sparkSession)
    with freeing_shuffles(df.sparkSession):
        return df.select("*").checkpoint()  # a new query, as the setting is read when one is made
