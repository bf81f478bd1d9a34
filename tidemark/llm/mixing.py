"""Mixes sources to target weights with Sainte-Laguë apportionment of equal-token blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import TOKEN, stored
from tidemark.operators.joins import bounded_broadcast

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_REPEATS = 2
#: Tokens of a block at most, and blocks that a source is cut into at least, as far as it has the tokens.
BLOCK_TOKENS = 32
LEAST_BLOCKS = 64
SHARD_TOKENS = 1 << 22
SEED = 17
#: A prime above any number of blocks in a shard: stepping by it visits every block once.
STRIDE = 2_147_483_647


def targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, budget: float = BUDGET,
            most: int = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target`` from one row per source with its ``source_size``.

    Sources in code-point order, NULL last, take the weights in turn and share
    ``budget`` times all tokens. A source gets at most ``most`` times its size;
    what it leaves is shared among the others by weight. The order by cap over
    weight puts all capped sources first, so one pass finds the common factor.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    s = sizes.withColumn("weight", F.array(*map(F.lit, weights))[turn].cast("double"))
    s = s.withColumn("cap", (F.col("source_size") * most).cast("double"))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, everyone = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everyone) * budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    s = s.withColumns({"factor": left / weight_left, "place": F.row_number().over(fill)})
    free = F.when(F.col("cap") > F.col("factor") * F.col("weight"), F.struct("place", "factor"))
    share = F.min(free).over(everyone)["factor"] * F.col("weight")
    return s.select("source", "source_size", F.coalesce(F.least("cap", share), "cap").alias("target"))


def sainte_lague(parties: DataFrame, votes: Column, seats: Column, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds ``quota``: seats by highest quotients votes / (1, 3, 5, ...) within each group; ties go by ``order``.

    Only the seats near the cut are ranked, at most about three per party: a party's
    seats from rounding down a scaled share are safe, those beyond rounding it up are out of reach.
    """
    whole = Window.partitionBy(*group)
    p = parties.withColumns({"_votes": votes.cast("double"), "_seats": seats.cast("double")})
    p = p.withColumns({"_all": F.sum("_votes").over(whole), "_n": F.count(F.lit(1)).over(whole)})
    share = F.coalesce(F.try_divide(F.col("_votes") * F.col("_seats"), F.col("_all")), F.lit(0.0))
    slack = F.coalesce(F.try_divide(F.col("_n"), F.col("_seats")), F.lit(0.0))
    p = p.withColumns({"_safe": F.greatest(F.floor(share * (1 - slack) + 0.5), F.lit(0)), "_reach": F.floor(share * (1 + slack) + 0.5)})
    p = p.withColumn("_open", F.col("_seats") - F.sum("_safe").over(whole))
    tried = p.withColumn("_seat", F.explode(F.sequence(F.col("_safe"), F.greatest("_reach", "_safe"))))
    quotient = F.when(F.col("_seat") == F.col("_safe"), None).otherwise(F.col("_votes") / (2 * F.col("_seat") - 1))
    ranked = tried.withColumn("_rank", F.row_number().over(whole.orderBy(quotient.desc_nulls_last(), *order)))
    won = (F.col("_seat") > F.col("_safe")) & (F.col("_rank") <= F.col("_open"))
    return ranked.groupBy(*parties.columns).agg((F.max("_safe") + F.sum(won.cast("long"))).alias("quota"))


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, budget: float = BUDGET, block_tokens: int = BLOCK_TOKENS,
        shard_tokens: int = SHARD_TOKENS, seed: int = SEED) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken``, one row per document.

    Each source is dealt into shards of about ``shard_tokens``; the documents of a
    shard stand in seeded order and are cut into equal blocks of ``block_tokens``, or
    less in a small source. Sources, then their shards, get quotas by highest quotients.
    Quotas count single tokens, so that the smallest source gets its share too. A shard
    takes all its blocks as often as its quota allows, and a seeded choice of them once
    more for the rest. ``taken`` counts the tokens of the document in taken blocks,
    repeats included.

    A NULL text has no tokens; documents without tokens take none. A NULL source
    is a source of its own, repeated rows are separate documents, and an empty
    table gives an empty mix.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(TOKEN)).cast("long")
    d = stored(docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")))
    sources = stored(targets(d.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget))
    sources = sources.withColumn("seats", F.round(F.sum("target").over(Window.partitionBy())))
    sources = stored(sainte_lague(sources, F.col("target"), F.col("seats"), [], ["source"]).withColumn(
        "shards", F.ceil(F.greatest("source_size", F.lit(1)) / shard_tokens)).withColumnRenamed("quota", "source_quota"))
    dealt = d.join(bounded_broadcast(sources), d["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    dealt = dealt.withColumn("shard", F.pmod("draw", F.col("shards")))
    shards = dealt.where("size > 0").groupBy("source", "shard", "source_quota").agg(F.sum("size").alias("shard_size"))
    shards = sainte_lague(shards, F.col("shard_size"), F.col("source_quota"), ["source"], ["shard"])
    line = Window.partitionBy("source", "shard").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("first", F.coalesce(F.sum("size").over(line), F.lit(0)))
    s = shards.select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size",
                      F.least("quota", MOST_REPEATS * F.col("shard_size")).alias("quota"))
    placed = placed.join(s, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")), "left")
    block = F.least(F.lit(block_tokens), F.greatest(F.col("source_size") / LEAST_BLOCKS, F.lit(1)))
    placed = placed.withColumn("blocks", F.greatest(F.round(F.col("shard_size") / block), F.lit(1)).cast("long"))
    placed = placed.withColumn("once_more", F.round(F.col("quota") % F.col("shard_size") * F.col("blocks") / F.col("shard_size")))
    taken = F.expr(f"""
        aggregate(sequence(((first + 1) * blocks - 1) div shard_size, ((first + size) * blocks - 1) div shard_size), 0L,
            (sum, b) -> sum
                + (least(first + size, (b + 1) * shard_size div blocks) - greatest(first, b * shard_size div blocks))
                * (quota div shard_size + if(pmod(b * ({STRIDE} % blocks) + {seed}, blocks) < once_more, 1, 0)))""")
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         F.when(F.col("size") > 0, taken).otherwise(F.lit(0).cast("long")).alias("taken"))
