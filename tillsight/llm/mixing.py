"""Mix sources to target weights: temperature on token shares, then budgeted permutations of each source.

A source's weight is its share of all tokens to the power alpha, normalised.  At 1 the mixture is that of
the corpus, at 0 all sources weigh the same.  Alpha is narrowed down until the mixture has a wanted entropy or
no source repeats more often than allowed.  Each source then delivers its weight's part of the token
budget: as many whole passes as fit, each in an order of its own, and a last pass cut off by blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.durable import durable, small_side

WORD = r"[^\x20\x09-\x0D]+"
#: Alpha is narrowed to one of so many intervals at a time, so often.
PROBES, NARROWINGS = 16, 6
#: The last pass of a source is cut at one of 256 blocks, and within that at one of 256 smaller ones.
BLOCK_BITS = 8


def _between(low: float, high: float) -> list[float]:
    return [low + (high - low) * i / PROBES for i in range(PROBES + 1)]


def _bisect(meets: Callable[[float], bool]) -> float:
    """The smallest exponent from 0 to 1 that ``meets`` a limit, where all larger ones do too, as 1 does."""
    if meets(0.0):
        return 0.0
    low, high = 0.0, 1.0
    while low < (middle := (low + high) / 2) < high:
        low, high = (low, middle) if meets(middle) else (middle, high)
    return high


def temperature(shares: DataFrame, *, entropy: float | None = None, repeats: float | None = None) -> float:
    """The exponent that meets the target; ``shares`` has one positive ``share`` per source.

    With ``entropy`` (in nats), the largest exponent whose weights have at least that entropy, or 0 if none
    has.  With ``repeats``, the smallest exponent at which no source is read more than that many times as
    often as the largest one.
    """
    if (entropy is None) == (repeats is None):
        raise ValueError("give either entropy or repeats")
    if repeats is not None:
        low, high = shares.agg(F.min("share"), F.max("share")).first()
        spread = math.log(high / low) if low else 0.0
        if not spread:
            return 1.0
        return _bisect(lambda alpha: (1 - alpha) * spread <= math.log(max(1.0, repeats)))
    low, high = 0.0, 1.0
    for _ in range(NARROWINGS):
        probes = _between(low, high)
        log, sums = F.log("share"), []
        for alpha in probes:
            power = F.exp(alpha * log)
            sums += [F.sum(power), F.sum(power * log)]
        row = shares.agg(*[x.alias(f"s{i}") for i, x in enumerate(sums)]).first()
        reached = [i for i, alpha in enumerate(probes) if math.log(row[2 * i]) - alpha * row[2 * i + 1] / row[2 * i] >= entropy]
        at = max(reached, default=0)
        low, high = probes[at], probes[min(at + 1, PROBES)]
    return low


def _place(row: Column, epoch: Column, seed: int) -> Column:
    """A row's place in a pass: a 48-bit number, new for each pass."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, row), 16)


def _cut(rest: DataFrame, wanted: DataFrame, level: int) -> DataFrame:
    """Per source, the block at which the running tokens first pass ``left``, and what is left before it."""
    shift = 48 - BLOCK_BITS * level
    blocks = rest.groupBy("source_key", F.shiftright("place", shift).alias("block")).agg(F.sum("tokens").alias("tokens"))
    running = F.sum("tokens").over(Window.partitionBy("source_key").orderBy("block"))
    ahead = blocks.withColumn("ahead", running - F.col("tokens")).withColumn("upto", running)
    return (
        ahead.join(wanted.select("source_key", "left"), "source_key")
        .where("upto > left")
        .groupBy("source_key")
        .agg(F.min(F.struct("block", (F.col("left") - F.col("ahead")).alias("left"))).alias("x"))
        .select("source_key", "x.*")
    )


def mix_sources(
    docs: DataFrame,
    *,
    entropy: float | None = None,
    repeats: float | None = None,
    budget: int | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Repeat or cut each source's documents so that its tokens have its target weight in the mixture.

    Returns the rows of ``docs`` with ``epoch`` (the pass over its source, from 0) and ``mix_order`` (from 0
    to 1: sorted by it, every stretch of the mixture holds all sources at their weights).  Existing columns
    of these names are replaced.  ``budget`` is the mixture's number of tokens; without it, the mixture is as
    small as it can be with every document in it at least once.  A last, partial pass ends within 1/65,536 of
    its source's tokens, or one document, below the budget.

    Tokens are words.  Rows without a source form a source of their own.  Null and empty texts have no
    tokens; they are in every whole pass.  Equal rows share their place in each pass.  Nothing is drawn from an
    empty table.
    """
    docs = docs.drop("epoch", "mix_order")
    hashed = F.xxhash64(source_column, id_column, text_column)
    key = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    facts = durable(docs.select(key.alias("source_key"), F.regexp_count(text_column, F.lit(WORD)).alias("n"), hashed.alias("row")).selectExpr("source_key", "coalesce(n, 0) as tokens", "row"))
    sizes = durable(facts.groupBy("source_key").agg(F.sum("tokens").alias("tokens")))
    total, sources = sizes.agg(F.sum("tokens"), F.count("*")).first()
    if not total:
        return docs.withColumns({"epoch": F.lit(0), "mix_order": _place(hashed, F.lit(0), seed) / float(1 << 48)})
    shares = sizes.where("tokens > 0").withColumn("share", F.col("tokens") / total)
    alpha = temperature(shares, entropy=entropy, repeats=repeats)
    weighted = shares.withColumn("power", F.pow("share", F.lit(alpha)))
    scale, once = weighted.agg(F.sum("power"), F.max(F.col("tokens") / F.col("power"))).first()
    budget = once * scale if budget is None else budget
    passes = F.round(F.col("power") / scale * budget / F.col("tokens"), 9)
    plan = weighted.withColumn("passes", passes).withColumn("whole", F.floor("passes"))
    plan = durable(plan.withColumn("left", (F.col("passes") - F.col("whole")) * F.col("tokens")).select("source_key", "passes", "whole", "left"))
    plan = small_side(plan, sources)

    last = facts.join(plan.where("left > 0"), "source_key").select("source_key", "tokens", _place(F.col("row"), F.col("whole"), seed).alias("place"))
    first_cut = durable(_cut(last, plan, 1))
    inner = last.join(small_side(first_cut, sources), "source_key").where(F.shiftright("place", 40) == F.col("block")).select("source_key", "tokens", "place")
    second_cut = durable(_cut(inner, first_cut, 2))
    ends = first_cut.select("source_key", F.shiftleft("block", 40).alias("outer")).join(second_cut.select("source_key", F.shiftleft("block", 32).alias("end")), "source_key", "left")
    plan = durable(plan.join(ends, "source_key", "left").select("source_key", "passes", "whole", F.coalesce("end", "outer", F.lit(0)).alias("end")))

    row = F.struct("*").alias("mixed")
    drawn = docs.select(row, key.alias("source_key"), hashed.alias("row")).join(small_side(plan, sources), "source_key", "left")
    whole = F.coalesce("whole", F.lit(1))
    every = drawn.withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), whole))).withColumn("place", _place(F.col("row"), F.col("epoch"), seed))
    kept = every.where((F.col("epoch") < whole) | (F.col("place") < F.col("end")))
    order = F.least(F.lit(1.0), (F.col("epoch") + F.col("place") / float(1 << 48)) / F.coalesce("passes", F.lit(1.0)))
    return kept.select("mixed.*", F.col("epoch").cast("int").alias("epoch"), order.alias("mix_order"))
