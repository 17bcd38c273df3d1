"""Connected groups of a graph of links, and links found in buckets without listing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.durable import durable


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``; the result has one row (id, component) for each node that occurs
    in a link to another node.  Alternating large-star and small-star steps: each hangs a node's
    neighbours on the smallest of them, until only stars are left.  A node with very many links is
    reduced before the shuffle, and the join after it can be split.
    """
    edges = durable(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        hung = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        edges = durable(hung.select("x.*").where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def linked_ids(pairs: DataFrame) -> DataFrame:
    """Each id that occurs in a pair (a, b), once."""
    return pairs.select(F.col("a").alias("id")).distinct().unionByName(pairs.select(F.col("b").alias("id")).distinct()).distinct()


def bucket_links(members: DataFrame, sketches: DataFrame, near: Callable[[str, str], Column], confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that join every two confirmed neighbours sharing a bucket, directly or through others.

    ``members`` holds ``key`` (the bucket) and ``id``, ``sketches`` has one row per id with what ``near``
    compares.  ``near(a, b)`` is a cheap condition on two structs of such a row, which true links meet;
    ``confirm`` keeps the true links of a frame of pairs (a, b).

    First each member is held against one other: the one that meets the most rows, of those it shares a
    bucket with.  Among variants of one text that is mostly the text they stem from, which is similar to all
    of them, though they may not be similar to each other.  Members that this left outside the largest group of
    a bucket are then compared with the other groups in it, so that no link between two groups is missed, while
    a bucket of copies never yields all its pairs.  Two members are compared in the first of their common buckets only.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = durable(members.join(sizes, "key"))
    rank = shared.groupBy("id").agg(F.struct(F.sum("n").alias("met"), (-F.col("id")).alias("low")).alias("rank"))
    ranked = shared.select("key", "id").join(rank, "id")
    best = ranked.groupBy("key").agg(F.max("rank").alias("best"))
    hub = ranked.join(best, "key").groupBy("id").agg((-F.max("best")["low"]).alias("hub")).where("hub <> id")
    first = durable(hub.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())
    firm = durable(confirm(first))
    split = _split_buckets(shared, firm)
    facts = split.groupBy("id").agg(F.collect_set("key").alias("keys")).join(sketches, "id").select("id", F.struct("*").alias("m"))
    split = durable(split.join(facts, "id").drop("id"))
    apart = split.where("group <> main").select("key", F.col("m").alias("x"), F.col("group").alias("x_group"))
    other = split.select("key", F.col("m").alias("y"), F.col("group").alias("y_group"), (F.col("group") == F.col("main")).alias("in_main"))
    once = (F.col("x_group") != F.col("y_group")) & (F.col("in_main") | (F.col("x.id") < F.col("y.id")))
    here = F.array_min(F.array_intersect("x.keys", "y.keys")) == apart["key"]
    pairs = apart.join(other, (apart["key"] == other["key"]) & once & near("x", "y") & here)
    pairs = pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    return firm.unionByName(confirm(pairs.join(first, ["a", "b"], "left_anti")))


def _split_buckets(shared: DataFrame, firm: DataFrame) -> DataFrame:
    """The members of buckets that hold several groups, with their group and the bucket's largest group."""
    labelled = shared.join(components(firm), "id", "left").select("key", "id", F.coalesce("component", "id").alias("group"))
    groups = labelled.groupBy("key", "group").agg(F.count("*").alias("size")).groupBy("key")
    main = groups.agg(F.max_by("group", F.struct("size", "group")).alias("main"), F.count("*").alias("groups")).where("groups > 1").drop("groups")
    return labelled.join(main, "key")
