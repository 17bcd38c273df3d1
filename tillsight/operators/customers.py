"""What single customers buy together, and whether they come back."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def buying_rules(tx: DataFrame, one_in: int = 20) -> DataFrame:
    """Products that customers also buy, given a set of products that they have bought.

    A customer's products are those of all their rows, whatever their case and outer spaces.  Rules cover every group of
    two or more products that at least one customer ``one_in`` has bought, each split into ``bought`` and ``also_bought`` in
    every way.  ``customers`` bought all of them; ``confidence`` is their share of those who bought the set, and ``lift``
    compares it with the share of all customers.

    A customer's rows are reduced to distinct products in each task before they are shuffled.
    """
    named = tx.select("customerid", F.trim(F.lower("product")).alias("product")).where("customerid is not null and product is not null")
    baskets = named.groupBy("customerid").agg(F.collect_set("product").alias("items"))
    everyone = baskets.count()
    # Half a customer below the least whole number: the product with the share must not round up past it.
    least = -(-everyone // one_in)
    groups = FPGrowth(itemsCol="items", minSupport=max(0.0, least - 0.5) / max(1, everyone)).fit(baskets).freqItemsets
    groups = groups.select(F.array_sort("items").alias("items"), F.col("freq").alias("customers"))

    split = groups.where(F.size("items") > 1).select("items", "customers", F.explode("items").alias("also_bought"))
    split = split.select(F.array_remove("items", F.col("also_bought")).alias("bought"), "also_bought", "customers")
    sets = groups.select(F.col("items").alias("bought"), F.col("customers").alias("with_set"))
    single = groups.where(F.size("items") == 1).select(F.col("items")[0].alias("also_bought"), F.col("customers").alias("with_other"))
    confidence = F.col("customers") / F.col("with_set")
    return split.join(sets, "bought").join(single, "also_bought").select(
        "bought", "also_bought", "customers", confidence.alias("confidence"),
        (confidence / (F.col("with_other") / F.lit(everyone))).alias("lift"),
    )


def predict_returning_customers(
    tx: DataFrame, start: _dt.date, until: _dt.date, days: int = 28, periods: int = 18
) -> DataFrame:
    """The chance that each customer buys again within ``days`` days from ``until`` on.

    Learns from rows from ``start`` up to, not including, ``until``; later ones have no influence.  The last ``periods`` periods of
    ``days`` days tell in which share of them a customer bought.  So few periods leave much to luck, so the share is
    moved towards that of all customers: the more, the less customers differ beyond what luck explains.

    Customers are counted by their number of periods, and all else works on those few counts.
    """
    if not 1 < periods < 64 or days < 1:
        raise ValueError("between 2 and 63 periods of at least one day are needed")
    time = F.col("datetime")
    learnt = tx.where(
        F.col("customerid").isNotNull()
        & (time >= F.lit(start.isoformat()).cast("timestamp_ntz"))
        & (time < F.lit(until.isoformat()).cast("timestamp_ntz"))
    )
    back = F.floor((F.date_diff(F.lit(until), F.to_date(time)) - 1) / days).cast("int")
    flag = F.when(back < periods, F.call_function("shiftleft", F.lit(1).cast("bigint"), back)).otherwise(0)
    active = learnt.groupBy("customerid").agg(F.bit_count(F.bit_or(flag)).alias("active"))

    everyone = Window.partitionBy()  # at most one row per number of periods
    mean = lambda value: F.sum(F.col("count") * value).over(everyone) / F.sum("count").over(everyone)
    share = F.col("active") / periods
    luck = F.col("active") * (periods - F.col("active")) / (periods * (periods - 1))
    counts = active.groupBy("active").count().select("active", share.alias("share"), mean(share).alias("all"), mean(luck).alias("luck"))
    differ = F.greatest(F.col("all") * (1 - F.col("all")) - F.col("luck"), F.lit(0.0))
    trust = F.coalesce(F.try_divide(differ, differ + F.col("luck") / periods), F.lit(0.0))
    chance = F.col("all") + trust * (F.col("share") - F.col("all"))
    return active.join(counts.select("active", chance.alias("probability")), "active").select("customerid", "probability")
