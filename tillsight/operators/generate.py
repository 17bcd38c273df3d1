"""Synthetic till transactions, reproducible from a seed.

Row ``i`` of a run is a pure function of (seed, field, i): every field is drawn
from a hash, never from a random generator, so the same parameters give the same
rows however the work is split, and the live feed (``streaming.feed``) draws the
same values as the batch generator for the same id.

The value domains are those of the till simulator the tables come from.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.clock import iso_text, ntz_literal
from tillsight.functions.draws import uniform_choice, uniform_int
from tillsight.schemas import PRICE, TRANSACTION_COLUMNS

# Domains of the till simulator: payment methods, unit price, quantities,
# customer and store id ranges, and 16-digit card numbers without a leading zero.
PAYMENT_METHODS = ["visa", "mastercard", "amex"]
UNIT_PRICE = "3.000"
QUANTITY_RANGE = (1, 50)
CUSTOMER_ID_RANGE = (2_000_000, 2_000_299)
FRANCHISE_ID_RANGE = (3_000_000, 3_000_047)
CARD_NUMBER_RANGE = (10**15, 10**16 - 1)

INLINE_PRODUCTS_LIMIT = 10_000
"""Product lists up to this size are inlined in the plan; longer ones are joined."""

ROWS_PER_PARTITION = 2_000_000
"""Generated rows per task."""


def product_domain(tx: DataFrame) -> DataFrame:
    """The distinct non-NULL product names of a transactions table."""
    return tx.where(F.col("product").isNotNull()).select("product").distinct()


def _indexed(products: DataFrame) -> DataFrame:
    """(product_index, product): 1-based rank of each name in ascending order.

    Ranks are computed without a global window: names are range-partitioned,
    ranked inside each partition, and shifted by the sizes of the partitions
    before them (one small row per partition).
    """
    ranged = products.repartitionByRange("product").withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy("product"))
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_part", (F.sum("_size").over(before) - F.col("_size")).alias("_offset"))
    return local.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local")).alias("product_index"), "product"
    )


def with_transaction_fields(
    frame: DataFrame,
    index: Column,
    start_id: int,
    products: DataFrame,
    datetime: Column,
    seed: int = 42,
) -> DataFrame:
    """Add the ten transaction columns to ``frame``, drawn for row index ``index``.

    ``products`` (one ``product`` column of distinct names) is the product domain;
    up to ``INLINE_PRODUCTS_LIMIT`` names it is inlined as a literal array, beyond
    that it is ranked and joined on the drawn rank.
    """
    base = frame.select(index.cast("bigint").alias("_i"), datetime.alias("datetime"))
    size = products.count()
    if size == 0:
        raise ValueError("the product domain is empty")
    i = F.col("_i")
    qty = uniform_int(seed, "quantity", i, *QUANTITY_RANGE).cast("int")
    drawn = base.select(
        "_i",
        (F.lit(int(start_id)).cast("bigint") + i).cast("string").alias("transactionid"),
        uniform_int(seed, "customerid", i, *CUSTOMER_ID_RANGE).alias("customerid"),
        uniform_int(seed, "franchiseid", i, *FRANCHISE_ID_RANGE).alias("franchiseid"),
        "datetime",
        qty.alias("quantity"),
        F.lit(UNIT_PRICE).cast(PRICE).alias("unitprice"),
        (qty.cast(PRICE) * F.lit(UNIT_PRICE).cast(PRICE)).cast(PRICE).alias("totalprice"),
        uniform_choice(seed, "paymentmethod", i, PAYMENT_METHODS).alias("paymentmethod"),
        uniform_int(seed, "cardnumber", i, *CARD_NUMBER_RANGE).cast("string").alias("cardnumber"),
        uniform_int(seed, "product", i, 1, size).alias("product_index"),
    )
    if size <= INLINE_PRODUCTS_LIMIT:
        names = sorted(r.product for r in products.collect())
        named = drawn.withColumn(
            "product", F.element_at(F.array(*[F.lit(n) for n in names]), F.col("product_index").cast("int"))
        )
    else:
        named = drawn.join(_indexed(products), "product_index")
    return named.select(*TRANSACTION_COLUMNS)


def generate_transactions(
    spark: SparkSession,
    n: int,
    start_id: int,
    products: DataFrame,
    start_time: _dt.datetime | str = "2025-07-01 08:00:00",
    interval: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """``n`` synthetic transactions with ids from ``start_id``, ``interval`` seconds apart.

    Row i has id ``start_id + i`` (as text) and time ``start_time + i * interval``;
    product, quantity, payment method, card, customer and store are uniform draws
    over their domains and ``totalprice = quantity * 3``.  No field is NULL.
    """
    partitions = max(spark.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_PARTITION))
    rows = spark.range(0, int(n), 1, partitions)
    step_micros = int(round(interval * 1_000_000))
    when = F.timestamp_add(
        "MICROSECOND", F.col("id") * F.lit(step_micros), ntz_literal(iso_text(start_time))
    )
    return with_transaction_fields(rows, F.col("id"), start_id, products, when, seed)
