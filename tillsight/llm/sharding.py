"""Cut a table into shards of limited size by extendible hashing.

A shard is named by the leading bits of its rows' hashes.  Starting from one shard with all rows, only
those over the limit are split, each on its next bit, until every shard fits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.durable import durable, small_side

#: Sizes are first added up in cells this many bits finer than shards of average size would be.
FINER_BITS = 5


def _depths(cells: DataFrame, bits: int, top: int, limit: int) -> DataFrame:
    """For each cell (its first ``bits`` hash bits), the number of bits of the largest shard around it that fits.

    With all 64 bits, a shard whose rows all have the same hash also counts as fitting: no bit can split them.
    """
    prefix = F.expr(f"shiftrightunsigned(cell, {bits} - depth)") if bits < 64 else F.expr("if(depth = 0, 0, shiftrightunsigned(cell, 64 - depth))")
    spread = cells.withColumn("depth", F.explode(F.sequence(F.lit(top), F.lit(bits)))).withColumn("prefix", prefix)
    nodes = spread.groupBy("depth", "prefix").agg(F.sum("bytes").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"))
    alone = (F.col("low") == F.col("high")) & F.lit(bits == 64)
    fits = nodes.where((F.col("total") <= limit) | alone).select("depth", "prefix")
    return spread.join(fits, ["depth", "prefix"]).groupBy("cell").agg(F.min("depth").alias("depth"))


def shard_documents(docs: DataFrame, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``shard``, the hash bits that name a row's shard, so that no shard holds more than ``limit`` bytes of text.

    A shard's size is that of its texts in UTF-8; null and empty texts count nothing.  A single text over the
    limit gets a shard of its own.  A table that fits as a whole is one shard, named by the empty string.  Rows
    with equal ids and texts share all their bits; where they exceed the limit together, they are told apart by
    their place in a written copy: all such rows are split anew, into shards whose names start with a dot.  An existing column ``shard`` is replaced.
    """
    rows = docs.drop("shard").select(F.struct("*").alias("stored"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("bytes"), F.xxhash64(id_column, text_column).alias("hash"))
    return _split(rows, limit, "").select("stored.*", "shard")


def _split(rows: DataFrame, limit: int, before: str) -> DataFrame:
    sizes = durable(rows.select("hash", "bytes"))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    if total <= limit:
        return rows.withColumn("shard", F.lit(before))
    bits = min(62, math.ceil(math.log2(total / limit)) + FINER_BITS)
    cell = F.shiftrightunsigned("hash", 64 - bits)
    measured = (F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
    cells = durable(sizes.groupBy(cell.alias("cell")).agg(*measured))
    coarse = durable(_depths(cells, bits, 0, limit))
    # Cells over the limit hold long texts or many copies: their rows' own hashes decide.
    full = durable(sizes.withColumn("cell", cell).join(coarse, "cell", "left_anti").groupBy("hash").agg(*measured, F.count("*").alias("n")))
    fine = durable(_depths(full.withColumnRenamed("hash", "cell"), 64, bits + 1, limit))
    piles = durable(full.where((F.col("bytes") > limit) & (F.col("n") > 1)).select(F.col("hash").alias("pile")))

    named = rows.withColumn("cell", cell).join(small_side(coarse, cells.count()), "cell", "left")
    deep = small_side(fine.select(F.col("cell").alias("hash"), F.col("depth").alias("deeper")), full.count())
    depth = F.coalesce("depth", "deeper").cast("int")
    shard = F.concat(F.lit(before), F.substring(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), depth))
    placed = named.join(deep, "hash", "left").withColumn("shard", shard).select(*rows.columns, "shard")
    if piles.isEmpty():
        return placed
    piles = small_side(piles, piles.count())
    alike = F.col("hash") == F.col("pile")
    copies = durable(rows.join(piles, alike, "left_semi").withColumn("hash", F.xxhash64(F.monotonically_increasing_id())))
    return placed.join(piles, alike, "left_anti").unionByName(_split(copies, limit, before + "."))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one Parquet file in a folder of its own."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
