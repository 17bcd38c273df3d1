"""Stores, buyers and months side by side: a line per store, a cube of subtotals, returning customers.

As in ``sales``, transactions are reduced to one row per key before any join, and each job has a DuckDB statement
of its result beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.clock import month_label
from tillsight.functions.money import percent_of, round_money


def franchise_scorecard(franchises: DataFrame, tx: DataFrame, reviews: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per store, with or without sales: sales, buyers, reviews, ingredient and revenue rank in its country.

    Sales are counted per store and customer first, so a store with very many rows is spread over its
    customers.  Stores without a country are ranked among themselves.
    """
    per_buyer = tx.groupBy("franchiseid", "customerid").agg(F.count("*").alias("n"), F.sum("totalprice").alias("paid"))
    sold = per_buyer.groupBy("franchiseid").agg(
        F.sum("n").alias("transactions"), F.count("customerid").alias("customers"), F.sum("paid").alias("paid")
    )
    reviewed = reviews.groupBy("franchiseid").agg(F.count("review").alias("review_count"))
    supplied = suppliers.groupBy("supplierid").agg(F.max("ingredient").alias("ingredient"))
    stores = franchises.select("franchiseid", "name", "country", "supplierid")
    joined = stores.join(sold, "franchiseid", "left").join(reviewed, "franchiseid", "left").join(supplied, "supplierid", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    lines = joined.select(
        "franchiseid", "name", "country", "ingredient", count("transactions"), count("customers"),
        round_money(F.coalesce("paid", F.lit(0).cast("decimal(38,3)"))).alias("revenue"), count("review_count"),
    )
    return lines.withColumn("country_rank", F.rank().over(Window.partitionBy("country").orderBy(F.desc("revenue"))))


FRANCHISE_SCORECARD_SQL = """
WITH t AS (SELECT franchiseid, count(*) AS n, count(DISTINCT customerid) AS buyers, sum(totalprice) AS paid
           FROM sales_transactions GROUP BY franchiseid),
     r AS (SELECT franchiseid, count(review) AS n FROM media_customer_reviews GROUP BY franchiseid),
     s AS (SELECT DISTINCT supplierid, ingredient FROM sales_suppliers),
     f AS (SELECT f.franchiseid, f.name, f.country, s.ingredient, coalesce(t.n, 0)::BIGINT AS transactions,
                  coalesce(t.buyers, 0)::BIGINT AS customers, round(coalesce(t.paid, 0), 2)::DECIMAL(28,2) AS revenue,
                  coalesce(r.n, 0)::BIGINT AS review_count
           FROM sales_franchises f LEFT JOIN t USING (franchiseid) LEFT JOIN r USING (franchiseid)
           LEFT JOIN s ON f.supplierid = s.supplierid)
SELECT *, (1 + (SELECT count(*) FROM f g WHERE g.country IS NOT DISTINCT FROM f.country AND g.revenue > f.revenue))::INTEGER
FROM f
"""


def revenue_cube(tx: DataFrame, franchises: DataFrame) -> DataFrame:
    """Sales by the store's country, product and month, with every subtotal and the grand total.

    ``by_country``, ``by_product`` and ``by_month`` tell a subtotal over all values (false) from the group of
    missing values (true), as both have NULL in the column.  Sales of unknown stores have no country.
    """
    grain = tx.groupBy("franchiseid", "product", month_label("datetime").alias("month")).agg(
        F.count("*").alias("n"), F.sum("totalprice").alias("paid")
    )
    placed = grain.join(franchises.select("franchiseid", "country"), "franchiseid", "left")
    by = [(F.grouping(c) == 0).alias(f"by_{c}") for c in ("country", "product", "month")]
    cube = placed.cube("country", "product", "month").agg(*by, F.sum("n").alias("transactions"), round_money(F.sum("paid")).alias("revenue"))
    # An empty table has no sales in any group, not even in the grand total.
    return cube.where("transactions > 0").select(
        "by_country", "by_product", "by_month", "country", "product", "month", "transactions", "revenue"
    )


REVENUE_CUBE_SQL = """
WITH t AS (SELECT f.country, t.product, strftime(t.datetime, '%Y-%m') AS month, t.totalprice
           FROM sales_transactions t LEFT JOIN sales_franchises f ON t.franchiseid = f.franchiseid)
SELECT grouping(country) = 0, grouping(product) = 0, grouping(month) = 0, country, product, month,
       count(*)::BIGINT, round(sum(totalprice), 2)::DECIMAL(28,2)
FROM t GROUP BY CUBE (country, product, month) HAVING count(*) > 0
"""


def customer_retention(tx: DataFrame) -> DataFrame:
    """Buyers per month of first purchase and per number of months since, with their share of the cohort.

    A customer's rows are reduced to the distinct months of purchase, which are few, in one shuffle.
    Rows without a customer or a time are left out.
    """
    number = (F.year("datetime") * 12 + F.month("datetime") - 1).alias("month")
    months = tx.where("customerid is not null and datetime is not null").select("customerid", number)
    each = months.groupBy("customerid").agg(F.min("month").alias("first"), F.collect_set("month").alias("months"))
    active = each.select("first", F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return counts.withColumn("size", size).select(
        cohort.alias("cohort"), "months_since", "customers", percent_of(F.col("customers"), F.col("size")).alias("pct")
    )


CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customerid, date_trunc('month', datetime) AS month FROM sales_transactions
           WHERE customerid IS NOT NULL AND datetime IS NOT NULL),
     c AS (SELECT month, min(month) OVER (PARTITION BY customerid) AS first FROM m),
     n AS (SELECT first, date_diff('month', first, month) AS since, count(*) AS customers FROM c GROUP BY ALL),
     s AS (SELECT first, customers AS size FROM n WHERE since = 0)
SELECT strftime(first, '%Y-%m'), since::INTEGER, customers::BIGINT,
       (((customers * 20000 + size) // (2 * size))::DECIMAL(38,0) * 0.01)::DECIMAL(5,2)
FROM n JOIN s USING (first)
"""
