"""Sales analytics over a transactions DataFrame.

Every function is a pure ``DataFrame -> DataFrame`` plan: no action runs until the
caller collects or writes the result.  Aggregates run map-side first (partial
aggregation), so a store or product that holds a large share of all rows costs
one partial row per task, not one task holding all of its rows.  Joins to
dimension tables happen after the transactions are reduced to one row per key.

Rules shared by all jobs:

- Group keys are compared exactly: case, spaces and Unicode matter and NULL is a
  group of its own.
- Money is summed exactly in decimal; rounding is half away from zero.
- Result order is stated per job; NULLs sort last and ties fall back to the
  group key ascending.

Each job has a DuckDB statement beside it, named ``<JOB>_SQL``, that states the
same result over tables registered under their own names; the tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions import bins as B
from tillsight.functions.clock import hour_of_day, month_label, weekday_label, weekday_number
from tillsight.functions.money import exact_mean_money, exact_sum, percent_of, round_money
from tillsight.functions.ranks import median_of_counts
from tillsight.schemas import REVENUE

FIRST_TRANSACTION_ID = 1003333
"""Transaction numbers continue from 1,003,333 on an empty table."""

SKETCH_LG_K = 14
"""Log2 of the HLL sketch's buckets: relative standard error about 1.04 / 2**7, under 1%."""

MEDIAN_ACCURACY = 10000
"""Accuracy of the approximate median: rank error at most n / 10000."""


def _desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def _asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def _revenue_or_zero(col: str = "totalprice") -> Column:
    return F.coalesce(exact_sum(col), F.lit(0).cast(REVENUE))


# --------------------------------------------------------------------------- summary


def total_counts(tx: DataFrame) -> DataFrame:
    """Rows per distinct ``totalprice``, NULL included: ``totalprice, n_rows``."""
    return tx.groupBy("totalprice").agg(F.count(F.lit(1)).alias("n_rows"))


def summary_of_counts(counts: DataFrame) -> DataFrame:
    """The summary of rows that were counted per total already (``total_counts``)."""
    price, n = F.col("totalprice"), F.col("n_rows")
    revenue = F.sum(price * n)
    priced = F.sum(F.when(price.isNotNull(), n)).cast("decimal(20,0)")
    return counts.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(revenue, F.lit(0)).cast(REVENUE).alias("revenue"),
        (revenue / priced).cast("double").alias("mean"),
        F.min(price).alias("min"),
        F.max(price).alias("max"),
    ).select(
        "transactions", "revenue", "mean", median_of_counts(counts, "totalprice", "n_rows").scalar().alias("median"), "min", "max"
    )


def sales_summary(tx: DataFrame) -> DataFrame:
    """One row: row count and statistics of the sale totals.

    ``transactions`` counts every row; ``revenue`` is the exact sum of non-NULL
    totals (0 when there is none); ``mean`` and ``median`` are doubles (the median
    averages the two middle values of an even count); ``min`` and ``max`` keep the
    price type.  The rows are read once, to count them per distinct total.
    """
    return summary_of_counts(total_counts(tx))


SALES_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS transactions,
       coalesce(sum(totalprice), 0)::DECIMAL(28,3) AS revenue,
       sum(totalprice)::DOUBLE / count(totalprice) AS mean,
       median(totalprice::DOUBLE) AS median,
       min(totalprice) AS min,
       max(totalprice) AS max
FROM sales_transactions
"""


# --------------------------------------------------------------------------- per key


def _revenue_by(tx: DataFrame, key: str) -> DataFrame:
    return (
        tx.groupBy(key)
        .agg(
            _revenue_or_zero().alias("revenue"),
            F.count("transactionid").alias("transactions"),
        )
        .orderBy(_desc("revenue"), _asc(key))
    )


def revenue_by_product(tx: DataFrame, n: int | None = None) -> DataFrame:
    """Revenue (exact, 0 when none) and non-NULL id count per product, highest revenue first.

    ``n`` keeps only the first ``n`` products in that order (the report uses 10).
    """
    out = _revenue_by(tx, "product")
    return out.limit(n) if n is not None else out


REVENUE_BY_PRODUCT_SQL = """
SELECT product,
       coalesce(sum(totalprice), 0)::DECIMAL(28,3) AS revenue,
       count(transactionid)::BIGINT AS transactions
FROM sales_transactions
GROUP BY product
ORDER BY revenue DESC NULLS LAST, product ASC NULLS LAST
"""


def revenue_by_payment(tx: DataFrame) -> DataFrame:
    """Revenue and non-NULL id count per payment method, highest revenue first."""
    return _revenue_by(tx, "paymentmethod")


REVENUE_BY_PAYMENT_SQL = """
SELECT paymentmethod,
       coalesce(sum(totalprice), 0)::DECIMAL(28,3) AS revenue,
       count(transactionid)::BIGINT AS transactions
FROM sales_transactions
GROUP BY paymentmethod
ORDER BY revenue DESC NULLS LAST, paymentmethod ASC NULLS LAST
"""


def hourly_counts(tx: DataFrame) -> DataFrame:
    """Rows with a non-NULL id per hour of day (0-23, NULL hour for NULL times), ascending."""
    return (
        tx.groupBy(hour_of_day("datetime").alias("hour"))
        .agg(F.count("transactionid").alias("transactions"))
        .orderBy(_asc("hour"))
    )


HOURLY_COUNTS_SQL = """
SELECT CAST(extract(hour FROM datetime) AS INTEGER) AS hour,
       count(transactionid)::BIGINT AS transactions
FROM sales_transactions
GROUP BY 1
ORDER BY hour ASC NULLS LAST
"""


def weekday_counts(tx: DataFrame) -> DataFrame:
    """Rows with a non-NULL id per weekday: day 1 (Monday) to 7, with its short name.

    Rows are grouped on the day number alone; the name is attached to the (at most
    eight) result rows.
    """
    return (
        tx.groupBy(weekday_number("datetime").alias("day"))
        .agg(F.count("transactionid").alias("transactions"))
        .select("day", "transactions", weekday_label(F.col("day")).alias("day_name"))
        .orderBy(_asc("day"))
    )


WEEKDAY_COUNTS_SQL = """
SELECT CAST(isodow(datetime) AS INTEGER) AS day,
       count(transactionid)::BIGINT AS transactions,
       strftime(datetime, '%a') AS day_name
FROM sales_transactions
GROUP BY 1, 3
ORDER BY day ASC NULLS LAST
"""


def monthly_revenue(tx: DataFrame) -> DataFrame:
    """Row count and revenue rounded to cents per 'yyyy-MM' month, ascending."""
    return (
        tx.groupBy(month_label("datetime").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            round_money(F.sum("totalprice")).alias("revenue"),
        )
        .orderBy(_asc("month"))
    )


MONTHLY_REVENUE_SQL = """
SELECT strftime(datetime, '%Y-%m') AS month,
       count(*)::BIGINT AS transactions,
       round(sum(totalprice), 2)::DECIMAL(28,2) AS revenue
FROM sales_transactions
GROUP BY 1
ORDER BY month ASC NULLS LAST
"""


def top_products(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest rounded revenue, with row count and quantity."""
    return (
        tx.groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("quantity").cast("bigint").alias("total_qty"),
            round_money(F.sum("totalprice")).alias("revenue"),
        )
        .orderBy(_desc("revenue"), _asc("product"))
        .limit(n)
    )


TOP_PRODUCTS_SQL = """
SELECT product,
       count(*)::BIGINT AS transactions,
       sum(quantity)::BIGINT AS total_qty,
       round(sum(totalprice), 2)::DECIMAL(28,2) AS revenue
FROM sales_transactions
GROUP BY product
ORDER BY revenue DESC NULLS LAST, product ASC NULLS LAST
LIMIT 10
"""


def top_franchises(tx: DataFrame, franchises: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stores with the highest revenue, with name, city, country and id count.

    Transactions are first reduced to one row per store id, so the join touches at
    most one row per store and namesake stores (same name, another id) stay apart.
    Transactions of unknown or NULL stores drop, as do stores without sales.
    """
    per_store = (
        tx.where(F.col("franchiseid").isNotNull())
        .groupBy("franchiseid")
        .agg(
            F.count("transactionid").alias("txns"),
            round_money(F.sum("totalprice")).alias("revenue"),
        )
    )
    stores = franchises.select("franchiseid", "name", "city", "country")
    return (
        per_store.join(stores, "franchiseid")
        .orderBy(_desc("revenue"), _asc("franchiseid"))
        .limit(n)
        .select("name", "city", "country", "txns", "revenue")
    )


TOP_FRANCHISES_SQL = """
SELECT f.name, f.city, f.country,
       count(t.transactionid)::BIGINT AS txns,
       round(sum(t.totalprice), 2)::DECIMAL(28,2) AS revenue
FROM sales_franchises f
JOIN sales_transactions t ON f.franchiseid = t.franchiseid
GROUP BY f.franchiseid, f.name, f.city, f.country
ORDER BY revenue DESC NULLS LAST, f.franchiseid ASC
LIMIT 10
"""


def payment_share(tx: DataFrame, denominator: int | None = None) -> DataFrame:
    """Row count and percentage share per payment method, largest first.

    ``pct`` is ``count / denominator * 100`` rounded exactly to two decimals.  The
    default denominator is the table's row count, taken from the grouped counts so
    the table is scanned once; ``pct`` is then ``decimal(5,2)``.  A fixed
    denominator can be exceeded by the table, so its ``pct`` is ``decimal(28,2)``.
    """
    counts = tx.groupBy("paymentmethod").agg(F.count(F.lit(1)).alias("count"))
    total = (
        counts.agg(F.sum("count")).scalar()
        if denominator is None
        else F.lit(int(denominator)).cast("bigint")
    )
    precision = 5 if denominator is None else 28
    return counts.withColumn("pct", percent_of(F.col("count"), total, precision)).orderBy(
        _desc("count"), _asc("paymentmethod")
    )


PAYMENT_SHARE_SQL = """
WITH c AS (SELECT paymentmethod, count(*) AS n FROM sales_transactions GROUP BY paymentmethod),
     d AS (SELECT sum(n) AS total FROM c)
SELECT paymentmethod,
       n::BIGINT AS count,
       (CAST((n * 20000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01)::DECIMAL(5,2) AS pct
FROM c, d
ORDER BY count DESC, paymentmethod ASC NULLS LAST
"""


SOURCE_REPORT_DENOMINATOR = 3333
"""Row count the source's own payment report divides by, whatever the table holds."""

PAYMENT_SHARE_FIXED_DENOMINATOR_SQL = f"""
WITH c AS (SELECT paymentmethod, count(*) AS n FROM sales_transactions GROUP BY paymentmethod)
SELECT paymentmethod,
       n::BIGINT AS count,
       (CAST((n * 20000 + {SOURCE_REPORT_DENOMINATOR}) // (2 * {SOURCE_REPORT_DENOMINATOR}) AS DECIMAL(38,0))
        * 0.01)::DECIMAL(28,2) AS pct
FROM c
ORDER BY count DESC, paymentmethod ASC NULLS LAST
"""

# --------------------------------------------------------------------------- dimensions


def customer_activity_by_gender(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Customer rows per gender and the transactions made by customers of that gender.

    A transaction counts once per gender however many customer rows of that gender
    share its customer id.  The NULL gender has 0 transactions, since NULL matches
    nothing.  Transactions are reduced to one count per customer before the join.
    """
    per_customer = (
        tx.where(F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = (
        customers.where(F.col("gender").isNotNull() & F.col("customerid").isNotNull())
        .select("gender", "customerid")
        .distinct()
    )
    made = pairs.join(per_customer, "customerid").groupBy("gender").agg(
        F.sum("n").alias("made")
    )
    per_gender = customers.groupBy("gender").agg(F.count(F.lit(1)).alias("customers"))
    return per_gender.join(made, "gender", "left").select(
        "gender",
        "customers",
        F.coalesce(F.col("made"), F.lit(0)).cast("bigint").alias("transactions"),
    )


CUSTOMER_ACTIVITY_BY_GENDER_SQL = """
SELECT g.gender, g.customers,
       (SELECT count(*) FROM sales_transactions t
        WHERE EXISTS (SELECT 1 FROM sales_customers c
                      WHERE c.gender = g.gender AND c.customerid = t.customerid))::BIGINT
         AS transactions
FROM (SELECT gender, count(*)::BIGINT AS customers FROM sales_customers GROUP BY gender) g
"""


def supplier_ingredients(suppliers: DataFrame) -> DataFrame:
    """Supplier rows and distinct ingredients per continent.

    ``ingredients`` holds the distinct non-NULL values sorted by code point, then
    one NULL element when any row of the continent has no ingredient.
    """
    grouped = suppliers.groupBy("continent").agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.sort_array(F.collect_set("ingredient")).alias("named"),
        F.max(F.col("ingredient").isNull().cast("int")).alias("has_null"),
    )
    with_null = F.concat(F.col("named"), F.array(F.lit(None).cast(T.StringType())))
    return grouped.select(
        "continent",
        "suppliers",
        F.when(F.col("has_null") == 1, with_null).otherwise(F.col("named")).alias("ingredients"),
    )


SUPPLIER_INGREDIENTS_SQL = """
SELECT continent,
       count(*)::BIGINT AS suppliers,
       CASE WHEN count(*) > count(ingredient)
            THEN list_append(coalesce(list_sort(list_distinct(list(ingredient))), []), NULL)
            ELSE list_sort(list_distinct(list(ingredient))) END AS ingredients
FROM sales_suppliers
GROUP BY continent
"""


def reviews_by_franchise(reviews: DataFrame, franchises: DataFrame) -> DataFrame:
    """Non-NULL reviews per store id, most reviewed first, with name and city.

    Reviews of unknown stores drop and stores without review rows are absent;
    reviews are counted per store before the join.
    """
    per_store = (
        reviews.where(F.col("franchiseid").isNotNull())
        .groupBy("franchiseid")
        .agg(F.count("review").alias("review_count"))
    )
    return (
        per_store.join(franchises.select("franchiseid", "name", "city"), "franchiseid")
        .orderBy(F.col("review_count").desc(), F.col("franchiseid").asc())
        .select("name", "city", "review_count")
    )


REVIEWS_BY_FRANCHISE_SQL = """
SELECT f.name, f.city, count(r.review)::BIGINT AS review_count
FROM media_customer_reviews r
JOIN sales_franchises f ON r.franchiseid = f.franchiseid
GROUP BY f.franchiseid, f.name, f.city
ORDER BY review_count DESC, f.franchiseid ASC
"""


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Customer rows per (country, continent) pair, largest first."""
    return (
        customers.groupBy("country", "continent")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc(), _asc("country"), _asc("continent"))
        .select("country", "customers", "continent")
    )


CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, count(*)::BIGINT AS customers, continent
FROM sales_customers
GROUP BY country, continent
ORDER BY customers DESC, country ASC NULLS LAST, continent ASC NULLS LAST
"""


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per named table, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


SOURCE_TABLES = (
    "media_customer_reviews",
    "media_gold_reviews_chunked",
    "sales_customers",
    "sales_franchises",
    "sales_suppliers",
    "sales_transactions",
)
"""The six tables of the sales source, in the order they are reported."""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM {name}"
    for name in SOURCE_TABLES
)


# --------------------------------------------------------------------------- headline figures


def key_metrics(tx: DataFrame) -> DataFrame:
    """One row: total revenue and mean sale (cents, exact), mean quantity, active customers and stores."""
    return tx.agg(
        round_money(F.sum("totalprice")).alias("total_revenue"),
        exact_mean_money("totalprice").alias("avg_transaction"),
        F.avg("quantity").cast("double").alias("avg_quantity"),
        F.countDistinct("customerid").alias("active_customers"),
        F.countDistinct("franchiseid").alias("active_franchises"),
    )


def _exact_mean_sql(col: str) -> str:
    return (
        f"CASE WHEN count({col}) > 0 THEN (CAST(sign(sum({col})) * "
        f"((2 * abs(CAST(sum({col}) * 1000 AS HUGEINT)) + 10 * count({col})) // (20 * count({col})))"
        f" AS DECIMAL(38,0)) * 0.01)::DECIMAL(28,2) END"
    )


KEY_METRICS_SQL = f"""
SELECT round(sum(totalprice), 2)::DECIMAL(28,2) AS total_revenue,
       {_exact_mean_sql('totalprice')} AS avg_transaction,
       avg(quantity)::DOUBLE AS avg_quantity,
       count(DISTINCT customerid)::BIGINT AS active_customers,
       count(DISTINCT franchiseid)::BIGINT AS active_franchises
FROM sales_transactions
"""


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Approximate count of distinct non-NULL values from a mergeable HLL sketch.

    The sketch is one compact binary buffer per group, merged across tasks (and
    across micro-batches in a stream), so no task ever holds the set of values.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("bigint")


def approx_key_metrics(tx: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``key_metrics`` with sketched distinct counts, for very large tables; sums stay exact."""
    return tx.agg(
        round_money(F.sum("totalprice")).alias("total_revenue"),
        exact_mean_money("totalprice").alias("avg_transaction"),
        F.avg("quantity").cast("double").alias("avg_quantity"),
        approx_distinct("customerid", lg_k).alias("active_customers"),
        approx_distinct("franchiseid", lg_k).alias("active_franchises"),
    )


def approx_median_total(tx: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """One row: an approximate median of the non-NULL totals, a value of the column.

    Uses Spark's mergeable quantile sketch; the rank error is at most n / accuracy.
    """
    return tx.agg(F.percentile_approx("totalprice", 0.5, accuracy).alias("median_total"))


# --------------------------------------------------------------------------- histogram


def total_histogram(tx: DataFrame, maxbins: int = 20) -> DataFrame:
    """Counts of non-NULL totals in round-number bins (see ``tillsight.functions.bins``).

    The rows are read once, to count them per distinct total; the layout and the bins
    both follow from these counts.  Empty bins are absent.
    """
    return histogram_of_counts(total_counts(tx), maxbins).orderBy("bin_start")


def histogram_of_counts(counts: DataFrame, maxbins: int) -> DataFrame:
    """The histogram of rows that were counted per total already (``totalprice, n_rows``), unordered."""
    total = F.col("totalprice")
    found = counts.select(F.when(F.col("n_rows") > 0, total).alias("total"))  # uses both columns, so that one count serves all
    layout = B.bin_layout(found, "total", maxbins)
    priced = F.when(total.isNotNull(), F.col("n_rows")).otherwise(0)
    binned = counts.groupBy(B.bin_start(total, layout).alias("start")).agg(F.sum(priced).alias("count"))
    return binned.where("count > 0").select(
        F.col("start").cast("double").alias("bin_start"),
        B.bin_end(F.col("start"), layout).cast("double").alias("bin_end"),
        "count",
    )


def total_histogram_sql(maxbins: int = 20, table: str = "sales_transactions") -> str:
    """DuckDB statement of ``total_histogram``, in integer units of 1e-5."""
    unit = 100000
    return f"""
WITH v AS (SELECT CAST(totalprice * {unit} AS HUGEINT) AS u FROM {table} WHERE totalprice IS NOT NULL),
s AS (SELECT min(u) AS mn, max(u) AS mx FROM v),
sp AS (SELECT mn, mx, CASE WHEN mx > mn THEN mx - mn WHEN mn <> 0 THEN abs(mn) ELSE {unit} END AS span
       FROM s WHERE mn IS NOT NULL),
c AS (SELECT CAST(m * pow(10, e) AS HUGEINT) AS step
      FROM (VALUES (1), (2), (5)) AS mm(m), range(0, 21) AS ee(e)),
st AS (SELECT mn, mx, min(step) AS step FROM sp, c WHERE span <= {maxbins} * step GROUP BY mn, mx),
b AS (SELECT step,
             (CASE WHEN mn % step <> 0 AND mn < 0 THEN mn // step - 1 ELSE mn // step END) * step AS lo,
             -((CASE WHEN (-mx) % step <> 0 AND -mx < 0 THEN (-mx) // step - 1 ELSE (-mx) // step END)
               * step) AS hi0
      FROM st),
l AS (SELECT lo, step, ((CASE WHEN hi0 = lo THEN lo + step ELSE hi0 END) - lo) // step AS nb FROM b),
i AS (SELECT least((u - lo) // step, nb - 1) AS k, lo, step FROM v, l)
SELECT CAST(lo + k * step AS DOUBLE) / {unit} AS bin_start,
       CAST(lo + (k + 1) * step AS DOUBLE) / {unit} AS bin_end,
       count(*)::BIGINT AS count
FROM i GROUP BY k, lo, step ORDER BY bin_start
"""


TOTAL_HISTOGRAM_SQL = total_histogram_sql()


# --------------------------------------------------------------------------- transaction ids


def whole_number(text: Column) -> Column:
    """The trimmed text read as a whole number (bigint); NULL when it is not one."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def next_transaction_id(tx: DataFrame) -> DataFrame:
    """One row: the largest numeric transaction id plus 1, or 1,003,333 when there is none.

    Ids are text, so '999' sorts after '1000'; they are compared as numbers here.
    """
    largest = F.max(whole_number(F.col("transactionid")))
    return tx.agg(
        (F.coalesce(largest, F.lit(FIRST_TRANSACTION_ID - 1)) + 1).cast("bigint").alias("next_id")
    )


NEXT_TRANSACTION_ID_SQL = f"""
SELECT (coalesce(max(CASE WHEN regexp_full_match(trim(transactionid), '[+-]?[0-9]+')
                          THEN TRY_CAST(trim(transactionid) AS BIGINT) END),
                 {FIRST_TRANSACTION_ID - 1}) + 1)::BIGINT AS next_id
FROM sales_transactions
"""


# --------------------------------------------------------------------------- one download


def revenue_and_rows_by_product(rows: DataFrame) -> DataFrame:
    """Unrounded revenue (NULL when none) and row count per product, highest revenue first."""
    return (
        rows.groupBy("product")
        .agg(exact_sum("totalprice").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
        .orderBy(_desc("revenue"), _asc("product"))
    )


def rows_by_hour(rows: DataFrame) -> DataFrame:
    """Row count per hour of day, ascending, NULL hour last."""
    return (
        rows.groupBy(hour_of_day("datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("transactions"))
        .orderBy(_asc("hour"))
    )
