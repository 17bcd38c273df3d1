"""The batch sales report and the dashboard's data, on one pinned download.

The download id is resolved once from the store's log and the history is
filtered on that literal id, so the scan is pruned to that download's partition.
The rows are read once and reduced to a compact grain of counts (``sales_grain``);
each line of the grain then counts towards every section, so all sections describe
the same download.  Sections are stacked as ``(section, key, metric, value)`` rows,
with values as doubles, so one frame carries the whole report; the caller decides
what to collect.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions import bins
from tillsight.functions.clock import hour_of_day, weekday_number
from tillsight.functions.ranks import median_of_counts
from tillsight.operators import sales
from tillsight.plans import snapshots as snap
from tillsight.schemas import REVENUE, STACKED_SCHEMA

SUMMARY = ("transactions", "revenue", "mean", "median", "min", "max")
"""The metrics of a download as a whole."""


def sales_grain(rows: DataFrame) -> DataFrame:
    """Row and id counts per (product, paymentmethod, hour, day, totalprice).

    Every figure of the report and the dashboard is a sum over this grain, and its
    size is bounded by the product, payment, hour, weekday and price domains, not
    by the number of rows.
    """
    return rows.groupBy(
        "product",
        "paymentmethod",
        hour_of_day("datetime").alias("hour"),
        weekday_number("datetime").alias("day"),
        "totalprice",
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.count("transactionid").alias("n_ids"))


def _same_grain(grain: DataFrame) -> DataFrame:
    """Totals and row counts of the grain.

    The condition always holds.  It keeps ``n_ids`` in use, so that Spark finds the aggregation equal to that of the other
    sections and reuses it instead of reading the download again.
    """
    return grain.select("totalprice", F.when(F.col("n_ids") >= 0, F.col("n_rows")).alias("n_rows"))


def _stacked(grain: DataFrame, keys: dict[str, Column], metrics: dict[str, tuple[str, ...]], whole: str, top: int | None) -> DataFrame:
    """All sections from one pass over the grain.

    ``keys`` gives each section its key per line, ``metrics`` its figures; ``whole`` is the section without a key, which
    is there even without rows.  ``top`` limits the products.
    """
    entries = F.array(*(F.struct(F.lit(s).alias("section"), key.cast("string").alias("key")) for s, key in keys.items()))
    empty = grain.sparkSession.range(1).select(
        F.struct(F.lit(whole).alias("section"), F.lit(None).cast("string").alias("key")).alias("entry"),
        F.lit(None).cast(grain.schema["totalprice"].dataType).alias("totalprice"),
        F.lit(0).cast("long").alias("n_rows"),
        F.lit(0).cast("long").alias("n_ids"),
    )
    lines = grain.select(F.explode(entries).alias("entry"), "totalprice", "n_rows", "n_ids").unionByName(empty)
    price, n = F.col("totalprice"), F.col("n_rows")
    revenue, priced = F.sum(price * n), F.sum(F.when(price.isNotNull(), n))
    facts = lines.groupBy("entry.section", "entry.key").agg(
        F.sum(n).alias("rows"),
        F.sum("n_ids").alias("ids"),
        F.coalesce(revenue, F.lit(0)).cast(REVENUE).alias("revenue"),
        (revenue / priced.cast("decimal(20,0)")).cast("double").alias("mean"),
        F.min(price).alias("min"),
        F.max(price).alias("max"),
    )
    if top is not None:
        best = Window.partitionBy("section").orderBy(F.col("revenue").desc_nulls_last(), F.col("key").asc_nulls_last())
        facts = facts.withColumn("place", F.row_number().over(best)).where(f"section != 'products' or place <= {int(top)}")
    in_whole = F.col("section") == whole
    median = median_of_counts(_same_grain(grain).groupBy("totalprice").agg(F.sum("n_rows").alias("n_rows")), "totalprice", "n_rows")
    values = {
        "transactions": F.when(in_whole, F.col("rows")).otherwise(F.col("ids")),
        "count": F.col("rows"),
        "median": F.when(in_whole, median.scalar()),
        **{name: F.col(name) for name in ("revenue", "mean", "min", "max")},
    }
    wanted = F.create_map(*(x for s, names in metrics.items() for x in (F.lit(s), F.array(*map(F.lit, names)))))
    figures = F.array(*(F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value")) for name, value in values.items()))
    long = facts.select("section", "key", wanted[F.col("section")].alias("wanted"), F.explode(figures).alias("figure"))
    return long.where(F.array_contains("wanted", F.col("figure.metric"))).select("section", "key", "figure.*")


def _histogram(grain: DataFrame, maxbins: int) -> DataFrame:
    """The histogram section: bins are found from the counts per total."""
    counts = _same_grain(grain)
    binned = sales.histogram_of_counts(counts, maxbins)
    key = F.format_string("%.3f", F.col("bin_start"))
    figures = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("bin_end", "count")))
    return binned.select(F.lit("histogram").alias("section"), key.alias("key"), F.inline(figures))


def report_sections(rows: DataFrame, maxbins: int = 20, top: int = 10) -> DataFrame:
    """The report's sections over one download's rows, all from one pass over them.

    Each section equals its standalone job (``operators.sales``) on the same rows.
    """
    grain = sales_grain(rows)
    keys = {"summary": F.lit(None), "products": F.col("product"), "payments": F.col("paymentmethod"), "hours": F.col("hour")}
    by_key = ("revenue", "transactions")
    metrics = {"summary": SUMMARY, "products": by_key, "payments": by_key, "hours": ("transactions",)}
    stacked = _stacked(grain, keys, metrics, "summary", top)
    return stacked.unionByName(_histogram(grain, maxbins)).select(*STACKED_SCHEMA.fieldNames())


def sales_report(
    spark: SparkSession,
    source: DataFrame,
    store: snap.SnapshotStore,
    at: _dt.datetime | str | None = None,
    maxbins: int = 20,
) -> DataFrame:
    """Report on the newest logged download, taking one from ``source`` first if none exists."""
    rows = snap.load_or_ingest(spark, source, store, at)
    return report_sections(rows, maxbins)


def dashboard_sections(rows: DataFrame) -> DataFrame:
    """The dashboard's KPI, product, payment, hour and weekday tables over one download.

    All come from one pass over the rows (see ``sales_grain``), and nothing is written on the way.
    """
    keys = {
        "kpis": F.lit(None),
        "products": F.col("product"),
        "payments": F.col("paymentmethod"),
        "hours": F.col("hour"),
        "weekdays": F.col("day"),
    }
    by_key, by_time = ("revenue", "transactions"), ("transactions",)
    metrics = {"kpis": SUMMARY[:4], "products": by_key, "payments": by_key, "hours": by_time, "weekdays": by_time}
    return _stacked(sales_grain(rows), keys, metrics, "kpis", None).select(*STACKED_SCHEMA.fieldNames())


def dashboard_tables(
    spark: SparkSession,
    store: snap.SnapshotStore,
    source: DataFrame | None = None,
    refresh: bool = False,
    at: _dt.datetime | str | None = None,
) -> DataFrame:
    """The dashboard's tables on the newest logged download.

    With ``refresh`` a new download of ``source`` is taken and logged first; without
    it nothing is written.  The raw-rows tab is ``snapshots.read_latest_snapshot``.
    """
    if refresh:
        if source is None:
            raise ValueError("refresh needs a source to download from")
        snap.ingest_snapshot(spark, source, store, at)
    return dashboard_sections(snap.read_latest_snapshot(spark, store))


# --------------------------------------------------------------------------- DuckDB statements


def _stacked_sql(download: str, sections: list[tuple[str, str, str, list[str]]]) -> str:
    """UNION ALL of (section, key, metric, value) rows over CTEs named by section."""
    ctes = [f"d AS (SELECT * FROM sales_transactions_raw WHERE {download})"]
    selects = []
    for section, body, key, metrics in sections:
        ctes.append(f"{section} AS ({body})")
        for metric in metrics:
            selects.append(
                f"SELECT '{section}' AS section, {key} AS key, '{metric}' AS metric, "
                f"CAST({metric} AS DOUBLE) AS value FROM {section}"
            )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


_LATEST = "download_id = (SELECT max(download_id) FROM download_log)"

_SUMMARY = (
    "SELECT count(*) AS transactions, coalesce(sum(totalprice), 0) AS revenue, "
    "sum(totalprice)::DOUBLE / count(totalprice) AS mean, median(totalprice::DOUBLE) AS median, "
    "min(totalprice) AS min, max(totalprice) AS max FROM d"
)


def _by_key_sql(key: str, limit: str = "") -> str:
    return (
        f"SELECT {key}, coalesce(sum(totalprice), 0) AS revenue, count(transactionid) AS transactions "
        f"FROM d GROUP BY {key} ORDER BY revenue DESC NULLS LAST, {key} ASC NULLS LAST {limit}"
    )


_HOURS = (
    "SELECT CAST(extract(hour FROM datetime) AS INTEGER) AS hour, "
    "count(transactionid) AS transactions FROM d GROUP BY 1"
)

SALES_REPORT_SQL = _stacked_sql(
    _LATEST,
    [
        ("summary", _SUMMARY, "NULL::VARCHAR", ["transactions", "revenue", "mean", "median", "min", "max"]),
        ("products", _by_key_sql("product", "LIMIT 10"), "product", ["revenue", "transactions"]),
        ("payments", _by_key_sql("paymentmethod"), "paymentmethod", ["revenue", "transactions"]),
        ("hours", _HOURS, "CAST(hour AS VARCHAR)", ["transactions"]),
        (
            "histogram",
            sales.total_histogram_sql(20, "d"),
            "printf('%.3f', bin_start)",
            ["bin_end", "count"],
        ),
    ],
)

DASHBOARD_TABLES_SQL = _stacked_sql(
    _LATEST,
    [
        ("kpis", _SUMMARY, "NULL::VARCHAR", ["transactions", "revenue", "mean", "median"]),
        ("products", _by_key_sql("product"), "product", ["revenue", "transactions"]),
        ("payments", _by_key_sql("paymentmethod"), "paymentmethod", ["revenue", "transactions"]),
        ("hours", _HOURS, "CAST(hour AS VARCHAR)", ["transactions"]),
        (
            "weekdays",
            "SELECT CAST(isodow(datetime) AS INTEGER) AS day, count(transactionid) AS transactions "
            "FROM d GROUP BY 1",
            "CAST(day AS VARCHAR)",
            ["transactions"],
        ),
    ],
)
