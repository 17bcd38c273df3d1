"""Forecasts of daily revenue per store."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecast_store_revenue(
    tx: DataFrame, start: _dt.date, until: _dt.date, days: int = 28, recent_weeks: int = 8
) -> DataFrame:
    """Expected revenue of every store on each of the ``days`` days from ``until`` on.

    Learns from the sales from ``start`` up to, not including, ``until``; later ones have no influence.  A store's forecast
    is its mean daily revenue, times how the chain's weekday compares with its mean day, times how the chain's last
    ``recent_weeks`` weeks compare with the whole period.  Single stores sell too little for a weekday pattern or a trend
    of their own to be more than noise, so both come from the whole chain.

    The sales are reduced to one line per store and day first; all else works on those.  Days without sales count as 0, and
    so do sales without a total.  Rows without a store or a time are left out.
    """
    learnt_days = (until - start).days
    recent = min(7 * recent_weeks, learnt_days)
    if recent <= 0 or days < 0:
        raise ValueError("the period to learn from must be at least one day and the forecast at least none")
    calendar = [start + _dt.timedelta(d) for d in range(learnt_days)]
    weekdays = F.create_map(*(F.lit(n) for day in range(7) for n in (day, sum(d.weekday() == day for d in calendar))))

    time = F.col("datetime")
    learnt = tx.where(
        F.col("franchiseid").isNotNull()
        & (time >= F.lit(start.isoformat()).cast("timestamp_ntz"))
        & (time < F.lit(until.isoformat()).cast("timestamp_ntz"))
    )
    daily = learnt.groupBy("franchiseid", F.to_date(time).alias("day")).agg(
        F.coalesce(F.sum("totalprice").cast("double"), F.lit(0.0)).alias("revenue")
    )
    stores = daily.groupBy("franchiseid").agg((F.sum("revenue") / learnt_days).alias("mean"))

    late = F.when(F.date_diff(F.lit(until), "day") <= recent, F.col("revenue")).otherwise(0.0)
    by_weekday = daily.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("revenue").alias("sold"), F.sum(late).alias("late"))
    week = Window.partitionBy()  # seven rows
    all_sold, all_late = F.sum("sold").over(week), F.sum("late").over(week)
    mean_day = all_sold / learnt_days
    profile = by_weekday.select(
        "weekday",
        (F.try_divide(F.try_divide("sold", F.element_at(weekdays, F.col("weekday"))), mean_day)
         * F.try_divide(all_late / recent, mean_day)).alias("factor"),
    )
    ahead = F.explode(F.array(*(F.lit(until + _dt.timedelta(d)) for d in range(days))))
    return (
        stores.select("franchiseid", "mean", ahead.alias("day"))
        .withColumn("weekday", F.weekday("day"))
        .join(profile, "weekday", "left")
        .select("franchiseid", "day", F.coalesce(F.col("mean") * F.col("factor"), F.lit(0.0)).alias("forecast"))
    )
