"""Cards that seem to be in two places at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two structs with ``latitude`` and ``longitude`` in degrees."""
    rad = lambda place, axis: F.radians(place[axis])
    half = lambda axis: F.sin((rad(b, axis) - rad(a, axis)) / 2)
    chord = half("latitude") ** 2 + F.cos(rad(a, "latitude")) * F.cos(rad(b, "latitude")) * half("longitude") ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _located(franchises: DataFrame) -> DataFrame:
    """Stores with a usable position.  The two names of the date line and all those of a pole become one."""
    latitude, longitude = F.col("latitude"), F.col("longitude")
    usable = franchises.where(latitude.between(-90, 90) & longitude.between(-180, 180))
    one_name = F.when(F.abs(latitude) == 90, 0.0).when(longitude == -180, 180.0).otherwise(longitude)
    return usable.select("franchiseid", "latitude", one_name.alias("longitude"))


def card_alerts(tx: DataFrame, franchises: DataFrame, max_speed: float = 900.0) -> DataFrame:
    """Two uses of a card in direct succession, at stores too far apart to travel between at ``max_speed`` km/h.

    Uses without a card, time or located store are left out.  Repeated rows are harmless: a use and its copy are no
    distance apart.  Each day of a card is put in order by itself, so that a card with very many sales is no single task;
    only the last use of a day then still looks for its follower, among one row per day.
    """
    uses = tx.where("cardnumber is not null and datetime is not null").join(_located(franchises), "franchiseid")
    use = F.struct("datetime", "franchiseid", "latitude", "longitude")
    days = Window.partitionBy("cardnumber", "day").orderBy("datetime", "franchiseid")
    in_order = uses.withColumn("day", F.to_date("datetime")).select(
        "cardnumber", "day", use.alias("a"), F.lead(use).over(days).alias("b"), F.first(use).over(days).alias("first_of_day")
    )
    a, b = F.col("a"), F.col("b")
    seconds = (b["datetime"] - a["datetime"]).cast("interval second").cast("decimal(20,6)").cast("double")
    too_far = distance_km(a, b) * 3600 > max_speed * seconds

    open_ended = in_order.where(b.isNull() | too_far)
    apart = F.when(b.isNotNull(), F.col("day"))
    later_days = Window.partitionBy("cardnumber", b.isNull(), apart).orderBy("day")
    followed = open_ended.withColumn("b", F.coalesce(b, F.lead("first_of_day").over(later_days)))
    return followed.where(too_far).select(
        "cardnumber",
        a["franchiseid"].alias("from_franchiseid"), a["datetime"].alias("from_time"),
        b["franchiseid"].alias("to_franchiseid"), b["datetime"].alias("to_time"),
        distance_km(a, b).alias("distance_km"),
    )


CARD_ALERTS_SQL = """
WITH uses AS (
  SELECT DISTINCT cardnumber, datetime, franchiseid, radians(latitude) AS lat, radians(longitude) AS lon
  FROM sales_transactions JOIN sales_franchises USING (franchiseid)
  WHERE cardnumber IS NOT NULL AND datetime IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
  SELECT cardnumber, franchiseid, datetime, lat, lon, lead(franchiseid) OVER w AS to_id, lead(datetime) OVER w AS to_time,
         lead(lat) OVER w AS to_lat, lead(lon) OVER w AS to_lon
  FROM uses WINDOW w AS (PARTITION BY cardnumber ORDER BY datetime, franchiseid)
), far AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1, sin((to_lat - lat) / 2) ** 2
                                          + cos(lat) * cos(to_lat) * sin((to_lon - lon) / 2) ** 2))) AS km
  FROM pairs WHERE to_id IS NOT NULL
)
SELECT cardnumber, franchiseid, datetime, to_id, to_time, km
FROM far WHERE km * 3600 > 900 * (date_diff('microsecond', datetime, to_time) / 1e6)
"""
