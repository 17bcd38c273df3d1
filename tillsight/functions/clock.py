"""Zone-less time helpers.

Every timestamp of the sales tables is ``timestamp_ntz``.  Literals are built from
ISO text and cast, because a Python ``datetime`` literal becomes a zoned
timestamp in Spark and would shift with the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def iso_text(value: _dt.datetime | str) -> str:
    """ISO text of a zone-less time, keeping microseconds."""
    if isinstance(value, str):
        return value
    if value.tzinfo is not None:
        raise ValueError("expected a zone-less datetime")
    return value.isoformat(sep=" ", timespec="microseconds")


def ntz_literal(value: _dt.datetime | str | None) -> Column:
    """A ``timestamp_ntz`` literal; NULL for None."""
    if value is None:
        return F.lit(None).cast(T.TimestampNTZType())
    return F.lit(iso_text(value)).cast(T.TimestampNTZType())


def month_label(col: str | Column) -> Column:
    """Calendar month as 'yyyy-MM' text."""
    return F.date_format(col, "yyyy-MM")


def hour_of_day(col: str | Column) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(col)


def weekday_number(col: str | Column) -> Column:
    """Day of the week, 1 for Monday to 7 for Sunday."""
    return F.weekday(col) + 1


WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
"""Short English day names, Monday first."""


def weekday_name(col: str | Column) -> Column:
    """Short English day name ('Mon' to 'Sun') of a timestamp."""
    return F.dayname(col)


def weekday_label(day: Column) -> Column:
    """Short day name of a day number, 1 for Monday to 7 for Sunday; NULL stays NULL."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(day.isNotNull(), F.element_at(names, day.cast("int")))


#: The text form of a time without a zone; dates alone and offsets are not times of day.
TEXT_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_text_datetimes(df: DataFrame, column: str = "datetime") -> DataFrame:
    """Turn an ISO text timestamp column into ``timestamp_ntz``; pass a timestamp through.

    Text such as 'yyyy-MM-dd HH:mm:ss' with up to six fraction digits is parsed
    without any time zone.  A non-NULL text that is not a timestamp raises an error
    when the job runs instead of silently becoming NULL, whatever the ANSI setting.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return df
    if isinstance(dtype, T.TimestampType):
        raise TypeError(f"column {column!r} is a zoned timestamp; convert it explicitly")
    if not isinstance(dtype, T.StringType):
        raise TypeError(f"column {column!r} is {dtype.simpleString()}, not text")
    text = F.col(column)
    parsed = F.when(text.rlike(TEXT_TIME), text.try_cast(T.TimestampNTZType()))
    checked = F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"not a timestamp in {column}: "), text)),
    ).otherwise(parsed)
    return df.withColumn(column, checked.cast(T.TimestampNTZType()))
