"""Which nights of a listing are sold, one bitmap for each month.

Bit 0 stands for the first night of the month.  A booking sets the bits of its
nights in every month that it touches, and bits are united, so overlapping and
repeated bookings do no harm and a listing with very many bookings is reduced
before the shuffle.  Any stay is answered from its months' bitmaps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.operators.catalog import confirmed_bookings, live_listings


def sold_nights(bookings: DataFrame) -> DataFrame:
    """``listing_id``, the first day of a ``month`` and its sold ``nights`` as bits."""
    last = F.date_sub("check_out", 1)
    months = F.sequence(F.trunc("check_in", "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    touched = confirmed_bookings(bookings).select("listing_id", "check_in", last.alias("last"), F.explode(months).alias("month"))
    spans = touched.select("listing_id", "month", F.greatest("check_in", "month").alias("a"), F.least("last", F.last_day("month")).alias("b"))
    bits = F.expr("shiftleft(shiftleft(1L, datediff(b, a) + 1) - 1L, dayofmonth(a) - 1)")
    return spans.groupBy("listing_id", "month").agg(F.bit_or(bits).alias("nights"))


def stay_bits(check_in: dt.date, check_out: dt.date) -> dict[dt.date, int]:
    """The nights of a half-open stay, by month."""
    out: dict[dt.date, int] = {}
    for i in range((check_out - check_in).days):
        night = check_in + dt.timedelta(days=i)
        out[night.replace(day=1)] = out.get(night.replace(day=1), 0) | 1 << (night.day - 1)
    return out


def free_listings(listings: DataFrame, calendar: DataFrame, check_in: str, check_out: str) -> DataFrame:
    """Live listings with no night of ``[check_in, check_out)`` sold; only the months of the stay are read."""
    stay = stay_bits(dt.date.fromisoformat(check_in), dt.date.fromisoformat(check_out))
    taken = F.lit(False)
    for month, bits in stay.items():
        taken = taken | ((F.col("month") == F.lit(month)) & (F.col("nights").bitwiseAND(F.lit(bits).cast("long")) != 0))
    blocked = calendar.where(F.col("month").isin(list(stay)) & taken).select("listing_id").distinct()
    return live_listings(listings).select("listing_id").join(blocked, "listing_id", "left_anti")


def free_runs(listings: DataFrame, calendar: DataFrame, as_of: str = "2026-03-02") -> DataFrame:
    """Each live listing's unbroken runs of free nights from ``as_of`` on.

    ``free_to`` is the next sold night and null for the last run, which has no
    end.  A listing's nights are distinct days, so none has many.
    """
    day = F.lit(as_of).cast("date")
    live = live_listings(listings).select("listing_id")
    days = F.filter(F.sequence(F.lit(0), F.lit(30)), lambda i: F.expr("nights").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i)) != 0)
    sold = calendar.where(F.last_day("month") >= day).join(live, "listing_id", "left_semi").select("listing_id", "month", F.explode(days).alias("i"))
    sold = sold.select("listing_id", F.date_add("month", F.col("i")).alias("night")).where(F.col("night") >= day)
    edges = sold.unionByName(live.select("listing_id", F.date_sub(day, 1).alias("night")))
    following = F.lead("night").over(Window.partitionBy("listing_id").orderBy("night"))
    runs = edges.select("listing_id", F.date_add("night", 1).alias("free_from"), following.alias("free_to"))
    return runs.where(F.col("free_to").isNull() | (F.col("free_to") > F.col("free_from"))).withColumn("nights", F.datediff("free_to", "free_from"))
