"""Station pairs within a great-circle radius, without comparing all pairs.

Stations become points on the unit sphere.  Two stations closer than ``r`` km
along the surface are closer than the chord ``2 sin(r / 2R)`` in space, so a
3-D grid with that cell side puts every qualifying pair in the same or an
adjacent cell.  One side is copied to its 27 neighbouring cells and joined on
the cell; the exact haversine test then removes the false candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2) -> F.Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def nearby_stations(stations: DataFrame, radius_km: float = 124.0) -> DataFrame:
    """Unordered station pairs closer than ``radius_km``, weighted ``1 - distance / radius``."""
    chord = 2.0 * math.sin(min(radius_km / (2.0 * EARTH_RADIUS_KM), math.pi / 2))
    side = chord * (1.0 + 1e-9)
    pts = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "station_id", "lat", "lon",
        (F.cos(F.radians("lat")) * F.cos(F.radians("lon"))).alias("x"),
        (F.cos(F.radians("lat")) * F.sin(F.radians("lon"))).alias("y"),
        F.sin(F.radians("lat")).alias("z"),
    )
    cells = pts.select(
        "*", *[F.floor(F.col(a) / F.lit(side)).cast("bigint").alias(f"c{a}") for a in ("x", "y", "z")]
    )
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    shifted = cells.select(
        F.col("station_id").alias("b_id"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"),
        F.explode(offsets).alias("dx"), "cx", "cy", "cz",
    ).select("*", F.explode(offsets).alias("dy")).select("*", F.explode(offsets).alias("dz")).select(
        "b_id", "b_lat", "b_lon",
        (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"),
        (F.col("cz") + F.col("dz")).alias("cz"),
    )
    cand = cells.join(shifted, ["cx", "cy", "cz"]).where(F.col("station_id") < F.col("b_id"))
    dist = haversine_km(F.col("lat"), F.col("lon"), F.col("b_lat"), F.col("b_lon"))
    pairs = cand.select(
        F.col("station_id").alias("station_a"), F.col("b_id").alias("station_b"), dist.alias("distance_km")
    ).where(F.col("distance_km") < F.lit(float(radius_km)))
    return pairs.withColumn("weight", F.lit(1.0) - F.col("distance_km") / F.lit(float(radius_km)))
