"""Projects found by place: neighbouring parcels of one owner."""

from __future__ import annotations

from math import pi, sin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .linking import component_stars
from .taxpayers import owner_name

EARTH_RADIUS = 6_371_000.0  # metres
BLOCK = 8  # cubes along the edge of a block


def touched(at: Column, block: float, reach: float) -> Column:
    """One row for each block along an axis that lies within ``reach`` of ``at``: mostly one, at times two."""
    return F.explode(F.sequence(*[F.floor((at + r) / block) for r in (-reach, reach)]))


def nearby_links(points: DataFrame, distance: float) -> DataFrame:
    """Links (src, dst) whose components are those of all pairs at most ``distance`` metres apart with the same ``owner``.

    ``points`` has ``pin``, ``owner``, ``latitude`` and ``longitude``. Points are placed in space and cut into cubes so small that all points in
    a cube are near each other: these are linked to the cube's lowest pin. Other pairs are compared within larger blocks, of which most
    places touch few. Parcels of one place count once there, so the pairs to compare are limited by how many parcels fit on the ground.
    """
    chord = 2 * EARTH_RADIUS * sin(min(distance / EARTH_RADIUS, pi) / 2)
    side = max(chord, 1e-6) / sqrt(3) * (1 - 1e-9)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cube = ["i", "j", "k"]
    placed = points.withColumns({n: EARTH_RADIUS * a for n, a in axes.items()}).withColumns(
        {c: F.floor(F.col(n) / side) for c, n in zip(cube, axes)})
    lowest = placed.groupBy("owner", *cube).agg(F.min("pin").alias("low"))
    inside = placed.join(lowest, ["owner", *cube]).where("pin != low").select(F.col("pin").alias("src"), F.col("low").alias("dst"))
    # Owners of a single cube have no other pairs.
    wide = lowest.groupBy("owner").agg(F.count("*").alias("n")).where("n > 1").select("owner")
    places = placed.select("owner", *cube, *axes).distinct().join(wide, "owner", "left_semi").join(lowest, ["owner", *cube])
    # Places meet in blocks: one at home, the other in each block that its surroundings touch.
    block, reach = BLOCK * side, chord + 1e-6
    home = places.select("owner", *axes, "low", *[F.floor(F.col(a) / block).alias(c) for a, c in zip(axes, cube)])
    around = places.select("owner", *[F.col(a).alias(f"{a}_") for a in axes], F.col("low").alias("src"))
    for a, c in zip(axes, cube):
        around = around.withColumn(c, touched(F.col(f"{a}_"), block, reach))
    gap = sum((F.col(a) - F.col(f"{a}_")) ** 2 for a in axes)
    across = home.join(around, ["owner", *cube]).where((F.col("src") > F.col("low")) & (gap <= chord**2)).select("src", F.col("low").alias("dst"))
    return inside.unionByName(across).distinct()


def proximity_projects(parcel_universe: DataFrame, linked: DataFrame, distance: float = 100.0) -> DataFrame:
    """Chains of same-owner parcels at most ``distance`` metres apart, with the number of projects that records make of them.

    ``linked`` gives the ``project_pin`` of parcels by appeals, deeds and worksheets. Parcels without a known owner or place stand alone.
    """
    checkpoint_root(parcel_universe.sparkSession)
    parcels = parcel_universe.select("pin", owner_name("mailing_name").alias("owner"), "latitude", "longitude")
    known = parcels.where("owner != 'unknown'").dropna()
    stars = component_stars(nearby_links(known, distance)).toDF("pin", "low")
    records = linked.select("pin", F.col("project_pin").alias("record"))
    rows = parcels.select("pin").join(stars, "pin", "left").join(records, "pin", "left").select(
        "pin", F.coalesce("low", "pin").alias("project_pin"), F.coalesce("record", "pin").alias("record")).checkpoint()
    sizes = rows.groupBy("project_pin").agg(F.count("*").alias("project_size"), F.count_distinct("record").alias("known_projects"))
    return rows.join(sizes, "project_pin").select("pin", "project_pin", "project_size", "known_projects")
