"""Nearest circuit by great-circle distance, without comparing all pairs.

Circuits are placed on the unit sphere and bucketed into a 3-D grid of cubes
with side ``s`` (chord length). Any two points within chord distance ``s`` lie
in the same or adjacent cubes, so a circuit whose best candidate among the
27 surrounding cubes is within ``s`` is resolved exactly. Unresolved circuits
retry on a grid twice as coarse, until the grid covers the whole sphere.
Candidates come from an equi-join on cube ids, never from a cross product.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.plans.curated import current_dimension

EARTH_RADIUS_KM = 6371.0

# The 27 offsets of a cube and its neighbours.
_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _unit_vector(df: DataFrame) -> DataFrame:
    lat, lng = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})


def haversine_km(lat1, lng1, lat2, lng2) -> F.Column:
    """Great-circle distance in km between two points given in degrees."""
    dlat = F.radians(lat2 - lat1) / 2
    dlng = F.radians(lng2 - lng1) / 2
    a = F.sin(dlat) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(dlng) ** 2
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def nearest_neighbours(points: DataFrame, start_side: float) -> DataFrame:
    """For each point (id, latitude, longitude), the nearest other point.

    Returns id, nearest_id, distance_km; ties go to the smallest id.
    """
    pts = _unit_vector(points).select("id", "latitude", "longitude", "x", "y", "z").persist()
    side = start_side
    found = None
    pending = pts.select("id", "latitude", "longitude", "x", "y", "z")
    while True:
        cube = [F.floor(F.col(c) / F.lit(side)).cast("bigint") for c in ("x", "y", "z")]
        cells = pts.select(F.col("id").alias("cid"), F.col("latitude").alias("clat"),
                           F.col("longitude").alias("clng"),
                           *[c.alias(n) for c, n in zip(cube, ("cx", "cy", "cz"))])
        offsets = F.explode(F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in _OFFSETS]))
        probes = (pending.select("id", "latitude", "longitude", *[c.alias(n) for c, n in zip(cube, ("px", "py", "pz"))])
                  .withColumn("o", offsets)
                  .select("id", "latitude", "longitude", (F.col("px") + F.col("o")[0]).alias("cx"),
                          (F.col("py") + F.col("o")[1]).alias("cy"), (F.col("pz") + F.col("o")[2]).alias("cz")))
        cands = (probes.join(cells, ["cx", "cy", "cz"]).where(F.col("cid") != F.col("id"))
                 .withColumn("d", haversine_km(F.col("latitude"), F.col("longitude"), F.col("clat"), F.col("clng"))))
        best = (cands.groupBy("id").agg(F.min(F.struct("d", "cid")).alias("b"))
                .select("id", F.col("b.cid").alias("nearest_id"), F.col("b.d").alias("distance_km")))
        chord = F.lit(2.0) * F.sin(F.col("distance_km") / F.lit(2 * EARTH_RADIUS_KM))
        covers_sphere = side >= 2.0
        done = best if covers_sphere else best.where(chord <= F.lit(side * (1 - 1e-9)))
        done = done.persist()
        found = done if found is None else found.unionByName(done)
        if covers_sphere:
            break
        pending = pending.join(done.select("id"), "id", "left_anti").persist()
        if pending.limit(1).count() == 0:
            break
        side *= 2.0
    pts.unpersist()
    return found


def circuit_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each current circuit with coordinates, the nearest other circuit."""
    circuits = (current_dimension(spark, data_dir, "circuits", ["circuit_id", "latitude", "longitude"])
                .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                .select(F.col("circuit_id").alias("id"), "latitude", "longitude"))
    n = circuits.count()
    # Start with cubes holding about one circuit each on average (sphere area 4*pi).
    side = min(2.0, math.sqrt(4 * math.pi / max(n, 1)))
    return (nearest_neighbours(circuits, side)
            .select(F.col("id").alias("circuit_id"), "nearest_id", "distance_km"))
