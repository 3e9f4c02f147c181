"""The nearest of any number of places, through a grid that is searched from fine to coarse cells.

Points on the globe are taken as points in space, where a straight line is
shorter exactly when the way over the globe is; so there are no special cases
at the poles or the date line. Space is cut into cubes, each of which halves
into those of the next level. If the cube of a point holds a place, the nearest
one is less than two edges away, so it lies in the cube twice as large around
the point or next to it. That search is made once per smallest cube, and leaves
the few places that can be nearest to a point of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.functions.geo import haversine_km

# Halvings of the globe's width; the smallest cubes are about 100 m wide.
LEVELS = 17
_BITS = 20  # of each coordinate in the number of a cube


def _in_space(lat: Column, lon: Column) -> list[Column]:
    """Coordinates from 0 to 1 in a cube around the globe."""
    p, q = F.radians(lat), F.radians(lon)
    return [(c + 1) / 2 for c in (F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p))]


def _number(steps: list[Column]) -> Column:
    x, y, z = steps
    return F.shiftleft(x, 2 * _BITS) + F.shiftleft(y, _BITS) + z


def smallest_cube(lat: Column, lon: Column) -> Column:
    """Number of the smallest cube that holds a position."""
    return _number([F.least(F.floor(c * 2**LEVELS), F.lit(2**LEVELS - 1)) for c in _in_space(lat, lon)])


def _steps(cube: Column, level: Column | int) -> list[Column]:
    """Place of the cube of `level` around a smallest cube, along each axis."""
    up = (F.lit(LEVELS) - level).cast("int")
    axes = [F.shiftright(cube, shift).bitwiseAND(F.lit(2**_BITS - 1)) for shift in (2 * _BITS, _BITS, 0)]
    return [F.call_function("shiftright", axis, up) for axis in axes]


def places_near_cubes(cubes: DataFrame, places: DataFrame) -> DataFrame:
    """(cube, near): for each smallest cube, the `places` that can be nearest to some position in it.

    `places` has lat, lon and further columns. Of places at one position the
    least counts, in the order of the further columns.
    """
    fields = [c for c in places.columns if c not in ("lat", "lon")]
    single = places.groupBy("lat", "lon").agg(F.min(F.struct(*fields)).alias("place")).select(
        "lat", "lon", "place", smallest_cube(F.col("lat"), F.col("lon")).alias("at")
    )
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))
    tree = single.withColumn("level", level).withColumn("around", _number(_steps(F.col("at"), F.col("level"))))
    held = tree.select("level", "around").distinct()
    finest = (
        cubes.select("cube").distinct().withColumn("level", level)
        .withColumn("around", _number(_steps(F.col("cube"), F.col("level"))))
        .join(held, ["level", "around"]).groupBy("cube").agg(F.max("level").alias("level"))
    )
    beside = F.array(*[F.struct(*[F.lit(s).alias(c) for c, s in zip("xyz", (x, y, z))]) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    wider = finest.withColumn("level", F.greatest(F.col("level") - 1, F.lit(0)))
    own = _steps(F.col("cube"), F.col("level"))
    searched = wider.select("cube", "level", F.explode(F.transform(beside, lambda s: F.struct(
        *[(step + s[c]).alias(c) for step, c in zip(own, "xyz")]
    ))).alias("s")).where("s.x >= 0 and s.y >= 0 and s.z >= 0").select(
        "cube", "level", _number([F.col(f"s.{c}") for c in "xyz"]).alias("around")
    )
    # Distances from the middle of the cube; a corner is 0.87 edges away.
    middle = [(step + 0.5) / 2**LEVELS for step in _steps(F.col("cube"), LEVELS)]
    apart = sum((F.pow(m - c, 2) for m, c in zip(middle, _in_space(F.col("lat"), F.col("lon")))), F.lit(0.0))
    found = searched.join(tree, ["level", "around"]).withColumn("apart", F.sqrt(apart) * 2**LEVELS)
    best = F.min("apart").over(Window.partitionBy("cube"))
    return found.withColumn("best", best).where("apart <= best + 1.75").groupBy("cube").agg(
        F.collect_list(F.struct("lat", "lon", "place")).alias("near")
    )


def with_nearest(points: DataFrame, places: DataFrame, name: str = "nearest") -> DataFrame:
    """`points` (with lat and lon, not null) and the nearest of `places`: a struct of km and the further columns of `places`.

    Equal distances go to the least place. Without places there are no rows.
    """
    fields = [c for c in places.columns if c not in ("lat", "lon")]
    placed = points.withColumn("_cube", smallest_cube(F.col("lat"), F.col("lon")))
    near = places_near_cubes(placed.select(F.col("_cube").alias("cube")), places).select(F.col("cube").alias("_cube"), F.col("near").alias("_near"))

    def way(p: Column) -> Column:
        km = haversine_km(F.col("lat"), F.col("lon"), p["lat"], p["lon"])
        return F.struct(km.alias("km"), *[p["place"][f].alias(f) for f in fields])

    return placed.join(near, "_cube").withColumn(name, F.array_min(F.transform("_near", way))).drop("_cube", "_near")
