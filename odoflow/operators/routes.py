"""How closely trips followed their planned routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def route_points(text: Column) -> Column:
    """The usable points of a JSON route as positions on the unit sphere; null without any.

    A route is an array of objects with the numbers ``lat`` and ``lng`` in
    degrees. Elements that lack one are skipped; other text is no route.
    """
    points = F.transform(F.from_json(text, "array<string>"), lambda p: F.from_json(p, "struct<lat: double, lng: double>"))
    usable = F.filter(points, lambda p: F.abs(p["lat"] + p["lng"]) < float("inf"))

    def on_sphere(p: Column) -> Column:
        lat, lng = F.radians(p["lat"]), F.radians(p["lng"])
        return F.struct((F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"), F.sin(lat).alias("z"))

    return F.when(F.size(usable) > 0, F.transform(usable, on_sphere))


def _chord(a: Column, b: Column) -> Column:
    """The squared straight distance between two positions: it grows with the way between them and needs no angles."""
    return sum(((a[c] - b[c]) * (a[c] - b[c]) for c in ("y", "z")), (a["x"] - b["x"]) * (a["x"] - b["x"]))


def _miles(chord: Column) -> Column:
    return 2 * EARTH_RADIUS_MILES * F.asin(F.least(F.sqrt(chord) / 2, F.lit(1.0)))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def _length(points: Column) -> Column:
    steps = F.zip_with(F.slice(points, 1, F.size(points) - 1), F.slice(points, 2, F.size(points)), lambda a, b: _miles(_chord(a, b)))
    return F.when(F.size(points) > 1, _total(steps)).otherwise(0.0)


def route_accuracy(trips: DataFrame) -> DataFrame:
    """Each trip with a driven and a planned route: points and great-circle miles of both, and how far the driver strayed.

    A driven point's offset is its distance to the nearest planned point.
    Copies of a trip are removed from the figures, not from the long route texts.
    """
    routes = trips.where("actual_route is not null and planned_route is not null").select(
        "id", "user_id", route_points(F.col("actual_route")).alias("actual"), route_points(F.col("planned_route")).alias("planned"),
    ).where("actual is not null and planned is not null")
    nearest = F.transform("actual", lambda a: _miles(F.array_min(F.transform("planned", lambda p: _chord(a, p)))))
    return routes.withColumn("offsets", nearest).select(
        "id", "user_id", F.size("actual").cast("long").alias("actual_points"), F.size("planned").cast("long").alias("planned_points"),
        _length(F.col("actual")).alias("actual_miles"), _length(F.col("planned")).alias("planned_miles"),
        (_total(F.col("offsets")) / F.size("offsets")).alias("mean_offset_miles"), F.array_max("offsets").alias("max_offset_miles"),
    ).distinct()
