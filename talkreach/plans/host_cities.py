"""Places for in-person events that together reach the most online households."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkreach.operators.households import distinct_households
from talkreach.operators.versions import current_registrations
from talkreach.sources.shared import output_dir
from talkreach.sources.tables import Tables

EARTH_RADIUS_KM = 6371.0088


def on_sphere(places: DataFrame) -> DataFrame:
    """``places`` with their points in space, in kilometres from the centre of the earth."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns({
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon), "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon), "z": EARTH_RADIUS_KM * F.sin(lat)})


def places_within(left: DataFrame, right: DataFrame, radius_km: float) -> DataFrame:
    """Rows of ``left`` and ``right`` at most ``radius_km`` apart along the ground, in columns ``a`` and ``b``.

    Both need ``lat`` and ``lon``. Points meet through cubes as wide as the radius:
    a right row is listed in its own and all touching cubes, so poles and the date
    line need no rules of their own.
    """
    a, b = (on_sphere(side).select(F.struct("*").alias(name)) for side, name in ((left, "a"), (right, "b")))
    cube = {axis: lambda side, axis=axis: F.floor(F.col(side)[axis] / radius_km) for axis in "xyz"}
    a = a.withColumns({axis: of("a") for axis, of in cube.items()})
    for axis, of in cube.items():
        b = b.withColumn(axis, F.explode(F.sequence(of("b") - 1, of("b") + 1)))
    straight = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    apart = sum((F.col("a")[axis] - F.col("b")[axis]) ** 2 for axis in "xyz")
    return a.join(b, list("xyz")).where(apart <= straight ** 2).select("a", "b")


def households_in_reach(households: DataFrame, zip_codes: DataFrame, radius_km: float) -> DataFrame:
    """(zipcode, home, households): the households of every ZIP near each possible host ZIP.

    Households are counted per ZIP first, so this grows with the directory only.
    """
    located = zip_codes.where("lat is not null and lon is not null").select("zipcode", "lat", "lon")
    homes = households.groupBy(F.col("zip5").alias("zipcode")).agg(F.count(F.lit(1)).alias("households")).join(located, "zipcode")
    return places_within(located, homes, radius_km).select("a.zipcode", F.col("b.zipcode").alias("home"), "b.households")


def choose_stops(reach: DataFrame, stops: int) -> list[tuple[str, int]]:
    """Greedy cover: each time the ZIP that reaches most households none of the earlier ones does.

    One row comes back per stop. Equal counts go to the smallest ZIP.
    """
    chosen = []
    while len(chosen) < stops:
        covered = reach.where(F.col("zipcode").isin([z for z, _ in chosen])).select("home").distinct()
        best = reach.join(covered, "home", "left_anti").groupBy("zipcode").agg(F.sum("households").alias("n")).orderBy(F.desc("n"), "zipcode").first()
        if best is None:
            break
        chosen.append((best.zipcode, best.n))
    return chosen


def plan_host_cities(registrations: DataFrame, zip_codes: DataFrame, out: str, stops: int = 10, radius_km: float = 80.0) -> DataFrame:
    """Up to ``stops`` ZIPs in order of choice, with the households each adds; fewer if all are reached.

    The table of households in reach is kept in a new folder under ``out``.
    Households whose ZIP has no point are left out.
    """
    spark, path = registrations.sparkSession, f"{out}/reach-{uuid.uuid4().hex}"
    households_in_reach(distinct_households(current_registrations(registrations)), zip_codes, radius_km).write.parquet(path)
    chosen = [(k, *stop) for k, stop in enumerate(choose_stops(spark.read.parquet(path), stops), 1)]
    plan = spark.createDataFrame(chosen, "stop int, zipcode string, households bigint")
    return zip_codes.select("zipcode", "city", "state").join(F.broadcast(plan), "zipcode").select("stop", "zipcode", "city", "state", "households")


def run_plan_host_cities(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, tables)
    return plan_host_cities(t.registrations, t.zip_codes, output_dir(spark, "plan_host_cities", out, tables))
