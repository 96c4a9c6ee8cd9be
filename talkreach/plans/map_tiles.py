"""Participant addresses per web-map tile at every zoom level.

Tiles are squares of the Web Mercator map: one at zoom 0, four times as many at
each further zoom. A point's tile at the deepest zoom gives all others, as a
tile's numbers lose one bit with each zoom less. So points are counted once at
the deepest zoom, and only these counts are spread over the other zooms.

An address may have several points and must count once in each tile. Its deepest
tiles are put in the order in which tiles are nested. A tile then counts only at
zooms where it isn't inside the same tile as the one before it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkreach.plans.geocoding import registrant_addresses
from talkreach.plans.sql_fragments import CURRENT as _CURRENT
from talkreach.sources.tables import Tables

DEEPEST_ZOOM = 12
MOST_LATITUDE = 85.05


def tile_numbers(zoom: int):
    """(x, y) of the tile around ``lon`` and ``lat``; y grows southwards."""
    lat = F.radians("lat")
    north = F.ln(F.tan(lat) + 1 / F.cos(lat)) / F.lit(3.141592653589793)
    return F.floor(2**zoom * (F.col("lon") + 180) / 360), F.floor(2**zoom * (1 - north) / 2)


def participant_map_tiles(registrations: DataFrame, address_points: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """(zoom, tile_x, tile_y, addresses) for every tile that holds an address.

    Addresses that differ in their country alone have one lookup key and the same
    points. Points at the poles, beyond the map's edges or null are left out.
    """
    addresses = registrant_addresses(registrations).groupBy("address_key").agg(F.count(F.lit(1)).alias("n"))
    x, y = tile_numbers(deepest)
    on_map = (F.col("lon") >= -180) & (F.col("lon") < 180) & F.col("lat").between(-MOST_LATITUDE, MOST_LATITUDE)
    tiles = address_points.where(on_map).select("address_key", x.alias("x"), y.alias("y")).distinct()

    def bit(c, k):
        return F.shiftright(c, k).bitwiseAND(F.lit(1))

    nested = sum((F.shiftleft(bit("x", k) + 2 * bit("y", k), 2 * k) for k in range(deepest)), F.lit(0).cast("long"))
    order = Window.partitionBy("address_key").orderBy("nested")
    differs = F.col("nested").bitwiseXOR(F.lag("nested").over(order))
    # Two bits for each zoom: the highest one that differs tells where the two tiles part.
    first = F.when(differs.isNull(), 0).otherwise(deepest + 1 - F.ceil(F.length(F.bin(differs)) / 2)).cast("int")
    counted = tiles.withColumn("nested", nested).withColumn("first", first).join(addresses, "address_key")
    deep = counted.groupBy("x", "y", "first").agg(F.sum("n").alias("n"))
    spread = deep.withColumn("zoom", F.explode(F.sequence("first", F.lit(deepest))))
    up = F.lit(deepest) - F.col("zoom")
    return spread.groupBy(
        "zoom", F.call_function("shiftright", "x", up).cast("int").alias("tile_x"), F.call_function("shiftright", "y", up).cast("int").alias("tile_y"),
    ).agg(F.sum("n").cast("bigint").alias("addresses"))


def run_participant_map_tiles(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return participant_map_tiles(t.registrations, t.address_points)


# Reference SQL (DuckDB) for the tests: every zoom from the points themselves.
PARTICIPANT_MAP_TILES_SQL = f"""WITH {_CURRENT},
addr AS (SELECT DISTINCT address_line1, address_city, address_state, address_zip, address_country FROM cur),
keyed AS (SELECT *, regexp_replace(coalesce(address_line1, 'NA') || ', ' || coalesce(address_city, 'NA') || ', ' ||
  coalesce(address_state, 'NA') || ', ' || coalesce(address_zip, 'NA'), '#', '') AS address_key FROM addr),
located AS (SELECT k.address_line1, k.address_city, k.address_state, k.address_zip, k.address_country, p.lon, radians(p.lat) AS lat
  FROM keyed k JOIN address_points p USING (address_key)
  WHERE p.lon >= -180 AND p.lon < 180 AND p.lat BETWEEN -85.05 AND 85.05)
SELECT zoom, tile_x, tile_y, count(*) AS addresses FROM (
  SELECT DISTINCT CAST(z AS INTEGER) AS zoom, CAST(floor(pow(2, z) * (lon + 180) / 360) AS INTEGER) AS tile_x,
    CAST(floor(pow(2, z) * (1 - ln(tan(lat) + 1 / cos(lat)) / pi()) / 2) AS INTEGER) AS tile_y,
    address_line1, address_city, address_state, address_zip, address_country
  FROM located, range(13) r(z)) GROUP BY ALL"""
