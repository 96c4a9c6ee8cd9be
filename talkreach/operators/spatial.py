"""Point-in-polygon join on a grid, planar in degrees.

Spark has no spatial index, so the join is an equi-join on grid cells:

1. every polygon part is indexed under each grid cell its bounding box
   touches (per part, so a shape with far-apart islands stays compact);
2. every point gets the one cell that contains it;
3. points and part cells meet in an equi-join, a bounding-box filter drops
   most candidates, and an exact test runs on what is left.

The exact test counts crossings of a ray towards +x over all rings of the
part (odd means inside, so holes are outside) and accepts a point lying on
any edge. Edge tests use cross products, never division. A point on an edge
shared by two shapes matches both.

Because a closed bounding box [min, max] always contains the cell
``floor(p / cell)`` of every point inside it, no candidate is lost at cell
borders. Both sides are bounded lookups (a ZIP directory and county shapes);
they are broadcast after a size check and shuffled otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkreach.settings import GRID_CELL_DEGREES

_EDGE_INDEXES = "IF(size(r) < 2, array(), sequence(0, size(r) - 2))"
_CROSS = "((r[i + 1].x - r[i].x) * (py - r[i].y) - (px - r[i].x) * (r[i + 1].y - r[i].y))"

CROSSINGS = (
    f"aggregate(rings, 0, (acc, r) -> acc + size(filter({_EDGE_INDEXES}, i -> "
    f"((r[i].y > py) != (r[i + 1].y > py)) AND (({_CROSS} > 0) = (r[i + 1].y > r[i].y)))))"
)
ON_BOUNDARY = (
    f"exists(rings, r -> exists({_EDGE_INDEXES}, i -> {_CROSS} = 0 "
    "AND px BETWEEN least(r[i].x, r[i + 1].x) AND greatest(r[i].x, r[i + 1].x) "
    "AND py BETWEEN least(r[i].y, r[i + 1].y) AND greatest(r[i].y, r[i + 1].y)))"
)


def polygon_parts(shapes: DataFrame, key: str, geometry: str = "geometry") -> DataFrame:
    """One row per polygon part: ``key``, ``part``, ``rings`` and its bounding box."""
    parts = shapes.select(F.col(key), F.posexplode(geometry).alias("part", "rings"))
    verts = F.flatten("rings")
    return parts.select(
        key,
        "part",
        "rings",
        F.array_min(F.transform(verts, lambda v: v["x"])).alias("min_x"),
        F.array_max(F.transform(verts, lambda v: v["x"])).alias("max_x"),
        F.array_min(F.transform(verts, lambda v: v["y"])).alias("min_y"),
        F.array_max(F.transform(verts, lambda v: v["y"])).alias("max_y"),
    )


def _cell(v, cell: float):
    return F.floor(v / F.lit(cell))


def part_cells(parts: DataFrame, key: str, cell: float) -> DataFrame:
    """Grid index: one row per (part, cell) the part's bounding box touches."""
    return parts.select(
        key,
        "part",
        "min_x",
        "max_x",
        "min_y",
        "max_y",
        F.explode(F.sequence(_cell(F.col("min_x"), cell), _cell(F.col("max_x"), cell))).alias("cx"),
    ).select(
        "*",
        F.explode(F.sequence(_cell(F.col("min_y"), cell), _cell(F.col("max_y"), cell))).alias("cy"),
    )


def points_in_polygons(points: DataFrame, shapes: DataFrame, point_key: str, shape_key: str,
                       x: str = "x", y: str = "y", geometry: str = "geometry",
                       cell: float = GRID_CELL_DEGREES) -> DataFrame:
    """Pairs (point_key, shape_key) where the shape contains the point or has
    it on its boundary. ``points`` has one row per ``point_key`` with non-null
    coordinates; ``shapes`` one row per ``shape_key`` with typed geometry."""
    parts = polygon_parts(shapes, shape_key, geometry)
    index = part_cells(parts, shape_key, cell)
    pts = points.select(
        F.col(point_key), F.col(x).alias("px"), F.col(y).alias("py")
    ).where(F.col("px").isNotNull() & F.col("py").isNotNull())
    pts = pts.withColumn("cx", _cell(F.col("px"), cell)).withColumn("cy", _cell(F.col("py"), cell))
    candidates = (
        pts.join(index, ["cx", "cy"])
        .where(
            F.col("px").between(F.col("min_x"), F.col("max_x"))
            & F.col("py").between(F.col("min_y"), F.col("max_y"))
        )
        .select(point_key, "px", "py", shape_key, "part")
    )
    geoms = parts.select(shape_key, "part", "rings")
    tested = candidates.join(geoms, [shape_key, "part"]).where(
        F.expr(ON_BOUNDARY) | (F.expr(CROSSINGS) % 2 == 1)
    )
    return tested.select(point_key, shape_key).distinct()
