"""Writers for report tables, CSV reports and GeoJSON features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Writes a report table (Parquet), replacing earlier output, and returns
    the table read back, so later steps start from the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv_report(df: DataFrame, path: str, order_by: list) -> DataFrame:
    """Writes a CSV report with a header, nulls as NA, rows in ``order_by``
    order across part files, replacing earlier output."""
    (
        df.orderBy(*order_by)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", "")
        .option("escape", '"')
        .csv(path)
    )
    return df


def read_csv_report(spark, path: str, schema: str) -> DataFrame:
    """Reads a CSV report back with its schema; NA is null."""
    return (
        spark.read.schema(schema).option("header", True).option("nullValue", "NA").csv(path)
    )


def point_features(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """One GeoJSON point feature per row as text (null geometry stays null)."""
    g = F.col(geometry)
    geom = F.when(
        g.isNotNull(),
        F.struct(F.lit("Point").alias("type"), F.array(g["x"], g["y"]).alias("coordinates")),
    )
    props = F.struct(*[F.col(c) for c in df.columns if c != geometry])
    feature = F.struct(
        F.lit("Feature").alias("type"), geom.alias("geometry"), props.alias("properties")
    )
    return df.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def write_geojson_lines(df: DataFrame, path: str, geometry: str = "geometry") -> None:
    """Writes one GeoJSON feature per line, replacing earlier output."""
    point_features(df, geometry).write.mode("overwrite").text(path)
