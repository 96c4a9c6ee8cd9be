"""ZIP lookups as delivered: CSV files with a header line.

Every field is read as text first, so codes such as ``01001`` keep their
leading zeros. Spaces and tabs around a text go; what is then empty or ``NA`` is
null. Fields may hold commas, doubled quotes and line breaks in quotes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talkreach.sources.sinks import write_report
from talkreach.sources.tables import SCHEMAS

ZIP_COUNTY = "zcta5 string, state string, county string"


def read_lookup_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema``, found by their names in the header."""
    raw = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"', quote='"').csv(path)

    def typed(field):
        text = F.regexp_replace(F.col(f"`{field.name}`"), r"^[ \t]+|[ \t]+\z", "")
        text = F.when(~text.isin("", "NA"), text)
        return (text if field.dataType.simpleString() == "string" else text.cast(field.dataType)).alias(field.name)

    return raw.select(*[typed(f) for f in StructType.fromDDL(schema)])


def load_zip_directory(spark: SparkSession, csv: str, table: str) -> DataFrame:
    """Writes the ZIP directory as a typed table, replacing earlier output, and returns it."""
    return write_report(read_lookup_csv(spark, csv, SCHEMAS["zip_codes"]), table)


def load_zip_county(spark: SparkSession, csv: str, table: str) -> DataFrame:
    """Writes the ZIP-to-county relationship, all codes as text, replacing earlier output, and returns it."""
    return write_report(read_lookup_csv(spark, csv, ZIP_COUNTY), table)
