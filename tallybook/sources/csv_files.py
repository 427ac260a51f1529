"""The lossless CSV dialect used for extracts and deliveries."""

from uuid import uuid4

from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql.types import StructType

# Quotes are escaped by doubling, an empty field is null, and "" is an empty string.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Return a CSV reader that validates file headers against ``schema``."""
    # Spark reads any string equal to nullValue as null, so use a sentinel that never appears in the data.
    return spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=uuid4().hex
    )
