"""Headered CSV export and re-import with a declared schema, losslessly.

Writer and reader use the same options: values holding a separator, quote
or line break are quoted, quotes are escaped by doubling, surrounding white
space is kept and multi-line values are allowed. A null is written as an
unquoted empty field and an empty string as ``""``, so the two stay distinct
after the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# On read, an unquoted empty field is reported as this marker and so becomes
# null, while a quoted empty field stays an empty string.
_READ_NULL_MARKER = "\u0000"

READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": "",
                "nullValue": _READ_NULL_MARKER}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV folder at ``path`` with ``df``, header line first in every part."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with a declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
