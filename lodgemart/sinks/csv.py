r"""CSV reader and writer that round-trip all values and types losslessly.

Files are UTF-8 with a header and RFC 4180 quoting. Null is written as ``\N`` to distinguish it from
an empty string; strings that look like this marker are escaped with an extra backslash. Arrays,
maps and structs are serialized as JSON.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIME_FORMATS,
}
_NESTED_TYPES = (ArrayType, MapType, StructType)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a DataFrame as CSV to a directory that must not exist. ``_SUCCESS`` marks completion.

    Multiline CSV files are not splittable, so each file is capped at ``rows_per_file`` rows.
    """
    encoded = df.select(*(_encode(field).alias(field.name) for field in df.schema))
    encoded.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output using ``schema``, failing on a header mismatch or malformed row."""
    serialized_schema = StructType(
        [StructField(field.name, _get_serialized_type(field)) for field in schema]
    )
    reader = spark.read.schema(serialized_schema).options(**_CSV_OPTIONS)
    df = reader.csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False)
    return df.select(*(_decode(field).alias(field.name) for field in schema))


def _get_serialized_type(field: StructField) -> DataType:
    return StringType() if isinstance(field.dataType, _NESTED_TYPES) else field.dataType


def _encode(field: StructField) -> Column:
    if isinstance(field.dataType, _NESTED_TYPES):
        return F.to_json(field.name, _TIME_FORMATS)
    if isinstance(field.dataType, StringType):
        return F.regexp_replace(field.name, r"\A(\\++N)\z", r"\\$1")
    return F.col(field.name)


def _decode(field: StructField) -> Column:
    if isinstance(field.dataType, _NESTED_TYPES):
        return F.from_json(field.name, field.dataType, _TIME_FORMATS)
    if isinstance(field.dataType, StringType):
        return F.regexp_replace(field.name, r"\A\\(\\++N)\z", "$1")
    return F.col(field.name)
