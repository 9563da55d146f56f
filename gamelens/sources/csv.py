"""CSV exports: catalog and reviews (multi-line quoted fields) and chart ranks.

Catalog and review exports quote fields that hold commas, doubled quotes and
line breaks, so they are read with ``multiLine``.  Such a file cannot be
split, so a large export should arrive as many files; each file is one read
task.  Columns are always matched by header name and cast afterwards, because
an explicit CSV schema would be applied by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps are written and read in ISO form with their UTC offset.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# A text that no field holds: with it as the null marker, an empty field reads
# as NULL and a quoted empty field as the empty string.
NO_TEXT = "\uffff"


def read_csv(spark: SparkSession, path: str, multiline: bool = True,
             schema: T.StructType | None = None, infer: bool = False, keep_empty: bool = False) -> DataFrame:
    """Read CSV with a header line.

    ``multiline=True`` reads quoted fields that hold separators, doubled quotes
    and line breaks (the quote doubles as its own escape).  ``multiline=False``
    reads one record per line with the default backslash escape.  Empty fields are
    NULL, quoted or not; with ``keep_empty`` quoted ones are empty strings.  With a
    ``schema`` the text columns are cast by name; without one every column
    stays text unless ``infer`` is set.
    """
    reader = spark.read.option("header", True).option("inferSchema", infer)
    if multiline:
        reader = (reader.option("multiLine", True).option("quote", '"')
                  .option("escape", '"'))
    if keep_empty:
        reader = reader.option("nullValue", NO_TEXT)
    df = reader.csv(path)
    return cast_by_name(df, schema) if schema is not None else df


def cast_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, casting text to each declared type."""
    out = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.try_to_timestamp(c)
        elif not isinstance(field.dataType, T.StringType):
            c = c.try_cast(field.dataType)
        out.append(c.alias(field.name))
    return df.select(out)


def write_csv(df: DataFrame, path: str, multiline: bool = True, mode: str = "errorifexists") -> None:
    """Write CSV that ``read_csv`` with ``keep_empty`` reads back unchanged.

    With ``multiline=True`` text that holds separators, quotes or line breaks
    is quoted and its quotes are doubled, and the empty string is ``""``;
    NULL is an empty field and numbers are plain.  Edge spaces are kept.
    """
    writer = (df.write.mode(mode).option("header", True)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("timestampFormat", ISO_TIMESTAMP))
    if multiline:
        writer = writer.option("escape", '"')
    writer.csv(path)
