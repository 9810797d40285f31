"""Readers and writers for the listing tables.

Tables are Parquet files named ``<table>.parquet`` inside a data folder. Reads use
the declared schemas, so Spark prunes columns and pushes filters into the scan.
CSV is supported for hand-offs with tools that only speak CSV.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.sources.schemas import SCHEMAS

# Text tokens that a CSV hand-off writes for a missing value.
CSV_NULL_TOKENS = ["", "NA", "nan", "NaN"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a result table as Parquet; optional partition columns enable pruning later."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_csv(spark: SparkSession, path: str, schema=None, multiline: bool = True) -> DataFrame:
    """Read a header CSV with doubled-quote escaping; empty, NA and nan cells become null.

    With no schema every column is read as text (no inference pass), and the
    caller types the columns it needs.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    exprs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.simpleString() == "string":
            c = F.when(F.trim(c).isin(CSV_NULL_TOKENS), F.lit(None)).otherwise(c)
        exprs.append(c.alias(field.name))
    return df.select(*exprs)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a header CSV with doubled-quote escaping, for hand-off to CSV-only tools."""
    df.write.mode(mode).option("header", True).option("escape", '"').csv(path)


# Settings under which a CSV file keeps every cell: times in UTC to the microsecond, outer spaces, line breaks.
EXACT_CSV = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Files whose cells may hold line breaks are read by one task each.
ROWS_PER_CSV_FILE = 200_000


def write_exact_csv(df: DataFrame, path: str) -> None:
    """Write CSV files that ``read_exact_csv`` reads back without any loss.

    A missing value is an empty cell, an empty text is a pair of quotes.
    """
    df.write.options(**EXACT_CSV, maxRecordsPerFile=ROWS_PER_CSV_FILE, nullValue="", emptyValue='""').csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files of ``write_exact_csv`` with their column types; a malformed row ends the job.

    The reader replaces missing values by a mark of its own. The mark is drawn anew for each
    read, so no text in the files can be taken for it.
    """
    mark = uuid.uuid4().hex
    options = {**EXACT_CSV, "multiLine": True, "mode": "FAILFAST", "nullValue": mark, "emptyValue": ""}
    return spark.read.schema(schema).options(**options).csv(path)
