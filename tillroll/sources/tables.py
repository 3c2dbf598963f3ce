"""Fixed schemas and readers for the input tables.

Every reader applies an explicit schema instead of inferring one, so a file
whose types drift fails at read time rather than producing silently different
arithmetic.  Readers are lazy: column pruning and filters that later plans add
reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per loaded invoice line.
INVOICE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(12, 3)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# The eight columns that describe a sale; line_id and ingested_at are load metadata.
BUSINESS_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

LINE_COLUMNS = [f.name for f in INVOICE_LINES.fields]

# One row per raw text record received on the landing feed.
LINE_FEED = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_line", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

# One row per correction to a loaded line.
LINE_AMENDMENTS = T.StructType(
    [
        T.StructField("amendment_id", T.LongType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("amended_at", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
        T.StructField("new_quantity", T.IntegerType()),
        T.StructField("new_unit_price", T.DecimalType(12, 3)),
        T.StructField("new_description", T.StringType()),
    ]
)

SCHEMAS = {
    "invoice_lines": INVOICE_LINES,
    "line_feed": LINE_FEED,
    "line_amendments": LINE_AMENDMENTS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder per table)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def read_line_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_feed")


def read_line_amendments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_amendments")


def conform_lines(df: DataFrame) -> DataFrame:
    """Cast a caller's invoice-line DataFrame to the fixed schema.

    Columns are matched by name; any column the schema lacks is dropped and a
    missing load-metadata column (line_id, ingested_at) is filled with NULL, so
    lines that come from somewhere other than the store (a parsed feed, a test)
    can enter every report.
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    cols = []
    for field in INVOICE_LINES.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
