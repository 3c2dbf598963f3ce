"""Stream sources and per-batch tables for exactly-once ``foreachBatch`` jobs.

A ``foreachBatch`` function may be run again for the same batch after a
failure or a restart.  Every table a batch writes therefore goes to its own
folder, ``<root>/<table>/batch_id=<n>``, written with overwrite: a rerun
replaces what an interrupted attempt left, never adds to it.  Reading a table
"as of" batch ``n`` means reading the folders with a smaller batch id, so a
batch never sees its own earlier, partial attempt.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tillroll.sources.tables import SCHEMAS, table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream, with its fixed schema.

    A table stored as a folder of Parquet files is streamed file by file as
    files land in it.  A table stored as a single file is streamed from its
    parent folder with a file-name filter.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


class BatchTables:
    """Tables written one folder per micro-batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.path(name), f"batch_id={batch_id}"))

    def read(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """Rows of all batches (or of batches before ``before``); with the batch_id column only if the schema has it."""
        keep = "batch_id" in schema.names
        full = schema if keep else T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        try:
            df = self.spark.read.schema(full).parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        if before is not None:
            df = df.where(F.col("batch_id") < F.lit(before))
        return df if keep else df.drop("batch_id")

    def batch_ids(self, name: str) -> list[int]:
        """Batches that have written ``name`` to the end, from the folder listing (one entry per batch)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        ids = []
        for status in fs.listStatus(path):
            entry = status.getPath().getName()
            if entry.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(entry.split("=", 1)[1]))
        return sorted(ids)

    def next_id(self, name: str) -> int:
        """The number after the newest complete one."""
        return max(self.batch_ids(name), default=-1) + 1

    def read_latest(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """The version of ``name`` written by the newest batch (before ``before``): a versioned small table.

        The newest version is found from the folder listing, so a version that
        holds no rows still counts as the newest.
        """
        ids = [b for b in self.batch_ids(name) if before is None or b < before]
        if not ids:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(os.path.join(self.path(name), f"batch_id={ids[-1]}"))


def replace_table(tables: BatchTables, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` as the newest version of table ``name`` and return what was stored.

    Readers take the newest complete version, so a rerun replaces the rows; older
    versions stay for readers that still use them.
    """
    tables.write(df, name, tables.next_id(name))
    return tables.read_latest(name, df.schema)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its source, re-raising any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
