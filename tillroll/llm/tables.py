"""Reading the corpus tables and helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.session import ensure_checkpoint_dir, let_workers_import, run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fixed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so lost executors cost no recomputation
    and two passes over the rows see the same ones.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet in a new folder of ``job`` under the shared folder, and read from there."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def map_batches(df: DataFrame, per_batch: Callable[[pa.RecordBatch], dict], schema: str, rows: int = 2000) -> DataFrame:
    """Apply ``per_batch`` to each Arrow batch; it returns one list or array per column of ``schema``.

    Batches are cut to at most ``rows`` rows, so a run of long texts stays small in memory.
    """
    let_workers_import(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def column(values, kind: pa.DataType) -> pa.Array:
        return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                columns = per_batch(batch.slice(start, rows))
                yield pa.RecordBatch.from_arrays([column(columns[f.name], f.type) for f in arrow_schema], schema=arrow_schema)

    return df.mapInArrow(run, schema)
