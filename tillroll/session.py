"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import hashlib
import os
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (coalescing small
# shuffle partitions, splitting skewed join partitions, turning joins with a
# small runtime side into broadcasts) and zone-free arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tillroll", **conf) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; jobs that write tables or keep
    streaming progress need it, so it is an error for it to be unset.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at the session's spark.checkpoint.dir when not yet set."""
    if spark.sparkContext.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(folder)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_folder(spark), "tillroll", job, uuid.uuid4().hex)


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which ``job`` keeps its tables and progress for the input ``source``, the same on every run."""
    return os.path.join(shared_folder(spark), "tillroll", job, hashlib.sha256(source.encode()).hexdigest()[:16])


def let_workers_import(spark: SparkSession) -> None:
    """Put the folder this package was imported from on the path of Python workers started from now on.

    It matters when the package is not installed but run from a folder that workers can reach, too.
    """
    folder, env = str(Path(__file__).resolve().parents[1]), spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if folder not in paths:
        env["PYTHONPATH"] = os.pathsep.join([*paths, folder])
