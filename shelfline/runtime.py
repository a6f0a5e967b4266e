"""Session-level helpers: checkpoint folder, scratch output folders, scalars.

Jobs never create a SparkSession; they take the caller's. Lineage is cut with
reliable checkpoints in the folder the session names in
``spark.checkpoint.dir`` so that a lost executor never forces a recompute of a
long plan. Only a local-mode session without that setting gets a private
folder, which is what tests and single-machine runs want.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.shelfline.work.dir"
MOST_ROWS = 250_000  # that one task should group
LEAST_ROWS = 20_000  # that are worth a task of their own


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it from the config.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a missing setting is an error there. In local
    mode a private folder is created when nothing is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="shelfline-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Root folder for job outputs when the caller gives no explicit path."""
    try:
        configured = spark.conf.get(WORK_DIR_CONF)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    return base + "/shelfline-work"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique output folder for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the checkpoint folder; read it back.

    The written table cuts lineage (a lost executor re-reads files instead of
    recomputing the plan) and, unlike an RDD checkpoint of an uncached plan,
    computes the plan only once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scalar(df: DataFrame):
    """First column of the single row of a global aggregate."""
    row = df.first()
    return None if row is None else row[0]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def gathered(df: DataFrame, *keys: str, sized_by: DataFrame | None = None) -> DataFrame:
    """Rows with equal ``keys`` in one partition, of which there are more for more rows.

    Grouping them takes a bounded amount of memory per task, whatever the size
    of the table and of its files. ``sized_by`` has at least as many rows as
    ``df`` and is quicker to count.
    """
    n_rows = (sized_by or df).count()
    tasks = max(1, min(shuffle_partitions(df.sparkSession), n_rows // LEAST_ROWS), n_rows // MOST_ROWS)
    return df.repartition(tasks, *keys)
