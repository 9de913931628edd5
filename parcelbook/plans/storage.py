"""Where jobs keep their tables.

On a cluster the session names a shared folder in ``spark.checkpoint.dir``;
jobs create a fresh sub-folder there for each warehouse they build. Only a
session running in local mode, where the machine's disk is the whole
cluster's disk, gets a new temporary folder when the setting is missing;
on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_KEY, None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="parcelbook-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder for job outputs: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) before running writing jobs."
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def named_folder(spark: SparkSession, name: str) -> str:
    """The folder of tables stored under a name. It lies beside the session's own
    checkpoint folder, where a later session finds it again."""
    shared = spark.conf.get(CHECKPOINT_KEY, None) or checkpoint_root(spark)
    return f"{shared.rstrip('/')}/warehouses/{name}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder is there, asked of the file system that holds it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """The same rows, computed now and read from Parquet afterwards. Unlike a checkpoint they are
    compressed by column, and a step that needs few columns reads only those."""
    spark = df.sparkSession
    folder = fresh_folder(spark, label)
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
