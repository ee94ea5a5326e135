"""Where jobs keep the folders they create: lakes, stream checkpoints, progress logs.

Folders go under the shared location the cluster names in ``spark.checkpoint.dir``,
which every executor can reach; a machine-local temporary folder would not survive
the loss of the machine.  Each call returns a new, unique path.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared folder for ``label``; nothing is created yet."""
    return f"{shared_root(spark)}/ridelake/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def held(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written as Parquet under the shared folder, for use within the block; the files are then deleted.

    Compressed columns take a fraction of the space of a checkpoint.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
