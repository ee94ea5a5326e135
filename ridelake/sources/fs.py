"""Path listing through the cluster's Hadoop file system.

Only metadata is read here: which partition directories exist, and small files that
describe a lake.  The listing runs on the driver, the way Spark's own file index lists a table, and is bounded by the
number of directories asked for.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, fully qualified; empty when nothing matches."""
    fs, p = _fs_and_path(spark, pattern)
    found = fs.globStatus(p)
    return [] if found is None else [str(s.getPath().toString()) for s in found]


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included), without a trailing slash."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Within the block Spark lists many folders per task.

    By default each folder or file of a long list gets a task of its own, which takes
    longer to start than to run.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), max(64, 4 * spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Put a small text file in place whole, or return False if ``path`` exists.

    The text is written under a hidden name first; renaming it never replaces a file.
    """
    fs, target = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    folder, name = path.rsplit("/", 1)
    draft = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{name}-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(draft, target, no_options)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if fs.exists(target):
            return False
        raise error
    return True
