"""Checking every file under a lake root before it is registered.

Findings, one row per (file, kind), with ``path`` relative to the root:

* ``unreadable`` - a ``.parquet`` file whose footer cannot be read;
* ``type_conflict`` - a declared column stored with another type;
* ``missing_column`` - a declared non-partition column absent from the file;
* ``stray_file`` - a visible file that does not end in ``.parquet``;
* ``misplaced_rows`` - rows whose start date or two-digit start hour differs from
  the file's ``date=``/``hour=`` directory, or whose ``start_time`` is NULL
  (``detail`` is the number of such rows).

``unreadable`` and ``type_conflict`` block registration: a scan through the
declared schema would fail on them.  Checksum and hidden files (names starting
with ``.`` or ``_``) are skipped by Spark's listing and never reported.

The work is distributed: the listing is a ``binaryFile`` scan that reads no
content; ``mapInPandas`` tasks open each file once.  Its footer gives the types, and
the smallest and largest ``start_time`` of each row group, which prove in most files
that every row is in its place.  Only row groups without that proof are read, and of
those only ``start_time``.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from urllib.parse import unquote
from zoneinfo import ZoneInfo

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.schema import SOURCE_SCHEMA
from ridelake.sources import fs

# Spark's names of file systems that pyarrow knows under another one.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

BLOCKING_KINDS = ("unreadable", "type_conflict")

FINDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("detail", T.LongType()),
    ]
)


class LakeValidationError(RuntimeError):
    """Raised when a lake has findings that block registration."""


def _arrow_matches(arrow_type, declared: T.DataType) -> bool:
    if isinstance(declared, T.StringType):
        return pa.types.is_string(arrow_type) or pa.types.is_large_string(arrow_type)
    if isinstance(declared, T.LongType):
        return pa.types.is_int64(arrow_type)
    if isinstance(declared, T.TimestampNTZType):
        return pa.types.is_timestamp(arrow_type) and arrow_type.tz is None and arrow_type.unit in ("ms", "us")
    if isinstance(declared, T.DateType):
        return pa.types.is_date32(arrow_type)
    return False


def _open_file(path: str):
    """Open a data file; a file system that cannot be reached fails the job rather than the file."""
    if path.startswith("file:"):
        local = path[len("file:") :]
        while local.startswith("//"):
            local = local[1:]
        return pa.OSFile(unquote(local))
    scheme, rest = path.split(":", 1)
    filesystem, inner = pafs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
    return filesystem.open_input_file(inner)


def _partition_hour(path: str) -> dt.datetime | None:
    """The hour that a file's ``date=`` and ``hour=`` folders name, or None where no row could belong there."""
    found = re.search(r"/date=(\d{4}-\d\d-\d\d)/hour=(\d\d)/[^/]*$", path, re.ASCII)
    try:
        return dt.datetime.fromisoformat(f"{found[1]}T{found[2]}") if found else None
    except ValueError:
        return None


def count_misplaced(file: pq.ParquetFile, hour: dt.datetime | None) -> tuple[int, int]:
    """Rows of ``file`` that start outside ``hour`` or have no start, and how many row groups had to be read for it."""
    names = file.schema_arrow.names
    if hour is None or "start_time" not in names:
        return file.metadata.num_rows, 0
    per_second = {"ms": 1000, "us": 1_000_000}[file.schema_arrow.field("start_time").type.unit]
    first = int((hour - dt.datetime(1970, 1, 1)).total_seconds()) * per_second
    end = first + 3600 * per_second
    column = next(i for i in range(file.metadata.num_columns) if file.metadata.schema.column(i).path == "start_time")
    misplaced = read = 0
    for group in range(file.num_row_groups):
        known = file.metadata.row_group(group).column(column).statistics
        if known is not None and known.has_min_max and known.has_null_count and known.null_count == 0:
            if first <= known.min_raw and known.max_raw < end:
                continue
        read += 1
        starts = file.read_row_group(group, columns=["start_time"])["start_time"].cast(pa.int64())
        inside = pc.and_(pc.greater_equal(starts, first), pc.less(starts, end))
        misplaced += len(starts) - (pc.sum(inside).as_py() or 0)
    return misplaced, read


def _check_files(batches: Iterator[pd.DataFrame], base: str) -> Iterator[pd.DataFrame]:
    """For each Parquet file path, its findings, or kind ``ok``; ``base`` is the lake's root."""
    declared = {f.name: f.dataType for f in SOURCE_SCHEMA.fields}
    for batch in batches:
        out = []
        for path in batch["path"]:
            with _open_file(path) as source:
                try:
                    file = pq.ParquetFile(source)
                    schema = file.schema_arrow
                except (pa.ArrowException, EOFError):
                    out.append((path, "unreadable", 0))
                    continue
                stored = {name: schema.field(name).type for name in schema.names}
                found = []
                if any(n in stored and not _arrow_matches(stored[n], t) for n, t in declared.items()):
                    found.append(("type_conflict", 0))
                elif re.fullmatch(r"date=[^/]*/hour=[^/]*/[^/]*", path.removeprefix(base)):
                    misplaced, _ = count_misplaced(file, _partition_hour(path))
                    if misplaced:
                        found.append(("misplaced_rows", misplaced))
                if any(n not in stored for n in declared):
                    found.append(("missing_column", 0))
            out.extend((path, *f) for f in found or [("ok", 0)])
        yield pd.DataFrame(out, columns=["path", "kind", "detail"])


def _since_text(spark: SparkSession, modified_after: dt.datetime) -> str:
    """The time as Spark's file source reads it, in the session's time zone."""
    if modified_after.tzinfo is None:
        raise ValueError("modified_after needs a time zone")
    return modified_after.astimezone(ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))).strftime("%Y-%m-%dT%H:%M:%S")


def list_visible_files(spark: SparkSession, root: str, modified_after: dt.datetime | None = None) -> DataFrame:
    """Every visible file under ``root`` (``path``, ``length``); hidden names are skipped by Spark's listing.

    With ``modified_after`` only files written later are listed (Spark's
    ``modifiedAfter`` source option, in the session time zone).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if modified_after is not None:
        reader = reader.option("modifiedAfter", _since_text(spark, modified_after))
    return reader.load(root).select("path", "length")


def check_files(spark: SparkSession, root: str, modified_after: dt.datetime | None = None) -> DataFrame:
    """All findings with absolute paths, plus kind ``ok`` for clean Parquet files."""
    base = fs.qualify(spark, root) + "/"
    files = list_visible_files(spark, root, modified_after)
    stray = files.where(~F.col("path").endswith(".parquet")).select(
        "path", F.lit("stray_file").alias("kind"), F.lit(0).cast("bigint").alias("detail")
    )
    footers = files.where(F.col("path").endswith(".parquet")).select("path").mapInPandas(
        lambda batches: _check_files(batches, base), FINDING_SCHEMA
    )
    return stray.unionByName(footers)


def validate_lake(spark: SparkSession, root: str, modified_after: dt.datetime | None = None) -> DataFrame:
    """All findings under ``root``, paths relative to it; a clean lake gives no rows.

    With ``modified_after`` only files written after that time are checked, which
    keeps re-validation after an incremental load proportional to the new files.
    """
    if not fs.exists(spark, root):
        return spark.createDataFrame([], FINDING_SCHEMA)
    base = fs.qualify(spark, root) + "/"
    # Files are opened once.  The findings are checkpointed rather than cached: a
    # cached plan would be reused by the next validation of the same root and
    # serve a stale file listing.
    findings = check_files(spark, root, modified_after).where("kind != 'ok'").checkpoint(eager=True)
    relative = F.when(F.col("path").startswith(base), F.expr(f"substring(path, {len(base) + 1})")).otherwise(
        F.col("path")
    )
    return findings.select(relative.alias("path"), "kind", "detail")


def raise_on_blocking(findings: DataFrame) -> None:
    """Fail with the names of all files whose findings block registration."""
    blocking = findings.where(F.col("kind").isin(*BLOCKING_KINDS)).orderBy("path").collect()
    if blocking:
        listed = "; ".join(f"{r['path']} ({r['kind']})" for r in blocking)
        raise LakeValidationError(f"lake has files that cannot be read through the declared schema: {listed}")
