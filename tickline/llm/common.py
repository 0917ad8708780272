"""Helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tickline
from tickline.session import fresh_dir

#: Bytes of one Arrow batch sent to a Python worker, so that long texts cannot fill its memory.
BATCH_BYTES = 2 << 20
_sent: set[str] = set()  # applications whose workers have the package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def prepare_workers(spark: SparkSession) -> None:
    """Send this package to the Python workers and limit their Arrow batches by bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    context = spark.sparkContext
    if context.applicationId not in _sent:
        package = Path(tickline.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="tickline-package-")) / "tickline-package.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for file in package.rglob("*.py"):
                out.write(file, file.relative_to(package.parent))
        context.addPyFile(str(archive))
        _sent.add(context.applicationId)


def fold_is_zero(doc_id: Column, folds: int) -> Column:
    """Whether crc32 of the id's text leaves no remainder; a null id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


_temporary: list[list[str]] = []  # folders to delete at the end of each open block of ``cleared``
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def cleared() -> Iterator[None]:
    """Delete the folders that ``save`` makes inside this block, except those it is told to keep."""
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            store, folder = file_system(path)
            store.delete_dir(folder)


def save(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, which cuts its lineage.

    Shuffled data are let go as soon as the result is written. ``keep`` makes the folder outlast ``cleared``.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    if _temporary and not keep:
        _temporary[-1].append(path)
    before = spark.conf.get(_CLEAN_SHUFFLES, "false")
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def frequent_from(counts: DataFrame, limit: int) -> int:
    """The lowest ``n`` (a power of two) that no more than ``limit`` rows of ``counts`` reach."""
    bits = counts.groupBy(F.floor(F.log2("n")).alias("bits")).count().collect()  # one row for each power of two
    total = 0
    for row in sorted(bits, reverse=True):
        total += row["count"]
        if total > limit:
            return 2 ** (row["bits"] + 1)
    return 1


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a folder and the folder's path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)
