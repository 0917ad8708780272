"""A table of the raw zone's Parquet files (path and size), listed by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def raw_file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.parquet`` file below ``root`` with its length in bytes.

    Only the ``path`` and ``length`` columns are selected, so file contents are
    never read.
    """
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select("path", "length"))
