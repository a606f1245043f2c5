"""Landed document files read straight from a folder with Spark's ``binaryFile`` source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_landed(spark: SparkSession, root: str, pattern: str = "*", with_content: bool = True) -> DataFrame:
    """(path, modificationTime, length, content) of every file under ``root`` matching ``pattern``.

    The listing is distributed by Spark; without ``with_content`` the bytes
    are never read, so matching files to reports costs only metadata.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
    )
    columns = ["path", "modificationTime", "length"] + (["content"] if with_content else [])
    return files.select(*columns)
