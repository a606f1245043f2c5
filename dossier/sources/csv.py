"""UTF-16 staging CSV files of report rows, kept for interchange.

UTF-16 files must be read with ``multiLine`` (otherwise rows break at
embedded line breaks); quotes are escaped by doubling.  Each part file
carries its own header, which the reader skips per file, so appended
folders read back cleanly.  Outer white space, line breaks, empty strings
and nulls all come back as they were.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dossier.schemas import REPORT_RECORD

STAGING_ENCODING = "UTF-16"
# Read as null in place of "", so that only an unquoted empty cell is null.
NOT_IN_TEXT = "\u0001"


def _options(encoding: str) -> dict:
    return {
        "header": "true", "encoding": encoding, "multiLine": "true", "escape": '"', "quote": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }


def csv_scan(
    spark: SparkSession, path: str, schema: T.StructType = REPORT_RECORD, encoding: str = STAGING_ENCODING
) -> DataFrame:
    """A CSV batch read with declared types; an absent path is an empty batch."""
    try:
        return spark.read.schema(schema).options(**_options(encoding), nullValue=NOT_IN_TEXT).csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def csv_write(df: DataFrame, path: str, mode: str = "overwrite", encoding: str = STAGING_ENCODING) -> None:
    """Write ``df`` as CSV with a header; ``overwrite`` replaces, ``append`` adds part files."""
    df.write.mode(mode).options(**_options(encoding)).csv(path)


def csv_overwrite(df: DataFrame, path: str, encoding: str = STAGING_ENCODING) -> None:
    """Replace the folder's contents with ``df``."""
    csv_write(df, path, "overwrite", encoding)


def csv_append(df: DataFrame, path: str, encoding: str = STAGING_ENCODING) -> None:
    """Add ``df`` to the folder; earlier files stay, each new file has its own header."""
    csv_write(df, path, "append", encoding)
