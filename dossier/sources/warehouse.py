"""Warehouse tables read into the cluster with declared types.

A JDBC source is read in parallel ranges of a numeric column
(``partitionColumn`` with bounds), with the declared types passed as
``customSchema``; country and date filters are pushed to the database by
Spark.  A Parquet export of the same table is read with the declared
schema and the same filters, which reach the scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dossier.functions.dates import as_date


@dataclass(frozen=True)
class JdbcSource:
    url: str
    table: str
    partition_column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int
    properties: dict = field(default_factory=dict)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def warehouse_scan(
    spark: SparkSession,
    source: str | JdbcSource,
    schema: T.StructType,
    countries=None,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
) -> DataFrame:
    """Rows of the table meeting the optional country set and inclusive date range."""
    if isinstance(source, JdbcSource):
        df = (
            spark.read.format("jdbc")
            .option("url", source.url)
            .option("dbtable", source.table)
            .option("partitionColumn", source.partition_column)
            .option("lowerBound", str(source.lower_bound))
            .option("upperBound", str(source.upper_bound))
            .option("numPartitions", str(source.num_partitions))
            .option("customSchema", _ddl(schema))
            .options(**source.properties)
            .load()
            .select(*schema.fieldNames())
        )
    else:
        df = spark.read.schema(schema).parquet(source)
    if countries is not None:
        df = df.filter(F.col("country").isin(list(countries)))
    if date_from is not None:
        df = df.filter(F.col("date_published") >= as_date(date_from))
    if date_to is not None:
        df = df.filter(F.col("date_published") <= as_date(date_to))
    return df
