"""Export the company universe of given countries as a CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dossier.operators.filters import companies_in_countries
from dossier.schemas import COMPANY_INFO
from dossier.sources.csv import csv_scan, csv_write


def company_universe_export(
    spark: SparkSession, company_info: DataFrame, countries, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Write the companies listed in ``countries`` as CSV with a header, replacing any earlier file.

    Returns the file read back with the declared schema.
    """
    csv_write(companies_in_countries(company_info, countries), path, "overwrite", encoding)
    return csv_scan(spark, path, COMPANY_INFO, encoding)
