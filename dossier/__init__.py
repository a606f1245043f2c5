"""Spark-native ingestion and reconciliation of broker research reports.

Captured search-result pages and grid rows become typed report records; the
records are validated against a company universe, compared with what is
already loaded, stored under deterministic object keys and upserted into a
keyed target table.  Every step is a DataFrame transformation, so the same
code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
