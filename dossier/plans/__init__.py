"""Composed jobs: daily load, backfill, full run, staging reload, archive ingest, export."""
