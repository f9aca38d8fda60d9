"""The ETL pipeline: start a run, ingest, validate, reshape, clean and write the manifest."""
