"""Entry points for running every job and report on a snapshot of the input tables.

A snapshot is a folder that holds each table in `pricewright.schemas.INPUT_SCHEMAS` as
``<table>.parquet``. Each public function in these modules takes a SparkSession and a snapshot path
and returns a DataFrame. Jobs that modify tables use an isolated store under the shared folder,
restored from the snapshot, so the snapshot itself is never modified.
"""
