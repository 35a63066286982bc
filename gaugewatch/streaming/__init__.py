"""Structured Streaming jobs that ingest Parquet files from an input directory.

The jobs store their state in tables and process each micro-batch with the batch operators. Spark's
keyed state would route all readings of a high-volume station through one task, and its watermark
is global, whereas these jobs track event time per station.
"""
