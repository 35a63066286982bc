"""Predefined queries that take ``(spark, data_dir)``, where ``data_dir`` holds the input tables.

Queries that write output use a new folder under ``spark.checkpoint.dir``. Where a query can be
expressed in plain SQL, the matching ``_sql`` module defines reference SQL that tests compare against.
"""
