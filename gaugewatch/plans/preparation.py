"""Write the cleaned feed to the silver layer and audit the dropped rows."""

from pyspark.sql import DataFrame

from gaugewatch.operators.cleaning import (
    READING_KEY,
    compute_audit_counts,
    clean_feed,
    find_dropped_rows,
)
from gaugewatch.schemas import MEASURES
from gaugewatch.sources.tables import write_result


def build_silver(feed: DataFrame, output: str) -> DataFrame:
    """Write ``<output>/silver_readings``: one numbered row per station and timestamp."""
    cleaned = clean_feed(feed, "reading_id", *MEASURES).with_position().rows
    silver = cleaned.select(*READING_KEY, "pos", "reading_id", *MEASURES)
    return write_result(silver, output, "silver_readings")


def audit_cleaning(feed: DataFrame, output: str) -> DataFrame:
    """Write dropped rows and their reasons to ``<output>/quarantine``; return the audit counts."""
    return compute_audit_counts(
        feed, write_result(find_dropped_rows(feed), output, "quarantine")
    )
