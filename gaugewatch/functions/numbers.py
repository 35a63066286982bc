"""Null-safe numeric expressions. Missing or undefined values become null and are never flagged."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    isnan,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Differences below this tolerance are treated as floating-point error.
EPSILON = 1e-9

_DECIMAL_PATTERN = r"^ *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"


def is_finite(value: Column) -> Column:
    """Check whether the value is finite. Spark orders NaN above infinity, so it is out of range."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def parse_number(text: Column) -> Column:
    """Parse a decimal number, or return null. A plain cast would accept ``5F`` and ``NaN``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))


def null_to_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return coalesce(condition, lit(False))


def abs_exceeds(value: Column, threshold: float | Column) -> Column:
    """Check whether ``abs(value) > threshold``, returning false if either is null."""
    return null_to_false(F.abs(value) > threshold)


def zscore(value: Column, mean: Column, stddev: Column) -> Column:
    """Compute the z-score, or null if the standard deviation is effectively zero."""
    return (value - mean) / when(stddev >= EPSILON, stddev)


def round_to_hundredths(value: Column) -> Column:
    """Round half to even to two decimals, first rounding to eight so float error breaks no ties."""
    return bround(bround(value, 8), 2)


def seeded_hash(seed: int, salt: str, *key_cols: str | Column) -> Column:
    """Return a deterministic 64-bit hash. Unlike ``rand``, it is independent of partitioning."""
    return xxhash64(lit(seed).cast("long"), lit(salt), *key_cols)


def seeded_uniform(seed: int, salt: str, *key_cols: str | Column) -> Column:
    """Return a deterministic uniform sample from [0, 1) for the given seed, salt and keys."""
    return shiftrightunsigned(seeded_hash(seed, salt, *key_cols), 16) / float(1 << 48)
