"""Detection parameters and their defaults."""

from dataclasses import dataclass

from pyspark.sql import Column


def _require(condition: bool | Column, message: str) -> None:
    """Raise ``ValueError`` if the condition is false. Columns have no value yet and are skipped."""
    if not isinstance(condition, Column) and not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class RuleSettings:
    """Parameters of the four rule-based detectors.

    Parameters that accept a column may vary between series but must be constant within each.

    Attributes:
        roll_window: Rolling window size in readings; 18 covers three hours at 10-minute intervals.
        roll_k: Standard deviations from the rolling mean beyond which a reading is flagged.
        global_k: Standard deviations from the series mean beyond which a reading is flagged.
        jump_quantile: Quantile of the absolute differences between consecutive readings in a
            series, used as the jump threshold.
        iqr_multiplier: Distance from each quartile to its outlier fence, in interquartile ranges.
        jump_margin: Amount by which a difference must exceed the threshold. Use a small margin for
            computed values, such as means, so that summation order does not affect the result.
    """

    roll_window: int | Column = 18
    roll_k: float | Column = 3.0
    global_k: float | Column = 3.0
    jump_quantile: float | Column = 0.99
    iqr_multiplier: float = 1.5
    jump_margin: float = 0.0

    def __post_init__(self) -> None:
        _require(self.roll_window >= 3, "roll_window must be at least 3")
        _require(self.roll_k > 0, "roll_k must be positive")
        _require(self.global_k > 0, "global_k must be positive")
        _require(
            (self.jump_quantile >= 0) & (self.jump_quantile <= 1),
            "jump_quantile must lie between 0 and 1",
        )


@dataclass(frozen=True)
class ForestSettings:
    """Parameters of the Isolation Forest.

    Attributes:
        contamination: Fraction of each series to flag.
        seed: Random seed for all sampling.
        trees: Number of trees per series.
        sample_size: Number of readings per tree, capped at the series length.
    """

    contamination: float = 0.02
    seed: int = 42
    trees: int = 100
    sample_size: int = 256

    def __post_init__(self) -> None:
        _require(0 < self.contamination <= 0.5, "contamination must lie in (0, 0.5]")
        _require(self.trees >= 1, "trees must be at least 1")
        _require(self.sample_size >= 2, "sample_size must be at least 2")


@dataclass(frozen=True)
class SpikeSettings:
    """Parameters of the synthetic spikes injected into a copy of each series.

    Attributes:
        count: Number of spikes per series.
        seed: Random seed for spike positions, signs and magnitudes.
        min_size: Minimum spike magnitude (inclusive).
        max_size: Maximum spike magnitude (exclusive).
    """

    count: int = 12
    seed: int = 42
    min_size: float = 4.0
    max_size: float = 8.0

    def __post_init__(self) -> None:
        _require(self.count >= 1, "count must be at least 1")
        _require(0 < self.min_size < self.max_size, "sizes must satisfy 0 < min < max")
