"""Window functions, running aggregates and exact statistics over keyed series of any length."""

from gaugewatch.series.in_task import NewColumns
from gaugewatch.series.quantiles import ManyValuedQuantiles, Quantiles
from gaugewatch.series.series import Series
from gaugewatch.series.windows import Lookback, running_max, running_min, running_sum

__all__ = [
    "Lookback",
    "ManyValuedQuantiles",
    "NewColumns",
    "Quantiles",
    "Series",
    "running_max",
    "running_min",
    "running_sum",
]
