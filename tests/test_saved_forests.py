"""Test that forest serialization is compact and lossless."""

import numpy as np
import pytest

from gaugewatch.operators import isolation_trees
from gaugewatch.operators.forest import train_forests, unpack_forest
from gaugewatch.operators.node_values import pack_values
from gaugewatch.operators.rolling import with_steps
from tests.building import make_series


def test_serialized_forest_uses_under_three_bytes_per_node(spark):
    values = np.random.default_rng(0).normal(10, 2, 200).round(2).tolist()
    model = train_forests(with_steps(make_series(spark, A=values))).first()
    assert len(model["features"]) + len(model["values"]) < 3 * len(model["features"])


@pytest.mark.parametrize("length", [1, 2, 9, 256, 50_000])
@pytest.mark.parametrize("spread", [0, 1e-15, 1, 1e300])
def test_packed_and_raw_node_values_round_trip(length, spread):
    rng = np.random.default_rng(length)
    forest = isolation_trees.build_forest(
        rng.normal(1, spread, (2, length)), 100, 256, rng
    )
    for serialized_values in (
        pack_values(forest),
        forest.value.astype("<f8").tobytes(),
    ):
        model = {
            "n_trees": 100,
            "features": forest.feature.tobytes(),
            "values": serialized_values,
        }
        assert np.array_equal(unpack_forest(model).value, forest.value)
