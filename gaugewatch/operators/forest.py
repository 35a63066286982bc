"""Fit one Isolation Forest per series, using each reading's value and step as features.

A short series is fitted and scored within a single task, so its forest, which is larger than its
readings, is never shuffled. A long series is fitted by fetching only the readings that its trees
sample, and is then scored block by block. Each tree samples from the whole series, and both code
paths produce the same forest.

The step is the ``rate`` column, which the series must already have unless the rules run first.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    struct,
)
from pyspark.sql.types import StructType

from gaugewatch.frames import broadcast_if_small
from gaugewatch.functions.numbers import null_to_false, seeded_hash
from gaugewatch.operators import isolation_trees
from gaugewatch.operators.isolation_trees import Forest
from gaugewatch.operators.node_values import pack_values, unpack_values
from gaugewatch.operators.rules import (
    RULE_FLAGS,
    fence_columns,
    vote_columns,
    with_rule_votes,
)
from gaugewatch.runtime import checkpoint, checkpoint_with_count
from gaugewatch.series import ManyValuedQuantiles, NewColumns, Series
from gaugewatch.settings import ForestSettings, RuleSettings

ALL_FLAGS = (*RULE_FLAGS, "iso_anom")

# The nodes of a ``Forest`` are serialized: features as raw bytes, values with ``pack_values``.
MODEL_SCHEMA_DDL = (
    "n_rows bigint, iso_cutoff double, n_trees int, features binary, values binary"
)

_SEED_COLUMN = "_draw"


def with_forest_scores(
    series: Series,
    value_col: str,
    settings: ForestSettings,
    contaminations: Mapping[str, float],
) -> Series:
    """Add ``iso_score`` and, for each named contamination rate, a column with its score cutoff."""
    quantile_levels = {
        name: 1 - contamination for name, contamination in contaminations.items()
    }

    def fit_and_score(readings: pa.Table) -> NewColumns:
        scores = isolation_trees.score(
            _fit_series_forest(readings, value_col, settings),
            _build_feature_matrix(readings, value_col),
        )
        cutoffs = {
            name: np.full_like(scores, np.quantile(scores, p))
            for name, p in quantile_levels.items()
        }
        return {"iso_score": scores, **cutoffs}

    short_series = series.short.with_columns(
        **{_SEED_COLUMN: _derive_series_seed(series.keys, settings)}
    )
    scored = short_series.with_computed(
        fit_and_score, ["iso_score", *quantile_levels]
    ).drop(_SEED_COLUMN)
    if series.long:
        _, scored_long = _fit_and_score_long_series(series.long, value_col, settings)
        cutoffs = ManyValuedQuantiles(col("iso_score"), **quantile_levels)
        scored = scored.union(scored_long.with_summary(cutoffs))
    return scored


def with_forest_flags(
    series: Series,
    value_col: str = "temperature",
    settings: ForestSettings = ForestSettings(),
) -> Series:
    """Add ``iso_score``, ``iso_cutoff`` and ``iso_anom``, which flags scores above the cutoff."""
    contaminations = {"iso_cutoff": settings.contamination}
    return _with_anomaly_flag(
        with_forest_scores(series, value_col, settings, contaminations)
    )


def with_all_votes(
    series: Series,
    value_col: str = "temperature",
    rules: RuleSettings = RuleSettings(),
    forest: ForestSettings = ForestSettings(),
) -> Series:
    """Run the four rules, which add ``rate``, then the forest, and count the votes of all five flags."""
    # Every column is serialized to Python, so drop the rules' intermediate columns first.
    intermediate_cols = [
        "mean",
        "std",
        "large_step",
        *fence_columns(rules),
        *vote_columns(RULE_FLAGS),
    ]
    rule_flagged = with_rule_votes(series, value_col, rules).drop(*intermediate_cols)
    return with_forest_flags(rule_flagged, value_col, forest).with_columns(
        **vote_columns(ALL_FLAGS)
    )


def train_forests(
    series: Series,
    value_col: str = "temperature",
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train one model per series with at least two readings, returning its keys and the ``MODEL_SCHEMA_DDL`` columns."""
    models_df = _fit_short_series(series.short, value_col, settings)
    if series.long:
        forests_df, scored = _fit_and_score_long_series(
            series.long, value_col, settings
        )
        cutoff = ManyValuedQuantiles(
            col("iso_score"), iso_cutoff=1 - settings.contamination
        )
        series_stats_df = scored.summary(cutoff, n_rows=count("*"))
        long_models_df = forests_df.drop("n_rows", "iso_cutoff").join(
            series_stats_df, list(series.keys)
        )
        models_df = models_df.unionByName(long_models_df)
    return models_df.where(col("n_rows") >= 2)


def score_with_models(
    series: Series, models_df: DataFrame, value_col: str = "temperature"
) -> Series:
    """Add ``iso_score``, ``iso_cutoff`` and ``iso_anom`` using previously trained models.

    A series without a model gets a null score and cutoff and is not flagged.
    """

    def score_group(readings: pa.Table, model: pa.Table) -> NewColumns:
        scores = cutoffs = pa.nulls(len(readings), pa.float64())
        if len(readings) and len(model):
            (model_row,) = model.to_pylist()
            scores = isolation_trees.score(
                unpack_forest(model_row), _build_feature_matrix(readings, value_col)
            )
            cutoffs = np.full_like(scores, model_row["iso_cutoff"])
        return {"iso_score": scores, "iso_cutoff": cutoffs}

    return _with_anomaly_flag(
        series.cogroup(models_df, score_group, ["iso_score", "iso_cutoff"])
    )


def score_small_batch(
    batch_df: DataFrame,
    models_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str = "temperature",
) -> DataFrame:
    """Score a small batch like :func:`score_with_models`, broadcasting it to avoid shuffling the models."""

    @arrow_udf("array<double>")
    def score_point_lists(models: pa.Array, point_lists: pa.Array) -> pa.Array:
        reading_tables = (
            pa.Table.from_struct_array(points.values) for points in point_lists
        )
        forests = (unpack_forest(model.as_py()) for model in models)
        pairs = zip(forests, reading_tables)
        return pa.array(
            [
                isolation_trees.score(f, _build_feature_matrix(readings, value_col))
                for f, readings in pairs
            ]
        )

    points_df = batch_df.groupBy(*keys).agg(
        collect_list(struct(order_col, value_col, "rate")).alias("points")
    )
    scores = score_point_lists(struct("n_trees", "features", "values"), "points").alias(
        "iso_score"
    )
    scored_df = models_df.join(broadcast(points_df), list(keys))
    scored_df = scored_df.select(
        *keys, col("points")[order_col].alias(order_col), scores, "iso_cutoff"
    )
    scored_df = scored_df.select(
        *keys, inline(arrays_zip(order_col, "iso_score")), "iso_cutoff"
    )
    return batch_df.join(scored_df, [*keys, order_col], "left").withColumn(
        "iso_anom", _exceeds_score_cutoff()
    )


def unpack_forest(model: Mapping[str, object]) -> Forest:
    """Deserialize a forest from one row of the models table."""
    n_trees = model["n_trees"]
    features = np.frombuffer(model["features"], np.int8)
    return Forest(n_trees, features, unpack_values(model["values"], n_trees, features))


def _with_anomaly_flag(scored: Series) -> Series:
    return scored.with_columns(iso_anom=_exceeds_score_cutoff())


def _exceeds_score_cutoff() -> Column:
    return null_to_false(col("iso_score") > col("iso_cutoff"))


def _derive_series_seed(keys: tuple[str, ...], settings: ForestSettings) -> Column:
    """Derive a per-series random seed that does not depend on how the readings are partitioned."""
    return seeded_hash(settings.seed, "forest", *keys).alias(_SEED_COLUMN)


def _create_rng(readings: pa.Table) -> np.random.Generator:
    return np.random.default_rng(readings[_SEED_COLUMN][0].as_py() % 2**64)


def _fit_and_score_long_series(
    series: Series, value_col: str, settings: ForestSettings
) -> tuple[DataFrame, Series]:
    """Return the models for long series, with null cutoffs, and all their rows with ``iso_score``."""
    series, keys = series.reusable(), series.keys

    def sample_positions(series_rows: pa.Table, rng: np.random.Generator) -> np.ndarray:
        n_rows = series_rows["n_rows"][0].as_py()
        return isolation_trees.draw_sample_indices(
            n_rows, settings.trees, settings.sample_size, rng
        )

    def explode_sample_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for series_row in (
            batch[i : i + 1] for batch in batches for i in range(len(batch))
        ):
            positions = np.unique(sample_positions(series_row, _create_rng(series_row)))
            yield series_row.take(np.zeros_like(positions)).append_column(
                "pos", pa.array(positions)
            )

    def fit(sampled_rows: pa.Table) -> pa.Table:
        sampled_rows, rng = sampled_rows.sort_by("pos"), _create_rng(sampled_rows)
        row_indices = np.searchsorted(
            sampled_rows["pos"].to_numpy(), sample_positions(sampled_rows, rng)
        )
        sample = _build_feature_matrix(sampled_rows, value_col).take(
            row_indices, axis=1
        )
        forest = isolation_trees.build_forest_from_samples(sample, settings.trees, rng)
        return _build_model_row(sampled_rows, keys, forest, cutoff=None)

    row_counts_df = series.summary(n_rows=count("*")).select(
        "*", _derive_series_seed(keys, settings)
    )
    positions_df = row_counts_df.mapInArrow(
        explode_sample_positions, StructType([*row_counts_df.schema]).add("pos", "long")
    )
    positions_df = broadcast_if_small(*checkpoint_with_count(positions_df))
    sampled_df = (
        series.keep(value_col, "rate")
        .with_position()
        .rows.join(positions_df, [*keys, "pos"])
    )
    models_df = checkpoint(
        sampled_df.groupBy(*keys).applyInArrow(fit, _build_model_schema(series))
    )
    return models_df, score_with_models(series, models_df, value_col).drop(
        "iso_cutoff", "iso_anom"
    )


def _fit_short_series(
    series: Series, value_col: str, settings: ForestSettings
) -> DataFrame:
    """Train models for series that are small enough for a single task."""
    keys, order_col = series.keys, series.order

    def fit(readings: pa.Table) -> pa.Table:
        forest = _fit_series_forest(readings.sort_by(order_col), value_col, settings)
        scores = isolation_trees.score(
            forest, _build_feature_matrix(readings, value_col)
        )
        return _build_model_row(
            readings, keys, forest, np.quantile(scores, 1 - settings.contamination)
        )

    training_df = series.keep(
        value_col, "rate", _derive_series_seed(keys, settings)
    ).rows
    return training_df.groupBy(*keys).applyInArrow(fit, _build_model_schema(series))


def _build_model_schema(series: Series) -> StructType:
    key_schema = series.rows.select(*series.keys).schema
    return StructType([*key_schema, *StructType.fromDDL(MODEL_SCHEMA_DDL)])


def _build_model_row(
    readings: pa.Table, keys: tuple[str, ...], forest: Forest, cutoff: float | None
) -> pa.Table:
    return pa.table(
        {
            **{key: readings[key][:1] for key in keys},
            "n_rows": [len(readings)],
            "iso_cutoff": pa.array([cutoff], pa.float64()),
            "n_trees": pa.array([forest.trees], pa.int32()),
            "features": [forest.feature.tobytes()],
            "values": [pack_values(forest)],
        }
    )


def _build_feature_matrix(readings: pa.Table, value_col: str) -> np.ndarray:
    """Return the unscaled value and step features. A first reading's null step is filled with 0."""
    columns = (readings[value_col], readings["rate"].fill_null(0))
    return np.array([column.to_numpy() for column in columns], dtype=float)


def _fit_series_forest(
    readings: pa.Table, value_col: str, settings: ForestSettings
) -> Forest:
    """Fit a forest on a complete series. The readings must already be sorted."""
    points = _build_feature_matrix(readings, value_col)
    rng = _create_rng(readings)
    return isolation_trees.build_forest(
        points, settings.trees, settings.sample_size, rng
    )
