"""Document quality classifier trained with weak supervision.

Overlapping heuristic labelling functions vote on every document. A label model estimates each
function's accuracy from the vote pattern counts using expectation-maximisation, and its posterior
labels train a linear scorer on hashed features. Junk and abuse are modelled separately.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when, xxhash64

from gaugewatch.frames import union_by_name
from gaugewatch.llm.corpus import (
    Batches,
    prepare_lookup_table,
    sample_by_hash,
    checkpoint_and_clean_shuffle,
    select_texts,
)
from gaugewatch.llm.quality_signals import AbuseSignals, JunkSignals
from gaugewatch.llm.weak_labels import (
    ABSTAIN,
    ACCEPT,
    REJECT,
    LabelModel,
    LinearScorer,
    fit_label_model,
    fit_scorer,
)
from gaugewatch.llm.words import iter_text_batches

_SIGNALS_BY_DEFECT = {"junk": JunkSignals, "abuse": AbuseSignals}
_UNEXAMINED_SAMPLE_WEIGHT = 0.05
_UNREVIEWED_FRACTION = 0.25


class DefectModel(NamedTuple):
    """The estimated accuracy of each labelling function, and the scorer trained on their labels."""

    accuracies: dict[str, float]
    scorer: LinearScorer


def train_quality_classifier(
    docs: DataFrame,
    reviews: DataFrame | None = None,
    sample_rows: int = 12_000,
    sample_bytes: int = 32 << 20,
) -> dict[str, DefectModel]:
    """Train one model for ``junk`` and one for ``abuse``.

    The label models are fitted on all documents. The scorers are fitted on a random sample of the
    weakly labelled rows, capped at ``sample_rows`` texts and ``sample_bytes``. A quarter of each
    budget is reserved for unreviewed documents, so that both scorers train on posterior labels;
    reviewed documents take priority for the rest.

    The optional ``reviews`` (``doc_id``, ``toxic`` 0 or 1) anchor the abuse labels, so that the
    scorer also learns insults that no labelling function detects. Null reviews are ignored, and a
    document with several reviews takes the maximum ``toxic`` value.
    """
    texts = select_texts(docs)
    votes_schema = ", ".join(
        f"{defect} array<tinyint>" for defect in _SIGNALS_BY_DEFECT
    )
    labelled = texts.mapInArrow(
        _apply_labelling_functions, f"doc_id long, n_bytes long, {votes_schema}"
    )
    if reviews is None:
        labelled = labelled.withColumn("toxic", lit(None).cast("int"))
    else:
        doc_reviews = reviews.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int")).alias("toxic")
        )
        labelled = labelled.join(doc_reviews, "doc_id", "left")
    review_label = (
        when(col("toxic") > 0, REJECT)
        .when(col("toxic") == 0, ACCEPT)
        .otherwise(ABSTAIN)
    )
    labelled = checkpoint_and_clean_shuffle(
        labelled.withColumns(
            {"junk_review": lit(ABSTAIN), "abuse_review": review_label}
        )
    )

    sample = _sample_training_rows(texts, labelled, sample_rows, sample_bytes)
    models = {}
    for defect, signals_cls in _SIGNALS_BY_DEFECT.items():
        vote_patterns = labelled.groupBy(defect, f"{defect}_review").count().toArrow()
        label_model = fit_label_model(
            *_get_votes_and_reviews(vote_patterns, defect),
            vote_patterns["count"].to_numpy(),
        )
        accuracies = dict(zip(signals_cls.LABELLERS, label_model.accuracies().tolist()))
        models[defect] = DefectModel(
            accuracies, _train_scorer(sample, defect, label_model)
        )
    return models


def classify_quality(
    docs: DataFrame, models: Mapping[str, DefectModel], threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``junk`` and ``abuse`` probabilities, and a ``keep`` flag.

    ``keep`` is false if either probability exceeds ``threshold``. Null, empty and blank texts get a
    junk probability of 1. Texts are scored in full, without truncation. Duplicate input rows
    produce duplicate output rows.
    """
    scorers = {defect: model.scorer for defect, model in models.items()}

    def score_partition(batches: Batches) -> Batches:
        for doc_ids, texts in iter_text_batches(batches):
            scores = {
                defect: scorers[defect].probabilities(
                    signals_cls(texts).features(), len(texts)
                )
                for defect, signals_cls in _SIGNALS_BY_DEFECT.items()
            }
            scores["junk"][[not text or text.isspace() for text in texts]] = 1
            yield pa.record_batch({"doc_id": doc_ids, **scores})

    scored = select_texts(docs).mapInArrow(
        score_partition, "doc_id long, junk double, abuse double"
    )
    return scored.withColumn("keep", greatest(*_SIGNALS_BY_DEFECT) <= threshold)


def _apply_labelling_functions(batches: Batches) -> Batches:
    for doc_ids, texts in iter_text_batches(batches):
        votes = {
            defect: pa.array(signals_cls(texts).votes().tolist(), pa.list_(pa.int8()))
            for defect, signals_cls in _SIGNALS_BY_DEFECT.items()
        }
        yield pa.record_batch(
            {"doc_id": doc_ids, "n_bytes": list(map(len, texts)), **votes}
        )


def _sample_training_rows(
    texts: DataFrame, labelled: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a sample of labelled rows with their texts, independent of input partitioning."""
    is_unreviewed = col("abuse_review") == ABSTAIN
    sample_key = xxhash64("doc_id")
    eligible = labelled.where(col("n_bytes") <= max_bytes)
    strata = eligible.where(~is_unreviewed), eligible.where(is_unreviewed)
    sampled = union_by_name(
        sample_by_hash(stratum, max_rows, sample_key) for stratum in strata
    )
    cumulative_window = Window.partitionBy(is_unreviewed).orderBy(sample_key)
    within_row_quota = (
        count("*").over(cumulative_window) <= _UNREVIEWED_FRACTION * max_rows
    )
    within_byte_quota = (
        F.sum("n_bytes").over(cumulative_window) <= _UNREVIEWED_FRACTION * max_bytes
    )
    sort_keys = ~col("reserved"), is_unreviewed, sample_key
    sampled = (
        sampled.withColumn(
            "reserved", is_unreviewed & within_row_quota & within_byte_quota
        )
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    sampled = sampled.withColumn(
        "total", F.sum("n_bytes").over(Window.orderBy(*sort_keys))
    )
    sampled = prepare_lookup_table(
        sampled.where(col("total") <= max_bytes).dropDuplicates(["doc_id"])
    )
    return texts.join(sampled, "doc_id").distinct().toArrow().sort_by("doc_id")


def _get_votes_and_reviews(
    table: pa.Table, defect: str
) -> tuple[np.ndarray, np.ndarray]:
    votes = table[defect].combine_chunks().flatten().to_numpy()
    return (
        votes.reshape(-1, len(_SIGNALS_BY_DEFECT[defect].LABELLERS)),
        table[f"{defect}_review"].to_numpy(),
    )


def _train_scorer(
    sample: pa.Table, defect: str, label_model: LabelModel
) -> LinearScorer:
    """Fit a linear scorer on the label model's posteriors.

    If the sample contains reviews, unreviewed rows that no labelling function rejected are
    down-weighted.
    """
    feature_batches, n_rows = [], 0
    for _, texts in iter_text_batches(sample.to_batches()):
        features = _SIGNALS_BY_DEFECT[defect](texts).features()
        feature_batches.append(features._replace(rows=features.rows + n_rows))
        n_rows += len(texts)
    votes, reviews = _get_votes_and_reviews(sample, defect)
    is_unexamined = (
        (votes != REJECT).all(axis=1)
        & (reviews == ABSTAIN)
        & (reviews != ABSTAIN).any()
    )
    sample_weights = np.where(is_unexamined, _UNEXAMINED_SAMPLE_WEIGHT, 1)
    return fit_scorer(
        feature_batches, label_model.posterior(votes, reviews), sample_weights
    )
