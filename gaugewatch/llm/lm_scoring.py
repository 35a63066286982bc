"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) with a corpus-trained model.

Each word is predicted from its left and right context, and the log-probabilities are summed. The
most frequent words have their own token ids. All other words map to a single rare token, whose
probability is split among them in proportion to their counts. The word count table covers the whole
corpus: its head (frequent words) is broadcast, and the few words per text that fall in its tail are
looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from gaugewatch.llm.corpus import (
    Batches,
    checkpoint_and_clean_shuffle,
    sum_partition_vectors,
    select_texts,
)
from gaugewatch.llm.window_network import NetworkShape, WindowNetwork
from gaugewatch.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    TokenizedTexts,
    split_words,
    iter_text_batches,
)

_RARE_TOKEN_ID = 0
_TOKENS_PER_STEP = 4096
_SHUFFLE_BUFFER_BYTES = 2 << 20
_LEARNING_RATE = 0.1
_UNSEEN_PSEUDOCOUNT = 0.05


@dataclass(frozen=True)
class Vocabulary:
    """The 64-bit hashes and counts of all words in a corpus. The counts sum to ``n_words``.

    ``head`` holds the most frequent words, sorted by descending count. ``tail`` holds the rest, in
    columns ``word`` and ``count``.
    """

    head: np.ndarray
    head_counts: np.ndarray
    tail: DataFrame
    n_words: int

    def token_counts(self, shape: NetworkShape) -> np.ndarray:
        """Return the count of each token. The rare token's count also covers unseen words."""
        frequent_counts = self.head_counts[: shape.n_tokens - 1]
        counts = np.append(
            self.n_words - frequent_counts.sum() + _UNSEEN_PSEUDOCOUNT, frequent_counts
        )
        return np.pad(counts, (0, shape.n_tokens - len(counts)))


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A network's shape and weights, with the vocabulary it was trained on."""

    shape: NetworkShape
    weights: np.ndarray
    vocabulary: Vocabulary


def train_language_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    head_words: int = 500_000,
    epochs: int = 1,
    rounds: int = 2,
    seed: int = 0,
) -> MaskedLanguageModel:
    """Build the vocabulary and train on the full corpus for ``epochs`` epochs.

    Each epoch has ``rounds`` rounds, each on its own shard of the documents. In a round, all tasks
    run Adagrad from the same initial weights, and the results are averaged, weighted by word count.
    At most ``head_words`` words are broadcast; this limit does not affect the scores as long as it
    covers the network's tokens. An empty corpus gives an untrained model.
    """
    texts = select_texts(docs)
    sc = docs.sparkSession.sparkContext
    vocabulary = _build_vocabulary(texts, head_words)
    weights = WindowNetwork.untrained(
        shape, vocabulary.token_counts(shape), seed
    ).weights
    head_bc = sc.broadcast(vocabulary.head[: shape.n_tokens - 1])
    for round_idx in range(epochs * rounds):
        shard = texts.where(pmod(xxhash64("doc_id"), lit(rounds)) == round_idx % rounds)
        weights_bc = sc.broadcast(weights)
        train_fn = partial(
            _train_partition, shape, head_bc, weights_bc, seed + round_idx
        )
        sums = sum_partition_vectors(shard, train_fn, len(weights) + 1)
        weights_bc.destroy()
        if n_words := sums[-1]:
            weights = (sums[:-1] / n_words).astype(np.float32)
    head_bc.destroy()
    return MaskedLanguageModel(shape, weights, vocabulary)


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the total ``log_likelihood`` and ``pseudo_perplexity``.

    Words are split on ASCII whitespace, so symbols are scored too, and are ASCII-lowercased. A null
    text or one without words has log-likelihood 0 and null perplexity. Long texts are scored in
    mini-batches of bounded size. Duplicate input rows produce duplicate output rows.
    """
    shape, vocabulary = model.shape, model.vocabulary
    n_rare = float(vocabulary.token_counts(shape)[_RARE_TOKEN_ID])
    # Tail words have rank -1 and index the trailing 0; the join below adds their log-probability.
    rare_log_probs = np.append(np.log(vocabulary.head_counts / n_rare), 0).astype(
        np.float32
    )
    rare_log_probs[: shape.n_tokens - 1] = 0
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.weights, vocabulary.head, rare_log_probs)
    )
    scored = select_texts(docs).mapInArrow(
        partial(_score_partition, shape, model_bc),
        "doc_id long, n_tokens long, known double, tail array<long>",
    )
    scored = checkpoint_and_clean_shuffle(
        scored.withColumn("row", monotonically_increasing_id())
    )
    tail_log_prob = log(coalesce("count", lit(_UNSEEN_PSEUDOCOUNT)) / n_rare)
    tail_scores = (
        scored.select("row", explode("tail").alias("word"))
        .join(vocabulary.tail, "word", "left")
        .groupBy("row")
        .agg(F.sum(tail_log_prob).alias("rest"))
    )
    return (
        scored.join(tail_scores, "row", "left")
        .withColumn("log_likelihood", col("known") + zeroifnull("rest"))
        .select("doc_id", "n_tokens", "log_likelihood")
        .withColumn("pseudo_perplexity", exp(-try_divide("log_likelihood", "n_tokens")))
    )


def _tokenize_and_hash(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, TokenizedTexts, np.ndarray]]:
    for doc_ids, texts in iter_text_batches(batches, _SHUFFLE_BUFFER_BYTES):
        words = split_words(texts, WHITESPACE_SPLIT_TABLE)
        yield doc_ids, words, words.hashes().view(np.int64)


def _build_vocabulary(texts: DataFrame, head_words: int) -> Vocabulary:
    """Count all words and split them into head and tail at a count threshold.

    The histogram of counts is safe to collect: a corpus of n words has at most sqrt(2n) distinct
    counts.
    """

    def count_words(batches: Batches) -> Batches:
        for _, _, hashes in _tokenize_and_hash(batches):
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["word", "uses"]
            )

    partial_counts = texts.mapInArrow(count_words, "word long, uses long")
    word_counts = checkpoint_and_clean_shuffle(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("count"))
    )
    histogram = word_counts.groupBy("count").agg(count("*")).toArrow().sort_by("count")
    count_values, words_per_count = (column.to_numpy() for column in histogram.columns)
    exceeds_limit = np.cumsum(words_per_count[::-1])[::-1] > head_words
    in_head = col("count") > int(count_values[exceeds_limit].max(initial=0))
    head = (
        word_counts.where(in_head)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    head_columns = head["word"].to_numpy(), head["count"].to_numpy()
    return Vocabulary(
        *head_columns, word_counts.where(~in_head), int(count_values @ words_per_count)
    )


def _tokens(shape: NetworkShape, ranks: np.ndarray) -> np.ndarray:
    """Map ranks in the vocabulary head to token ids. Rank -1 means the word is not in the head."""
    return np.where(ranks + 1 < shape.n_tokens, ranks + 1, _RARE_TOKEN_ID).astype(
        np.int32
    )


def _train_partition(
    shape: NetworkShape,
    head_bc: Broadcast,
    start: Broadcast,
    seed: int,
    batches: Batches,
) -> np.ndarray:
    """Run one Adagrad pass over a partition, beginning from the ``start`` weights.

    Returns the updated weights multiplied by the partition's word count, followed by that count.
    """
    weights = start.value.copy()
    head_index = pd.Index(head_bc.value)
    network = WindowNetwork(shape, weights)
    gradient = WindowNetwork(shape, np.zeros_like(weights))
    squared_grad_sum = np.ones_like(weights)
    rng = np.random.default_rng(seed)
    n_words = 0
    for _, words, hashes in _tokenize_and_hash(batches):
        tokens = _tokens(shape, head_index.get_indexer(hashes))
        order = rng.permutation(len(hashes))
        windows = shape.windows(tokens, words.bounds)
        for offset in range(0, len(tokens), _TOKENS_PER_STEP):
            minibatch = order[offset : offset + _TOKENS_PER_STEP]
            network.log_probabilities(
                windows.take(minibatch, axis=0), tokens[minibatch], gradient
            )
            squared_grad_sum += np.square(gradient.weights)
            weights -= _LEARNING_RATE * gradient.weights / np.sqrt(squared_grad_sum)
        n_words += len(tokens)
    return np.append(weights, 1).astype(np.float64) * n_words


def _score_partition(
    shape: NetworkShape, model_bc: Broadcast, batches: Batches
) -> Batches:
    """Yield each text's partial log-likelihood (``known``) and the ``tail`` words to look up."""
    weights, head, rare_log_probs = model_bc.value
    network = WindowNetwork(shape, weights)
    head_index = pd.Index(head)
    for doc_ids, words, hashes in _tokenize_and_hash(batches):
        ranks = head_index.get_indexer(hashes)
        tokens = _tokens(shape, ranks)
        scores = rare_log_probs[ranks]
        windows = shape.windows(tokens, words.bounds)
        for offset in range(0, len(tokens), _TOKENS_PER_STEP):
            minibatch = slice(offset, offset + _TOKENS_PER_STEP)
            scores[minibatch] += network.log_probabilities(
                windows[minibatch], tokens[minibatch]
            )
        tail_positions = np.flatnonzero(ranks < 0)
        tail_offsets = np.searchsorted(tail_positions, words.bounds).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": np.diff(words.bounds),
                "known": np.bincount(words.owners(), scores, len(doc_ids)).astype(
                    np.float64
                ),
                "tail": pa.ListArray.from_arrays(tail_offsets, hashes[tail_positions]),
            }
        )
