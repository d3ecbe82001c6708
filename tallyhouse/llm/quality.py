"""Text classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

Word-shape n-grams are also used as features, so that all-caps text, symbols and repetition are
recognised in unseen words. Each task runs per-coordinate FTRL-Proximal updates (McMahan
et al., 2013) on its shards of the examples, and the optimiser states are averaged after each epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import _arrays as arrays
from tallyhouse.llm._tasks import (
    annotate,
    map_groups,
    map_slices,
    slice_batches,
    as_text,
)
from tallyhouse.llm._words import Words, build_byte_class_table
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.materialize import checkpoint, materialize

FEATURE_BITS = 18
SHARD_BYTES = 6 << 20

_FEATURES = 1 << FEATURE_BITS
_FEATURE = np.dtype([("index", "<i4"), ("value", "<f4")])
_SHARD = "labels array<boolean>, sizes array<int>, features binary"

_WORD_KINDS = build_byte_class_table(rb"[0-9a-z\x80-\xff]", rb"\n", rb"[!-~]")
_SHAPES = build_byte_class_table(
    rb"[a-z\x80-\xff]", rb"[A-Z]", rb"[0-9]", rb"\n", rb"[.,]", rb"[!-~]"
)


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL-Proximal hyperparameters: learning rate ``alpha``, smoothing term ``beta``, and L1/L2 regularisation.

    In each of the ``epochs``, every shard iterates over its examples ``passes`` times before the states are averaged.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    passes: int = 4

    def weights(self, grad_sum: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the weights from the adjusted gradient sum and the sum of squared gradients (FTRL's z and n)."""
        thresholded = np.clip(grad_sum, -self.l1, self.l1) - grad_sum
        return thresholded / ((self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2)


def labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = 20_000,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_examples`` distinct rows of ``labels``, sampled by id hash.

    Rows with a null id or label are dropped, and the result is deduplicated on (text, label).
    """
    valid_labels = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
        .dropna()
        .distinct()
    )
    sampled_labels = materialize(
        valid_labels.orderBy(F.xxhash64("id"), "label").limit(max_examples)
    )
    texts = docs.select(F.col(id_col).alias("id"), "text")
    return lookup(texts, sampled_labels, ["id"]).drop("id").distinct()


def fit_classifier(
    examples: DataFrame,
    text_col: str = "text",
    label_col: str = "label",
    settings: FtrlSettings = FtrlSettings(),
) -> np.ndarray:
    """Fit one weight per hashed feature on the deduplicated ``examples``.

    Any non-zero label is positive, and rows with a null label are dropped. With no examples, all weights are 0.
    The result does not depend on the order or partitioning of the rows.
    """
    spark = examples.sparkSession
    text = as_text(text_col)
    labelled = examples.select(
        text.alias("text"), (F.col(label_col).cast("double") != 0).alias("label")
    ).dropna()
    train_set = materialize(
        labelled.distinct().withColumn("draw", F.xxhash64("text", "label"))
    )
    shard_id = F.pmod("draw", F.lit(max(1, math.ceil(train_set.size / SHARD_BYTES))))
    shards = checkpoint(
        map_groups(
            train_set.frame.withColumn("shard", shard_id),
            ["shard"],
            _SHARD,
            _pack_shard,
        )
    )

    state = np.zeros((2, _FEATURES))
    for epoch in range(settings.epochs if train_set.rows else 0):
        train_fn = partial(
            _train_shards, settings, spark.sparkContext.broadcast(state), epoch
        )
        deltas = map_slices(
            shards, "index int, leader double, squares double", train_fn
        )
        index, *sums = (
            deltas.groupBy("index").sum("leader", "squares").toArrow().columns
        )
        state[:, index.to_numpy()] += (
            np.array([column.to_numpy() for column in sums]) / train_set.rows
        )
    return settings.weights(*state)


def score_texts(
    docs: DataFrame, weights: np.ndarray, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of a positive label. Null text is treated as empty.

    The score depends only on the text, which is never truncated. Empty input produces empty output,
    and an existing ``score`` column is replaced.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)
    return annotate(
        docs,
        as_text(text_col),
        "score double",
        partial(_score_batch, broadcast_weights),
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse feature vectors and their offsets. Values are square roots of relative n-gram frequencies."""
    base_keys = (
        np.arange(len(texts), dtype=np.min_scalar_type(len(texts) << FEATURE_BITS))
        << FEATURE_BITS
    )
    keys, counts, lengths = base_keys[:0], np.zeros(0), np.zeros(len(texts), np.int64)
    for words, in_chunk in Words.in_pieces(texts, _WORD_KINDS, context=1):
        ngrams = (
            words.hashes,
            words.ngrams(2),
            words.ngrams(2, arrays.hash64(_word_shapes(words))),
        )
        # The first 64 indices are reserved for two features of every text: the bias and its log-scale length bucket.
        indices = (
            np.maximum((hashes[in_chunk] >> 64 - FEATURE_BITS).astype(keys.dtype), 64)
            for hashes in ngrams
        )
        keys, counts = _update_counts(
            keys,
            counts,
            (base_keys[words.owners[in_chunk]] + np.stack([*indices])).ravel(),
        )
        lengths += np.bincount(words.owners[in_chunk], minlength=len(texts))
    reserved = np.column_stack(
        [base_keys, base_keys + 1 + np.frexp(lengths)[1].astype(keys.dtype)]
    ).ravel()
    positions = np.searchsorted(keys, reserved)
    keys, counts = np.insert(keys, positions, reserved), np.insert(
        counts, positions, np.maximum(lengths, 1).repeat(2)
    )
    offsets = np.append(np.searchsorted(keys, base_keys), len(keys))
    features = np.empty(len(keys), _FEATURE)
    features["index"] = keys & _FEATURES - 1
    features["value"] = np.sqrt(
        counts / np.repeat(np.maximum(lengths, 1), np.diff(offsets))
    )
    return features, offsets


def _update_counts(
    keys: np.ndarray, counts: np.ndarray, new_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the occurrences in ``new_keys`` into the sorted, distinct ``keys`` and their ``counts``."""
    new_keys = np.sort(new_keys)
    starts, new_counts = arrays.find_runs(new_keys)
    if not len(keys):
        return new_keys[starts], new_counts
    keys, inverse = np.unique(np.append(keys, new_keys[starts]), return_inverse=True)
    return keys, np.bincount(inverse, np.append(counts, new_counts))


def _word_shapes(words: Words) -> np.ndarray:
    """Encode each word's first and last byte classes, length bucket, and whether it repeats the previous word."""
    first_class = arrays.translate(words.original[words.starts], _SHAPES)
    last_class = arrays.translate(
        words.original[words.starts + words.lengths - 1], _SHAPES
    )
    is_repeat = np.zeros(len(first_class), bool)
    is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.remaining[:-1] > 1)
    length_bucket = (words.lengths > 1).astype(np.int64) + (words.lengths > 20)
    return (
        first_class
        | last_class << 3
        | is_repeat.view(np.uint8) << 6
        | length_bucket << 7
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _pack_shard(examples: pa.Table) -> list:
    """Pack a shard's labels and sparse vectors into a single row to avoid a shuffle in each epoch."""
    examples = examples.sort_by("draw")
    features, offsets = zip(
        *map(_extract_features, slice_batches(examples["text"].chunks))
    )
    sizes = np.concatenate(list(map(np.diff, offsets)))
    features = np.concatenate(features)
    return [
        [examples["label"].to_numpy()],
        [sizes],
        arrays.to_binary_array(features, np.array([0, len(features)])),
    ]


def _train_shards(
    settings: FtrlSettings,
    start: Broadcast,
    epoch: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    for batch in batches:
        for shard in batch.to_pylist():
            vectors = np.split(
                np.frombuffer(shard["features"], _FEATURE),
                np.cumsum(shard["sizes"])[:-1],
            )
            yield _train(settings, start.value, epoch, vectors, shard["labels"])


def _train(
    settings: FtrlSettings,
    start: np.ndarray,
    epoch: int,
    vectors: list[np.ndarray],
    labels: list[bool],
) -> list:
    """Run per-example FTRL updates and return the state delta, weighted by the number of examples."""
    grad_sum, grad_sq_sum = state = start.copy()
    shuffle = np.random.default_rng(epoch).permutation
    for _ in range(settings.passes):
        for example in shuffle(len(labels)):
            index = vectors[example]["index"].astype(np.intp)
            values = vectors[example]["value"].astype(np.float64)
            old_sum = grad_sum[index]
            old_sq_sum = grad_sq_sum[index]
            weights = settings.weights(old_sum, old_sq_sum)
            grad = (_sigmoid(weights @ values) - labels[example]) * values
            grad_sq_sum[index] = new_sq_sum = old_sq_sum + grad**2
            grad_sum[index] = (
                old_sum
                + grad
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / settings.alpha * weights
            )
    delta = (state - start) * len(labels)
    updated_indices = np.flatnonzero(delta.any(axis=0))
    return [updated_indices, *delta[:, updated_indices]]


def _score_batch(weights: Broadcast, texts: pa.Array) -> list:
    features, offsets = _extract_features(texts)
    return [
        _sigmoid(
            np.add.reduceat(
                weights.value[features["index"]] * features["value"], offsets[:-1]
            )
        )
    ]
