"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each
weight has its own learning rate, and L1 regularization leaves most weights at exactly zero. Every
shard of the labelled documents is fitted in its own task and the weights are averaged, so the
model that is broadcast for scoring is a short list of 64-bit feature hashes with their weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.llm.arrays import HashIndex, chain, is_run_start, offsets_to_parent_indices
from onefold.llm.columns import sanitize_text, with_struct_fields
from onefold.llm.tasks import (
    Batches,
    map_groups,
    map_texts,
    assign_shard,
    struct_array,
    text_slices,
)
from onefold.llm.words import LetterWords, extract_letter_words
from onefold.sources.scratch import materialize_with_metric

# Distances between the words of a pair feature: 1 gives bigrams, the others skip-grams.
_PAIR_DISTANCES = (1, 2, 3)

# Word prefixes of these lengths are used as stem features, so that unseen inflections are recognised.
_STEM_LETTERS = (4, 5, 6, 7)

# Cap on a feature's count within one text.
_SATURATION = 4

# Small weights accumulate, so any long enough text would score as toxic. Texts are therefore scored in overlapping
# passages, with this stride in words and a length of twice the stride.
_PASSAGE_STRIDE = 12_500

# Target text size per shard. A training task holds all of its shard's features in memory.
_SHARD_BYTES = 16 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    `max_documents` limits the training sample and `max_weights` the model size. `alpha` and `beta`
    set the learning rates, and `l1` and `l2` the regularization. `dropout` is the fraction of a
    text's features dropped at each step, so that texts with little abuse are still detected.
    """

    max_documents: int = 30_000
    max_weights: int = 1 << 18
    epochs: int = 6
    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.001
    dropout: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their non-zero weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text's highest-scoring passage."""
        passages, first_passage_indices = extract_letter_words(texts).passages(
            _PASSAGE_STRIDE
        )
        passage_indices, features, counts = _count_features(passages, self.features)
        passage_scores = np.bincount(
            passage_indices, self.weights[features] * counts, len(passages.offsets) - 1
        )
        return _sigmoid(
            self.intercept + np.maximum.reduceat(passage_scores, first_passage_indices)
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the full texts of a bounded sample of the documents in `labels` (`doc_id`, `toxic` 0 or 1).

    Null labels, null ids and labels without a document are ignored, and rows are deduplicated. A
    document with conflicting labels is toxic. Without training data, the model scores every text 0.5.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("toxic").cast("int") == 1).alias("toxic"))
    sampled = doc_labels.orderBy(F.xxhash64("doc_id", F.lit(training.seed))).limit(
        training.max_documents
    )
    examples = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled), "doc_id")
        .distinct()
    )
    examples, total_bytes = materialize_with_metric(
        examples, F.sum(F.octet_length("text"))
    )

    num_shards = max(math.ceil((total_bytes or 0) / _SHARD_BYTES), 1)
    sharded = examples.withColumn("shard", assign_shard("doc_id", num_shards))
    schema = "feature long, weight double, examples long"
    fitted = map_groups(
        sharded,
        ["shard"],
        ["doc_id", "text"],
        partial(_fit_shard, training),
        schema,
        num_shards,
    )
    summed = fitted.groupBy("feature").agg(
        F.expr("sum(weight * examples) AS weight"), F.sum("examples").alias("n")
    )

    # The intercept is the row with a null feature. Every shard emits one, so its `n` is the total example count.
    top_weights = (
        summed.orderBy(F.isnotnull("feature"), -F.abs("weight"), "feature")
        .limit(training.max_weights + 1)
        .toArrow()
    )
    features = top_weights["feature"][1:].to_numpy().view(np.uint64)
    mean_weights = (
        top_weights["weight"].to_numpy() / top_weights["n"][0].as_py()
        if len(top_weights)
        else np.zeros(1)
    )
    order = np.argsort(features)
    return ToxicityModel(
        features[order], mean_weights[1:][order], float(mean_weights[0])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `toxicity`, the probability that the text is toxic, and `is_toxic`, whether it is at least `threshold`.

    Texts are not truncated: the score is the maximum over passages of 25,000 words. A null or empty
    text scores the same as one with no known features. Rows are scored independently, with no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        toxicity = broadcast_model.value.probabilities(texts)
        return struct_array(toxicity=toxicity, is_toxic=toxicity >= threshold)

    return with_struct_fields(
        docs,
        map_texts(score, "toxicity double, is_toxic boolean"),
        ["toxicity", "is_toxic"],
    )


class FtrlProximal:
    """Online logistic regression that derives each weight from two accumulators (z and n in the paper)."""

    def __init__(self, size: int, training: TrainingConfig):
        self._training = training
        self._drift = np.zeros(size)
        self._squared_gradients = np.zeros(size)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        training = self._training
        z = self._drift[features]
        denominator = (
            training.beta + np.sqrt(self._squared_gradients[features])
        ) / training.alpha + training.l2
        return -np.sign(z) * np.maximum(np.abs(z) - training.l1, 0) / denominator

    def learn(self, features: np.ndarray, values: np.ndarray, label: bool) -> None:
        """Run one update step on a single example. `features` must not contain duplicates."""
        weights = self.weights(features)
        old_n = self._squared_gradients[features]
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = old_n + gradient**2
        self._drift[features] += (
            gradient
            - (np.sqrt(new_n) - np.sqrt(old_n)) / self._training.alpha * weights
        )
        self._squared_gradients[features] = new_n


def _fit_shard(training: TrainingConfig, shard: pa.RecordBatch) -> Batches:
    labels = shard["toxic"].to_numpy(zero_copy_only=False)
    vocabulary = _find_recurring_features(shard.filter(shard["toxic"]))
    examples = [
        example
        for batch in text_slices([shard])
        for example in _features_by_text(batch["text"], vocabulary)
    ]
    scales = _compute_feature_scales(
        [features for features, _ in examples], labels, len(vocabulary)
    )
    examples = [
        (features[scales[features] > 0], counts[scales[features] > 0])
        for features, counts in examples
    ]

    learner = FtrlProximal(len(vocabulary) + 1, training)
    intercept_index = len(vocabulary)
    rng = np.random.default_rng(training.seed)
    for _ in range(training.epochs):
        for row in rng.permutation(len(examples)):
            features, counts = examples[row]
            values = scales[features] * rng.binomial(counts, 1 - training.dropout)
            learner.learn(
                np.append(features, intercept_index), np.append(values, 1), labels[row]
            )

    weights = learner.weights() * np.append(scales, 1)
    nonzero_indices = np.flatnonzero(weights[:intercept_index])
    yield pa.record_batch(
        {
            "feature": pa.array(
                [*vocabulary[nonzero_indices].view(np.int64), None], pa.int64()
            ),
            "weight": weights[np.append(nonzero_indices, intercept_index)],
            "examples": np.full(len(nonzero_indices) + 1, len(examples)),
        }
    )


def _extract_hashed_features(
    words: LetterWords,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all feature occurrences, one feature type at a time."""
    text_indices = offsets_to_parent_indices(words.offsets)
    hashes = words.spellings.hashes()[words.codes]
    yield text_indices, hashes
    lengths = np.diff(words.spellings.offsets)[words.codes]
    for stem_length in _STEM_LETTERS:
        longer_words = np.flatnonzero(lengths > stem_length)
        yield text_indices[longer_words], chain(words.spellings.hashes(stem_length), 0)[
            words.codes[longer_words]
        ]
    for distance in _PAIR_DISTANCES:
        same_text = text_indices[distance:] == text_indices[:-distance]
        yield text_indices[distance:][same_text], chain(
            hashes[:-distance] + distance, hashes[distance:]
        )[same_text]


def _count_features(
    words: LetterWords, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, `vocabulary` index and capped count of each text's known features, sorted by text."""
    index, keys = HashIndex(vocabulary), []
    for text_indices, hashes in _extract_hashed_features(words):
        found, feature_indices = index.find(hashes)
        keys.append(text_indices[found] << 32 | feature_indices)
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        keys >> 32,
        keys.astype(np.int32),
        np.minimum(counts, _SATURATION).astype(np.int8),
    )


def _features_by_text(
    texts: pa.Array, vocabulary: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    text_indices, features, counts = _count_features(
        extract_letter_words(texts), vocabulary
    )
    split_points = np.searchsorted(text_indices, np.arange(1, len(texts)))
    return zip(np.split(features, split_points), np.split(counts, split_points))


def _find_recurring_features(examples: pa.RecordBatch) -> np.ndarray:
    """Return the sorted hashes of the features that occur in at least two texts."""
    per_text_hashes = []
    for batch in text_slices([examples]):
        for text_indices, hashes in _extract_hashed_features(
            extract_letter_words(batch["text"])
        ):
            order = np.argsort(hashes, kind="stable")
            per_text_hashes.append(
                hashes[order][
                    is_run_start(hashes[order]) | is_run_start(text_indices[order])
                ]
            )
    hashes = np.concatenate(per_text_hashes)
    hashes.sort()
    duplicates = hashes[~is_run_start(hashes)]
    return duplicates[is_run_start(duplicates)]


def _compute_feature_scales(
    examples: list[np.ndarray], labels: np.ndarray, size: int, z_score: float = 2.0
) -> np.ndarray:
    """Return a scale from 0 to 1 per feature: how far the toxic rate of texts containing it exceeds the base rate.

    The rate is the lower bound of the Wilson score interval. Only features positively associated with
    toxicity get a non-zero scale, so harmless text around an insult cannot lower the score.
    """
    toxic, total = np.zeros(size), np.zeros(size)
    for features, label in zip(examples, labels):
        toxic[features] += label
        total[features] += 1
    margin = z_score * np.sqrt(toxic * (total - toxic) / total + z_score**2 / 4)
    lower_bound = (toxic + z_score**2 / 2 - margin) / (total + z_score**2)
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(logit, -700)))
