"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A text is represented by the mean embedding of its words' hashed character n-grams and classified by a linear
softmax. A misspelt word unseen in training still shares most of its n-grams with the correct spelling. Each bag is
smoothed with zero vectors; otherwise one n-gram shared with an insult could determine the score of a short text.

The embeddings and softmax are trained jointly on a sample of bounded size. Scoring covers every text in full and
needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsky.llm.frames import DOCUMENT_KEY, document_key, text_or_empty
from fairsky.llm.tasks import distribute_package, split_row_ranges
from fairsky.llm.words import normalize_texts
from fairsky.operators.partitioning import repartition_small_scan
from fairsky.session import checkpointed

TOXICITY_THRESHOLD = 0.7

_SHORTEST_GRAM, _LONGEST_GRAM = 3, 6
# Number of zero vectors added to each bag, roughly the n-gram count of thirty words.
_SMOOTHING_NGRAMS = 500
_HASH_FACTOR = np.uint32(0x9E3779B1)
_BATCH_BYTES = 1 << 18
_CLASS_FRACTIONS = (0.75, 0.25)


class NgramBag(NamedTuple):
    """A text's distinct n-gram buckets. `weights * scale` gives each bucket's weight in the mean embedding."""

    buckets: np.ndarray
    weights: np.ndarray
    scale: np.float32


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, training sample limits and training schedule.

    Clean documents may use three quarters of `max_documents` and of `max_text_bytes`, and toxic ones the rest. They
    are sampled by hash and never truncated. Small samples get extra epochs, for about `min_updates` steps in total.
    """

    max_documents: int = 12_000
    max_text_bytes: int = 24_000_000
    bucket_bits: int = 20
    dimensions: int = 8
    epochs: int = 4
    min_updates: int = 6_000
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """One embedding per hash bucket, and the weights and biases of a softmax over (clean, toxic)."""

    embeddings: np.ndarray
    softmax_weights: np.ndarray
    biases: np.ndarray

    def score_column(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a text is toxic, or 0 if it is null or has no words.

        The logits are linear in the mean embedding, so each embedding's contribution is precomputed. Only one
        value per bucket is broadcast, regardless of corpus size.
        """
        distribute_package(spark)
        margins_bc = spark.sparkContext.broadcast(
            self.embeddings @ np.diff(self.softmax_weights)[:, 0]
        )
        bias = float(np.diff(self.biases)[0])

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = (
                texts[start:stop].to_pylist()
                for start, stop in split_row_ranges(texts, _BATCH_BYTES)
            )
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            _score_texts(chunk, margins_bc.value, bias)
                            for chunk in chunks
                        ),
                    ]
                )
            )

        return toxicity(text)


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train a classifier on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Other labels, null ids and texts without words are excluded. Rows are deduplicated, and an id with both labels
    is treated as toxic. Without examples of both classes, the model gives every text the same score.
    """
    bags, targets = _build_ngram_bags(
        _collect_training_sample(docs, labels, config), config.bucket_bits
    )
    pa.default_memory_pool().release_unused()
    return _fit(bags, targets, config)


def score_documents(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return doc_id and score for every row, including duplicates and null ids. Other columns are ignored."""
    texts = repartition_small_scan(docs.select("doc_id", "text"))
    return texts.select(
        "doc_id", model.score_column(docs.sparkSession, F.col("text")).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter `docs` to rows scoring below `threshold`, preserving all columns. Null and empty texts are kept."""
    return docs.filter(model.score_column(docs.sparkSession, F.col("text")) < threshold)


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample using only keys and sizes, then fetch the texts with a broadcast join on the sampled keys."""
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    doc_sizes = docs.select(
        "doc_id", *document_key(), F.octet_length(text_or_empty()).alias("n_bytes")
    ).distinct()
    labelled = checkpointed(doc_sizes.join(valid_labels, "doc_id").drop("doc_id"))
    class_samples = []
    for label, fraction in enumerate(_CLASS_FRACTIONS):
        byte_budget = int(fraction * config.max_text_bytes)
        candidates = labelled.filter(
            (F.col("toxic") == label) & (F.col("n_bytes") <= byte_budget)
        )
        sample = (
            candidates.orderBy(F.xxhash64(*DOCUMENT_KEY))
            .limit(int(fraction * config.max_documents))
            .toArrow()
        )
        class_samples.append(
            sample.filter(
                np.cumsum(sample["n_bytes"].to_numpy(), dtype=np.int64) <= byte_budget
            )
        )
    sampled_keys = docs.sparkSession.createDataFrame(pa.concat_tables(class_samples))
    return (
        docs.select(*document_key(), "text")
        .join(F.broadcast(sampled_keys), DOCUMENT_KEY)
        .distinct()
        .toArrow()
    )


def _build_ngram_bags(
    sample: pa.Table, bucket_bits: int
) -> tuple[list[NgramBag], np.ndarray]:
    """Return the n-gram bag and label of each text that has words, sorted by document key for determinism.

    All bags are views into two large arrays, so their memory is released to the OS as soon as training ends.
    """
    capacity = (_LONGEST_GRAM - _SHORTEST_GRAM + 1) * sum(sample["n_bytes"].to_pylist())
    all_buckets = np.empty(capacity, np.uint32)
    all_weights = np.empty(capacity, np.float16)
    bags, targets, offset = [], [], 0
    for row in np.lexsort([sample[name].to_numpy() for name in reversed(DOCUMENT_KEY)]):
        ngrams = _hash_subwords(
            normalize_texts([sample["text"][row].as_py()]).codes, bucket_bits
        )
        buckets, counts = np.unique(
            np.concatenate([hashes[in_word] for hashes, in_word in ngrams]),
            return_counts=True,
        )
        if len(buckets):
            bag_slice = slice(offset, offset + len(buckets))
            offset = offset + len(buckets)
            all_buckets[bag_slice], all_weights[bag_slice] = (
                buckets,
                counts / counts.max(),
            )
            scale = np.float32(counts.max() / (counts.sum() + _SMOOTHING_NGRAMS))
            bags.append(NgramBag(all_buckets[bag_slice], all_weights[bag_slice], scale))
            targets.append(sample["toxic"][row].as_py())
    return bags, np.array(targets, int)


def _hash_subwords(
    codes: np.ndarray, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash bucket at every position and a mask of n-grams within a single word.

    The separators around a word count as its first and last characters.
    """
    hashes = codes + np.uint32(1)
    in_word = np.ones(len(codes) - 1, bool)
    for length in range(2, _LONGEST_GRAM + 1):
        hashes = hashes[:-1] * _HASH_FACTOR
        hashes = (hashes ^ (hashes >> 15)) + codes[length - 1 :]
        if length >= _SHORTEST_GRAM:
            in_word = in_word[:-1] & (codes[length - 2 : -1] != 0)
            yield (hashes * _HASH_FACTOR) >> (32 - bucket_bits), in_word


def _score_texts(
    texts: Sequence[str | None], margins: np.ndarray, bias: float
) -> np.ndarray:
    normalized = normalize_texts(texts)
    sums, counts = np.zeros(len(normalized.codes), np.float32), np.zeros(
        len(normalized.codes), np.uint8
    )
    for buckets, in_word in _hash_subwords(
        normalized.codes, len(margins).bit_length() - 1
    ):
        sums[: len(in_word)] += margins.take(buckets) * in_word
        counts[: len(in_word)] += in_word
    sums, counts = (
        np.add.reduceat(values, normalized.text_starts[:-1], dtype=float)
        for values in (sums, counts)
    )
    return np.where(
        counts > 0, _sigmoid(sums / (counts + _SMOOTHING_NGRAMS) + bias), 0.0
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    """Return the two-class softmax probability for logits that differ by `margin`."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _fit(
    bags: list[NgramBag], targets: np.ndarray, config: TrainingConfig
) -> SubwordClassifier:
    """Minimize cross-entropy loss with Adagrad, one document at a time."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    weights = rng.normal(0, 0.5, (config.dimensions, 2)).astype(np.float32)
    biases = np.log1p(np.bincount(targets, minlength=2)).astype(np.float32)
    if not biases.all():
        return SubwordClassifier(embeddings, weights, biases)

    rates = _compute_learning_rates(bags, targets, len(embeddings))
    embedding_accum = np.full_like(rates, 1e-12)
    weight_accum = np.full_like(weights, 1e-3)
    bias_accum = 1e-3
    epochs = max(config.epochs, config.min_updates // len(bags))
    for example in np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)]):
        buckets, relative_counts, scale = bags[example]
        bag_weights = relative_counts.astype(np.float32) * scale
        bag_embeddings = embeddings.take(buckets, axis=0)
        mean = bag_weights @ bag_embeddings
        error = _sigmoid(np.diff(mean @ weights + biases)[0]) - int(targets[example])
        if abs(error) < 1e-3:
            continue
        logit_grad = np.array([-error, error], np.float32)
        mean_grad = weights @ logit_grad
        weight_grad = np.outer(mean, logit_grad)
        embedding_accum[buckets] += bag_weights**2 * (mean_grad @ mean_grad)
        weight_accum += weight_grad**2
        bias_accum += error**2
        embeddings[buckets] = bag_embeddings - np.outer(
            rates[buckets] * bag_weights / np.sqrt(embedding_accum[buckets]), mean_grad
        )
        weights -= 0.1 * weight_grad / np.sqrt(weight_accum)
        biases -= 0.5 * logit_grad / np.sqrt(bias_accum)
    return SubwordClassifier(embeddings, weights, biases)


def _compute_learning_rates(
    bags: list[NgramBag], targets: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return per-bucket learning rates, higher for n-grams that are more clearly specific to toxic documents.

    A few insults contribute little to a long text's mean embedding. With a uniform learning rate, the model would
    overfit to the harmless words around them instead.
    """
    doc_counts = np.zeros((2, n_buckets), np.float32)
    for bag, target in zip(bags, targets):
        doc_counts[target, bag.buckets] += 1
    prior = doc_counts[1].sum() / doc_counts.sum()
    pseudocount = 4
    toxic_fraction = (doc_counts[1] + pseudocount * prior) / (
        doc_counts.sum(axis=0) + pseudocount
    )
    return 1000 * (np.maximum(toxic_fraction - prior, 0) / (1 - prior)) ** 4
