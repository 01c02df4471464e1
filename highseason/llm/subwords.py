"""A linear softmax classifier over averaged hashed word and subword embeddings (fastText; Joulin et al. 2017).

The model is trained on a bounded sample of labelled texts, then scores any number of full texts without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from highseason.llm.rows import pack_row, unpack_row, with_labels
from highseason.llm.words import (
    Words,
    iter_chunks,
    hash_words,
    chunked_udf,
    lengths_to_offsets,
    mix64,
)
from highseason.sources.staging import workspace

_BUCKET_BITS = 21
_NUM_BUCKETS = 1 << _BUCKET_BITS
# With this many buckets, some reach this chi-squared statistic against the label by chance.
_SIGNIFICANCE_THRESHOLD = 2 * np.log(_NUM_BUCKETS)
# Feature extraction uses on the order of a hundred times the input size in memory.
_TRAINING_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class FeatureConfig:
    """Feature extraction settings. Every feature is hashed into one of about two million buckets.

    Attributes:
        alphabet, lower: Tokenization settings; see `words.Words`. Each word is a feature.
        gram_lengths: Lengths of the character n-grams taken from each word, including start and end markers.
        word_pairs: Whether to include word bigrams. A word that repeats the previous one counts
            only as that bigram, and all such bigrams share a bucket.
        padding: Number of zero vectors added to each mean, to avoid overconfident scores on very short texts.
    """

    alphabet: bytes
    lower: bool
    gram_lengths: range
    word_pairs: bool
    padding: int


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    Attributes:
        max_texts, max_bytes: Maximum number and total size of training texts per label.
            Texts are sampled by hash, deduplicated and never truncated. Any text larger than
            a quarter of `max_bytes` is skipped.
        max_features: Number of features that get an embedding, selected by strongest association with the label.
        steps: Number of gradient descent steps. Each uses `batch` texts per label, so scores
            are unaffected by class imbalance.
    """

    max_texts: int = 2500
    max_bytes: int = 6 << 20
    max_features: int = 2000
    dimensions: int = 8
    steps: int = 1500
    batch: int = 16
    rate: float = 0.3
    decay: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class Model:
    """A trained classifier. `vectors` has one row per entry in `buckets`; all other buckets have zero embeddings."""

    features: FeatureConfig
    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def classify(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Add `score` (the probability of label 1) and `predicted`. Null or blank text is scored by the bias alone."""
        scored = pack_row(
            docs, chunked_udf(self.probabilities, pa.float64())("text").alias("score")
        )
        return unpack_row(
            scored,
            score=col("score"),
            predicted=(col("score") >= threshold).cast("int"),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        # The logits are linear in the mean, so each embedding can be reduced to a log-odds weight up front.
        weights = np.zeros(_NUM_BUCKETS, np.float32)
        weights[self.buckets] = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        bags = _FeatureBags(texts, self.features)
        log_odds = bags.sums(weights) / bags.sizes + self.bias[1] - self.bias[0]
        return np.exp(-np.logaddexp(0, -log_odds))


def train(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureConfig,
    training: TrainingConfig = TrainingConfig(),
) -> Model:
    """Train a classifier on the `text` of documents whose `doc_id` has a `label` of 0 or 1.

    Null and empty texts are ignored. If either class is missing, the model gives every text the
    score (positives + 1) / (texts + 2), which is 0.5 if there are no labels at all.
    """
    return _fit(*_sample_training_data(docs, labels, training), features, training)


def _fit(
    texts: pa.Array,
    is_positive: np.ndarray,
    features: FeatureConfig,
    training: TrainingConfig,
) -> Model:
    if is_positive.all() or not is_positive.any():
        bias = np.log([(~is_positive).sum() + 1, is_positive.sum() + 1])
        return Model(features, np.arange(0), np.zeros((0, 1)), np.zeros((1, 2)), bias)
    buckets, confidence, effect_size = _select_discriminative_buckets(
        texts, is_positive, features, training.max_features
    )
    feature_matrix = _build_feature_matrix(texts, features, buckets)
    scales = _compute_learning_rates(feature_matrix, confidence, effect_size)
    feature_matrix *= scales
    vectors, output, bias = _run_sgd(feature_matrix, is_positive, training)
    return Model(features, buckets, scales[:, None] * vectors, output, bias)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Collect a training sample. Select on ids, hashes and sizes first, so only the sampled texts are shuffled."""
    texts = docs.select(
        "doc_id",
        xxhash64("text").alias("draw"),
        octet_length("text").alias("bytes"),
        "text",
    )
    with workspace(docs.sparkSession) as stage:
        labelled = stage(
            with_labels(texts.drop("text").filter("bytes > 0"), labels, stage)
            .drop("doc_id")
            .distinct()
        )
        per_label = [
            labelled.filter(col("label") == label)
            .orderBy("draw")
            .limit(training.max_texts)
            for label in (0, 1)
        ]
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("label").orderBy("draw")
        )
        eligible = (
            per_label[0]
            .union(per_label[1])
            .filter(col("bytes") <= training.max_bytes // 4)
        )
        selected = (
            eligible.withColumn("so_far", cumulative_bytes)
            .filter(col("so_far") <= training.max_bytes)
            .select("draw", "label")
        )
        sample = (
            texts.select("draw", "text")
            .join(broadcast(selected), "draw")
            .dropDuplicates(["draw", "label"])
        )
        sample = sample.toArrow().sort_by(
            [("draw", "ascending"), ("label", "ascending")]
        )
    return sample["text"].combine_chunks(), sample["label"].to_numpy() == 1


def _select_discriminative_buckets(
    texts: pa.Array, is_positive: np.ndarray, features: FeatureConfig, limit: int
) -> tuple[np.ndarray, ...]:
    """Select the buckets whose relative frequency differs most between the labels.

    Returns the buckets, a confidence from 0 to 1 that each difference is not due to chance, and the effect sizes.
    """
    centered_labels = is_positive - is_positive.mean()
    sums, squares, products = np.zeros((3, _NUM_BUCKETS))
    for text_idx, buckets, frequencies in _iter_sparse_entries(
        texts, features, np.ones(_NUM_BUCKETS, bool)
    ):
        np.add.at(sums, buckets, np.sqrt(frequencies))
        np.add.at(squares, buckets, frequencies)
        np.add.at(products, buckets, np.sqrt(frequencies) * centered_labels[text_idx])
    observed = np.flatnonzero(squares)
    chi_squared = (
        products[observed] ** 2
        / np.maximum(squares[observed] - sums[observed] ** 2 / len(texts), 1e-12)
        / is_positive.var()
    )
    confidence = chi_squared**4 / (chi_squared**4 + _SIGNIFICANCE_THRESHOLD**4)
    effect_size = confidence * products[observed] ** 2
    top_idx = np.argsort(-effect_size, kind="stable")[:limit]
    return observed[top_idx], confidence[top_idx], effect_size[top_idx]


def _build_feature_matrix(
    texts: pa.Array, features: FeatureConfig, selected_buckets: np.ndarray
) -> np.ndarray:
    """Build a relative frequency matrix with one row per text and one column per selected bucket."""
    column_idx = np.full(_NUM_BUCKETS, -1, np.int32)
    matrix = np.zeros((len(texts), len(selected_buckets)), np.float32)
    column_idx[selected_buckets] = np.arange(len(selected_buckets))
    for text_idx, buckets, frequencies in _iter_sparse_entries(
        texts, features, column_idx >= 0
    ):
        matrix[text_idx, column_idx[buckets]] = frequencies
    return matrix


def _iter_sparse_entries(
    texts: pa.Array, features: FeatureConfig, bucket_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    for chunk in iter_chunks(texts, size=_TRAINING_CHUNK_BYTES):
        text_idx, buckets, frequencies = _FeatureBags(texts[chunk], features).shares(
            bucket_mask
        )
        yield chunk.start + text_idx, buckets, frequencies


def _compute_learning_rates(
    feature_matrix: np.ndarray, confidence: np.ndarray, effect_size: np.ndarray
) -> np.ndarray:
    """Compute the per-feature scale that sets each embedding's effective learning rate.

    Rare features contribute little to the mean and need larger steps. Weak or low-confidence features get
    smaller steps, and correlated features, such as the n-grams of one word, share a step.
    """
    normalized = np.sqrt(feature_matrix[:: len(feature_matrix) // 1000 + 1])
    normalized -= normalized.mean(axis=0)
    normalized /= np.maximum(np.linalg.norm(normalized, axis=0), 1e-9)
    redundancy = np.maximum(
        (normalized.T @ normalized) ** 2 @ confidence.astype(np.float32) ** 2, 1
    )
    mean_square = np.einsum("ij,ij->j", feature_matrix, feature_matrix) / len(
        feature_matrix
    )
    weight = 9 * confidence * (effect_size / effect_size.max(initial=1e-30)) ** 0.25
    return (weight / np.sqrt(mean_square * redundancy)).astype(np.float32)


def _run_sgd(
    inputs: np.ndarray, is_positive: np.ndarray, training: TrainingConfig
) -> list[np.ndarray]:
    """Jointly fit the embeddings, output layer and bias by stochastic gradient descent on the cross-entropy loss."""
    rng = np.random.default_rng(training.seed)
    vectors = np.zeros((inputs.shape[1], training.dimensions), np.float32)
    bias = np.zeros(2, np.float32)
    output = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, 2)
    ).astype(np.float32)
    batches = [
        rng.choice(
            np.flatnonzero(is_positive == label), (training.steps, training.batch)
        )
        for label in (0, 1)
    ]
    targets = np.eye(2, dtype=np.float32).repeat(training.batch, axis=0)
    for step, batch_idx in enumerate(np.hstack(batches)):
        means = (batch := inputs[batch_idx]) @ vectors
        logits = means @ output + bias
        grad_logits = (
            np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
            - targets
        ) / len(batch_idx)
        grad_vectors = batch.T @ (grad_logits @ output.T) + training.decay * vectors
        grad_output = means.T @ grad_logits + training.decay * output
        grad_norm = np.hypot(np.linalg.norm(grad_vectors), np.linalg.norm(grad_output))
        learning_rate = training.rate * (1 - step / training.steps) / max(1, grad_norm)
        vectors -= learning_rate * grad_vectors
        output -= learning_rate * grad_output
        bias -= learning_rate * grad_logits.sum(axis=0)
    return [vectors, output, bias]


class _FeatureBags:
    """Bags of hashed features for a batch of texts. Word features are computed once per distinct word."""

    def __init__(self, texts: pa.Array, features: FeatureConfig):
        self._words = words = Words(texts, features.alphabet, features.lower)
        word_ids, vocabulary = words.encoded()
        word_hashes = hash_words(vocabulary)
        vocab_idx, hashes = zip(
            (np.arange(len(word_hashes)), word_hashes),
            *_character_ngrams(vocabulary, features.gram_lengths),
        )
        self._part_of = np.concatenate(vocab_idx)
        self._parts = _hash_to_bucket(np.concatenate(hashes))
        self._part_counts = np.bincount(self._part_of)

        starts = words.window_starts(2) if features.word_pairs else np.arange(0)
        self._pair_of = words.owner[starts]
        self._pairs = _hash_to_bucket(
            word_hashes[word_ids[starts]] - word_hashes[word_ids[starts + 1]]
        )
        repeats = starts[word_ids[starts] == word_ids[starts + 1]] + 1
        self._codes = np.delete(word_ids, repeats)
        self._owner = np.delete(words.owner, repeats)
        self.sizes = self._per_text(self._part_counts, None) + features.padding

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-bucket `weights` over each text's features."""
        return self._per_text(
            np.bincount(self._part_of, weights[self._parts]), weights[self._pairs]
        )

    def shares(
        self, bucket_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (text index, bucket, relative frequency) arrays for the buckets selected by `bucket_mask`."""
        vocab_idx, word_buckets = (
            values[bucket_mask[self._parts]] for values in (self._part_of, self._parts)
        )
        bigram_text_idx, bigram_buckets = (
            values[bucket_mask[self._pairs]] for values in (self._pair_of, self._pairs)
        )
        offsets = lengths_to_offsets(
            np.bincount(vocab_idx, minlength=len(self._part_counts))
        )
        buckets_by_word = pa.LargeListArray.from_arrays(
            offsets, word_buckets[np.argsort(vocab_idx, kind="stable")]
        )

        text_word_keys, counts = np.unique(
            self._owner << 32 | self._codes, return_counts=True
        )
        bucket_lists = buckets_by_word.take(text_word_keys & 0xFFFFFFFF)
        parent_idx = bucket_lists.value_parent_indices().to_numpy()
        keys = (
            np.r_[text_word_keys[parent_idx] >> 32, bigram_text_idx] << _BUCKET_BITS
            | np.r_[bucket_lists.flatten().to_numpy(), bigram_buckets]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        text_idx, buckets = np.divmod(keys, _NUM_BUCKETS)
        return (
            text_idx,
            buckets,
            np.bincount(
                inverse, np.r_[counts[parent_idx], np.ones(len(bigram_buckets))]
            )
            / self.sizes[text_idx],
        )

    def _per_text(
        self, word_values: np.ndarray, bigram_values: np.ndarray | None
    ) -> np.ndarray:
        words = self._words
        return words.per_text(self._owner, word_values[self._codes]) + words.per_text(
            self._pair_of, bigram_values
        )


def _character_ngrams(
    vocabulary: pa.Array, lengths: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (vocabulary indices, n-gram hashes) for each length of 2 or more. Spaces mark word boundaries."""
    joined = b" ".join([b"", *vocabulary.to_numpy(zero_copy_only=False), b""]).decode(
        errors="replace"
    )
    hashes = characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    vocab_idx = np.cumsum(characters == ord(" ")) - 1
    for length in range(2, lengths.stop):
        hashes = mix64(hashes[:-1]) + characters[length - 1 :]
        if length in lengths:
            valid_starts = np.flatnonzero(
                vocab_idx[: len(hashes)] == vocab_idx[length - 2 :][: len(hashes)]
            )
            yield vocab_idx[valid_starts], hashes[valid_starts]


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_NUM_BUCKETS - 1)).view(np.int64)
