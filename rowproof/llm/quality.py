"""A quality classifier over learned subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Words,
word bigrams and the character n-grams of each word are hashed to rows of an embedding table. A
document is represented by the mean of its embeddings, and a softmax layer on that mean predicts the
label. Case and punctuation are preserved, since they are strong quality signals.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from rowproof.llm.arrays import (
    from_binary_array,
    from_list_array,
    mix64,
    parent_indices,
    hash_spans,
    rolling_hashes,
)
from rowproof.llm.texts import map_text_chunks

CHARACTER_NGRAMS = (2, 3, 4)
BUCKET_BITS = 18
# Every step updates the output layer but only a few embeddings, so its learning rate is scaled down by this factor.
OUTPUT_LR_SCALE = 0.02
# A word's n-grams are hashed once per chunk, so large chunks save work.
SCORING_CHUNK_BYTES = 2 << 20
ARROW_BAG_TYPE = pa.struct(
    {"buckets": pa.list_(pa.int32()), "shares": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training runs on the driver on at most ``max_examples`` labelled documents, sampled by id hash and
    never truncated. Small samples get extra epochs until ``min_steps`` is reached.
    """

    max_examples: int = 3000
    dimensions: int = 8
    epochs: int = 3
    min_steps: int = 5000
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. A text without words has no features, so only the bias applies."""
        # Averaging and the output layer are both linear, so tasks need only one weight per bucket.
        bucket_weights = self.embeddings @ (self.output[1] - self.output[0])
        bias = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                0.5
                + 0.5
                * np.tanh((HashedFeatures(texts).means(bucket_weights) + bias) / 2)
            )

        return map_text_chunks(predict_proba, "DOUBLE", text, SCORING_CHUNK_BYTES)


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model to the documents for which ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1.

    Other labels and null ids are ignored, duplicate rows count once, and a document with both labels
    yields one example for each. With no training examples, every text scores 0.5.
    """
    sample_key = xxhash64("doc_id", lit(config.seed))
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    ).select("doc_id", "label")
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(sample_key, "label").limit(
        config.max_examples
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("content", xxhash64("text"))
        .dropDuplicates(["doc_id", "label", "content"])
        .orderBy(sample_key, "label", "content")
        .limit(config.max_examples)
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            "bag",
            map_text_chunks(
                _build_feature_bags,
                "STRUCT<buckets: ARRAY<INT>, shares: ARRAY<FLOAT>>",
                "text",
            ),
        )
        .select("doc_id", "content", "label", "bag.*")
    )
    return _fit_sgd(examples.toArrow(), config)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` label. The score depends only on the text."""
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at least ``min_score``. Rows are scored independently, even with null or duplicate ids."""
    return docs.filter(model.score("text") >= min_score)


class HashedFeatures:
    """Hashed features of a batch of texts, stored per distinct word rather than per occurrence."""

    def __init__(self, texts: pa.Array):
        tokens = pc.utf8_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        self.n_texts = len(texts)
        self.text_of = tokens.value_parent_indices().filter(is_word).to_numpy()
        self.word_of = words.indices.to_numpy()

        data, offsets = from_binary_array(words.dictionary)
        word_hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        # (Distinct word index, bucket) arrays, for the whole word and for each n-gram length.
        self.subwords = [
            (np.arange(len(word_hashes)), _hash_to_bucket(word_hashes)),
            *_character_ngrams(words.dictionary),
        ]

        # A bigram is hashed by the difference of its word hashes, so all repeated words ("very very") share
        # one embedding, which generalises to words not seen in training.
        current = word_hashes[self.word_of]
        previous = np.where(
            np.diff(self.text_of, prepend=-1) == 0, np.roll(current, 1), 0
        )
        self.pairs = _hash_to_bucket(mix64(current - previous))

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean bucket value over each text's features."""
        n_words = len(self.subwords[0][0])
        sums = sum(
            np.bincount(words, bucket_values[buckets], n_words)
            for words, buckets in self.subwords
        )
        counts = sum(
            np.bincount(words, minlength=n_words) for words, _ in self.subwords
        )
        totals = np.bincount(
            self.text_of, sums[self.word_of] + bucket_values[self.pairs], self.n_texts
        )
        return totals / np.maximum(
            np.bincount(self.text_of, counts[self.word_of] + 1, self.n_texts), 1
        )

    def bag(self) -> dict[str, np.ndarray]:
        """Return the distinct feature buckets and their relative frequencies."""
        word_counts = np.bincount(self.word_of)
        buckets = np.concatenate(
            [self.pairs, *(buckets for _, buckets in self.subwords)]
        )
        counts = np.concatenate(
            [
                np.ones(len(self.pairs)),
                *(word_counts[words] for words, _ in self.subwords),
            ]
        )
        unique_buckets, inverse = np.unique(buckets, return_inverse=True)
        frequencies = np.bincount(inverse, counts) / max(counts.sum(), 1)
        return {
            "buckets": unique_buckets.astype(np.int32),
            "shares": frequencies.astype(np.float32),
        }


def _character_ngrams(words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the word index and bucket of every n-gram, per n-gram length. Words are padded with a space at each end."""
    data, offsets = from_binary_array(words)
    padded = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" ")).tobytes().decode()
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    word_idx = parent_indices(pc.utf8_length(words).to_numpy() + 2)
    ngrams = []
    for length in CHARACTER_NGRAMS:
        hashes = rolling_hashes(code_points, length)
        start_word = word_idx[: len(hashes)]
        end_word = word_idx[length - 1 :]
        within_word = start_word == end_word
        ngrams.append((start_word[within_word], _hash_to_bucket(hashes[within_word])))
    return ngrams


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - BUCKET_BITS)).view(np.int64)


def _build_feature_bags(texts: pa.Array) -> pa.Array:
    return pa.array(
        [HashedFeatures(texts[row : row + 1]).bag() for row in range(len(texts))],
        ARROW_BAG_TYPE,
    )


def _fit_sgd(examples: pa.Table, config: TrainingConfig) -> QualityModel:
    """Minimise cross-entropy with SGD, one document per step, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embedding_dim = config.dimensions
    embeddings = np.zeros((1 << BUCKET_BITS, embedding_dim), np.float32)
    output = rng.standard_normal((2, embedding_dim), np.float32)
    bias = np.zeros(2, np.float32)
    if not examples.num_rows:
        return QualityModel(embeddings, output, bias)

    (buckets, offsets), (frequencies, _) = from_list_array(
        examples["buckets"]
    ), from_list_array(examples["shares"])
    targets = np.eye(2, dtype=np.float32)[examples["label"].to_numpy().astype(int)]
    sorted_idx = np.lexsort(
        [examples[name].to_numpy() for name in ("content", "label", "doc_id")]
    )
    epochs = max(config.epochs, math.ceil(config.min_steps / len(targets)))
    example_order = np.concatenate([rng.permutation(sorted_idx) for _ in range(epochs)])
    for example_idx, lr in zip(
        example_order,
        np.linspace(config.learning_rate, 0, len(example_order), False).tolist(),
    ):
        feature_slice = slice(offsets[example_idx], offsets[example_idx + 1])
        vectors = embeddings.take(buckets[feature_slice], axis=0)
        mean = frequencies[feature_slice] @ vectors
        logits = output @ mean + bias
        step = lr * (
            targets[example_idx] - np.exp(logits - np.logaddexp.reduce(logits))
        )
        embeddings[buckets[feature_slice]] = (
            vectors + frequencies[feature_slice, None] @ (step @ output)[None]
        )
        output += np.outer(step, mean) * OUTPUT_LR_SCALE
        bias += step * OUTPUT_LR_SCALE
    return QualityModel(embeddings, output, bias)
