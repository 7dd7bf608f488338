"""Toxicity scores from FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

The learner is from McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). It uses
per-feature learning rates, and L1 regularization keeps all but a few weights at exactly zero.

During training, each feature is scaled by its log-count ratio between toxic and non-toxic texts
(Wang and Manning, 2012). Discriminative features then exceed the L1 threshold first, which matters
when labels are scarce.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, make_valid_utf8, pmod

from tillhouse.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    run_offsets,
    text_slices,
)
from tillhouse.llm.rows import bounded_sample, deterministic_random
from tillhouse.llm.words import Words, mix
from tillhouse.session import defaults
from tillhouse.storage.scratch import SHUFFLE_CLEANUP_SETTINGS, temporary_tables

# Lookup table of word bytes: ASCII letters and digits, and all non-ASCII bytes.
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# Every text has this feature, whose weight is the intercept.
INTERCEPT_INDEX = 0

# Smoothing pseudo-count for each feature's log-count ratio, spread evenly over all texts.
PRIOR_COUNT = 20

# Shard results are summed on the executors, partitioned into this many feature ranges.
REDUCE_BLOCKS = 64


class SparseRows(NamedTuple):
    """CSR matrix: text `t` has features `indices[bounds[t]:bounds[t + 1]]` and their `values`."""

    indices: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class FeatureHasher:
    """Extracts hashed features from texts.

    The features are lowercased words, their stems (the first `stem_bytes`), which generalize to
    unseen word forms, and word pairs separated by at most `max_skip` words.
    A feature that occurs n times has the value 1 + ln n.
    """

    bits: int = 20
    stem_bytes: tuple[int, ...] = (4, 6)
    max_skip: int = 1

    def of(self, texts: pa.Array) -> SparseRows:
        words = Words.of(pc.utf8_lower(texts), IS_WORD_BYTE)
        hashes = words.hashes()
        doc_idx = np.repeat(np.arange(len(texts)), words.counts)
        features = [(doc_idx, hashes)]
        for size in self.stem_bytes:
            has_stem = words.ends - words.starts >= size
            features.append((doc_idx[has_stem], mix(words.hashes(size)[has_stem])))
        for distance in range(1, self.max_skip + 2):
            same_doc = doc_idx[:-distance] == doc_idx[distance:]
            pairs = mix(
                hashes[:-distance] * np.uint64(2 * distance + 1) + hashes[distance:]
            )
            features.append((doc_idx[distance:][same_doc], pairs[same_doc]))
        prefixes = np.arange(len(texts) + 1) << self.bits
        shift = np.uint64(64 - self.bits)
        keys = [
            prefixes[idx] | (values >> shift).view(np.int64) for idx, values in features
        ]
        keys = np.sort(np.concatenate([prefixes[:-1] | INTERCEPT_INDEX, *keys]))
        offsets = run_offsets(keys)
        keys = keys[offsets[:-1]]
        values = 1 + np.log(np.diff(offsets), dtype=np.float32)
        return SparseRows(
            keys & (2**self.bits - 1), values, np.searchsorted(keys, prefixes)
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal, with per-feature learning rate alpha / (beta + sqrt(sum(gradient**2)))."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the (z, n) state of one example's features in place."""
        z, n = state[features].T
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        state[features] = np.column_stack(
            [z + gradient - sigma * weights, n + gradient**2]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model, stored as the nonzero weights and their feature indices."""

    features: FeatureHasher
    indices: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the doc_id and a `score` from 0 to 1 for each (doc_id, text) row.

        Null or empty text scores like a text with no known words, and long texts are not truncated.
        Duplicate rows and null ids pass through, other columns are ignored, and empty input
        produces an empty result.
        """
        features = self.features
        weights_bc = docs.sparkSession.sparkContext.broadcast(
            (self.indices, self.weights)
        )

        def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            weights = np.zeros(2**features.bits, np.float32)
            weights.put(*weights_bc.value)
            for batch in text_slices(batches):
                indices, values, offsets = features.of(batch["text"])
                margins = np.add.reduceat(
                    weights[indices] * values, offsets[:-1], dtype=np.float64
                )
                yield {"doc_id": batch["doc_id"], "score": _sigmoid(margins)}

        return map_batches(
            _select_utf8_texts(docs), score_batches, "doc_id long, score double"
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureHasher = FeatureHasher(),
    learner: Ftrl = Ftrl(),
    max_examples: int = 30_000,
    examples_per_shard: int = 5_000,
    epochs: int = 4,
) -> ToxicityModel:
    """Train a model on (doc_id, text) and at most `max_examples` sampled rows of (doc_id, toxic).

    In each epoch, every shard of the sample trains from the broadcast state in its own task, and
    the shards' updates are averaged. The state has one row per feature, so its size is bounded.
    Null labels and ids are skipped. With no training examples, every text scores 0.5.
    """
    spark = docs.sparkSession
    labeled = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    state = np.zeros((2**features.bits, 2), np.float32)
    with temporary_tables(spark) as store:
        sample = store(
            bounded_sample(labeled.distinct(), max_examples, "doc_id", "toxic")
        )
        n_shards = sample.count() // examples_per_shard or 1
        examples = store(
            _select_utf8_texts(docs)
            .join(broadcast(sample), "doc_id")
            .withColumn("shard", pmod(F.hash("doc_id"), n_shards))
        )
        if examples.isEmpty():
            return ToxicityModel(features, np.zeros(0, int), np.zeros(0, np.float32))

        def shuffle(epoch: int) -> DataFrame:
            sort_key = deterministic_random("doc_id", "toxic", "text", lit(epoch))
            return examples.repartitionById(n_shards, "shard").sortWithinPartitions(
                sort_key
            )

        scales = _log_count_ratios(
            _sum_over_partitions(shuffle(0), partial(_class_counts, features))
        )
        for epoch in range(epochs):
            state_bc = spark.sparkContext.broadcast((state, scales))
            train_fn = partial(_train_shard, features, learner, state_bc)
            state += _sum_over_partitions(shuffle(epoch), train_fn) / n_shards
            state_bc.destroy()
    weights = learner.weights(*state.T) * scales
    return ToxicityModel(features, np.flatnonzero(weights), weights[weights != 0])


def _select_utf8_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", make_valid_utf8("text").alias("text"))


def _iter_examples(
    features: FeatureHasher, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the feature indices, feature values and label of each row."""
    for batch in text_slices(batches):
        indices, values, offsets = features.of(batch["text"])
        for (start, stop), label in zip(pairwise(offsets), batch["toxic"].to_pylist()):
            yield indices[start:stop], values[start:stop], int(label)


def _class_counts(
    features: FeatureHasher, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    """Sum each feature's values per class (non-toxic, toxic)."""
    counts = np.zeros((2**features.bits, 2), np.float32)
    for indices, values, label in _iter_examples(features, batches):
        counts[indices, label] += values
    return counts


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return absolute log-count ratios per feature. The intercept gets the maximum, at least 1."""
    class_priors = (counts.sum(axis=0, dtype=np.float64) + 1) / (
        counts.sum(dtype=np.float64) + 2
    )
    non_toxic, toxic = (counts / class_priors + PRIOR_COUNT).T
    ratios = np.abs(np.log(toxic / non_toxic)).astype(np.float32)
    ratios[INTERCEPT_INDEX] = ratios.max(initial=1)
    return ratios


def _train_shard(
    features: FeatureHasher,
    learner: Ftrl,
    common: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> np.ndarray:
    """Run one training pass over a partition and return the state delta."""
    initial_state, scales = common.value
    state = initial_state.copy()
    for indices, values, label in _iter_examples(features, batches):
        learner.learn(state, indices, values * scales[indices], label)
    return state - initial_state


def _sum_over_partitions(
    df: DataFrame, partition_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Apply `partition_fn` to each partition and sum the resulting (n_features, 2) arrays."""

    def emit_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = np.array_split(partition_fn(batches), REDUCE_BLOCKS)
        yield {
            "block": np.arange(len(blocks)),
            "numbers": [block.tobytes() for block in blocks],
        }

    def add(partials: Columns) -> Columns:
        total = sum(
            np.frombuffer(part, np.float32).astype(float)
            for part in partials["numbers"]
        )
        serialized = np.array([total.astype(np.float32).tobytes()], object)
        return {"block": partials["block"][:1], "numbers": serialized}

    schema = "block long, numbers binary"
    with defaults(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        totals = map_groups(
            map_batches(df, emit_blocks, schema), ["block"], add, schema
        ).collect()
    return np.frombuffer(
        b"".join(row.numbers for row in sorted(totals)), np.float32
    ).reshape(-1, 2)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
