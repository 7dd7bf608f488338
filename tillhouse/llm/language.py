"""Language identification using error-correcting output codes over character n-grams.

Each language is assigned a codeword (Dietterich and Bakiri, 1995), and one binary classifier is
trained per bit. Prediction picks the codeword with the lowest loss, weighting each bit by its
accuracy for that language: the loss-weighted decoding of Escalera, Pujol and Radeva (2008).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    row_number,
    substring,
)
from pyspark.sql.types import StructType

from tillhouse.llm.batches import Columns, map_batches, text_bytes, text_slices
from tillhouse.llm.rows import deterministic_random
from tillhouse.storage.scratch import temporary_tables

UNDETERMINED = "und"

# Features are hashed n-grams of these sizes, in UTF-8 bytes.
NGRAM_SIZES = (2, 3, 4)
FEATURE_BITS = 17

# Each byte produces several features, and a slice's features should fit in the CPU cache.
SLICE_BYTES = 32 << 10

MAX_CODE_BITS = 63
EPOCHS = 2
LEARNING_RATE = 2.0

# Classifiers trained in the same task share one copy of the texts and their n-gram counts.
BITS_PER_TASK = 8


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `codewords` and `reliability` have one row per language, `weights` one per bit."""

    languages: Sequence[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def identify(
        self,
        docs: DataFrame,
        min_lead: float = 0.05,
        carried: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Classify each row's `text`, returning the `carried` columns, lang_pred, `score` and `ambiguous`.

        Scores are inversely proportional to the losses and sum to 1. A prediction is ambiguous if
        the top two scores differ by less than `min_lead`. Ties go to the first language in order.

        Texts that are null or contain no letters are labeled `und`, with score 0 and `ambiguous`
        set, as are all texts if the model has no languages. Long texts are not truncated. Duplicate
        rows and null ids pass through, other columns are ignored, and empty input returns an empty
        result.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        names = np.array([*self.languages, UNDETERMINED], object)
        decode = partial(_score_languages, self.codewords, self.reliability)

        def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            for rows in text_slices(batches, SLICE_BYTES):
                features, bounds = _extract_ngram_features(rows["text"])
                margins = np.zeros((len(rows), len(broadcast_weights.value)))
                for bit, weights in enumerate(broadcast_weights.value):
                    margins[:, bit] = np.add.reduceat(
                        weights.take(features), bounds[:-1]
                    )
                scores = np.pad(
                    decode(margins / np.diff(bounds)[:, None]), [(0, 0), (0, 2)]
                )
                scores *= rows["has_letter"].to_numpy(zero_copy_only=False)[:, None]
                second_best, best = np.sort(scores, axis=1)[:, -2:].T
                yield {
                    **{name: rows[name] for name in carried},
                    "lang_pred": names[np.where(best > 0, scores.argmax(axis=1), -1)],
                    "score": best,
                    "ambiguous": (best == 0) | (best - second_best < min_lead),
                }

        has_letter = _has_letter().alias("has_letter")
        inputs = docs.select(*dict.fromkeys([*carried, "text"]), has_letter)
        prediction_schema = StructType.fromDDL(
            "lang_pred string, score double, ambiguous boolean"
        )
        return map_batches(
            inputs,
            predict_batches,
            StructType([*docs.select(*carried).schema, *prediction_schema]),
        )


def train_language_model(
    docs: DataFrame,
    max_examples: int = 12_000,
    excerpt_chars: int | None = None,
    max_languages: int = 1000,
) -> LanguageModel:
    """Train on a sample of (text, lang), streamed through tasks that each fit a few bit classifiers.

    The sample has at most `max_examples` distinct texts, split evenly across languages. Texts are
    used in full unless `excerpt_chars` is set, which takes an excerpt at a pseudorandom offset.
    Rows with a null language or no letters are skipped.
    """
    with temporary_tables(docs.sparkSession) as store:
        sample = store(
            _sample_training_data(docs, max_examples, excerpt_chars, max_languages)
        )
        languages = sorted(
            lang for (lang,) in sample.select("lang").distinct().collect()
        )
        codewords = _build_codewords(len(languages))
        weights = np.zeros((codewords.shape[1], 2**FEATURE_BITS), np.float32)
        accuracy = np.ones(codewords.shape)
        first_bits = lit(list(range(0, len(weights), BITS_PER_TASK))).cast("array<int>")
        # Spark's sort can spill to disk, so a task's texts need not all fit in memory.
        training_data = (
            sample.withColumn("first_bit", explode(first_bits))
            .repartition("first_bit")
            .withColumn("epoch", explode(lit(list(range(EPOCHS)))))
            .sortWithinPartitions(
                "first_bit", "epoch", deterministic_random("turn", "epoch")
            )
        )
        train_partition = partial(_train_bit_classifiers, languages, codewords)
        schema = "bit int, weights binary, accuracy binary"
        for row in map_batches(training_data, train_partition, schema).collect():
            weights[row.bit] = np.frombuffer(row.weights, np.float32)
            accuracy[:, row.bit] = np.frombuffer(row.accuracy)
    return LanguageModel(
        languages, codewords, accuracy / accuracy.sum(axis=1)[:, None], weights
    )


def _sample_training_data(
    docs: DataFrame, max_examples: int, excerpt_chars: int | None, max_languages: int
) -> DataFrame:
    """Draw a sample stratified by language.

    Each language is downsampled to about twice its quota before the shuffle to avoid skew.
    """
    labeled = docs.select("lang", "text").where("lang IS NOT NULL")
    counts = dict(labeled.groupBy("lang").count().take(max_languages + 1))
    if len(counts) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages to learn")
    quota = max(max_examples // max(len(counts), 1), 1)
    rates = map_from_arrays(
        lit(list(counts)), lit([2 * quota / n for n in counts.values()])
    )
    text = col("text")
    if excerpt_chars is not None:
        start = 1 + pmod(
            F.hash("turn"), greatest(length(text) - excerpt_chars + 1, lit(1))
        )
        text = substring(text, start, excerpt_chars)
    return (
        labeled.withColumn("turn", deterministic_random("text", "lang"))
        .where(col("turn") < rates.cast("map<string, double>")[col("lang")])
        .where(_has_letter())
        .withColumn("text", make_valid_utf8(text))
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("turn"))
        )
        .where(col("place") <= quota)
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix: exhaustive for few languages, else the best of several random codes."""
    if 2 ** (num_languages - 1) - 1 <= MAX_CODE_BITS:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    balanced = np.tile(np.resize([1, -1], (num_languages, 1)), MAX_CODE_BITS)
    candidates = (rng.permuted(balanced, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of hashed n-grams and each text's bounds within it.

    One n-gram of each size ends at every byte, including a space appended to each text.
    """
    data, bounds = text_bytes(pc.ascii_lower(texts))
    data = np.insert(np.maximum(data, ord(" ")), bounds[1:], ord(" "))
    bounds = bounds + np.arange(len(bounds))
    padded = np.concatenate([np.full(3, ord(" "), np.uint8), data])
    windows = np.ndarray(len(data), "<u4", padded, strides=(1,)).copy()
    # Mask the previous text's bytes out of each text's first n-grams, keeping the separator space.
    windows[bounds[:-1]] &= 0xFFFF0000
    windows[np.minimum(bounds[:-1] + 1, bounds[1:] - 1)] &= 0xFFFFFF00
    features = np.empty((len(data), len(NGRAM_SIZES)), np.int64)
    for column, size in enumerate(NGRAM_SIZES):
        ngrams = windows >> (32 - 8 * size)
        features[:, column] = ngrams * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS)
    return features.ravel(), bounds * len(NGRAM_SIZES)


def _iter_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each row's non-text columns, n-gram feature indices and their relative frequencies."""
    for rows in text_slices(batches, SLICE_BYTES):
        features, bounds = _extract_ngram_features(rows["text"])
        for row, (start, stop) in zip(
            rows.drop_columns("text").to_pylist(), pairwise(bounds)
        ):
            indices, counts = np.unique(
                features[start:stop].astype(np.int32), return_counts=True
            )
            yield row, indices, (counts / (stop - start)).astype(np.float32)


def _train_bit_classifiers(
    names: list[str], codewords: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Train a classifier for each bit in the group starting at each `first_bit`.

    Each is a logistic regression on n-gram frequencies, fitted with AdaGrad. Accuracy is measured by
    progressive validation: in the first epoch, each example is predicted before it is trained on.
    """
    lang_to_idx = {name: idx for idx, name in enumerate(names)}
    for first_bit, examples in groupby(
        _iter_examples(batches), lambda example: example[0]["first_bit"]
    ):
        targets = codewords[:, first_bit : first_bit + BITS_PER_TASK].astype(np.float32)
        weights, grad_sq_sums = np.zeros(
            (2, 2**FEATURE_BITS, targets.shape[1]), np.float32
        )
        correct, total = np.zeros((2, *targets.shape))
        for row, indices, freqs in examples:
            lang_idx = lang_to_idx[row["lang"]]
            active_weights = weights.take(indices, axis=0)
            margins = targets[lang_idx] * (freqs @ active_weights)
            if row["epoch"] == 0:
                correct[lang_idx] += margins > 0
                total[lang_idx] += 1
            gradient = np.outer(
                freqs, targets[lang_idx] * (0.5 - 0.5 * np.tanh(margins / 2))
            )
            grad_sq_sums[indices] = active_sums = (
                grad_sq_sums.take(indices, axis=0) + gradient**2
            )
            weights[indices] = active_weights + LEARNING_RATE * gradient / np.sqrt(
                active_sums + 1e-7
            )
        yield {
            "bit": first_bit + np.arange(targets.shape[1]),
            "weights": [column.tobytes() for column in weights.T],
            "accuracy": [
                column.tobytes() for column in ((correct + 1) / (total + 2)).T
            ],
        }


def _score_languages(
    codewords: np.ndarray, reliability: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Score each language by its inverse weighted logistic loss, normalized to sum to 1 per text."""
    losses = np.logaddexp(0, -margins) @ (reliability * (codewords > 0)).T
    losses += np.logaddexp(0, margins) @ (reliability * (codewords < 0)).T
    inverse_losses = 1 / (losses + 1e-12)
    return inverse_losses / inverse_losses.sum(axis=1, keepdims=True)
