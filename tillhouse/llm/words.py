"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import (
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    text_bytes,
)

# Lookup table of word bytes: everything except ASCII whitespace.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values that avalanches every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`; text `t` has the words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE) -> "Words":
        data, text_offsets = text_bytes(texts)
        in_word = is_word_byte.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, in_word, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def values(self) -> pa.Array:
        return binary_array(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word or its first `max_bytes`, read in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = (self.ends - self.starts).clip(0, max_bytes)
        hashes = mix(chunks[self.starts] & _LOW_BYTES[lengths.clip(0, 8)])

        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        idx = np.repeat(long_words, n_tail_chunks)
        offset = concat_ranges(1, n_tail_chunks) * 8
        tail = (
            chunks[self.starts[idx] + offset]
            & _LOW_BYTES[(lengths[idx] - offset).clip(0, 8)]
        )
        np.add.at(hashes, idx, mix(mix(tail) + offset.astype(np.uint64)))
        return mix(hashes + lengths.astype(np.uint64))

    def gram_counts(self, width: int, keep_short: bool = False) -> np.ndarray:
        """Count n-grams per text. With `keep_short`, every non-empty text has at least one."""
        return np.maximum(self.counts - width + 1, (self.counts > 0) & keep_short)

    def gram_hashes(self, width: int, keep_short: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each n-gram of `width` words, ordered by text."""
        positions = self._gram_places(width, keep_short)
        hashes = np.uint64(0)
        for word_hashes in self._shifted(self.hashes(), width):
            hashes = hashes * _GOLDEN_RATIO + word_hashes
        return mix(hashes[positions])

    def gram_numbers(self, width: int, keep_short: bool = False) -> np.ndarray:
        """Like `gram_hashes`, but return small, collision-free integer ids."""
        vocabulary = self.values().dictionary_encode()
        gram_ids = 0
        for word_ids in self._shifted(
            vocabulary.indices.to_numpy().astype(np.int64) + 1, width
        ):
            extended_ids = pa.array(
                gram_ids * (len(vocabulary.dictionary) + 1) + word_ids
            )
            gram_ids = (
                extended_ids.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        return gram_ids[self._gram_places(width, keep_short)]

    def _padded_starts(self, width: int) -> np.ndarray:
        return self.bounds[:-1] + np.arange(len(self.counts)) * (width - 1)

    def _gram_places(self, width: int, keep_short: bool) -> np.ndarray:
        return concat_ranges(
            self._padded_starts(width), self.gram_counts(width, keep_short)
        )

    def _shifted(self, values: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield the per-word values, zero-padded after each text, shifted by 0 to `width - 1`."""
        size = len(values) + len(self.counts) * (width - 1)
        padded = np.zeros(size + width, values.dtype)
        padded[concat_ranges(self._padded_starts(width), self.counts)] = values
        return (padded[shift : shift + size] for shift in range(width))
