"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A text's fingerprint is the sum of byte[i] * BASE**i modulo a prime. Chunks are hashed independently,
across tasks for very large texts, and the hash of a chunk at byte offset n is multiplied by BASE**n.
Fingerprints only identify candidates. Each is compared with its group's canonical text, one pair
of chunks at a time, so a hash collision costs time but never merges different texts.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.llm.batches import (
    Columns,
    binary_array,
    map_batches,
    map_texts,
    concat_ranges,
    text_bytes,
    text_slices,
)
from tillhouse.llm.rows import join_by_id, deduplicate_by_id
from tillhouse.operators.joins import join_salted, union_all
from tillhouse.storage.scratch import materialize, temporary_tables

MERSENNE_PRIME = 2**61 - 1
BASE = 0x1D8E4E27C47D124F
FINGERPRINT_KEY = ("length", "fingerprint")

# Approximate number of duplicates per salt bucket. Salting spreads large groups across tasks.
DUPLICATES_PER_SALT = 256


@dataclass(frozen=True)
class Fingerprinter:
    """Chunks and hashes texts. With `fold_case`, ASCII letters are lowercased first."""

    fold_case: bool = False
    chunk_bytes: int = 65_536
    modulus: int = MERSENNE_PRIME

    def __post_init__(self):
        if not (0 < self.chunk_bytes <= 2**24 and 1 < self.modulus <= 2**62):
            raise ValueError(
                "chunks hold at most 16 MiB, and the modulus at most 62 bits"
            )

    def normalized(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, text) with the text normalized for comparison."""
        return map_texts(docs, self._normalize, "doc_id long, text string")

    def chunks(self, docs: DataFrame) -> DataFrame:
        """Split texts into (doc_id, offset, chunk) rows. An empty text yields one empty chunk."""
        return map_texts(docs, self._cut, "doc_id long, offset long, chunk binary")

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, length, fingerprint). The result is independent of the chunk size."""
        is_long = coalesce(octet_length("text"), lit(0)) > self.chunk_bytes
        schema = "doc_id long, length long, fingerprint long"

        def hash_short_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            return self._shifted_hashes(map(self._cut, text_slices(batches)))

        long_text_chunks = self.chunks(docs.where(is_long)).repartition(
            "doc_id", "offset"
        )
        hash_sum = F.sum(col("fingerprint").cast("decimal(19,0)")) % self.modulus
        long_text_hashes = (
            map_batches(long_text_chunks, self._shifted_hashes, schema)
            .groupBy("doc_id")
            .agg(
                F.sum("length").alias("length"),
                hash_sum.cast("long").alias("fingerprint"),
            )
        )
        return map_batches(docs.where(~is_long), hash_short_texts, schema).union(
            long_text_hashes
        )

    def _normalize(self, docs: pa.RecordBatch) -> Columns:
        texts = pc.ascii_lower(docs["text"]) if self.fold_case else docs["text"]
        return {"doc_id": docs["doc_id"], "text": texts.fill_null("")}

    def _cut(self, docs: pa.RecordBatch) -> Columns:
        data, bounds = text_bytes(self._normalize(docs)["text"])
        counts = np.maximum(-(-np.diff(bounds) // self.chunk_bytes), 1)
        offsets = concat_ranges(0, counts) * self.chunk_bytes
        starts = np.repeat(bounds[:-1], counts) + offsets
        return {
            "doc_id": np.repeat(docs["doc_id"].to_numpy(), counts),
            "offset": pa.array(offsets),
            "chunk": binary_array(data, np.append(starts, len(data))),
        }

    def _shifted_hashes(self, batches: Iterable[Columns]) -> Iterator[Columns]:
        """Compute each chunk's contribution to its text's fingerprint.

        Powers are split into high and low halves so the sums do not overflow int64.
        """
        factors = repeat(BASE, self.chunk_bytes - 1)
        powers = np.fromiter(
            accumulate(factors, lambda a, b: a * b % self.modulus, initial=1), int
        )
        halves = np.array(divmod(powers, 2**31))
        for chunks in batches:
            data, bounds = text_bytes(chunks["chunk"])
            hashes = []
            for start, stop, offset in zip(
                bounds, bounds[1:], chunks["offset"].to_pylist()
            ):
                high, low = (halves[:, : stop - start] @ data[start:stop]).tolist()
                hashes.append(
                    (high * 2**31 + low)
                    * pow(BASE, offset, self.modulus)
                    % self.modulus
                )
            yield {
                "doc_id": chunks["doc_id"],
                "length": np.diff(bounds),
                "fingerprint": hashes,
            }


def find_exact_duplicates(
    docs: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    keep: Callable = F.min,
) -> DataFrame:
    """Return keep_id, group_size and `kept` for each (doc_id, text) row.

    The `keep` aggregate, `F.min` or `F.max`, selects the canonical doc_id of each duplicate group.

    Null text is treated as empty, and long texts are not truncated. Rows with a null doc_id are
    dropped and the rest are deduplicated by doc_id. Other columns are ignored, and empty input
    returns an empty result.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    with temporary_tables(docs.sparkSession) as store:
        fingerprints = store(fingerprinter.fingerprints(docs))
        candidates = store(_find_candidates(fingerprints, keep))
        chunks = store(fingerprinter.chunks(join_by_id(docs, candidates, "left_semi")))
        passes = [store(_verify_candidates(candidates, chunks))]
        # Texts that collide with the canonical text but differ may still be duplicates of each other.
        while not (collisions := passes[-1].where("NOT equal")).isEmpty():
            passes.append(
                store(_verify_candidates(_find_candidates(collisions, keep), chunks))
            )
        duplicates = union_all(passes).where("equal").select("doc_id", "keep_id")
        with_counts = join_salted(
            duplicates, duplicates.groupBy("keep_id").count(), ["keep_id"], "doc_id"
        )
        return materialize(
            fingerprints.join(with_counts, "doc_id", "left").selectExpr(
                "doc_id",
                "coalesce(keep_id, doc_id) AS keep_id",
                "coalesce(count, 1) AS group_size",
                "coalesce(keep_id = doc_id, true) AS kept",
            )
        )


def _find_candidates(fingerprints: DataFrame, keep: Callable) -> DataFrame:
    """Return the documents that share a fingerprint, each with its group's canonical keep_id."""
    groups = fingerprints.groupBy(*FINGERPRINT_KEY).agg(
        keep("doc_id").alias("keep_id"), count("*").alias("size")
    )
    members = fingerprints.select("doc_id", *FINGERPRINT_KEY)
    return join_salted(members, groups.where("size > 1"), FINGERPRINT_KEY, "doc_id")


def _verify_candidates(candidates: DataFrame, chunks: DataFrame) -> DataFrame:
    """Flag each candidate as `equal` if all of its chunks match those of the canonical text."""
    num_salts = ceil(col("size") / DUPLICATES_PER_SALT)
    candidate_chunks = candidates.join(chunks, "doc_id")
    salted_chunks = candidate_chunks.withColumn(
        "lane", pmod(xxhash64("doc_id"), num_salts)
    )
    canonical_chunks = candidate_chunks.where("doc_id = keep_id").select(
        "keep_id",
        "offset",
        explode(sequence(lit(0), num_salts - 1)).alias("lane"),
        col("chunk").alias("staying"),
    )
    return (
        salted_chunks.join(canonical_chunks, ["keep_id", "offset", "lane"])
        .groupBy("doc_id", "keep_id", *FINGERPRINT_KEY)
        .agg(expr("every(chunk = staying) AS equal"))
    )
