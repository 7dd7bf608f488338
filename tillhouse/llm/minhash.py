"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Pruning uses BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search" (2012): signatures are compared in batches, and a candidate is pruned
as soon as the posterior probability that it meets the threshold falls below the accepted miss
probability. Remaining pairs are verified on their full shingle sets to rule out false positives.

Cost is roughly linear in the size of a large near-duplicate cluster: every bucket has a hub, its
most central document, and each document is first compared with one of its hubs. Documents that
match the same hub are not compared with each other. All other candidates are, so no match is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from hashlib import sha256
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import Columns, sizes_to_offsets, map_texts, text_bytes
from tillhouse.llm.rows import join_by_id, deduplicate_by_id
from tillhouse.llm.tiles import (
    BLOCK_ROWS,
    Pairs,
    Tile,
    compare_tiles,
    assign_tiles,
    split_tile,
    binary_to_matrix,
)
from tillhouse.llm.words import Words, mix
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_null_safe, join_salted
from tillhouse.storage.scratch import materialize, temporary_tables

BUCKET_KEY = ("band", "key")
BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and comparison steps. Signatures store one byte per hash function.

    With the defaults, banding and pruning have a combined false negative rate of about 1 in
    100,000 for pairs exactly at the threshold, and a far lower rate for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6
    batches: int = 8
    batch_size: int = 32
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if (
            self.band_size > 8
            or self.bands * self.band_size > self.batches * self.batch_size
        ):
            raise ValueError(
                "bands must fit into the signature and hold at most 8 hashes each"
            )

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum cumulative hash matches a candidate needs after each batch to avoid pruning.

        Under a uniform prior, given m matches among n hashes, the probability that the match rate
        is at least p equals the probability of at most m successes in n + 1 trials at rate p.
        """
        rate = self.threshold + (1 - self.threshold) / 256
        min_matches = []
        for batch in range(1, self.batches + 1):
            trials = batch * self.batch_size + 1
            pmf = (
                comb(trials, m) * rate**m * (1 - rate) ** (trials - m)
                for m in range(trials)
            )
            cutoff = sum(
                posterior < self.miss_probability for posterior in accumulate(pmf)
            )
            min_matches.append(min(cutoff, trials - 1))
        return min_matches

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator * self._ratio.denominator >= denominator * self._ratio.numerator
        )

    def sketch(self, docs: pa.RecordBatch) -> Columns:
        """Compute each document's distinct shingle count, signature and word sequence digest."""
        words = Words.of(pc.ascii_lower(docs["text"]))
        hashes = words.gram_hashes(self.shingle_words, keep_short=True)
        offsets = sizes_to_offsets(
            words.gram_counts(self.shingle_words, keep_short=True)
        )
        non_empty = np.flatnonzero(words.counts)
        starts = offsets[non_empty]
        values = hashes.astype(np.uint32) | 1
        multipliers = mix(
            np.arange(1, self.batches * self.batch_size + 1, dtype=np.uint64)
        )
        minima = np.zeros((len(docs), len(multipliers)), np.uint32)
        for i, multiplier in enumerate(multipliers.astype(np.uint32) | 1):
            minima[non_empty, i] = np.minimum.reduceat(values * multiplier, starts)
        return {
            "id": docs["doc_id"],
            "n_shingles": [
                len(shingles) for shingles in _to_sorted_sets(hashes, offsets)
            ],
            "signature": [
                row.tobytes() for row in mix(minima.astype(np.uint64)).astype(np.uint8)
            ],
            "wording": list(_hash_word_sequences(words)),
        }

    def candidates(self, tile: Tile) -> Pairs:
        """Return the candidate pairs that first collide in this band and survive pruning."""
        left, right, pair_mask = split_tile(tile)
        signatures = binary_to_matrix(tile["signature"], np.uint8)
        sizes = tile["n_shingles"]
        keys = self._band_keys(signatures, tile["band"][0])
        pair_mask &= ~(keys[:, left, None] == keys[:, None, right]).any(axis=0)
        rows, columns = np.nonzero(pair_mask)
        src, dst = left[rows], right[columns]
        is_viable = self._reaches(sizes[src], sizes[dst]) & self._reaches(
            sizes[dst], sizes[src]
        )
        matches = np.zeros(len(src), np.int64)
        for batch_idx, min_matches in enumerate(self.least_matches):
            if not is_viable.any():
                break
            src, dst = src[is_viable], dst[is_viable]
            batch = signatures[
                :, batch_idx * self.batch_size : (batch_idx + 1) * self.batch_size
            ]
            matches = matches[is_viable] + (batch[src] == batch[dst]).sum(axis=1)
            is_viable = matches >= min_matches
        return src[is_viable], dst[is_viable]

    def verify(self, tile: Tile, pairs: Pairs) -> Tile:
        """Verify unconnected pairs by exact Jaccard similarity and return edges between labels."""
        words = Words.of(
            pc.ascii_lower(pa.array(tile["text"], pa.binary()).view(pa.string()))
        )
        shingle_ids = words.gram_numbers(self.shingle_words, keep_short=True)
        sets = _to_sorted_sets(
            shingle_ids,
            sizes_to_offsets(words.gram_counts(self.shingle_words, keep_short=True)),
        )
        sizes = np.array([len(shingles) for shingles in sets])
        labels = tile["label"]
        components = tile["label"].copy()
        last_seen_in = np.full(shingle_ids.max() + 1, -1)
        edges = []
        sources, starts = np.unique(pairs[0], return_index=True)
        for src, targets in zip(sources, np.split(pairs[1], starts[1:])):
            if not len(targets := targets[components[targets] != components[src]]):
                continue
            last_seen_in[sets[src]] = src
            is_shared = (
                last_seen_in[np.concatenate([sets[dst] for dst in targets])] == src
            )
            overlap = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[targets])[:-1], dtype=np.int64
            )
            for dst in targets[
                self._reaches(overlap, sizes[src] + sizes[targets] - overlap)
            ]:
                if components[dst] != components[src]:
                    components[components == components[dst]] = components[src]
                    edges.append((labels[src], labels[dst]))
        return dict(zip(("one", "other"), np.array(edges, np.int64).reshape(-1, 2).T))

    def _band_keys(self, signatures: np.ndarray, num_bands: int) -> np.ndarray:
        """Pack the first `num_bands` bands of each signature into integers, one row per band."""
        shape = (len(signatures), num_bands, self.band_size)
        padded = np.zeros((*shape[:2], 8), np.uint8)
        padded[:, :, : self.band_size] = signatures[
            :, : num_bands * self.band_size
        ].reshape(shape)
        return padded.view(np.uint64)[:, :, 0].T


def _to_sorted_sets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    sorted_slices = (np.sort(values[start:stop]) for start, stop in pairwise(offsets))
    return [
        np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]]) for arr in sorted_slices
    ]


def _hash_word_sequences(words: Words) -> Iterator[bytes]:
    word_bytes, offsets = text_bytes(words.values())
    lengths = np.diff(offsets).astype(np.int32)
    for start, stop in pairwise(words.bounds):
        digest = sha256(sha256(lengths[start:stop]).digest())
        digest.update(word_bytes[offsets[start] : offsets[stop]])
        yield digest.digest()


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster (doc_id, text) rows and return doc_id, n_shingles, component_id and a `kept` flag.

    Each text is represented by its distinct word shingles after ASCII lowercasing; a text with too
    few words forms a single shingle. Documents are connected if their Jaccard similarity meets the
    threshold. The smallest doc_id in each connected component is its component_id and is kept.

    Null and blank texts have no shingles and match nothing. Long texts are not truncated. Rows
    with a null doc_id are dropped and the rest are deduplicated by doc_id. Other columns are
    ignored, and empty input returns an empty result.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    with temporary_tables(docs.sparkSession) as checkpoint:
        schema = "id long, n_shingles long, signature binary, wording binary"
        sketches = checkpoint(map_texts(docs, minhash.sketch, schema))
        non_empty = sketches.where("n_shingles > 0")
        canonical_ids = checkpoint(
            non_empty.groupBy("wording").agg(F.min("id").alias("id"))
        )
        members = checkpoint(
            _find_candidate_buckets(
                sketches.join(canonical_ids, "id", "left_semi"), minhash
            )
        )
        centrality = members.groupBy("id").agg(F.sum("size").alias("centrality"))
        load = greatest(length("text") / BLOCK_BYTES, lit(1 / block_rows))
        texts = docs.selectExpr("doc_id AS id", "binary(text) AS text").withColumn(
            "load", load
        )
        candidates = checkpoint(
            join_by_id(texts, sketches.drop("wording").join(centrality, "id"))
        )

        def find_edges(buckets: DataFrame) -> DataFrame:
            entries = buckets.join(
                candidates.select("id", "n_shingles", "signature", "load"), "id"
            )
            tiles = assign_tiles(entries, BUCKET_KEY)
            contents = candidates.select("id", "text")
            steps = (minhash.candidates, minhash.verify)
            return checkpoint(
                compare_tiles(
                    tiles, BUCKET_KEY, contents, *steps, "one long, other long"
                )
            )

        scored_members = members.drop("size").join(
            candidates.select("id", "centrality"), "id"
        )
        star_buckets = checkpoint(_build_star_buckets(scored_members))
        hub_edges = find_edges(star_buckets)
        other_edges = find_edges(
            checkpoint(_with_preclusters(members, star_buckets, hub_edges))
        )
        components = connected_components(
            hub_edges.union(other_edges)
        ).withColumnRenamed("node", "id")
        component_lookup = canonical_ids.join(components, "id", "left").selectExpr(
            "wording", "coalesce(component, id) AS component"
        )
        return materialize(
            join_salted(
                sketches, component_lookup, ["wording"], "id", "left"
            ).selectExpr(
                "id AS doc_id",
                "n_shingles",
                "coalesce(component, id) AS component_id",
                "component_id = id AS kept",
            )
        )


def _find_candidate_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (band, key, id, size) for the members of each LSH bucket with multiple documents."""
    hashes = expr(
        f"substring(signature, band * {minhash.band_size} + 1, {minhash.band_size})"
    )
    banded = sketches.withColumn("band", explode(lit(list(range(minhash.bands)))))
    entries = banded.select("band", xxhash64(hashes).alias("key"), "id")
    bucket_sizes = (
        entries.groupBy(*BUCKET_KEY).agg(count("*").alias("size")).where("size > 1")
    )
    return join_null_safe(entries, bucket_sizes, BUCKET_KEY)


def _build_star_buckets(members: DataFrame) -> DataFrame:
    """Build buckets that pair each document only with the most frequent hub of its LSH buckets."""
    hubs = members.groupBy(*BUCKET_KEY).agg(
        F.max(struct("centrality", "id")).alias("hub")
    )
    hub_counts = (
        join_null_safe(members, hubs, BUCKET_KEY)
        .repartition("id")
        .groupBy("id", "hub")
        .count()
    )
    top_hubs = hub_counts.groupBy("id").agg(
        expr("max(struct(count, hub)).hub.id AS key")
    )
    nodes = (
        top_hubs.where("id <> key")
        .selectExpr("key", "explode(array(id, key)) AS id")
        .distinct()
    )
    return nodes.selectExpr("0 AS band", "key", "id", "id AS label", "id = key AS team")


def _with_preclusters(
    members: DataFrame, star_buckets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Label bucket members so that a hub and its verified matches share a `label` and `team`."""
    symmetric_edges = edges.selectExpr("stack(2, one, other, other, one) AS (id, key)")
    hubs = star_buckets.join(symmetric_edges, ["id", "key"], "left_semi").selectExpr(
        "id", "key AS hub"
    )
    labeled = members.join(hubs, "id", "left")
    return labeled.selectExpr(
        *BUCKET_KEY, "id", "coalesce(hub, id) AS label", "label AS team"
    )
