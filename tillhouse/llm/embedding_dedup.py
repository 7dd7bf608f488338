"""Near-duplicate vector detection using a pivot-permutation index.

Each vector is represented by its nearest pivots, ordered by distance, as in Amato and Savino,
"Approximate Similarity Search in Metric Spaces Using Inverted Files" (2008). It is added to one
inverted list per pair of its first few pivots, so a bounded number of pivots yields enough lists
for billions of vectors. Two vectors in the same list are a candidate pair if their permutations
share enough pivots, and only candidates are verified by cosine similarity.

By the triangle inequality, vectors within half the threshold angle of a pivot all match each other.
They form a precluster (the `team` column) whose link counts are derived from its size, which avoids
pairwise comparisons within large groups of near-duplicates.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit

from tillhouse.llm.batches import Columns, list_array, map_batches, run_offsets
from tillhouse.llm.rows import bounded_sample, deduplicate_by_id
from tillhouse.llm.tiles import (
    BLOCK_ROWS,
    Pairs,
    Tile,
    compare_tiles,
    assign_tiles,
    split_tile,
    binary_to_matrix,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_salted
from tillhouse.storage.scratch import materialize, temporary_tables

INVERTED_LIST_KEY = ("label", "dimension", "pivots")
BALL_KEY = ("label", "dimension", "center")
VECTOR_BATCH_SIZE = 256
IS_COMPARABLE = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""

# Safety margin, well above the rounding error of a single-precision cosine similarity.
ROUNDING_MARGIN = 1e-4


@dataclass(frozen=True)
class PivotIndex:
    """Represents each vector by its `nearest` pivots and indexes it by the first `listed` of them.

    Pivots are chosen from a sample that grows with the square root of the vector count, capped at
    `max_pivots` rows. No other data is collected or broadcast.
    """

    threshold: float = 0.93
    nearest: int = 16
    listed: int = 9
    min_shared: int = 4
    max_pivots: int = 16_384

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def choose_pivots(self, vectors: DataFrame) -> np.ndarray:
        """Select sampled unit vectors at least twice the threshold angle apart, densest first.

        Pivots drawn from one group of near-duplicates would rank differently for each member.
        """
        sample_size = min(256 + 16 * isqrt(vectors.count()), self.max_pivots)
        sample = (
            bounded_sample(vectors, sample_size, "id").select("embedding").toArrow()
        )
        embeddings = sample["embedding"].combine_chunks()
        points = _normalize_embeddings(
            embeddings, pc.max(pc.list_value_length(embeddings)).as_py() or 1
        )
        density = (
            points @ points[:VECTOR_BATCH_SIZE].T >= self._half_angle_cosine
        ).sum(axis=1)
        pivots, count = np.empty_like(points), 0
        for point in points[np.argsort(-density, kind="stable")]:
            if (pivots[:count] @ point).max(initial=-1) <= 2 * self.threshold**2 - 1:
                pivots[count] = point
                count += 1
        return pivots[:count]

    def describe(self, embeddings: pa.Array, pivots: np.ndarray) -> Columns:
        """Compute each vector's pivot permutation, inverted `lists` and precluster `center`, if any."""
        cosines = _normalize_embeddings(embeddings, pivots.shape[1]) @ pivots.T
        count = min(self.nearest, len(pivots))
        nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        order = np.argsort(-np.take_along_axis(cosines, nearest, axis=1), axis=1)
        nearest = np.take_along_axis(nearest, order, axis=1)
        indexed = np.sort(nearest[:, : self.listed], axis=1)
        lower, higher = np.array(
            list(combinations(range(indexed.shape[1]), 2)) or [(0, 0)]
        ).T
        dimension = pc.list_value_length(embeddings).to_numpy()
        is_close = (cosines.max(axis=1) >= self._half_angle_cosine) & (
            dimension <= pivots.shape[1]
        )
        return {
            "dimension": dimension,
            "permutation": [row.tobytes() for row in nearest.astype(np.int32)],
            "lists": list_array(
                indexed[:, lower] * self.max_pivots + indexed[:, higher]
            ),
            "center": pa.array(nearest[:, 0], mask=~is_close),
        }

    def candidates(self, tile: Tile) -> Pairs:
        """Return the pairs that share enough pivots.

        To avoid duplicates, a pair is emitted only in the list of its two lowest shared pivots.
        """
        left, right, pair_mask = split_tile(tile)
        permutations = binary_to_matrix(tile["permutation"], np.int32)
        min_shared = min(self.min_shared, permutations.shape[1])
        pair_mask &= (
            _count_shared_pivots(permutations, left, right, self.max_pivots)
            >= min_shared
        )
        if pair_mask.any():
            higher_pivot = tile["pivots"][0] % self.max_pivots
            pair_mask &= (
                _count_shared_pivots(
                    permutations[:, : self.listed], left, right, higher_pivot
                )
                <= 1
            )
        rows, columns = np.nonzero(pair_mask)
        return left[rows], right[columns]

    def verify(self, tile: Tile, pairs: Pairs) -> Tile:
        """Return each matched vector's link count and smallest reachable id within this tile."""
        vectors = _rescale_vectors(np.stack(tile["embedding"]).astype(np.float64))
        gram = vectors @ vectors.T
        sq_norms = gram.diagonal()
        is_match = (
            gram[pairs] / np.sqrt(sq_norms[pairs[0]] * sq_norms[pairs[1]])
            >= self.threshold
        )
        src = np.concatenate([pairs[0][is_match], pairs[1][is_match]])
        dst = np.concatenate([pairs[1][is_match], pairs[0][is_match]])
        degrees = np.zeros(len(vectors), np.int64)
        min_ids = tile["id"].copy()
        np.add.at(degrees, src, tile["copies"][dst])
        while (min_ids[src] != min_ids[dst]).any():
            np.minimum.at(min_ids, src, min_ids[dst])
        return {
            "id": tile["id"][degrees > 0],
            "links": degrees[degrees > 0],
            "lowest": min_ids[degrees > 0],
        }

    @property
    def _half_angle_cosine(self) -> float:
        return sqrt((1 + self.threshold) / 2) + ROUNDING_MARGIN


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector losslessly by a power of two so its squared norm cannot overflow or underflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_embeddings(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Zero-pad or truncate the embeddings to the pivot dimension, then L2-normalize them."""
    resized = pc.list_slice(embeddings, 0, dimension, return_fixed_size_list=True)
    rows = _rescale_vectors(
        resized.flatten()
        .fill_null(0)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimension)
    )
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(0.5)).astype(
        np.float32
    )


def _count_shared_pivots(
    permutations: np.ndarray, left: np.ndarray, right: np.ndarray, upper_bound: int
) -> np.ndarray:
    """Count the shared pivots with an id below `upper_bound` for each (left, right) row pair."""
    pivots = np.sort(permutations, axis=None)
    positions = np.searchsorted(pivots[run_offsets(pivots)[:-1]], permutations)
    inverted = np.zeros((positions.max() + 1, len(right)), np.uint8)
    inverted[positions[right], np.arange(len(right))[:, None]] = (
        permutations[right] < upper_bound
    )
    return inverted[positions[left].T].sum(axis=0, dtype=np.uint8)


def find_near_duplicate_vectors(
    vectors: DataFrame, index: PivotIndex = PivotIndex(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return n_links, component_id and `kept` for each (vec_id, embedding, label) row.

    Vectors with the same label and dimension are linked if the index pairs them and their
    double-precision cosine similarity meets the threshold. The smallest vec_id in each connected
    component is its component_id and is kept. Identical vectors are indexed once, but every
    occurrence is counted.

    A vector has no links if its label is null, or if it is null, empty, all zeros, or contains a
    null or non-finite value. Rows with a null vec_id are dropped and the rest are deduplicated by
    vec_id. Other columns are ignored, and empty input returns an empty result.
    """
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding", "label")
    comparable = vectors.where(IS_COMPARABLE)
    with temporary_tables(vectors.sparkSession) as store:
        grouped = comparable.groupBy("label", "embedding")
        distinct = store(
            grouped.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        )
        members = store(_with_preclusters(store(_assign_pivots(distinct, index))))
        postings = members.select(
            *("id", "team", "label", "dimension", "permutation"),
            explode("lists").alias("pivots"),
            lit(1 / block_rows).alias("load"),
        )
        tiles = assign_tiles(postings, INVERTED_LIST_KEY)
        steps = (index.candidates, index.verify)
        schema = "id long, links long, lowest long"
        matches = store(
            compare_tiles(
                tiles, INVERTED_LIST_KEY, distinct.drop("label"), *steps, schema
            )
        )
        matches = matches.union(members.selectExpr("id", "team_size - 1", "team"))

        link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
        components = connected_components(matches.select("id", "lowest")).toDF(
            "id", "component"
        )
        results = (
            distinct.join(link_counts, "id")
            .join(components, "id", "left")
            .where("links > 0")
        )
        linked = join_salted(comparable, results, ["label", "embedding"], "vec_id")
        return materialize(
            vectors.select("vec_id")
            .join(linked, "vec_id", "left")
            .selectExpr(
                "vec_id",
                "coalesce(links, 0) AS n_links",
                "coalesce(component, id, vec_id) AS component_id",
                "component_id = vec_id AS kept",
            )
        )


def _assign_pivots(vectors: DataFrame, index: PivotIndex) -> DataFrame:
    pivots = vectors.sparkSession.sparkContext.broadcast(index.choose_pivots(vectors))

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), VECTOR_BATCH_SIZE):
                rows = batch.slice(start, VECTOR_BATCH_SIZE)
                passthrough = {name: rows[name] for name in ("id", "copies", "label")}
                yield passthrough | index.describe(rows["embedding"], pivots.value)

    schema = f"""id long, copies long, label {vectors.schema["label"].dataType.simpleString()},
        dimension int, permutation binary, lists array<long>, center long"""
    return map_batches(vectors, index_batches, schema)


def _with_preclusters(indexed: DataFrame) -> DataFrame:
    """Add each vector's precluster: its smallest id (`team`) and size with duplicates (`team_size`)."""
    balls = indexed.where("center IS NOT NULL").groupBy(*BALL_KEY)
    preclusters = balls.agg(
        F.min("id").alias("team"), F.sum("copies").alias("team_size")
    )
    singleton_defaults = {
        "team": coalesce("team", "id"),
        "team_size": coalesce("team_size", "copies"),
    }
    return join_salted(indexed, preclusters, BALL_KEY, "id", "left").withColumns(
        singleton_defaults
    )
