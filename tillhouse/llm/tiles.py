"""Pairwise comparison within index buckets, without materializing pairs or capping bucket size.

Each bucket is split into blocks, and each pair of blocks to compare forms a tile, handled by one
task. Pairs exist only inside a task. Tiles are first prefiltered on small sketches, and only the
members that still have a candidate are joined to their full content for the exact comparison.

Members of the same group (the `team` column) need no comparison. The blocks of a bucket's largest
group are therefore never paired, so a large known cluster has linear rather than quadratic cost.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from tillhouse.llm.batches import map_groups
from tillhouse.operators.joins import join_null_safe

BLOCK_ROWS = 1024

Tile = dict[str, np.ndarray]
Pairs = tuple[np.ndarray, np.ndarray]


def assign_tiles(members: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Replicate each member to every tile (`low`, `high`) of its bucket that includes its `block`.

    Members have an `id`, a `team`, and a `load`, which is the fraction of a block that they occupy.
    """
    group_loads = members.groupBy(*bucket_cols, "team").agg(
        expr("sum(least(load, 1)) AS load")
    )
    buckets = (
        group_loads.groupBy(*bucket_cols)
        .agg(
            expr("max(struct(load, team)).team AS largest"),
            expr("int(ceil(max(load))) AS own_blocks"),
            expr("int(ceil(sum(load) - max(load))) AS other_blocks"),
        )
        .where("other_blocks > 0")
    )
    block_sql = """int(if(team = largest,
        other_blocks + pmod(xxhash64(id), own_blocks), pmod(xxhash64(id), other_blocks)))"""
    paired_block_sql = (
        "explode(sequence(0, other_blocks + if(team = largest, 0, own_blocks) - 1))"
    )
    return (
        join_null_safe(members, buckets, bucket_cols)
        .withColumn("block", expr(block_sql))
        .withColumn("met", expr(paired_block_sql))
        .withColumns({"low": least("block", "met"), "high": greatest("block", "met")})
        .drop("load", "largest", "own_blocks", "other_blocks", "met")
    )


def compare_tiles(
    tiles: DataFrame,
    bucket_cols: Sequence[str],
    contents: DataFrame,
    find_candidates: Callable[[Tile], Pairs],
    verify: Callable[[Tile, Pairs], Tile],
    schema: str,
) -> DataFrame:
    """Join `contents` to each tile's candidates on `id`, then apply `verify` to them."""
    tile_key = [*bucket_cols, "low", "high"]

    def prefilter(tile: Tile) -> Tile:
        has_candidate = np.zeros(len(tile["id"]), bool)
        for indices in find_candidates(tile):
            has_candidate[indices] = True
        return {name: values[has_candidate] for name, values in tile.items()}

    joined = map_groups(tiles, tile_key, prefilter, tiles.schema).join(contents, "id")
    return map_groups(
        joined, tile_key, lambda tile: verify(tile, find_candidates(tile)), schema
    )


def split_tile(tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both blocks' row indices and a mask that selects each cross-group pair once."""
    left = np.flatnonzero(tile["block"] == tile["low"])
    right = np.flatnonzero(tile["block"] == tile["high"])
    is_unique_pair = (left[:, None] < right) | (tile["low"][0] != tile["high"][0])
    return (
        left,
        right,
        is_unique_pair & (tile["team"][left, None] != tile["team"][right]),
    )


def binary_to_matrix(values: np.ndarray, dtype: type) -> np.ndarray:
    """Decode equal-length binary values into the rows of a matrix."""
    return np.frombuffer(b"".join(values), dtype).reshape(len(values), -1)
