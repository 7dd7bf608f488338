"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import set_if_unset

# Applied unless already set on the session. Several copies of each batch are held off-heap.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# Process text in slices of about this size to keep per-byte arrays small.
SLICE_BYTES = 1 << 19
OUTPUT_BATCH_ROWS = 10_000

Columns = dict[str, Sequence]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, converting the column dicts it yields to `schema`."""
    set_if_unset(df.sparkSession, BATCH_SETTINGS)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Apply `func` to batch slices sized by their `text` bytes. Long texts are never split."""
    return map_batches(df, lambda batches: map(func, text_slices(batches)), schema)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each group's columns. Keys must be non-null and group sizes bounded.

    Unlike `applyInArrow`, this sends many groups per batch, which is efficient for tiny groups.
    """
    sorted_df = df.repartition(*key_cols).sortWithinPartitions(*key_cols)
    return map_batches(
        sorted_df,
        lambda batches: _coalesce_batches(map(func, _iter_groups(batches, key_cols))),
        schema,
    )


def _iter_groups(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[Columns]:
    chunks = []
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }
        for start, stop in pairwise(run_offsets(*(columns[name] for name in key_cols))):
            if chunks and (
                start
                or any(chunks[0][name][0] != columns[name][0] for name in key_cols)
            ):
                yield concat_batches(chunks)
                chunks = []
            chunks.append(
                {name: values[start:stop] for name, values in columns.items()}
            )
    if chunks:
        yield concat_batches(chunks)


def _coalesce_batches(batches: Iterable[Columns]) -> Iterator[Columns]:
    buffer, buffered_rows = [], 0
    for columns in batches:
        if num_rows := len(next(iter(columns.values()))):
            buffer.append(columns)
            buffered_rows += num_rows
        if buffered_rows >= OUTPUT_BATCH_ROWS:
            yield concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield concat_batches(buffer)


def concat_batches(batches: Sequence[Columns]) -> Columns:
    if len(batches) == 1:
        return batches[0]
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def rows_to_columns(column_names: Iterable[str], rows: Sequence[dict]) -> Columns:
    return {name: [row.get(name) for row in rows] for name in column_names}


def text_slices(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the size of `column`. Only a slice's last value can take it over `max_bytes`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, stop - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert segment sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
