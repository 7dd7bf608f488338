"""Token counts for each field or section of a document.

Encoding sections separately produces different tokens than a model sees. Instead, the whole text is
encoded once, the tokens' character spans are joined to the section intervals, and a rule allocates
the tokens that cross a boundary. The section counts then sum to the document total.
"""

from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    length,
    lit,
    split,
    struct,
    transform,
)

from tillhouse.llm.batches import (
    Columns,
    sizes_to_offsets,
    map_batches,
    concat_ranges,
    run_offsets,
    text_slices,
)

# Pre-tokenization pattern of the public byte-level BPE vocabularies. Consuming whitespace in blocks
# gives the same matches, and keeps a run of millions of spaces from overflowing the regex stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"""

# A rule takes the ordered token-section overlaps and returns the fraction of a token for each.
AllocationRule = Callable[[np.ndarray, np.ndarray], np.ndarray]


def by_first_character(token: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    """Assign each token to the section in which it starts."""
    return _count_per_section(run_offsets(token)[:-1], len(overlap))


def by_majority(token: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    """Assign each token to the section it overlaps most. Ties go to the earlier section."""
    return _count_per_section(
        np.lexsort((-overlap, token))[run_offsets(token)[:-1]], len(overlap)
    )


def in_proportion(token: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    """Split each token across sections in proportion to character overlap."""
    return overlap / np.bincount(token, overlap)[token]


def _count_per_section(indices: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, minlength=size)


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Parse a .tiktoken file into a mapping from token to id."""
    lines = filter(None, vocabulary.splitlines())
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def sections_from_lines(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text, sections) with one section per line, including its trailing newline."""
    lines = split("text", r"\n")

    def to_section(line: Column, index: Column) -> Column:
        name = concat(lit("line "), index + 1)
        return struct(name.alias("name"), (length(line) + 1).alias("length"))

    return docs.select("doc_id", "text", transform(lines, to_section).alias("sections"))


def sections_from_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate fields into (doc_id, text, sections). Separators go with the preceding field."""
    parts = [concat_ws("", name, lit(separator)) for name in fields[:-1]]
    parts.append(concat_ws("", fields[-1]))
    sections = [
        struct(lit(name).alias("name"), length(part).alias("length"))
        for name, part in zip(fields, parts)
    ]
    text = concat(*parts).alias("text")
    return df.select("doc_id", text, array(sections).alias("sections"))


def count_tokens(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    rule: AllocationRule = by_majority,
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return n_tokens, n_crossing and per-section counts for each (doc_id, text, sections) row.

    Input sections are (name, length in characters) and are contiguous from the start of the text.
    They are returned as (name, start, stop, tokens), clipped to the end of the text. Tokens beyond
    the last section count as `unattributed`. A token that contains part of a multi-byte character
    spans that character. Special token strings are encoded as ordinary text.

    Null text and null sections are treated as empty, and a null or negative length as zero. Long
    texts are not truncated. Duplicate rows and null ids pass through, other columns are ignored,
    and empty input produces an empty result.
    """
    ranks_bc = docs.sparkSession.sparkContext.broadcast(dict(ranks))

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = None
        for batch in text_slices(batches):
            tokenizer = tokenizer or _Tokenizer(ranks_bc.value, split_pattern)
            yield _count_batch_tokens(batch, tokenizer, rule)

    schema = """doc_id long, n_tokens long, n_crossing long, unattributed double,
        sections array<struct<name: string, start: long, stop: long, tokens: double>>"""
    return map_batches(
        docs.select("doc_id", "text", "sections"), tokenize_batches, schema
    )


class _Tokenizer:
    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._encoding = tiktoken.Encoding(
            "counted", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._widths[list(ranks.values())] = [len(token) for token in ranks]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop character offsets of each token."""
        ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        offsets = sizes_to_offsets(self._widths[ids])
        continuation_bytes = np.flatnonzero(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 == 0x80
        )
        starts = offsets[:-1] - np.searchsorted(
            continuation_bytes, offsets[:-1], "right"
        )
        return starts, offsets[1:] - np.searchsorted(continuation_bytes, offsets[1:])


def _count_batch_tokens(
    batch: pa.RecordBatch, tokenizer: _Tokenizer, rule: AllocationRule
) -> Columns:
    """Count tokens on batch-wide offsets, with an extra unattributed section after each text."""
    texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    input_sections = batch["sections"].flatten()
    lengths = pc.struct_field(input_sections, "length").fill_null(0).to_numpy().clip(0)
    section_offsets = sizes_to_offsets(batch["sections"].value_lengths().fill_null(0))
    spans, edges, text_offsets = [], [], [0]
    for text, (first, stop) in zip(texts, pairwise(section_offsets)):
        text = text.decode(errors="replace")
        spans.append(np.array(tokenizer.spans(text)) + text_offsets[-1])
        edges.append(np.minimum(sizes_to_offsets(lengths[first:stop]), len(text)))
        text_offsets.append(text_offsets[-1] + len(text))

    all_edges = np.concatenate([*map(np.add, edges, text_offsets), text_offsets[-1:]])
    token_counts, crossing_tokens = _allocate_tokens(*np.hstack(spans), all_edges, rule)
    unattributed_idx = section_offsets[1:] + np.arange(len(batch))
    n_tokens = [doc_spans.shape[1] for doc_spans in spans]
    section_fields = {
        "name": pc.struct_field(input_sections, "name"),
        "start": np.concatenate([doc_edges[:-1] for doc_edges in edges]),
        "stop": np.concatenate([doc_edges[1:] for doc_edges in edges]),
        "tokens": np.delete(token_counts, unattributed_idx),
    }
    sections = pa.StructArray.from_arrays(section_fields.values(), section_fields)
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": n_tokens,
        "n_crossing": np.diff(
            np.searchsorted(crossing_tokens, sizes_to_offsets(n_tokens))
        ),
        "unattributed": token_counts[unattributed_idx],
        "sections": pa.ListArray.from_arrays(section_offsets, sections),
    }


def _allocate_tokens(
    starts: np.ndarray, stops: np.ndarray, edges: np.ndarray, rule: AllocationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join tokens to sections. Return section counts and the boundary-crossing tokens."""
    n_contained = np.searchsorted(stops, edges[1:], "right") - np.searchsorted(
        starts, edges[:-1]
    )
    edge_tokens = np.searchsorted(stops, edges, "right")
    crossing_tokens = np.unique(
        edge_tokens[np.append(starts, edges[-1])[edge_tokens] < edges]
    )

    first_section = np.searchsorted(edges, starts[crossing_tokens], "right") - 1
    n_spanned = np.searchsorted(edges, stops[crossing_tokens]) - first_section
    token = np.repeat(crossing_tokens, n_spanned)
    section = concat_ranges(first_section, n_spanned)
    overlap = stops[token].clip(max=edges[section + 1]) - starts[token].clip(
        min=edges[section]
    )
    allocated = np.bincount(section, rule(token, overlap), len(n_contained)).astype(
        np.float64
    )
    return n_contained.clip(0) + allocated, crossing_tokens
