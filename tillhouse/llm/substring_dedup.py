"""Substring deduplication by streaming texts through suffix automata built on reference shards.

The corpus is its own reference, so streaming all of it through every shard would be quadratic in
its size. Two levels of fingerprinting prune the comparisons:

1. Winnowing (Schleimer et al., 2003) selects the same anchor in identical windows. Only passages
   around anchors that occur more than once can contain a duplicate.
2. Each window of those passages is mapped to its source: an earlier passage that contains a window
   with the same hash.

The sources form the reference shards. The most referenced ones are built into a bounded number of
broadcast automata; the other shards are co-located with their query passages by a shuffle. Removal
depends only on the automata's matching statistics, which are computed on the actual words. A 64-bit
hash collision can therefore hide the source of one window, but never causes a false removal.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import (
    Columns,
    binary_array,
    sizes_to_offsets,
    concat_batches,
    map_batches,
    map_groups,
    map_texts,
    concat_ranges,
    run_offsets,
    text_bytes,
    text_slices,
)
from tillhouse.llm.rows import deduplicate_by_id
from tillhouse.llm.suffix_automaton import SuffixAutomaton, maximal_spans
from tillhouse.llm.words import Words, mix
from tillhouse.storage.scratch import materialize, temporary_tables

PASSAGE_KEY = ["doc_id", "start"]
SOURCE_KEY = ["source_doc", "source_start"]
SPANS_SCHEMA = "doc_id long, start long, stop long"

# Map-side combine size: within this much text, only one row per fingerprint keeps its unsalted key.
COMBINER_BYTES = 8 << 20
REPEATS_PER_KEY = 64


@dataclass(frozen=True)
class SubstringDedupConfig:
    """The minimum duplicate length, and the passage and shard sizes.

    A passage has at most `passage_windows` windows of `min_words` words, and a shard has about
    `shard_passages` passages. This bounds the size of the `broadcast_shards` for any corpus.
    """

    min_words: int = 50
    passage_windows: int = 128
    shard_passages: int = 256
    broadcast_shards: int = 4

    @property
    def anchor_choices(self) -> int:
        """Number of positions in a window where its anchor, an n-gram 2/5 as long, can start."""
        return self.min_words - max(self.min_words * 2 // 5, 1) + 1

    @property
    def max_broadcast_bytes(self) -> int:
        """Size limit that keeps passages with extremely long words out of the broadcast."""
        return 64 * (self.passage_windows + self.min_words)

    def anchors(self, docs: pa.RecordBatch) -> Columns:
        """Select the n-grams that have the minimum hash in at least one window."""
        words = Words.of(docs["text"])
        n_choices = self.anchor_choices
        width = self.min_words - n_choices + 1
        hashes = words.gram_hashes(width)
        offsets = sizes_to_offsets(words.gram_counts(width))
        windows = concat_ranges(offsets[:-1], words.gram_counts(self.min_words))
        minima = np.zeros(len(hashes) + n_choices - 1, np.uint64)
        minima[windows + n_choices - 1] = _sliding_extreme(
            np.minimum, hashes, n_choices
        )[windows]
        selected = np.flatnonzero(
            hashes == _sliding_extreme(np.maximum, minima, n_choices)
        )
        doc_idx = np.searchsorted(offsets, selected, "right") - 1
        doc_ids = docs["doc_id"].to_numpy()[doc_idx]
        return {
            "key": hashes[selected],
            "doc_id": doc_ids,
            "start": selected - offsets[doc_idx],
        }

    def passages(self, docs: pa.RecordBatch) -> Columns:
        """Merge all windows that contain one of a text's repeated `anchors` into passages."""
        words = Words.of(docs["text"])
        doc_idx = docs["anchors"].value_parent_indices().to_numpy()
        anchors = docs["anchors"].flatten().to_numpy()
        last_window = words.counts - self.min_words
        first = words.bounds[doc_idx] + np.maximum(anchors - self.anchor_choices + 1, 0)
        last = words.bounds[doc_idx] + np.minimum(anchors, last_window[doc_idx])
        doc_idx, first, stop = _merge_intervals(doc_idx, first, last + 1)

        n_passages = -((first - stop) // self.passage_windows)
        doc_idx = np.repeat(doc_idx, n_passages)
        stop = np.repeat(stop, n_passages)
        first = (
            np.repeat(first, n_passages)
            + concat_ranges(0, n_passages) * self.passage_windows
        )
        last_word = np.minimum(first + self.passage_windows, stop) + self.min_words - 2
        data = words.data.tobytes()
        return {
            "doc_id": docs["doc_id"].to_numpy()[doc_idx],
            "start": first - words.bounds[doc_idx],
            "text": [
                data[a:b] for a, b in zip(words.starts[first], words.ends[last_word])
            ],
        }

    def windows(self, passages: pa.RecordBatch) -> Columns:
        """Return the hash of every window, with the key of the passage that contains it."""
        words = Words.of(passages["text"])
        counts = words.gram_counts(self.min_words)
        passage_keys = {
            name: np.repeat(passages[name].to_numpy(), counts) for name in PASSAGE_KEY
        }
        return {"key": words.gram_hashes(self.min_words), **passage_keys}

    def spans(self, automaton: SuffixAutomaton, queries: Columns) -> Columns:
        """Find the maximal spans of the query passages that occur earlier in the automaton."""
        matches = []
        for doc_id, start, text in _iter_passages(queries):
            lengths = automaton.matching_statistics(_place(doc_id, start), text.split())
            for first, stop in maximal_spans(lengths, self.min_words):
                matches.append((doc_id, start + first, start + stop))
        return dict(
            zip(
                ("doc_id", "start", "stop"),
                np.array(matches, np.int64).reshape(-1, 3).T,
            )
        )


def remove_repeated_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return n_words, n_removed, removed `spans` and remaining `text` for each (doc_id, text).

    A word is removed if it is part of a sequence of at least `min_words` words that also starts
    earlier, in a document with a smaller doc_id or in the same document. Words are compared without
    normalization, ignoring the whitespace between them. Spans are zero-based word offsets, and the
    rest of the text is unchanged.

    Null text is treated as empty, and long texts are not truncated. Rows with a null doc_id are
    dropped and the rest are deduplicated by doc_id. Other columns are ignored, and empty input
    produces an empty result.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    with temporary_tables(docs.sparkSession) as store:
        passages = store(_find_candidate_passages(docs, config))
        pairs = store(_find_candidate_pairs(passages, config))
        query_counts = pairs.groupBy(*SOURCE_KEY).agg(count("*").alias("readers"))
        sources = store(
            passages.join(query_counts.toDF(*PASSAGE_KEY, "readers"), PASSAGE_KEY)
        )
        broadcast_sources = store(_select_broadcast_sources(sources, config))
        shuffle_sources = sources.join(broadcast_sources, PASSAGE_KEY, "left_anti")
        matches = _match_broadcast(broadcast_sources, pairs, passages, config).union(
            _match_shuffled(shuffle_sources, pairs, passages, config)
        )
        sorted_spans = sort_array(collect_set(struct("start", "stop")))
        spans = materialize(matches.groupBy("doc_id").agg(sorted_spans.alias("spans")))
    schema = """doc_id long, n_words long, n_removed long,
        spans array<struct<start: long, stop: long>>, text string"""
    return map_texts(docs.join(spans, "doc_id", "left"), _remove_spans, schema)


def _compute_fingerprints(
    df: DataFrame, hash_fn: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    def hash_and_combine(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in text_slices(batches, COMBINER_BYTES):
            yield _salt_repeated_keys(
                concat_batches([hash_fn(part) for part in text_slices([chunk])])
            )

    return map_batches(df, hash_and_combine, "key long, doc_id long, start long")


def _salt_repeated_keys(fingerprints: Columns) -> Columns:
    """Salt all but the earliest row of each key, and copy that row to each salted key.

    This limits skew: a phrase found in every document sends only one row per chunk to the same task.
    """
    order = np.lexsort(
        (fingerprints["start"], fingerprints["doc_id"], fingerprints["key"])
    )
    keys, doc_ids, starts = (
        fingerprints[name][order] for name in ("key", *PASSAGE_KEY)
    )
    offsets = run_offsets(keys)
    earliest = offsets[:-1]
    counts = np.diff(offsets) - 1
    group_start = np.repeat(earliest, counts)
    rank = concat_ranges(0, counts)
    bucket, rank_in_bucket = np.divmod(rank, REPEATS_PER_KEY)
    salted = keys[group_start]
    for salt in (doc_ids[group_start], starts[group_start], bucket):
        salted = mix(salted + salt.astype(np.uint64))
    rows = np.concatenate(
        [earliest, group_start + rank + 1, group_start[rank_in_bucket == 0]]
    )
    keys = np.concatenate([keys[earliest], salted, salted[rank_in_bucket == 0]])
    return {"key": keys.view(np.int64), "doc_id": doc_ids[rows], "start": starts[rows]}


def _find_candidate_passages(
    docs: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    occurrences = count("*").over(Window.partitionBy("key"))
    # Sort so that a retried task produces the same chunks, and therefore the same salted keys.
    anchors = _compute_fingerprints(docs.sortWithinPartitions("doc_id"), config.anchors)
    repeated = anchors.withColumn("n", occurrences).where("n > 1")
    per_doc = repeated.groupBy("doc_id").agg(
        sort_array(collect_list("start")).alias("anchors")
    )
    schema = "doc_id long, start long, text binary"
    return map_texts(docs.join(per_doc, "doc_id"), config.passages, schema)


def _find_candidate_pairs(
    passages: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Return the (passage, source) pairs to compare. A passage can be its own source."""
    by_hash = Window.partitionBy("key").orderBy(*PASSAGE_KEY)
    frame = by_hash.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source_cols = {
        alias: F.first(name).over(frame) for name, alias in zip(PASSAGE_KEY, SOURCE_KEY)
    }
    window_hashes = _compute_fingerprints(passages, config.windows)
    ranked = window_hashes.withColumns({**source_cols, "n": row_number().over(by_hash)})
    return ranked.where("n > 1").select(*PASSAGE_KEY, *SOURCE_KEY).distinct()


def _select_broadcast_sources(
    sources: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    order = [desc("readers"), *PASSAGE_KEY]
    eligible = sources.where(octet_length("text") <= config.max_broadcast_bytes)
    selected = eligible.orderBy(*order).limit(
        config.broadcast_shards * config.shard_passages
    )
    return selected.withColumn(
        "shard", pmod(xxhash64(*PASSAGE_KEY), config.broadcast_shards or 1)
    )


def _join_pairs_to_sources(
    pairs: DataFrame, sources: DataFrame, *columns: str
) -> DataFrame:
    """Inner-join candidate pairs to `sources`, adding the given source columns."""
    return pairs.join(
        sources.select(*PASSAGE_KEY, *columns).toDF(*SOURCE_KEY, *columns), SOURCE_KEY
    )


def _match_broadcast(
    sources: DataFrame,
    pairs: DataFrame,
    passages: DataFrame,
    config: SubstringDedupConfig,
) -> DataFrame:
    def build_shard(shard: Columns) -> Columns:
        serialized = np.array([pickle.dumps(tuple(_build_automaton(shard)))], object)
        return {"shard": shard["shard"][:1], "automaton": serialized}

    automata = map_groups(
        sources, ["shard"], build_shard, "shard long, automaton binary"
    ).collect()
    automata_bc = sources.sparkSession.sparkContext.broadcast(dict(automata))

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch["shard"].unique():
                automaton = SuffixAutomaton(
                    *pickle.loads(automata_bc.value[shard.as_py()])
                )
                yield config.spans(
                    automaton, batch.filter(pc.equal(batch["shard"], shard))
                )

    assignments = (
        _join_pairs_to_sources(pairs, sources, "shard")
        .select(*PASSAGE_KEY, "shard")
        .distinct()
    )
    return map_batches(
        passages.join(assignments, PASSAGE_KEY), match_batches, SPANS_SCHEMA
    )


def _match_shuffled(
    sources: DataFrame,
    pairs: DataFrame,
    passages: DataFrame,
    config: SubstringDedupConfig,
) -> DataFrame:
    """Match passages via a shuffle, salting hot sources across shards to spread their queries."""
    sources = sources.withColumn("lanes", ceil(col("readers") / config.shard_passages))
    n_shards = (
        sources.agg(F.sum("lanes")).first()[0] or 0
    ) // config.shard_passages + 1
    salted = sources.withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    references = salted.withColumn(
        "shard", pmod(xxhash64(*PASSAGE_KEY, "lane"), n_shards)
    )
    salt = pmod(xxhash64(*PASSAGE_KEY), "lanes")
    shard = pmod(xxhash64(*SOURCE_KEY, salt), n_shards).alias("shard")
    assignments = (
        _join_pairs_to_sources(pairs, sources, "lanes")
        .select(*PASSAGE_KEY, shard)
        .distinct()
    )
    queries = passages.join(assignments, PASSAGE_KEY).withColumn(
        "is_source", lit(False)
    )
    tagged = queries.union(
        references.withColumn("is_source", lit(True)).select(*queries.columns)
    )

    def match_shard(rows: Columns) -> Columns:
        automaton = _build_automaton(
            {name: values[rows["is_source"]] for name, values in rows.items()}
        )
        query_rows = {name: values[~rows["is_source"]] for name, values in rows.items()}
        return config.spans(automaton, query_rows)

    return map_groups(tagged, ["shard"], match_shard, SPANS_SCHEMA)


def _place(doc_id: int, word_offset: int) -> int:
    return doc_id * 2**32 + word_offset


def _iter_passages(passages: Columns) -> Iterator[tuple[int, int, bytes]]:
    return zip(*(passages[name].tolist() for name in (*PASSAGE_KEY, "text")))


def _build_automaton(sources: Columns) -> SuffixAutomaton:
    rows = sorted(_iter_passages(sources))
    return SuffixAutomaton.of(
        (_place(doc_id, start), text.split()) for doc_id, start, text in rows
    )


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum or maximum of each sliding window of `width` values, by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _merge_intervals(
    doc_idx: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge sorted word intervals that overlap or are adjacent within the same document."""
    max_stops = np.maximum.accumulate(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_stops[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    return (
        doc_idx[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        max_stops[is_boundary[1:]],
    )


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    words = Words.of(docs["text"])
    spans = docs["spans"].flatten()
    doc_idx = docs["spans"].value_parent_indices().to_numpy()
    positions = (
        spans.field(name).to_numpy() + words.bounds[doc_idx]
        for name in ("start", "stop")
    )
    doc_idx, starts, stops = _merge_intervals(doc_idx, *positions)
    span_offsets = np.searchsorted(doc_idx, np.arange(len(docs) + 1))
    merged = [starts - words.bounds[doc_idx], stops - words.bounds[doc_idx]]

    data, text_offsets = text_bytes(docs["text"])
    byte_starts = words.starts[starts]
    byte_stops = words.ends[stops - 1]
    remaining = [data[a:b] for a, b in zip([0, *byte_stops], [*byte_starts, len(data)])]
    text_offsets = (
        text_offsets - sizes_to_offsets(byte_stops - byte_starts)[span_offsets]
    )
    return {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(stops - starts)[span_offsets]),
        "spans": pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(merged, ["start", "stop"])
        ),
        "text": binary_array(np.concatenate(remaining), text_offsets).view(
            pa.large_string()
        ),
    }
