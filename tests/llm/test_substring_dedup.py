from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    table,
    split_words,
)
from tillhouse.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_repeated_substrings,
)
from tillhouse.llm.suffix_automaton import SuffixAutomaton, maximal_spans

PASSAGE = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(PASSAGE, max_size=4), PASSAGE, st.integers(0, 4))
def test_matching_statistics_count_only_earlier_occurrences(
    references, query, query_index
):
    passages = [(100 * i, words) for i, words in enumerate(references)]
    earliest_end = {}
    for offset, words in passages:
        for stop in range(1, len(words) + 1):
            for start in range(stop):
                earliest_end.setdefault(tuple(words[start:stop]), offset + stop)
    query_offset = 100 * query_index
    expected = [
        sum(
            earliest_end.get(tuple(query[i:stop]), 999) < query_offset + stop
            for i in range(stop)
        )
        for stop in range(1, len(query) + 1)
    ]
    assert (
        SuffixAutomaton.of(passages).matching_statistics(query_offset, query)
        == expected
    )


def test_spans_are_maximal_and_meet_min_length():
    assert list(maximal_spans([1, 2, 3, 4, 3, 0, 1, 2, 1, 2, 3], 3)) == [
        (0, 4),
        (2, 5),
        (8, 11),
    ]


def assert_equals_brute_force(spark, texts, config):
    result = collect_by_id(remove_repeated_substrings(documents(spark, texts), config))
    seen = set()
    assert result.keys() == texts.keys()
    for doc_id in sorted(texts):
        words, removed, row = split_words(texts[doc_id]), set(), result[doc_id]
        for start in range(len(words) - config.min_words + 1):
            window = tuple(words[start : start + config.min_words])
            removed.update(
                range(start, start + config.min_words) if window in seen else ()
            )
            seen.add(window)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [i for span in row.spans for i in range(*span)] == sorted(removed)
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]


@pytest.mark.parametrize("broadcast_shards", [0, 2, 500])
def test_removes_injected_duplicates_with_and_without_broadcast(
    spark, broadcast_shards
):
    rng = Random(7)
    passages = [generate_words(rng, size) for size in (19, 20, 21, 60, 400)]
    word_lists = [generate_words(rng, 30_000), ["echo"] * 300, ["tick", "tock"] * 10]
    for _ in range(80):
        parts = [generate_words(rng, rng.randrange(30)) for _ in range(2)]
        parts += rng.choices(passages, k=rng.randrange(3))
        word_lists.append(
            [word for part in rng.sample(parts, len(parts)) for word in part]
        )
    word_lists.append(word_lists[0][100:])
    texts = [
        rng.choice([" ", "\n", " \t "]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS
    ids = rng.sample(range(-(2**61), 2**61), len(texts))
    config = SubstringDedupConfig(
        20, passage_windows=50, shard_passages=8, broadcast_shards=broadcast_shards
    )
    assert_equals_brute_force(spark, dict(zip(ids, texts)), config)


@pytest.mark.parametrize("min_words", [1, 7])
def test_matches_brute_force_on_random_text_with_small_vocabulary(spark, min_words):
    rng = Random(min_words)
    texts = {n: " ".join(generate_words(rng, n, vocabulary=3)) for n in range(60)}
    assert_equals_brute_force(
        spark,
        texts,
        SubstringDedupConfig(min_words, passage_windows=9, shard_passages=5),
    )


def test_preserves_remaining_whitespace_and_ignores_duplicate_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "y z q"), (2, "x\n\na  b\tc\ny z q")]
    result = collect_by_id(
        remove_repeated_substrings(
            table(spark, rows, "doc_id long, text string"), SubstringDedupConfig(3)
        )
    )
    assert {doc_id: row.text for doc_id, row in result.items()} == {
        1: "a b c",
        2: "x\n\n\ny z q",
    }


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "too short"}])
def test_handles_empty_input_and_texts_shorter_than_min_words(spark, texts):
    assert_equals_brute_force(spark, texts, SubstringDedupConfig())
