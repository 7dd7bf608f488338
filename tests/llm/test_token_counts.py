from collections import Counter
from random import Random

import pytest
import tiktoken

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, table
from tillhouse.llm import token_counts
from tillhouse.llm.jobs import BYTE_VOCABULARY, read_tokenizer_file
from tillhouse.llm.token_counts import (
    sections_from_fields,
    sections_from_lines,
    count_tokens,
)

SCHEMA = "doc_id long, text string, sections array<struct<name: string, length: int>>"
REFERENCE_RULES = {
    token_counts.by_first_character: lambda section_ids: {section_ids[0]: 1},
    token_counts.by_majority: lambda section_ids: {
        Counter(section_ids).most_common(1)[0][0]: 1
    },
    token_counts.in_proportion: lambda section_ids: {
        section_id: count / len(section_ids)
        for section_id, count in Counter(section_ids).items()
    },
}


@pytest.fixture(scope="module")
def ranks():
    return token_counts.parse_ranks(read_tokenizer_file(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def encoding(ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def get_token_sections(encoding, text, lengths):
    """For each token, yield the section index of each character (None past the last section)."""
    sections = [n for n, length in enumerate(lengths) for _ in range(length or 0)]
    sections += [None] * len(text)
    char_indices = iter([n for n, char in enumerate(text) for _ in char.encode()])
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        yield [sections[n] for n in sorted({next(char_indices) for _ in token})]


@pytest.mark.parametrize("rule", REFERENCE_RULES)
def test_token_allocation_matches_per_character_reference(spark, ranks, encoding, rule):
    rng = Random(1)
    parts = [
        " international",
        " the",
        "é",
        "🦜",
        "東京",
        "\n\n",
        "  ",
        "<|endoftext|>",
        "1234",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(150)]
    lengths = [None, -2, 0, 0, 1, 1, 2, 3, 5, 8, 30]
    rows = [
        (n, text, [(f"s{k}", rng.choice(lengths)) for k in range(rng.randrange(12))])
        for n, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    result = collect_by_id(count_tokens(table(spark, rows, SCHEMA), ranks, rule))
    for doc_id, text, sections in rows:
        tokens = list(
            get_token_sections(encoding, text or "", [length for _, length in sections])
        )
        expected, row = Counter(), result[doc_id]
        for section_ids in tokens:
            expected.update(REFERENCE_RULES[rule](section_ids))
        assert row.n_tokens == len(tokens)
        assert row.n_crossing == sum(
            len(set(section_ids)) > 1 for section_ids in tokens
        )
        actual = [*(section.tokens for section in row.sections), row.unattributed]
        assert actual == pytest.approx(
            [expected[n] for n in [*range(len(sections)), None]]
        )


def test_fields_are_concatenated_before_tokenization(spark, ranks):
    schema = "doc_id long, title string, lead string, body string"
    df = table(spark, [(1, "Some inter", None, "national news")], schema)
    (row,) = count_tokens(
        sections_from_fields(df, ["title", "lead", "body"], ""), ranks
    ).collect()
    assert (row.n_tokens, row.n_crossing) == (3, 1)
    assert row.sections == [
        ("title", 0, 10, 1),
        ("lead", 10, 10, 0),
        ("body", 10, 23, 2),
    ]


def test_line_token_counts_sum_to_total_for_long_text(spark, ranks, encoding):
    text = "A line of its own, über alles.\n\n" * 20_000 + "x" * 50_000
    (row,) = count_tokens(
        sections_from_lines(documents(spark, [text])), ranks
    ).collect()
    assert sum(line.tokens for line in row.sections) == len(
        encoding.encode_ordinary(text)
    )
    assert row.sections[-1][:3] == ("line 40001", len(text) - 50_000, len(text))


def test_counts_tokens_in_long_whitespace_runs(spark, ranks, encoding):
    texts = [
        " " * size + suffix
        for size in (255, 256, 257, 258, 513)
        for suffix in ("", "word")
    ]
    actual = collect_by_id(
        count_tokens(
            sections_from_lines(documents(spark, [*texts, " " * 2 * 10**6 + "a"])),
            ranks,
        )
    )
    expected = [*(len(encoding.encode_ordinary(text)) for text in texts), 2 * 10**6]
    assert [actual[doc_id].n_tokens for doc_id in range(len(expected))] == expected


def test_handles_duplicate_rows_nulls_and_empty_input(spark, ranks):
    rows = [(None, "word", None), (None, "word", None), (3, "word", [None])]
    result = count_tokens(table(spark, rows, SCHEMA), ranks).collect()
    assert result == [(None, 1, 0, 1, [])] * 2 + [(3, 1, 0, 1, [(None, 0, 0, 0)])]
    assert count_tokens(
        sections_from_lines(documents(spark, [None])), ranks
    ).collect() == [(0, 0, 0, 0, [])]
    assert count_tokens(table(spark, [], SCHEMA), ranks).collect() == []
