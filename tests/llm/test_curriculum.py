from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, table
from tillhouse.llm.curriculum import (
    plan_curriculum,
    assign_schedules_round_robin,
    count_words,
)
from tillhouse.llm.jobs import production_curriculum

SCHEMA = "doc_id long, source string, text string"


def plan(spark, rows, schedules, budget, max_epochs):
    schedules = table(spark, schedules, "source string, schedule array<double>")
    return plan_curriculum(
        count_words(table(spark, rows, SCHEMA)), schedules, budget, max_epochs
    )


def redistribute_excess(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, redistributing any excess until no source exceeds `max_epochs`."""
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        if not (
            over_limit := {
                source
                for source in uncapped
                if scale * weights[source] > max_epochs * sizes[source]
            }
        ):
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_epochs * sizes[source] for source in over_limit}
    return capped


def test_sampled_words_match_targets_with_skewed_sources_and_edge_cases(spark):
    rng = Random(1)
    sources = (
        ["B"] * 40 + ["a"] * 300 + ["b"] * 90 + ["z"] * 200 + ["é"] * 3 + [None] * 60
    )
    rows = [(n, source, "w " * rng.randrange(50)) for n, source in enumerate(sources)]
    rows += [(-1, "a", None), (-2, "a", "\n"), (-3, "a", "x\ty\xa0z " * 1500)]
    docs = table(spark, [*rows, rows[0], (None, "a", "no id")], SCHEMA)
    result = collect_by_id(production_curriculum(docs).usage())
    assert result == collect_by_id(production_curriculum(docs.repartition(5)).usage())
    assert len(result) == len(rows)

    source_sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for doc_id, source, text in rows:
        row = result[doc_id]
        assert row.size == len((text or "").encode().split())
        assert row.taken == len(row.steps) * row.size and len(row.steps) <= 2
        source_sizes[source] += row.size
        sampled_words[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    targets = redistribute_excess(
        source_sizes, {"B": 3, "a": 1, "b": 2, "z": 3, "é": 1, None: 2}, 1.5, 2
    )
    for row in result.values():
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_words[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )
    steps = sorted(step for row in result.values() for step in row.steps)
    assert steps == list(range(1, len(steps) + 1))


def test_sequence_follows_schedules_throughout_training(spark):
    schedules = {
        "fading": [2.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "dip": [3.0, 0.0, 0.0, 3.0],
    }
    rows = [(n, source, "one two") for n, source in enumerate(list(schedules) * 200)]
    sequence = (
        plan(spark, rows, list(schedules.items()), 1, 1)
        .sequence()
        .orderBy("step")
        .collect()
    )
    assert [row.position for row in sequence] == sorted(
        row.position for row in sequence
    )
    assert [row.words_so_far for row in sequence] == list(range(2, 1201, 2))
    positions = np.linspace(0, 1, 3001)
    for source, knots in schedules.items():
        cumulative_weight = np.interp(
            positions, np.linspace(0, 1, len(knots)), knots
        ).cumsum()
        cumulative_docs = np.searchsorted(
            [row.position for row in sequence if row.source == source], positions
        )
        assert (
            np.abs(
                cumulative_docs - 200 * cumulative_weight / cumulative_weight[-1]
            ).max()
            < 1
        )


def test_arrange_repeats_rows_in_training_order(spark):
    rows = [(n, "ab"[n % 2], "same size") for n in range(20)]
    curriculum = plan(
        spark, rows, [("a", [1.0]), ("b", [1.0])], budget=9, max_epochs=2.5
    )
    docs = table(spark, rows, SCHEMA)
    arranged = curriculum.arrange(docs)
    assert arranged.columns == docs.columns
    expected_order = [
        row.doc_id for row in curriculum.sequence().orderBy("step").collect()
    ]
    assert [row.doc_id for row in arranged.collect()] == expected_order
    assert len(expected_order) == 50 and sorted(expected_order[:20]) == list(range(20))


def test_sources_without_positive_weight_are_not_sampled(spark):
    schedules = [
        ("a", [1.0]),
        ("a", [5.0]),
        ("b", [0.0, -1.0, None]),
        ("c", None),
        ("d", []),
    ]
    rows = [(n, source, "x y") for n, source in enumerate("abcde")]
    result = collect_by_id(
        plan(spark, rows, schedules, budget=0.4, max_epochs=4).usage()
    )
    assert [(result[n].target, result[n].taken) for n in range(5)] == [(4, 4)] + [
        (0, 0)
    ] * 4


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_input_without_words(spark, rows):
    word_counts = count_words(table(spark, rows, SCHEMA))
    usage = plan_curriculum(
        word_counts, assign_schedules_round_robin(word_counts, [[1]]), 1.5, 2
    ).usage()
    assert usage.collect() == [(1, 0, 0, 0.0, 0, None, [])] * len(rows)
