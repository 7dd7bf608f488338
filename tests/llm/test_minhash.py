from itertools import combinations
from math import comb
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    connected_components,
    documents,
    generate_words,
    table,
)
from tillhouse.llm.minhash import MinHash, find_near_duplicates


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    component_ids = connected_components(list(range(len(texts))), edges)
    return {
        i: (i, len(shingle_set), component_ids[i], component_ids[i] == i)
        for i, shingle_set in enumerate(shingle_sets)
    }


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_words(rng, 1)[0]
    return words


def generate_near_duplicate_corpus():
    """Generate variants above and below the Jaccard threshold, a chain of small edits, and a very long pair."""
    rng = Random(3)
    base, chain, long_doc = (generate_words(rng, size) for size in (120, 90, 60_000))
    texts = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(120)]
    texts += [chain := apply_random_edits(rng, chain, 1) for _ in range(25)]
    texts += [generate_words(rng, 40) + base[:40] for _ in range(30)]
    texts += [long_doc, apply_random_edits(rng, long_doc, 200), *texts[:5]]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        "a b",
        "A\n b",
        "b a",
        "a b c d",
        "a b c d a b c d",
    ]


@pytest.mark.parametrize("width, block_rows", [(4, 1024), (5, 16)])
def test_components_match_brute_force(spark, width, block_rows):
    texts = generate_near_duplicate_corpus()
    result = find_near_duplicates(
        documents(spark, texts), MinHash(shingle_words=width), block_rows
    )
    assert collect_by_id(result) == brute_force_near_duplicates(texts, width)


def test_links_pairs_at_threshold_but_not_below(spark):
    first, second = ([f"{letter}{n}" for n in range(100)] for letter in "ab")
    texts = [" ".join(words) for words in (first, first[:80], second, second[:79])]
    result = collect_by_id(
        find_near_duplicates(documents(spark, texts), MinHash(shingle_words=1))
    )
    assert [result[doc_id].component_id for doc_id in range(4)] == [0, 0, 2, 3]


def test_false_negative_rate_at_threshold_is_within_bound():
    minhash, match_prob = MinHash(), 0.8 + 0.2 / 256
    size = minhash.batch_size
    batch_pmf = [
        comb(size, m) * match_prob**m * (1 - match_prob) ** (size - m)
        for m in range(size + 1)
    ]
    survival_probs = np.ones(1)
    for min_matches in minhash.least_matches:
        survival_probs = np.convolve(survival_probs, batch_pmf)
        survival_probs[:min_matches] = 0
    assert (
        1 - survival_probs.sum() + (1 - match_prob**minhash.band_size) ** minhash.bands
        < 1.5e-5
    )


def test_prunes_dissimilar_candidates_before_exact_comparison():
    rng, minhash = Random(5), MinHash()
    base = generate_words(rng, 200)
    texts = [
        " ".join(apply_random_edits(rng, base, num_edits))
        for num_edits in (0, 1, 25, 30)
    ]
    sketch = minhash.sketch(pa.record_batch({"doc_id": range(4), "text": texts}))
    tile = dict.fromkeys(["band", "block", "low", "high"], np.zeros(4, int)) | {
        "team": np.arange(4),
        "n_shingles": np.array(sketch["n_shingles"]),
        "signature": np.array(sketch["signature"], object),
    }
    assert list(zip(*minhash.candidates(tile))) == [(0, 1)]


def test_drops_duplicate_rows_and_null_ids(spark):
    docs = table(
        spark, [(-5, "a"), (-5, "a"), (None, "a"), (9, "a")], "doc_id long, text string"
    )
    assert sorted(find_near_duplicates(docs).collect()) == [
        (-5, 1, -5, True),
        (9, 1, -5, False),
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_input_without_words(spark, texts):
    assert collect_by_id(
        find_near_duplicates(documents(spark, texts))
    ) == brute_force_near_duplicates(texts, 5)
