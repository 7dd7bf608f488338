import subprocess
import sys
from collections import defaultdict
from random import Random

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, table
from tillhouse.llm.exact_dedup import (
    BASE,
    MERSENNE_PRIME,
    Fingerprinter,
    find_exact_duplicates,
)

LONG_TEXT = "Long Tëxt " * 30_000


def brute_force_duplicates(texts, fold_case, select_keep_id):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        groups[data.lower() if fold_case else data].append(doc_id)
    return {
        doc_id: (doc_id, select_keep_id(ids), len(ids), doc_id == select_keep_id(ids))
        for ids in groups.values()
        for doc_id in ids
    }


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_chunked_fingerprint_matches_polynomial_hash_of_full_text(spark, chunk_bytes):
    texts = [*EDGE_CASE_TEXTS, "seven b", "fourteen bytes", LONG_TEXT[:300]]
    fingerprints = collect_by_id(
        Fingerprinter(chunk_bytes=chunk_bytes).fingerprints(documents(spark, texts))
    )
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        expected_hash = (
            sum(byte * BASE**i for i, byte in enumerate(data)) % MERSENNE_PRIME
        )
        assert fingerprints[doc_id] == (doc_id, len(data), expected_hash)


@pytest.mark.parametrize(
    "fold_case, keep, pick", [(False, F.min, min), (True, F.max, max)]
)
def test_matches_brute_force_on_edge_case_long_and_heavily_duplicated_texts(
    spark, fold_case, keep, pick
):
    texts = [
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "a",
        "a\0",
        LONG_TEXT,
        LONG_TEXT,
        LONG_TEXT.lower(),
        LONG_TEXT[:-1] + "!",
    ]
    texts += ["a hot text"] * 600
    result = find_exact_duplicates(
        documents(spark, texts), Fingerprinter(fold_case), keep
    )
    assert collect_by_id(result) == brute_force_duplicates(texts, fold_case, pick)


def test_colliding_fingerprints_never_merge_different_texts(spark):
    rng = Random(1)
    texts = ["same" + "".join(rng.choices("ab", k=3)) for _ in range(40)]
    docs = documents(spark, texts)
    weak_fingerprinter = Fingerprinter(chunk_bytes=2, modulus=5)
    assert weak_fingerprinter.fingerprints(docs).select(
        "fingerprint"
    ).distinct().count() < len(set(texts))
    assert collect_by_id(
        find_exact_duplicates(docs, weak_fingerprinter)
    ) == brute_force_duplicates(texts, False, min)


def test_drops_duplicate_rows_and_null_ids(spark):
    docs = table(
        spark, [(-5, "a"), (-5, "a"), (None, "a"), (9, "a")], "doc_id long, text string"
    )
    assert sorted(find_exact_duplicates(docs).collect()) == [
        (-5, -5, 2, True),
        (9, -5, 2, False),
    ]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_task_unpickles_without_tillhouse_installed(tmp_path):
    unpickle_script = "import pickle, sys; sys.modules['tillhouse'] = None; pickle.load(sys.stdin.buffer)"
    pickled_task = cloudpickle.dumps(Fingerprinter().fingerprints)
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
    )
