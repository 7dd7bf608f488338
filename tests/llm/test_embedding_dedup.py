import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, connected_components, table
from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def run(spark, vectors, labels, **options):
    rows = [(n, vector.tolist(), int(labels[n])) for n, vector in enumerate(vectors)]
    result = collect_by_id(
        find_near_duplicate_vectors(table(spark, rows, SCHEMA), **options)
    )
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return [result[n] for n in range(len(rows))], adjacency


@pytest.mark.parametrize("dimension, offset", [(64, 0), (256, 0), (64, 1.0)])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimension, offset):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(2000, dimension)) + offset)
    above = generate_vectors_at_cosine(rng, base[:600], 0.931)
    below = generate_vectors_at_cosine(rng, base[-300:], 0.929)
    rows, adjacency = run(spark, np.vstack([base, 3 * above, below]), np.zeros(2900))
    link_counts = np.array([row.n_links for row in rows])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.97 * adjacency.sum()


def test_counts_all_links_in_large_clusters_of_near_and_exact_duplicates(spark):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(300, 32)))
    cluster = generate_vectors_at_cosine(rng, base[[0] * 200], 0.991)
    chain = [base[1:2]]
    for _ in range(20):
        chain.append(generate_vectors_at_cosine(rng, chain[-1], 0.96))
    vectors = np.vstack([base, cluster, cluster[[3] * 100], *chain[1:]])
    labels = np.where(np.arange(len(vectors)) % 7 == 0, 1, 0)
    rows, adjacency = run(spark, vectors, labels, block_rows=32)
    component_ids = connected_components(
        list(range(len(rows))), np.argwhere(adjacency).tolist()
    )
    assert rows == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(rows))
    ]


def test_large_dense_cluster_avoids_pairwise_comparison(spark):
    """Comparing all five billion pairs, each in dozens of candidate lists, would be too slow."""
    embedding_expr = (
        "transform(sequence(1, 16), axis -> hash(axis) / 2e9 + hash(axis, id) / 4e10)"
    )
    vectors = spark.range(100_000).selectExpr(
        "id AS vec_id", f"{embedding_expr} AS embedding", "1 AS label"
    )
    result = (
        find_near_duplicate_vectors(vectors).groupBy("n_links", "component_id").count()
    )
    assert result.collect() == [(99_999, 0, 100_000)]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0, -np.inf],
    ]
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(50, [1.0, 0.0], None), (51, [1.0, 0.0], None), (52, [1.0, 0.0, 0.0], 1)]
    expected = {row[0]: (row[0], 0, row[0], True) for row in rows}
    rows += [(1, [1.0, 0.0], 1)] * 2 + [(None, [1.0, 0.0], 1)]
    rows += [(2, [1e300, 1e298], 1), (3, [1e-300, 0.0], 1)]
    expected |= {n: (n, 2, 1, n == 1) for n in (1, 2, 3)}
    assert (
        collect_by_id(find_near_duplicate_vectors(table(spark, rows, SCHEMA)))
        == expected
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []
