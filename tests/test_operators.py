"""Test the distributed operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, count
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import collect_row_counts, settings
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.edit_distance import find_similar_pairs
from tillhouse.operators.hierarchy import (
    find_cycle_members,
    sum_over_descendants,
    trace_to_roots,
)
from tillhouse.operators.joins import join_null_safe, join_salted
from tillhouse.operators.ordered import (
    ROW_NUMBER,
    AdjacentValue,
    OrderedGroups,
    RunningTotal,
)
from tillhouse.storage.scratch import materialize


def test_ordered_groups_span_partition_boundaries(spark):
    rng = Random(1)
    teams = [None, "big", "big", "big", "small"]
    rows = [(rng.choice(teams), row_id, rng.randint(-2, 3)) for row_id in range(400)]
    expected = Counter()
    for team in set(teams):
        team_rows = [row for row in rows if row[0] == team and not 100 <= row[1] <= 250]
        values = [value for _, _, value in team_rows]
        window_rows = zip(
            count(1), accumulate(values), [None, *values], [*values[1:], None]
        )
        expected.update(
            row + window_values for row, window_values in zip(team_rows, window_rows)
        )

    df = spark.createDataFrame(rows, "team string, id int, value int")
    partition_conf = {
        "shuffle.partitions": "23",
        "adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, partition_conf):
        ordered = OrderedGroups.of(df, ["team"], ["id"])
    result = ordered.where("id NOT BETWEEN 100 AND 250").with_columns(
        place=ROW_NUMBER,
        total=RunningTotal("value"),
        before=AdjacentValue("value"),
        after=AdjacentValue("value", after=True),
    )
    assert collect_row_counts(result.rows) == expected


def _generate_cyclic_hierarchy() -> dict[int, int | None]:
    """Build a parent map: a long chain, a long cycle with a tail, self-loops and random edges."""
    rng = Random(2)
    chain = {node: node - 1 if node else None for node in range(38)}
    cycle = {100 + step: 100 + (step + 7) % 19 for step in range(19)}
    tail = {50 + step: 51 + step for step in range(20)} | {70: 105}
    random_edges = {
        node: rng.choice([None, *range(200, 260)]) for node in range(200, 260)
    }
    return (
        chain | cycle | tail | random_edges | {150: 150, 151: 150, 152: 152, 153: None}
    )


def _get_ancestor_path(parents: dict, node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] not in (None, *path):
        path.append(parents[path[-1]])
    return path


@pytest.fixture(scope="module")
def links(spark):
    return materialize(
        spark.createDataFrame(
            _generate_cyclic_hierarchy().items(), "node long, parent long"
        )
    )


def test_traces_roots_and_depths(links):
    parents = _generate_cyclic_hierarchy()
    expected = Counter()
    for node, parent in parents.items():
        path = _get_ancestor_path(parents, node)
        has_root = parents[path[-1]] is None
        expected[
            node,
            parent,
            path[-1] if has_root else None,
            len(path) - 1 if has_root else None,
        ] += 1
    assert collect_row_counts(trace_to_roots(links)) == expected


def test_finds_cycle_members(links):
    parents = _generate_cyclic_hierarchy()
    paths = [_get_ancestor_path(parents, node) for node in parents]
    expected = Counter(
        (path[0], min(path)) for path in paths if parents[path[-1]] == path[0]
    )
    assert collect_row_counts(find_cycle_members(links)) == expected


def test_sums_over_descendants(spark, links):
    parents = _generate_cyclic_hierarchy()
    rng = Random(3)
    values = [(node, rng.choice([None, 1, 2]), rng.randint(-5, 5)) for node in parents]
    values += [(104, 3, 9), (999, 1, 1)]
    expected = defaultdict(int)
    for node, month, value in values:
        for ancestor in (
            _get_ancestor_path(parents, node)[1:] if node in parents else []
        ):
            expected[ancestor, month] += value
    df = spark.createDataFrame(values, "node long, month int, value long")
    result = sum_over_descendants(links, df, by=["month"])
    assert collect_row_counts(result) == Counter(
        (*key, total) for key, total in expected.items()
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(4)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(900, 990)),
        (2000, 2000),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    component = {node: node for edge in edges for node in edge}
    for src, dst in edges:
        low, high = sorted((component[src], component[dst]))
        component = {
            node: low if label == high else label for node, label in component.items()
        }
    result = connected_components(spark.createDataFrame(edges, "one long, other long"))
    assert collect_row_counts(result) == Counter(
        pair for pair in component.items() if pair[0] != pair[1]
    )


def _edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def _add_typos(text: str, rng: Random) -> str:
    for _ in range(rng.randint(0, 3)):
        index = rng.randint(0, len(text))
        text = (
            text[:index]
            + rng.choice(["", *"ab é😀"])
            + text[index + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("crowded_above", [2, 10_000])
def test_similar_pairs_with_and_without_block_splitting(spark, crowded_above):
    rng = Random(5)
    originals = [
        "",
        "a",
        "abé",
        "😀b😀 ab",
        "aaaaaaaaaaaaaaaa",
        "ACME KETTLE K2-UW CRÈME " * 3,
    ]
    texts = {(rng.choice("xy"), _add_typos(text, rng)) for text in originals * 30}
    expected = Counter(
        (left_brand, left, right, distance)
        for (left_brand, left), (right_brand, right) in combinations(sorted(texts), 2)
        if left_brand == right_brand and (distance := _edit_distance(left, right)) <= 2
    )
    df = spark.createDataFrame(
        [*texts, (None, "a"), (None, "b")], "brand string, name string"
    )
    assert (
        collect_row_counts(find_similar_pairs(df, "name", ["brand"], crowded_above))
        == expected
    )


@pytest.mark.parametrize(("min_baskets", "block_size"), [(3, 1000), (3, 4), (1, 4)])
def test_frequent_pairs_with_and_without_oversized_baskets(
    spark, min_baskets, block_size
):
    rng = Random(6)
    baskets = [rng.sample(range(60), rng.choice([1, 2, 3, 4, 5, 9])) for _ in range(80)]
    baskets += [range(70), range(30, 70), range(50, 66), range(50, 66)]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = materialize(spark.createDataFrame(rows, "basket int, item long"))
    expected = Counter(
        (*pair, support) for pair, support in counts.items() if support >= min_baskets
    )
    assert (
        collect_row_counts(find_frequent_pairs(df, min_baskets, block_size)) == expected
    )


def test_oversized_baskets_do_not_cause_pair_explosion(spark):
    """Enumerating all 40 billion item pairs in the two large baskets would hang the test."""
    large_baskets = spark.range(200_000).selectExpr(
        "explode(array(1, 2)) AS basket", "id AS item"
    )
    small_baskets = spark.range(200_000).selectExpr(
        "if(id = 6, 5, id) + 3 AS basket", "id AS item"
    )
    assert collect_row_counts(
        find_frequent_pairs(large_baskets.union(small_baskets), min_baskets=3)
    ) == Counter([(5, 6, 3)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_skewed_key_without_aqe(spark, how):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")
    lookup = df.groupBy("key").count().where("key IS NULL OR key % 2 = 0")
    shuffle_join_conf = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, {**shuffle_join_conf, "shuffle.partitions": "30"}):
        salted = join_salted(df, lookup, ["key"], "id", how)
        assert collect_row_counts(salted) == collect_row_counts(
            join_null_safe(df, lookup, ["key"], how)
        )
        partition_sizes = salted.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 900
