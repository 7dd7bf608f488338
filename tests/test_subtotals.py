from collections import Counter

from tillhouse.operators.subtotals import GroupingSpec, Subtotals

COLUMNS = "month bigint, tag bigint, seller bigint, brand string, lines bigint"


def test_subtotals_apply_deltas_and_return_only_counts_for_small_groups(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.subtotals.ROWS_PER_BLOCK", 40)
    brands = [None, *"abcdef"]
    input_rows = [
        (n % 3, n % 5, n % 13 or None, brands[n % 7], n % 4 + 1) for n in range(600)
    ]
    removed_rows = [row for row in input_rows if row[2] == 5 or row[2:4] == (None, "a")]
    input_df = spark.createDataFrame(input_rows, COLUMNS)
    grouping_sets = {0: ["seller"], 1: ["brand", "seller"]}
    grouping = GroupingSpec(
        "month", "seller", "tag", grouping_sets, ["lines"], ["lines"]
    )
    filters_by_month = {0: ([0, 1, 2], 4), 1: ([4], 0)}
    result = Subtotals(input_df, grouping, input_df.groupBy("month").count()).sums(
        spark.createDataFrame(
            [(month, *filters) for month, filters in filters_by_month.items()],
            "month bigint, tags array<bigint>, min_size bigint",
        ),
        spark.createDataFrame([(*row[:4], -row[4]) for row in removed_rows], COLUMNS),
    )

    sums = Counter()
    for month, tag, seller, brand, lines in set(input_rows) - set(removed_rows):
        if month in filters_by_month and tag in filters_by_month[month][0]:
            sums.update(
                {(month, 0, seller, None): lines, (month, 1, seller, brand): lines}
            )
    expected = Counter(
        (
            (*key, lines)
            if lines >= filters_by_month[key[0]][1]
            else (*key[:2], None, None, None)
        )
        for key, lines in sums.items()
    )
    actual = Counter()
    for row in result.collect():
        actual[row.month, row.slicing, row.seller, row.brand, row.lines] += row.groups
    assert actual == expected
