import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tests.support import settings as spark_settings
from tillhouse.llm.batches import map_groups, text_slices
from tillhouse.llm.rows import bounded_sample, deduplicate_by_id
from tillhouse.llm.tiles import assign_tiles
from tillhouse.llm.words import Words

TEXTS = st.lists(
    st.none() | st.text("ab\0é \n\v\x1c", max_size=40), min_size=1, max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_ngrams_map_one_to_one_to_hashes_and_ids(texts, ngram_size, keep_short):
    words = Words.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    tokenized = [split_words(text) for text in texts]
    assert words.values().to_pylist() == [
        word.encode() for doc in tokenized for word in doc
    ]
    ngrams = [
        tuple(doc[start : start + ngram_size])
        for doc in tokenized
        for start in range(max(len(doc) - ngram_size + 1, bool(doc) and keep_short))
    ]
    for values in (
        words.gram_hashes(ngram_size, keep_short),
        words.gram_numbers(ngram_size, keep_short),
    ):
        pairs = set(zip(ngrams, values.tolist(), strict=True))
        assert len(pairs) == len(set(ngrams)) == len(set(values.tolist()))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 41


def test_text_slices_split_by_byte_size_and_preserve_rows():
    texts = ["x" * 30, None, "y" * 500, "", "z" * 60, "w" * 60]
    slices = list(text_slices([pa.record_batch({"text": texts})], max_bytes=100))
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert [len(batch) for batch in slices] == [3, 3]


def test_map_groups_handles_groups_spanning_batches(spark):
    def sum_ids(group):
        return {"key": group["key"][:1], "total": np.array([group["id"].sum()])}

    df = spark.range(100).selectExpr("id", "bigint(sqrt(id)) AS key")
    with spark_settings(spark, {"execution.arrow.maxRecordsPerBatch": "4"}):
        totals = map_groups(df, ["key"], sum_ids, "key long, total long").collect()
    assert sorted(totals) == [
        (key, sum(range(key**2, (key + 1) ** 2))) for key in range(10)
    ]


def test_assign_tiles_skips_comparisons_within_large_group(spark):
    members_df = spark.range(10_000).selectExpr(
        "id",
        "id % 2 AS bucket",
        "if(id < 40 AND bucket = 1, id, 0) AS team",
        "1d / 16 AS load",
    )
    tiles_df = assign_tiles(members_df, ["bucket"])
    # The 20 rows outside team 0 fill two blocks; each row pairs with both and team 0's 312 blocks.
    assert tiles_df.groupBy("bucket").count().collect() == [(1, 4980 * 2 + 20 * 314)]
    assert tiles_df.groupBy("low", "high").count().where("count > 50").isEmpty()


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    rows = [(1, "b"), (1, None), (1, "a"), (2, "c"), (2, "c"), (None, "d")]
    docs_df = spark.createDataFrame(rows, "doc_id int, text string")
    assert sorted(deduplicate_by_id(docs_df, "doc_id", "text").collect()) == [
        (1, "a"),
        (2, "c"),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    dfs = (spark.range(5000, numPartitions=num_partitions) for num_partitions in (1, 7))
    samples = [bounded_sample(df, 40, "id").collect() for df in dfs]
    assert samples[0] == samples[1] and len(samples[0]) == 40
    assert bounded_sample(spark.range(30), 40, "id").count() == 30
