"""Helpers for building small test corpora. All texts are synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """id key size kept count start offset length score turn position shard band block
    weight target payload ids spans row name epoch component_id keep_id has_letter""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "a\0b c",
    "naïve café 東京 🙂",
    "x\xa0y \u2003 z",
]


def generate_words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    return [f"w{word_id}{'long' * (word_id % 7 // 2)}" for word_id in word_ids]


def generate_text(rng, language, num_words=30):
    """Generate synthetic text. Each language has its own syllables over a shared alphabet."""
    language_rng = Random(language)
    syllables = [
        "".join(language_rng.choices("abdeiklmnorstuäé", k=3)) for _ in range(25)
    ]
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: dict | list) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame. For a list, doc_id is the list index."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return table(spark, rows, "doc_id long, text string")


def table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame with extra columns to expose column name collisions in the operators."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {name: lit("?") for name in COLLIDING_COLUMN_NAMES if name not in schema}
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    component_ids = {node: node for node in ids}
    while pending_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in pending_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
