"""Filtering on columns that are expensive to compute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def filter_without_pushdown(
    df: DataFrame, condition: str, columns: Sequence[str]
) -> DataFrame:
    """Select `columns` from the rows matching `condition`, evaluating each column only once.

    Spark would push a plain filter, and any later one, below the projection and duplicate its
    expressions. A generator, which here emits either the row or nothing, blocks predicate pushdown.
    """
    return df.selectExpr(
        f"inline(if({condition}, array(struct({', '.join(columns)})), NULL))"
    )
