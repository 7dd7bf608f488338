"""Profiles of the raw columns, before any cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    when,
)

from tillhouse.operators.joins import union_all
from tillhouse.plans.cleaning import ENTITIES, Entity
from tillhouse.plans.dataset import RetailData


def _typed_columns(entity: Entity) -> list[str]:
    return [name for name, data_type in entity.columns.items() if data_type != "string"]


def profile_columns(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Return one profile row per column in a single scan, checking each distinct value once."""
    name = col("column_name")
    value = col("value")
    typed_columns = _typed_columns(entity)
    is_unparseable = value.isNotNull() & coalesce(
        *(
            when(name == column, entity.readings[column].rule(value).isNull())
            for column in typed_columns
        )
    )
    # Add a zero-count row per column so that an empty table still produces a profile.
    zero_counts = raw_df.sparkSession.range(1).select(
        explode(lit(list(entity.columns))).alias("column_name"), lit(0).alias("rows")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        raw_df.unpivot([], list(entity.columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(lit(entity.layout.raw_name).alias("table_name"), "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            count_rows_where(value.contains("\r")).alias("cr_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            when(name.isin(*typed_columns), count_rows_where(is_unparseable)).alias(
                "unreadable_count"
            ),
        )
    )


def profile_unparseable_patterns(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Count unparseable values by pattern, masking runs of digits as 9 and runs of letters as A."""
    typed_columns = _typed_columns(entity)
    unparseable_df = raw_df.select(
        *(
            when(entity.read(name).isNull(), col(name)).alias(name)
            for name in typed_columns
        )
    )
    pattern = regexp_replace(regexp_replace("value", r"\p{L}+", "A"), r"\d+", "9")
    return (
        unparseable_df.select(
            explode(map_from_arrays(lit(typed_columns), array(*typed_columns)))
        )
        .where("value IS NOT NULL")
        .groupBy(
            lit(entity.layout.raw_name).alias("table_name"),
            col("key").alias("column_name"),
            pattern.alias("shape"),
        )
        .agg(count("*").alias("row_count"), F.min("value").alias("example"))
    )


def raw_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each raw column for nulls, padding, maximum length and unparseable values."""
    data = RetailData(spark, input_dir)
    return union_all(profile_columns(entity, data.raw(entity)) for entity in ENTITIES)


def unreadable_value_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the patterns of unparseable values, such as $9.9, to help prioritize parsing fixes."""
    data = RetailData(spark, input_dir)
    return union_all(
        profile_unparseable_patterns(entity, data.raw(entity)) for entity in ENTITIES
    )
