"""Employee data quality checks: dropped and merged records, linked ids and department typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    length,
    when,
)

from tillhouse.functions import text
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.edit_distance import find_similar_pairs
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.cleaning import EMPLOYEES
from tillhouse.plans.dataset import RetailData
from tillhouse.storage.scratch import materialize

PERSON_KEY = EMPLOYEES.key

# A suggested department must have at least this many times the employees of the misspelled one,
# and at least this many characters per edit; otherwise any two short names would match.
MISSPELLING_FREQUENCY_RATIO = 3
LETTERS_PER_EDIT = 3


def classify_person_outcomes(typed_employees: DataFrame) -> DataFrame:
    """Return each person's row and id counts, and whether cleaning keeps, merges or drops them."""
    outcome = (
        when(col("unreadable_id_rows") > 0, "lost")
        .when(col("raw_rows") > 1, "merged")
        .otherwise("single")
    )
    return (
        typed_employees.groupBy(*PERSON_KEY)
        .agg(
            count("*").alias("raw_rows"),
            count_distinct("employee_id").alias("readable_ids"),
            count_if(isnull("employee_id")).alias("unreadable_id_rows"),
            F.min("employee_id").alias("lowest_id"),
        )
        .withColumn("outcome", outcome)
    )


def count_department_spellings(raw_employees: DataFrame) -> DataFrame:
    """Map each raw department spelling to its normalized name, with row counts for both."""
    spelling = col("raw_department")
    spelling_counts = (
        raw_employees.groupBy(col("department").alias("raw_department"))
        .agg(count("*").alias("row_count"))
        .select(
            spelling,
            text.department(spelling).alias("department"),
            text.correct_department(spelling).isNotNull().alias("repaired"),
            "row_count",
        )
    )
    department_counts = spelling_counts.groupBy("department").agg(
        F.sum("row_count").alias("department_rows")
    )
    return join_null_safe(spelling_counts, department_counts, ["department"])


def find_likely_misspellings(employees: DataFrame) -> DataFrame:
    """Suggest a correction for each department within edit distance 2 of a much larger one.

    Candidates are ranked by smallest edit distance, then by largest employee count.
    """
    department_counts = materialize(
        employees.groupBy("department").agg(count("*").alias("employee_rows"))
    )
    candidates = (
        find_similar_pairs(department_counts, "department")
        .selectExpr(
            "stack(2, text_a, text_b, text_b, text_a) AS (department, suggestion)",
            "edits",
        )
        .join(department_counts, "department")
        .join(department_counts.toDF("suggestion", "suggestion_rows"), "suggestion")
        .where(
            col("suggestion_rows") >= MISSPELLING_FREQUENCY_RATIO * col("employee_rows")
        )
        .where(length("suggestion") >= LETTERS_PER_EDIT * col("edits"))
        .select("department", "employee_rows", "suggestion", "suggestion_rows", "edits")
    )
    sort_order = ["edits", desc("suggestion_rows"), "suggestion"]
    return keep_first(candidates, ["department"], sort_order)


def build_identity_clusters(typed_employees: DataFrame) -> DataFrame:
    """Cluster ids connected by a shared person key, returning each id's cluster id and size.

    The cluster id is the smallest id in the connected component. Each person's ids are linked only
    to their minimum id, which connects them without generating every pair.
    """
    identities = materialize(
        typed_employees.select("employee_id", *PERSON_KEY)
        .dropna(subset="employee_id")
        .distinct()
    )
    complete_identities = identities.dropna()
    min_ids = complete_identities.groupBy(*PERSON_KEY).agg(
        F.min("employee_id").alias("lowest_id")
    )
    edges = join_null_safe(complete_identities, min_ids, PERSON_KEY).select(
        "employee_id", "lowest_id"
    )
    components = connected_components(edges).toDF("employee_id", "cluster_id")
    non_root_counts = components.groupBy("cluster_id").agg(count("*").alias("others"))
    members = (
        identities.select("employee_id")
        .distinct()
        .join(components, "employee_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "employee_id"))
    )
    return join_null_safe(members, non_root_counts, ["cluster_id"], "left").selectExpr(
        "employee_id", "cluster_id", "coalesce(others, 0) + 1 AS cluster_size"
    )


def employee_dedupe_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each person's deduplication outcome, flagging those dropped for an unparseable id."""
    return classify_person_outcomes(
        EMPLOYEES.typed(RetailData(spark, input_dir).raw(EMPLOYEES))
    )


def department_spelling_map(spark: SparkSession, input_dir: str) -> DataFrame:
    """List raw department spellings and their normalized names to expose uncorrected typos."""
    return count_department_spellings(RetailData(spark, input_dir).raw(EMPLOYEES))


def department_repair_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest corrections for misspellings that still split groups in the department view."""
    return find_likely_misspellings(RetailData(spark, input_dir).employees())


def employee_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster ids linked by duplicate records, id reuse or name changes, for reconciliation."""
    return build_identity_clusters(
        EMPLOYEES.typed(RetailData(spark, input_dir).raw(EMPLOYEES))
    )
