"""Mix data sources into a single training order using time-varying mixture weights.

Training time runs from 0 to 1. A source's schedule defines its weight at evenly spaced knots, with
linear interpolation in between. The schedule's integral sets the source's share of all words, and
its cumulative integral gives the demand: the number of words required up to a given time. Each
source's documents are shuffled and repeated across epochs, and each document is placed at the time
when cumulative demand reaches its midpoint.

The implementation uses only DataFrame functions and never sorts a whole source in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.rows import WORD_PATTERN, join_by_id, deduplicate_by_id
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import join_null_safe, join_salted
from tillhouse.operators.ordered import ROW_NUMBER, OrderedGroups, RunningTotal
from tillhouse.storage.scratch import materialize


@dataclass(frozen=True)
class Curriculum:
    """A training plan: document `sizes`, per-source word `targets` and document `placements`."""

    sizes: DataFrame
    targets: DataFrame
    placements: DataFrame

    def sequence(self) -> DataFrame:
        """Return the placements with their training `step` and inclusive running word count."""
        ordered = OrderedGroups.of(self.placements, [], ["position", "doc_id", "epoch"])
        return ordered.with_columns(
            step=ROW_NUMBER, words_so_far=RunningTotal("size")
        ).rows

    def arrange(self, docs_df: DataFrame) -> DataFrame:
        """Return one document row per placement, globally sorted by training position."""
        joined_df = join_by_id(
            docs_df.select("doc_id", struct("*").alias("row")), self.placements
        )
        return joined_df.orderBy("position", "doc_id", "epoch").select("row.*")

    def usage(self) -> DataFrame:
        """Return each document's size, source size and target, words used (`taken`) and `steps`."""
        by_doc_id = self.sequence().groupBy("doc_id")
        usage_df = by_doc_id.agg(
            F.sum("size").alias("taken"), collect_list("step").alias("steps")
        )
        return (
            join_salted(self.sizes, self.targets, ["source"], "doc_id")
            .join(usage_df, "doc_id", "left")
            .selectExpr(
                "doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "source",
                "coalesce(sort_array(steps), array()) AS steps",
            )
        )


def count_words(docs_df: DataFrame) -> DataFrame:
    """Count the words in (doc_id, source, text) rows and return (doc_id, source, size).

    Null text has zero words, long texts are not truncated, and a null source is a separate source.
    Rows are deduplicated by doc_id, and those with a null doc_id are dropped. Other columns are
    ignored.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    docs_df = deduplicate_by_id(docs_df, "doc_id", "text", "source")
    return materialize(docs_df.select("doc_id", "source", word_count.alias("size")))


def assign_schedules_round_robin(
    sizes_df: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to sorted sources (nulls last); return (source, schedule)."""
    sources = OrderedGroups.of(
        sizes_df.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    schedule_array = lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    schedule_index = ((col("place") - 1) % len(schedules)).cast("int")
    ranked_df = sources.with_columns(place=ROW_NUMBER).rows
    return ranked_df.select("source", schedule_array[schedule_index].alias("schedule"))


def plan_curriculum(
    sizes_df: DataFrame,
    schedules_df: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> Curriculum:
    """Plan a training mix of `budget` times the total word count.

    Takes the output of `count_words` and (source, schedule) rows. Each source is capped at
    `max_epochs` epochs, and any shortfall is redistributed to the other sources by weight. Documents
    are never split, so a source deviates from its target by at most half a document.

    Documents with no words and sources without a schedule are excluded. Null and negative weights
    are treated as zero. If a source has several schedules, the smallest is used. Ties in position
    are broken by doc_id. Empty input produces an empty plan.
    """
    targets_df = materialize(
        _compute_source_targets(
            sizes_df, _integrate_schedules(schedules_df), budget, max_epochs
        )
    )
    hashed_df = sizes_df.where("size > 0").withColumn(
        "turn", xxhash64("doc_id", lit(seed))
    )
    by_source = OrderedGroups.of(hashed_df, ["source"], ["turn", "doc_id"])
    cumulative_df = by_source.with_columns(queued=RunningTotal("size")).rows
    doc_epochs_df = (
        join_salted(cumulative_df, targets_df, ["source"], "doc_id")
        .withColumn(
            "epoch", explode(F.sequence(lit(0), lit(max(ceil(max_epochs) - 1, 0))))
        )
        .withColumn("middle", expr("epoch * source_size + queued - size / 2"))
        .where("middle < target")
    )
    placements_df = _with_position(doc_epochs_df).select(
        "doc_id", "source", "epoch", "size", "position"
    )
    return Curriculum(
        sizes_df,
        targets_df.select("source", "source_size", "target"),
        materialize(placements_df),
    )


def _integrate_schedules(schedules_df: DataFrame) -> DataFrame:
    """Return each source's weights at two or more `knots`, cumulative `demand` and mean `weight`."""
    return (
        keep_first(
            schedules_df.select("source", "schedule").where("size(schedule) > 0"),
            ["source"],
        )
        .selectExpr(
            "source", "transform(schedule, w -> greatest(double(w), 0)) AS knots"
        )
        .withColumn("knots", expr("if(size(knots) = 1, knots || knots, knots)"))
        .selectExpr(
            "*",
            """aggregate(sequence(1, size(knots) - 1), array(0d),
                (so_far, k) -> so_far || array(so_far[k - 1] + (knots[k - 1] + knots[k]) / 2)
            ) AS demand""",
            "element_at(demand, -1) / (size(knots) - 1) AS weight",
        )
    )


def _compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by water-filling: each source gets min(cap, weight * `level`).

    Sources are sorted by cap / weight, the order in which they are exhausted. Each gives a candidate
    level by capping all earlier sources and dividing the remaining budget by the remaining weight.
    The largest candidate is the final level.
    """
    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    caps_df = totals_df.withColumn("cap", col("source_size") * float(max_epochs))
    sources_df = materialize(join_null_safe(caps_df, weights_df, ["source"], "left"))
    total_words, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    ordered = OrderedGroups.of(
        sources_df.where("weight > 0"), [], [expr("cap / weight"), "source"]
    )
    cumulative_df = ordered.with_columns(
        caps=RunningTotal("cap"), weights=RunningTotal("weight")
    ).rows
    remaining_words = budget * (total_words or 0) - expr("caps - cap")
    remaining_weight = greatest(
        (total_weight or 0) - expr("weights - weight"), "weight"
    )
    (level,) = cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()
    return sources_df.withColumn(
        "target", least("cap", zeroifnull("weight") * (level or 0.0))
    )


def _with_position(doc_epochs_df: DataFrame) -> DataFrame:
    """Add `position` by inverting cumulative demand, which is quadratic in time between knots."""
    return doc_epochs_df.selectExpr(
        "*",
        "middle / target * element_at(demand, -1) AS wanted",
        "size(filter(demand, reached -> reached < wanted)) - 1 AS knot",
        "wanted - demand[knot] AS rest",
        "knots[knot + 1] - knots[knot] AS slope",
        "sqrt(greatest(pow(knots[knot], 2) + 2 * slope * rest, 0)) AS now",
        "(knot + 2 * rest / (knots[knot] + now)) / (size(knots) - 1) AS position",
    )
