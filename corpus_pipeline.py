"""Corpus pipeline that turns raw documents into the token ids of a deduplicated training mix."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import stages
from tillhouse.llm.jobs import read_table
from tillhouse.storage.scratch import IterativeMaterializer

STAGES = [
    ("language_id", stages.keep_clear_languages),
    ("exact_dedup", stages.drop_exact_copies),
    ("minhash_near_dedup", stages.drop_near_copies),
    ("source_mixing", stages.mix_sources),
    ("sentencepiece_encoding", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in `sf_dir`, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = IterativeMaterializer()
    for _, stage in STAGES:
        docs = materializer(stage(spark, docs, sf_dir))
    return docs
