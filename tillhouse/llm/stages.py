"""Pipeline stages that turn raw documents into a tokenized training mix.

Each stage takes (spark, docs, input_dir) and processes texts without truncation. All but the last
return only the document columns, and empty input returns an empty result. Until the mix, which
repeats documents intentionally, null doc_ids are dropped and rows are deduplicated by doc_id.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import pieces
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.jobs import (
    SENTENCEPIECE_MODEL,
    production_curriculum,
    read_tokenizer_file,
)
from tillhouse.llm.language import train_language_model
from tillhouse.llm.minhash import MinHash, find_near_duplicates
from tillhouse.llm.rows import with_write_order, join_by_id, deduplicate_by_id

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _filter_kept_docs(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    return join_by_id(docs, dedup_results.where("NOT kept"), "left_anti")


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The classifier is trained on the input's `lang` column, which is left unchanged even when null.
    If no document is labeled, no language can be identified and the result is empty.
    """
    docs = deduplicate_by_id(docs, *DOCUMENT_COLUMNS)
    predictions = train_language_model(docs).identify(docs, carried=DOCUMENT_COLUMNS)
    return predictions.where("NOT ambiguous").select(*DOCUMENT_COLUMNS)


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop exact duplicates, keeping the smallest doc_id. Null text is treated as empty."""
    docs = deduplicate_by_id(docs, *DOCUMENT_COLUMNS)
    return _filter_kept_docs(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster. Null and blank texts are all kept."""
    docs = deduplicate_by_id(docs, *DOCUMENT_COLUMNS)
    return _filter_kept_docs(
        docs, find_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Return documents in training order, repeated as the mix requires. Blank texts are dropped."""
    docs = deduplicate_by_id(docs, *DOCUMENT_COLUMNS)
    return production_curriculum(docs).arrange(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Return each row's doc_id, n_tokens, packed `ids`, and digests of the ids and decoded text.

    `step` is the row's position in the stored mix, which preserves training order after encoding.
    """
    indexed = with_write_order(docs, "doc_id", "text")
    model = read_tokenizer_file(SENTENCEPIECE_MODEL)
    return pieces.round_trip(indexed, model, carried=("doc_id", "step")).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "ids",
        "step",
    )
