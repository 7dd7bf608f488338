"""Jobs that run each operator with production settings on a full table from an input directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`embeddings` (vec_id, embedding, label) and `pages` (page_id, url, html) as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    raise_error,
    regexp_replace,
    sha2,
    trim,
    when,
)

from tillhouse.llm import pieces
from tillhouse.llm.archive_reader import read_archives, resolve_revisits
from tillhouse.llm.archive_writer import write_archives
from tillhouse.llm.curriculum import (
    Curriculum,
    plan_curriculum,
    assign_schedules_round_robin,
    count_words,
)
from tillhouse.llm.embedding_dedup import PivotIndex, find_near_duplicate_vectors
from tillhouse.llm.exact_dedup import Fingerprinter, find_exact_duplicates
from tillhouse.llm.language import train_language_model
from tillhouse.llm.minhash import MinHash, find_near_duplicates
from tillhouse.llm.rows import deduplicate_by_id
from tillhouse.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_repeated_substrings,
)
from tillhouse.llm.token_counts import (
    sections_from_lines,
    by_majority,
    count_tokens,
    parse_ranks,
)
from tillhouse.llm.toxicity import train_toxicity
from tillhouse.storage.scratch import materialize, new_scratch_location

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3

# Weights at the start, middle and end of training: decreasing, increasing, constant (means 3, 1, 2).
SCHEDULES = ((4.5, 3, 1.5), (0.5, 1, 1.5), (2, 2, 2))


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a tokenizer file from a directory on the driver, defaulting to $TOKENIZER_DIR."""
    with open(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb"
    ) as file:
        return file.read()


def is_held_out() -> Column:
    """Flag documents in the 25% holdout set, which is excluded from classifier training."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def production_curriculum(docs: DataFrame) -> Curriculum:
    """Plan a curriculum with a budget of 1.5x the total word count and at most 2 epochs per source."""
    word_counts = count_words(docs)
    return plan_curriculum(
        word_counts,
        assign_schedules_round_robin(word_counts, SCHEDULES),
        budget=1.5,
        max_epochs=2,
    )


def archived_pages(
    spark: SparkSession, input_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, with duplicates as revisit records, and read back each page's metadata."""
    pages = read_table(spark, input_dir, "pages")
    archives = write_archives(pages, archive_dir or new_scratch_location(spark))
    read_error = raise_error(concat_ws(": ", "path", "error"))
    payload_size = when(isnull("error"), length("payload").cast("long")).otherwise(
        read_error
    )
    records = (
        read_archives(archives)
        .withColumn("payload_bytes", payload_size)
        .drop("payload")
    )
    return resolve_revisits(
        materialize(records), "page_id", "payload_bytes"
    ).selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(original.page_id) AS refers_to",
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words of each document the training mix uses, and at which steps."""
    return production_curriculum(read_table(spark, input_dir, "documents")).usage()


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeated spans of 20+ words and return word counts and a hash of the remaining text."""
    cleaned = remove_repeated_substrings(
        read_table(spark, input_dir, "documents"), SubstringDedupConfig(min_words=20)
    )
    single_spaced = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(single_spaced, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def tokens_per_line(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, in total and per line."""
    ranks = parse_ranks(read_tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    return count_tokens(
        sections_from_lines(read_table(spark, input_dir, "documents")),
        ranks,
        by_majority,
    )


def encoded_documents(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    model = read_tokenizer_file(SENTENCEPIECE_MODEL, tokenizer_dir)
    return pieces.round_trip(
        read_table(spark, input_dir, "documents"), model
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "bigint(element_at(bounds, -1) - bounds[0]) AS bytes_covered",
    )


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents by MinHash on four-word shingles at a 0.8 similarity threshold."""
    docs = read_table(spark, input_dir, "documents")
    return find_near_duplicates(docs, MinHash(shingle_words=4, threshold=0.8))


def near_duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Link and group vectors with the same label and a cosine similarity of at least 0.93."""
    vectors = read_table(spark, input_dir, "embeddings")
    return find_near_duplicate_vectors(vectors, PivotIndex(threshold=0.93))


def exact_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. The highest doc_id in each group is kept."""
    docs = deduplicate_by_id(
        read_table(spark, input_dir, "documents"), "doc_id", "text"
    )
    fingerprinter = Fingerprinter(fold_case=True)
    digests = fingerprinter.normalized(docs).select(
        "doc_id", sha2("text", 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs, fingerprinter, keep=F.max).join(
        digests, "doc_id"
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, input_dir, "documents")
    predictions = train_language_model(docs.where(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", is_held_out(), "lang_pred", "score", "ambiguous"
    )


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs, labels = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    scored = train_toxicity(docs, labels.where(~is_held_out())).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out(), "score", predicted)
