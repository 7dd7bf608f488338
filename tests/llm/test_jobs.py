from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import collect_by_id, generate_text, table
from tests.support import assert_matches_sql
from tillhouse.llm import jobs, plain_sql
from tillhouse.llm.stages import DOCUMENT_COLUMNS, encode_pieces
from tillhouse.storage.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
REFERENCE_SQL = {
    jobs.archived_pages: plain_sql.ARCHIVED_PAGES,
    jobs.repeated_passages: plain_sql.REPEATED_PASSAGES,
    jobs.near_duplicate_documents: plain_sql.NEAR_DUPLICATE_DOCUMENTS,
    jobs.exact_duplicate_documents: plain_sql.EXACT_DUPLICATE_DOCUMENTS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_exact_jobs_match_reference_sql(spark, medium_input, job):
    assert (
        assert_matches_sql(job(spark, medium_input), REFERENCE_SQL[job], medium_input)
        > 0
    )


def test_language_id_accuracy_on_held_out_documents(spark, medium_input):
    docs = jobs.read_table(spark, medium_input, "documents")
    held_out = (
        jobs.document_languages(spark, medium_input)
        .where("held_out")
        .join(docs, "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97


def test_toxicity_f1_score_on_held_out_documents(spark, medium_input):
    labels = jobs.read_table(spark, medium_input, "labels")
    held_out = (
        jobs.document_toxicity(spark, medium_input)
        .where("held_out")
        .join(labels, "doc_id")
    )
    f1_score = "2 * sum(predicted * toxic) / sum(predicted + toxic)"
    assert held_out.selectExpr(f1_score).first()[0] > 0.9


def test_token_count_encoding_and_embedding_jobs_cover_every_row(spark, small_input):
    token_counts = jobs.tokens_per_line(spark, small_input)
    totals_match = (
        "aggregate(sections, 0d, (sum, line) -> sum + line.tokens) = n_tokens"
    )
    docs = jobs.read_table(spark, small_input, "documents")
    encoded = jobs.encoded_documents(spark, small_input).join(docs, "doc_id")
    is_lossless = (
        "decoded_sha256 = sha2(text, 256) AND bytes_covered = octet_length(text)"
    )
    assert (
        token_counts.where(totals_match).count()
        == encoded.where(is_lossless).count()
        == docs.count()
    )
    vectors = jobs.read_table(spark, small_input, "embeddings")
    assert (
        len(collect_by_id(jobs.near_duplicate_embeddings(spark, small_input)))
        == vectors.count()
    )


@pytest.mark.parametrize(
    "job",
    [
        *REFERENCE_SQL,
        jobs.source_mix,
        jobs.tokens_per_line,
        jobs.encoded_documents,
        jobs.document_languages,
        jobs.document_toxicity,
    ],
)
def test_invalid_utf8_does_not_drop_rows(spark, tmp_path, job):
    # The text intentionally contains invalid UTF-8.
    invalid_utf8_expr = (
        "concat(repeat(concat('caf', string(X'E9'), ' '), 30), id % 2, string(X'F09F'))"
    )
    df = spark.range(4).selectExpr(
        *(f"id AS {name}" for name in ("doc_id", "page_id")),
        *(
            f"{invalid_utf8_expr} AS {name}"
            for name in ("text", "html", "url", "source")
        ),
        "string(id % 2) AS lang",
        "id % 2 AS toxic",
    )
    for name in ("documents", "labels", "pages"):
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert sorted(collect_by_id(job(spark, str(tmp_path)).drop("source"))) == [
        0,
        1,
        2,
        3,
    ]


def test_each_pipeline_stage_outputs_expected_documents(spark):
    rng = Random(1)
    texts = [generate_text(rng, f"l{n % 2}", 100) for n in range(40)]
    rows = [
        (n, text, f"l{n % 2}", f"s{n % 3}", len(text)) for n, text in enumerate(texts)
    ]
    edge_cases = {
        50: None,
        51: "",
        52: "1 2 3",
        60: texts[0],
        70: f"{texts[1]} {texts[1][:6]}",
    }
    edge_cases |= {80: generate_text(rng, "l0", 30_000), None: texts[2]}
    rows += [
        rows[5],
        *((doc_id, text, None, None, None) for doc_id, text in edge_cases.items()),
    ]
    docs, counts_by_stage = table(spark, rows, SCHEMA), []
    for _, stage in corpus_pipeline.STAGES:
        assert not counts_by_stage or tuple(docs.columns) == DOCUMENT_COLUMNS
        docs = materialize(stage(spark, docs, "unused"))
        counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    assert counts_by_stage[:3] == [
        Counter([*range(40), *extra_ids])
        for extra_ids in ([60, 70, 80], [70, 80], [80])
    ]
    assert (
        counts_by_stage[3]
        == counts_by_stage[4]
        == Counter([*range(40), *range(40), 80])
    )


@pytest.mark.parametrize("size", [0, 60])
def test_encoding_preserves_training_mix_order(spark, tmp_path, size):
    # Later files are larger, so Spark reads them first.
    df = spark.range(0, size, 1, 4).selectExpr(
        "id % 7 doc_id", "repeat(' a', id * id) text"
    )
    df = df.withColumns(dict.fromkeys(["step", "file", "row", "_metadata"], lit("?")))
    df.write.option("maxRecordsPerFile", 6).parquet(str(tmp_path / "mix"))
    encoded = encode_pieces(spark, spark.read.parquet(str(tmp_path / "mix")), "unused")
    result = sorted(encoded.select("step", "doc_id", "n_tokens").collect())
    assert [row[:2] for row in result] == [(n + 1, n % 7) for n in range(size)]
    assert [row.n_tokens for row in result] == sorted(row.n_tokens for row in result)


@pytest.mark.parametrize("number, kept", list(enumerate([0, 1, 2, 0, 4])))
def test_each_stage_handles_nulls_and_duplicate_rows(spark, number, kept):
    _, stage = corpus_pipeline.STAGES[number]
    rows = [(None,) * 5, (1, None, None, None, None), *[(2, "", "en", "s", 0)] * 2]
    assert stage(spark, table(spark, rows, SCHEMA), "unused").count() == kept


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).select(
        F.sum("n_tokens")
    ).first() == (None,)
