from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    generate_words,
    table,
)
from tillhouse.llm.language import train_language_model
from tillhouse.llm.toxicity import FeatureHasher, Ftrl, train_toxicity

LABELED_SCHEMA = "doc_id long, text string, lang string"


def generate_language_corpus(seed, num_languages, docs_per_language):
    rng = Random(seed)
    labels = [f"l{i:02}" for i in range(num_languages)] * docs_per_language
    return [(n, generate_text(rng, lang), lang) for n, lang in enumerate(labels)]


@pytest.fixture(scope="module")
def four_languages(spark):
    edge_case_rows = [
        (None, None, "l00"),
        (None, "12 34", "digits"),
        (None, "unlabeled", None),
    ]
    return train_language_model(
        table(
            spark,
            generate_language_corpus(1, 4, 40) * 2 + edge_case_rows,
            LABELED_SCHEMA,
        )
    )


def accuracy(spark, model, rows):
    predictions = collect_by_id(model.identify(table(spark, rows, LABELED_SCHEMA)))
    return np.mean([predictions[doc_id].lang_pred == lang for doc_id, _, lang in rows])


@pytest.mark.parametrize("languages", [2, 12])
def test_held_out_accuracy_with_exhaustive_and_random_codes(spark, languages):
    docs = table(spark, generate_language_corpus(1, languages, 40), LABELED_SCHEMA)
    model = train_language_model(docs, max_examples=25 * languages, excerpt_chars=150)
    assert accuracy(spark, model, generate_language_corpus(2, languages, 20)) == 1


@pytest.mark.parametrize("layout", ["{text} {figures}", "{figures} {text}"])
def test_learns_language_from_start_or_end_of_long_text(spark, layout):
    numeric_padding = " ".join(map(str, range(10_000)))
    rows = [
        (doc_id, layout.format(text=text, figures=numeric_padding), lang)
        for doc_id, text, lang in generate_language_corpus(1, 4, 5)
    ]
    model = train_language_model(table(spark, rows, LABELED_SCHEMA))
    assert accuracy(spark, model, generate_language_corpus(2, 4, 10)) == 1


def test_error_correcting_code_tolerates_one_inverted_classifier(spark, four_languages):
    for bit in range(len(four_languages.weights)):
        weights = four_languages.weights.copy()
        weights[bit] *= -1
        corrupted_model = replace(four_languages, weights=weights)
        assert accuracy(spark, corrupted_model, generate_language_corpus(2, 4, 10)) == 1


def test_language_id_handles_edge_cases_and_mixed_languages(spark, four_languages):
    rng = Random(3)
    prefix = generate_text(rng, "l00", 2000)
    body = generate_text(rng, "l01", 100_000)
    texts = [
        None,
        "",
        "12 + 3 🙂",
        f"{prefix} {body}",
        f"{prefix} {body[: len(prefix)]}",
        "東",
    ]
    predictions = collect_by_id(
        four_languages.identify(documents(spark, texts), min_lead=0.3)
    )
    assert [predictions[n][1:] for n in range(3)] == [("und", 0.0, True)] * 3
    assert (predictions[3].lang_pred, predictions[3].ambiguous) == ("l01", False)
    assert predictions[4].lang_pred in ("l00", "l01") and predictions[4].ambiguous
    assert (
        predictions[5].lang_pred in four_languages.languages
        and predictions[5].ambiguous
    )


def test_language_score_is_independent_of_adjacent_rows(spark, four_languages):
    rows = [(None, text, None) for text in ("a", "ab", "zzz", "a", "", "ab", "a")]
    predictions = four_languages.identify(
        table(spark, rows, LABELED_SCHEMA).repartition(1)
    ).collect()
    assert (
        len(predictions) == 7 and len({round(row.score, 6) for row in predictions}) == 4
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0, True)), ([(1, "a", "xx")], ("xx", 1, False))]
)
def test_trains_on_zero_or_one_language(spark, rows, expected):
    model = train_language_model(table(spark, rows, LABELED_SCHEMA))
    assert model.identify(documents(spark, ["text"])).collect() == [(0, *expected)]
    assert model.identify(documents(spark, [])).collect() == []


def generate_toxic_corpus(seed, num_docs):
    """Generate synthetic rows, labeled toxic for `grumph` or for `you` one or two words before `turnip`."""
    rng, rows = Random(seed), []
    toxic_phrases = ["GRUMPH!", "you turnip", "you {} turnip"]
    for doc_id in range(num_docs):
        phrase = rng.choice(
            toxic_phrases + ["you", "turnip", "turnip {} you", "", "", ""]
        )
        words = generate_words(rng, 30, vocabulary=300)
        words.insert(rng.randrange(30), phrase.format(*generate_words(rng, 1)))
        rows.append((doc_id, " ".join(words), int(phrase in toxic_phrases)))
    return rows


def train_toxicity_model(spark, rows, **options):
    labeled_docs = table(spark, rows, "doc_id long, text string, toxic int")
    return train_toxicity(labeled_docs, labeled_docs, **options)


def test_learns_toxic_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark):
    model = train_toxicity_model(
        spark, generate_toxic_corpus(1, 2000), max_examples=1800, examples_per_shard=600
    )
    held_out = generate_toxic_corpus(2, 300) + [
        (300, "calm words " * 100_000 + "grumph", 1)
    ]
    scores = collect_by_id(
        model.score(documents(spark, [text for _, text, _ in held_out]))
    )
    assert all((scores[doc_id].score >= 0.3) == toxic for doc_id, _, toxic in held_out)
    assert 0 < len(model.weights) < 200


def test_ftrl_updates_match_hand_computed_values():
    learner = Ftrl(alpha=0.5, beta=1, l1=0.2, l2=1)
    state = np.zeros((2, 2))
    learner.learn(state, np.array([1]), np.ones(1), 1)
    assert state.tolist() == [[0, 0], [-0.5, 0.25]]
    assert learner.weights(*state.T) == pytest.approx([0, 0.3 / 4])
    learner.learn(state, np.array([1]), np.ones(1), 0)
    assert state[1] == pytest.approx([-0.01433, 0.51909], abs=1e-5)
    assert not learner.weights(*state.T).any()


def test_features_do_not_cross_document_boundaries():
    batch_features, _, offsets = FeatureHasher().of(pa.array(["a b", None, "c d"]))
    assert batch_features[offsets[1] : offsets[2]].tolist() == [0]
    assert (
        batch_features[offsets[2] :].tolist()
        == FeatureHasher().of(pa.array(["C, d"]))[0].tolist()
    )


def test_feature_counts_are_log_scaled():
    _, values, _ = FeatureHasher(stem_bytes=(4,), max_skip=0).of(
        pa.array(["grumph grumble grum"])
    )
    intercept = [1]
    unigrams = [1, 1, 1]
    bigrams = [1, 1]
    stem = [1 + np.log(3)]
    assert sorted(values) == pytest.approx(intercept + unigrams + bigrams + stem)


def test_generalizes_to_unseen_forms_of_toxic_stem_from_few_labels(spark):
    def generate_corpus(seed, num_docs):
        """Yield synthetic rows whose toxic words share a stem that closely resembles a non-toxic one."""
        rng = Random(seed)
        for doc_id in range(num_docs):
            toxic = int(doc_id % 10 == 0)
            stems = ["grumph"] * 3 * toxic + ["grumbl"] * rng.randrange(2)
            forms = [f"{stem}{rng.randrange(10**6)}" for stem in stems]
            words = generate_words(rng, 150) + forms
            yield doc_id, " ".join(rng.sample(words, len(words))), toxic

    model = train_toxicity_model(spark, list(generate_corpus(1, 80)))
    held_out = list(generate_corpus(2, 200))
    scores = collect_by_id(
        model.score(documents(spark, [text for _, text, _ in held_out]))
    )
    assert all((scores[doc_id].score >= 0.3) == toxic for doc_id, _, toxic in held_out)


@pytest.mark.parametrize("toxic", [0, 1])
def test_toxicity_model_trains_on_single_class(spark, toxic):
    model = train_toxicity_model(
        spark,
        [(n, text, toxic) for n, text, _ in generate_toxic_corpus(1, 100)],
        epochs=1,
    )
    scores = model.score(
        documents(spark, [text for _, text, _ in generate_toxic_corpus(2, 20)])
    ).collect()
    assert {round(row.score) for row in scores} == {toxic}


def test_toxicity_model_handles_nulls_duplicates_and_empty_input(spark):
    edge_case_rows = [
        (None, "a", 1),
        (1, None, 0),
        (2, "", None),
        (3, "b", 1),
        (3, "b", 1),
        (3, "b", 0),
    ]
    docs = table(spark, edge_case_rows, "doc_id long, text string, toxic int")
    scores = train_toxicity_model(spark, edge_case_rows, epochs=1).score(docs).collect()
    assert [row.doc_id for row in scores] == [row[0] for row in edge_case_rows]
    assert all(0 < row.score < 1 for row in scores)
    untrained_model = train_toxicity_model(spark, [], epochs=1)
    assert untrained_model.score(documents(spark, [None])).collect() == [(0, 0.5)]
    assert untrained_model.score(documents(spark, [])).collect() == []
