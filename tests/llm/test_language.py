"""Tests for language identification, using synthetic languages."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tallybook.llm.language import NGramCounter, fit_language_model
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    edge_case_rows,
    prose,
    to_multiset,
)

LANGUAGES = list(SYLLABLES)
GRAM_COUNTER = NGramCounter()
LATIN_TO_CYRILLIC = str.maketrans("kalominustevr", "каломинустевр")


def create_labelled_documents(spark, rows):
    return make_documents_df(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with one language in two scripts, another dominated by duplicates, and edge-case rows."""
    rows = [
        (doc_id, prose(doc_id, 5 + doc_id % 200, lang), lang)
        for doc_id, lang in enumerate(LANGUAGES * 150)
    ]
    rows += [
        (doc_id, prose(doc_id, 80).translate(LATIN_TO_CYRILLIC), "aa")
        for doc_id in range(500, 560)
    ]
    rows += [(600, "ung ung zu", "bb")] * 300
    rows += [(doc_id, text, "aa") for doc_id, text in edge_case_rows()]
    rows += [(700, "ωψ", None), (701, "ωψ", "und"), (702, "1", "dd")]
    return fit_language_model(create_labelled_documents(spark, rows), max_examples=100)


def test_held_out_texts_are_classified_and_accepted_even_when_short(spark, model):
    rows = [
        (doc_id, prose(doc_id, 2 + doc_id % 60, LANGUAGES[doc_id % 3]))
        for doc_id in range(1000, 1300)
    ]
    predictions = model.identify(make_documents_df(spark, rows)).collect()
    assert (
        np.mean([row.lang_pred == LANGUAGES[row.doc_id % 3] for row in predictions])
        > 0.99
    )
    assert all(0 < row.score <= 1 and not row.rejected for row in predictions)


def test_language_has_separate_centroids_per_script(model):
    assert sorted(set(model.languages)) == LANGUAGES
    assert np.bincount(
        model.centroids.owners, model.centroids.values**2
    ) == pytest.approx(1, abs=1e-4)
    for text in (prose(9000, 300), prose(9000, 300).translate(LATIN_TO_CYRILLIC)):
        prediction = model.judge(text)
        assert prediction["lang_pred"] == "aa" and prediction["score"] > 0.9


@pytest.mark.parametrize(
    "text",
    ["ωψφ χθξ " * 20, "日本語のテキスト", "why would dwarfs jump by foggy gyms " * 3],
)
def test_unknown_language_is_rejected_but_assigned_nearest_label(model, text):
    prediction = model.judge(text)
    assert prediction["rejected"] and prediction["lang_pred"] in LANGUAGES


def test_mixed_language_or_repetitive_text_is_accepted(model):
    assert not model.judge(prose(1, 100, "bb") + " " + prose(2, 100, "cc"))["rejected"]
    assert not model.judge(prose(1, 100, "bb") + " SCH!!" * 5000)["rejected"]


def test_identifier_tokens_are_ignored_unless_text_has_no_other_words(model):
    words = prose(3, 4, "bb")
    assert model.judge(f"{words} made.up@example.com qx7wjfyp") == model.judge(words)
    assert model.judge("zu2ung")["lang_pred"] == "bb"


def test_ngram_counter_does_not_truncate_long_text():
    count_ngrams = NGramCounter()
    text = "ka " * 800_000 + "ωψ"
    assert set(count_ngrams("ωψ").features) <= set(count_ngrams(text).features)
    assert count_ngrams(text).values.max() == 800_000


def test_long_text_without_whitespace_uses_bounded_memory():
    count_ngrams = NGramCounter()
    text = "日本語の" * 5_000_000 + "ωψ"
    tracemalloc.start()
    counts = count_ngrams(text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.values.max() == 5_000_000 and set(count_ngrams("ωψ").features) & set(
        counts.features
    )
    assert peak_bytes < 100 << 20


@pytest.mark.parametrize("languages", [3, 300])
def test_predictions_match_reference_cosine_similarity_for_any_language_count(
    spark, languages
):
    def generate_text(language: int, seed: int) -> str:
        return prose(seed, 20).translate(
            {letter: 0x4E00 + 7 * language + letter for letter in b"kalominustevr"}
        )

    examples = [
        (0, generate_text(lang, seed), f"{lang:03}")
        for lang in range(languages)
        for seed in (1, 2)
    ]
    counts = {
        text: dict(zip(*GRAM_COUNTER(text)))
        for text in [*(row[1] for row in examples), generate_text(2, 3)]
    }
    doc_frequencies = Counter(
        feature for _, text, _ in examples for feature in counts[text]
    )

    def l2_normalize(weights: dict) -> Counter:
        norm = np.linalg.norm(list(weights.values()))
        return Counter({feature: weight / norm for feature, weight in weights.items()})

    def vectorize(text: str) -> Counter:
        idf = {
            feature: 1 + np.log((1 + len(examples)) / (1 + doc_frequencies[feature]))
            for feature in counts[text]
        }
        return l2_normalize(
            {
                feature: (1 + np.log(count)) * idf[feature]
                for feature, count in counts[text].items()
            }
        )

    model = fit_language_model(
        create_labelled_documents(spark, examples), centroids_each=1
    )
    assert [
        model.judge(generate_text(lang, 3))["lang_pred"] for lang in range(languages)
    ] == model.languages
    centroid = l2_normalize(
        vectorize(generate_text(2, 1)) + vectorize(generate_text(2, 2))
    )
    cosine = sum(
        weight * centroid[feature]
        for feature, weight in vectorize(generate_text(2, 3)).items()
    )
    assert (len(model.languages), model.judge(generate_text(2, 3))["score"]) == (
        languages,
        pytest.approx(cosine, abs=1e-5),
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs_df = make_documents_df(spark, edge_case_rows())
    no_letter_ids = [
        doc_id
        for doc_id, text in edge_case_rows()
        if not any(map(str.isalpha, text or ""))
    ]
    predictions = model.identify(docs_df).collect()
    assert to_multiset(
        row for row in predictions if row.lang_pred == "und"
    ) == to_multiset((id_, "und", 0, True) for id_ in no_letter_ids)
    accepted_df = model.drop_rejected(docs_df)
    assert accepted_df.columns == docs_df.columns
    assert to_multiset(accepted_df.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in predictions if not row.rejected
    )
    assert len(predictions) == len(edge_case_rows())


def test_model_fitted_on_empty_input_rejects_only_texts_without_letters(spark):
    model = fit_language_model(create_labelled_documents(spark, []))
    assert model.identify(make_documents_df(spark, [])).collect() == []
    predictions_df = model.identify(make_documents_df(spark, [(1, "ka"), (2, "")]))
    assert to_multiset(predictions_df) == to_multiset(
        [(1, "und", 0, False), (2, "und", 0, True)]
    )
