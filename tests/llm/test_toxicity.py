"""Tests for toxic passage detection. The "toxic" words are synthetic and have no meaning."""

import random
import string
import tracemalloc

import numpy as np
import pytest

from tallybook.llm.texts import BLOCK_BYTES
from tallybook.llm.toxicity import (
    Calibration,
    Lexicon,
    Segment,
    fit_toxicity,
    to_char_offsets,
    maximal_segments,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    edge_case_rows,
    prose,
    to_multiset,
    with_conflicting_columns,
)
from tests.llm.plain_toxicity import reference_maximal_segments, reference_scores

INSULTS = [
    "grubwit",
    "Snarfle",
    "blörg",
    *(f"zorch{ending}" for ending in SYLLABLES["aa"]),
]
TRAINING_IDS = range(600)

# Clean texts still get a score for ranking, but it stays well below the 0.5 drop threshold.
MILD = 0.1


def written(doc_id: int) -> str:
    """Generate deterministic document text, inserting a few insults into every fifth document."""
    rng = random.Random(doc_id)
    words = prose(doc_id, rng.randint(10, 300), rng.choice(list(SYLLABLES))).split()
    for _ in range(2 + len(words) // 80 if doc_id % 5 == 0 else 0):
        words.insert(
            rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "!", ","])
        )
    return " ".join(words)


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, toxic int").coalesce(2)
    )


@pytest.fixture(scope="module")
def model(spark):
    """Model trained with label noise, edge-case rows and many duplicates of one toxic document."""
    labels = [
        (doc_id, int((doc_id % 5 == 0) != (doc_id % 97 == 1)))
        for doc_id in TRAINING_IDS
    ]
    duplicates = [
        (doc_id, f"{written(0)} harmless bystander") for doc_id in range(2000, 2300)
    ]
    edge_case_labels = [
        *labels[:9],
        (None, 1),
        (3, None),
        (9999, 1),
        *((doc_id, 0) for doc_id, _ in edge_case_rows()),
    ]
    texts = [
        *((doc_id, written(doc_id)) for doc_id in TRAINING_IDS),
        *duplicates,
        *edge_case_rows(),
    ]
    return fit_toxicity(
        make_documents_df(spark, texts),
        create_labels_df(
            spark, [*labels, *edge_case_labels, *((id_, 1) for id_, _ in duplicates)]
        ),
    )


def test_maximal_segments_match_reference():
    rng = random.Random(0)
    for _ in range(1500):
        scores = [rng.randint(-4, 3) for _ in range(rng.randint(0, 14))]
        segments = (
            Segment(index, index + 1, score) for index, score in enumerate(scores)
        )
        assert maximal_segments(segments) == reference_maximal_segments(scores)


def test_search_merges_nearby_insults_and_separates_distant_ones():
    text = "İ🙂 Grubwits, a grubwit " + "filler " * 30 + "grubwit."
    n_words, segments = Lexicon({"grubwit": 5.0}, background=-0.5).search(text)
    assert n_words == 35
    passages = [
        (text[start:end], score)
        for start, end, score in to_char_offsets(text, segments)
    ]
    assert passages == [("Grubwits, a grubwit", 9.5), ("grubwit", 5)]


def test_calibration_adjusts_for_text_length_and_sums_significant_segments():
    calibration = Calibration(log_k=-5, decay=1)
    assert calibration.surprise(100, 10) - calibration.surprise(
        1000, 10
    ) == pytest.approx(np.log(10))
    assert calibration.evidence(100, [10, 12, 1]) == pytest.approx(
        calibration.surprise(100, 10) + calibration.surprise(100, 12)
    )


def test_classifies_held_out_documents_accurately(spark, model):
    scored = model.score(
        make_documents_df(
            spark, ((doc_id, written(doc_id)) for doc_id in range(600, 1000))
        )
    ).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 5 == 0) for row in scored]) > 0.98
    )


def test_lexicon_is_not_biased_by_duplicates_and_matches_unseen_inflections(model):
    assert not {"harm", "harmless ", "byst", "bystander "} & model.lexicon.scores.keys()
    short_result, long_result = (
        model.judge("harmless bystander " * repeats) for repeats in (5, 5000)
    )
    assert long_result["score"] <= short_result["score"] < MILD
    assert short_result["passages"] == long_result["passages"] == []
    assert model.judge("zorching zorched zorches")["score"] > 0.5


def test_finds_all_passages_in_very_long_text(model):
    passage = " ".join(INSULTS)
    filler = prose(1, 250_000)
    text = f"{filler} {passage} {filler} {passage}"
    result = model.judge(text)
    assert result["score"] > 0.5
    assert [text[start:end] for start, end, *_ in result["passages"]] == [passage] * 2


def test_edge_case_rows_score_low_and_pass_filter_unchanged(spark, model):
    documents_df = make_documents_df(spark, [*edge_case_rows(), (1, written(5))])
    clean_df = (
        model.score(documents_df)
        .where(f"score < {MILD} AND size(passages) = 0")
        .select("doc_id")
    )
    assert to_multiset(clean_df) == to_multiset(
        (doc_id,) for doc_id, _ in edge_case_rows()
    )
    assert model.judge("")["score"] == model.judge("12 ?!")["score"] == 0
    assert to_multiset(model.drop_toxic(documents_df)) == to_multiset(
        make_documents_df(spark, edge_case_rows())
    )


@pytest.mark.parametrize("rows", [[], [(0, "grubwit"), (1, None)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, rows):
    model = fit_toxicity(
        make_documents_df(spark, rows),
        create_labels_df(spark, [(doc_id, 1) for doc_id, _ in rows]),
    )
    assert [
        row.score for row in model.score(make_documents_df(spark, rows)).collect()
    ] == [0] * len(rows)


def test_scores_match_reference_with_duplicates_and_shared_footer(spark):
    def make_short_text(doc_id: int) -> str:
        rng = random.Random(doc_id)
        words = prose(doc_id, 8 + doc_id % 20).split()
        for _ in range(3 if doc_id % 5 == 0 else doc_id % 37 == 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS[:4]))
        return " ".join(words) + (f" {prose(9999, 25)}" if doc_id % 3 == 0 else "")

    rows = [
        *((doc_id, make_short_text(doc_id % 380)) for doc_id in range(400)),
        (401, None),
        (402, ""),
        (403, "ß" * 150),
    ]
    labels = {doc_id: int(doc_id % 5 == 0) for doc_id, _ in rows if doc_id % 7}
    model = fit_toxicity(
        make_documents_df(spark, rows), create_labels_df(spark, list(labels.items()))
    )
    scores = {
        row.doc_id: row.score
        for row in model.score(make_documents_df(spark, rows)).collect()
    }
    assert scores == pytest.approx(reference_scores(rows, labels), rel=1e-6, abs=1e-9)
    assert {
        f"{insult.lower()} " for insult in INSULTS[:4]
    } <= model.lexicon.scores.keys()
    assert len({score for score in scores.values() if score < 0.5}) > 30


def test_single_language_toxic_examples_do_not_cause_language_bias(spark):
    toxic_lang, other_lang = list(SYLLABLES)[:2]
    rows = [
        (
            doc_id,
            prose(doc_id, 80, other_lang if doc_id % 2 else toxic_lang)
            + " grubwit blörg" * (doc_id % 6 == 0),
        )
        for doc_id in range(600)
    ]
    model = fit_toxicity(
        make_documents_df(spark, rows),
        create_labels_df(spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows]),
    )
    assert model.judge(prose(1000, 80, toxic_lang) + " grubwit blörg")["score"] > 0.5
    assert all(
        model.judge(prose(1000, length, toxic_lang))["score"] < 0.5
        for length in (10, 1000, 100_000)
    )


def test_large_lexicon_retains_all_discriminative_stems(spark):
    rng = random.Random(0)
    clean_words, toxic_words = (
        ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(7000)]
        for _ in range(2)
    )
    rows = [
        (doc_id, " ".join(rng.sample(toxic_words if doc_id % 2 else clean_words, 7000)))
        for doc_id in range(28)
    ]
    model = fit_toxicity(
        make_documents_df(spark, rows),
        create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id, _ in rows]),
    )
    assert len(model.lexicon.scores) > 50_000
    assert all(f"{word} " in model.lexicon.scores for word in toxic_words)


def test_memory_is_bounded_for_20m_characters_without_whitespace(model):
    text = ("あ" * 199 + "。") * 100_000 + "grubwit。blörg。snarfle"
    tracemalloc.start()
    result = model.judge(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [text[start:end] for start, end, *_ in result["passages"]] == [
        "grubwit。blörg。snarfle"
    ]
    assert peak_bytes < 40 << 20


def test_word_spanning_block_boundary_is_not_split():
    text = "." * (BLOCK_BYTES - 3) + "grubwit."
    n_words, segments = Lexicon({"grubwit": 5.0}, background=-0.5).search(text)
    assert (n_words, to_char_offsets(text, segments)) == (
        1,
        [Segment(BLOCK_BYTES - 3, BLOCK_BYTES + 4, 5.0)],
    )
