"""Test that compression-based language identification classifies held-out texts and rejects ambiguous ones."""

import pytest

from tests.comparing import get_physical_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    rows,
    with_conflicting_columns,
)
from tillstar.errors import InvalidRequestError
from tillstar.llm import language


@pytest.fixture(scope="module")
def training(spark):
    labelled_rows = [
        (seed, prose(seed, lang=lang), lang)
        for lang in ("ka", "vr")
        for seed in range(200)
    ]
    return rows(
        spark,
        "documents",
        [
            *labelled_rows,
            (None, None, "empty"),
            (7, "123", "digits"),
            (8, prose(1, lang="ei")),
        ],
    )


@pytest.fixture(scope="module")
def dictionaries(training):
    return language.train_dictionaries(training)


def test_dictionaries_are_bounded_and_unaffected_by_duplicates_and_partitioning(
    training, dictionaries
):
    assert list(dictionaries) == ["ka", "vr"]
    duplicated_df = with_conflicting_columns(
        training.union(training).repartition(5), "draw slot excerpt"
    )
    assert language.train_dictionaries(duplicated_df) == dictionaries
    assert (
        len(language.train_dictionaries(training, excerpts=4, excerpt_chars=10)["ka"])
        <= 4 * 11
    )
    with pytest.raises(InvalidRequestError, match="more than 1 languages"):
        language.train_dictionaries(training, max_languages=1)


def test_identifies_unseen_texts_of_any_length_and_case(spark, dictionaries):
    cases = [
        (prose(1000 + size, size, lang), lang)
        for lang in ("ka", "vr")
        for size in (3, 10, 100, 200_000)
    ]
    cases += [(text.upper().replace(" ", "!! 42\n"), lang) for text, lang in cases[:3]]
    predictions = language.identify_language(
        make_documents(spark, [text for text, _ in cases]), dictionaries
    )
    expected = [(doc_id, lang, False) for doc_id, (_, lang) in enumerate(cases)]
    assert values(predictions, "doc_id", "lang_pred", "rejected") == expected
    assert "Exchange" not in get_physical_plan(predictions)


def test_scores_full_text_and_rejects_evenly_mixed_languages(spark, dictionaries):
    prefix = prose(1001, 2000, "ka")
    texts = [f"{prefix} {prose(1002, size, 'vr')}" for size in range(0, 4000, 50)]
    predictions = values(
        language.identify_language(make_documents(spark, texts), dictionaries),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    distinct_outcomes = list(
        dict.fromkeys(
            "rejected" if rejected else lang for _, lang, rejected in predictions
        )
    )
    assert distinct_outcomes == ["ka", "rejected", "vr"]


def test_marks_texts_without_letters_undetermined_and_rejects_unknown_script(
    spark, dictionaries
):
    docs = rows(
        spark,
        "documents",
        [
            (None, text)
            for text in [*EDGE_CASE_TEXTS, "слово за словом", "слово за словом"]
        ],
    )
    result = language.identify_language(
        with_conflicting_columns(docs, "score lang_pred rejected"), dictionaries
    ).collect()
    assert len(result) == len(EDGE_CASE_TEXTS) + 2
    for row in result:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert (
            (row.score, row.rejected) == (0, True)
            if row.lang_pred == "und"
            else 0.5 <= row.score <= 1
        )
    assert (result[-1].lang_pred, result[-1].score, result[-1].rejected) == (
        "ka",
        0.5,
        True,
    )


def test_accepts_any_text_with_letters_given_fewer_than_two_languages(
    spark, dictionaries
):
    assert language.train_dictionaries(make_documents(spark, [])) == {}
    assert language.identify_language(make_documents(spark, []), dictionaries).isEmpty()
    for dictionary_subset, expected in [
        ({}, ("und", 0, False)),
        ({"vr": dictionaries["vr"]}, ("vr", 1, False)),
    ]:
        predictions = language.identify_language(
            make_documents(spark, ["kakiko"]), dictionary_subset
        )
        assert values(predictions, "lang_pred", "score", "rejected") == [expected]
