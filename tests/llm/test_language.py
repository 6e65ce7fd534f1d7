import zlib

import numpy as np
import pytest

from loanloom.errors import TooManyCategoriesError
from loanloom.llm import language, queries
from loanloom.llm.language import (
    HypervectorEncoder,
    identify_languages,
    filter_by_language,
    fit_language_profiles,
)
from tests.llm.corpus import (
    SYLLABLES,
    build_edge_case_rows,
    generate_text,
    load_fixture_rows,
)
from tests.support import data_folder, in_order, rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    *((i, generate_text(i, 200, lang), lang) for lang in SYLLABLES for i in range(5)),
    (7, None, "aa"),
    (8, "123", "digits"),
    (9, generate_text(9, 50), None),
]


@pytest.fixture(scope="module")
def profiles(corpus):
    return fit_language_profiles(corpus(TRAINING_ROWS, LABELLED_SCHEMA))


@pytest.mark.parametrize("n", [2, 3, 4])
def test_profile_equals_sum_of_bound_ngram_vectors(monkeypatch, n):
    monkeypatch.setattr(language, "BLOCK_CHARS", 50)
    monkeypatch.setattr(language, "BLOCK_NGRAMS", 16)
    encoder = HypervectorEncoder(64, n)
    texts = ["Ab, c!", "", "7", generate_text(1, 60, "bb"), "x"]
    expected = np.zeros((len(texts), 64))
    for row, text in enumerate(texts):
        symbols = [c.lower() if c.isalpha() else " " for c in f" {text}   "]
        for start in range(len(text)):
            if symbols[start + 1] != " ":
                vectors = map(encoder.symbol_vector, symbols[start : start + n])
                expected[row] += np.prod(
                    [np.roll(v, n - 1 - i) for i, v in enumerate(vectors)], 0
                )
    np.testing.assert_array_equal(encoder.bundle(texts, range(5), 5), expected)


def test_prototypes_do_not_depend_on_partitioning(corpus, profiles):
    refitted = fit_language_profiles(
        corpus(TRAINING_ROWS[::-1], LABELLED_SCHEMA).repartition(5)
    )
    assert profiles.languages == refitted.languages == ("aa", "bb", "cc")
    np.testing.assert_array_equal(profiles.prototypes, refitted.prototypes)


def test_predicts_language_only_for_edge_case_rows_with_letters(corpus, profiles):
    predictions = rows(identify_languages(corpus(build_edge_case_rows()), profiles))
    has_letters = in_order(
        (i, any(map(str.isalpha, text or ""))) for i, text in build_edge_case_rows()
    )
    assert in_order((i, lang != "und") for i, lang, _ in predictions) == has_letters
    assert all(0 <= score <= 1 for _, _, score in predictions)
    assert [lang for i, lang, _ in predictions if i in (904, 907)] == [
        "aa",
        "aa",
        "bb",
        "cc",
    ]


def test_breaks_language_ties_alphabetically(corpus):
    docs = corpus([(1, "same words", "y"), (2, "same words", "x")], LABELLED_SCHEMA)
    assert [
        row[1] for row in rows(identify_languages(docs, fit_language_profiles(docs)))
    ] == ["x", "x"]


def test_filter_drops_unrecognised_languages(corpus, profiles):
    texts = [
        generate_text(50, 30),
        generate_text(51, 30, "bb"),
        None,
        "?! 42",
        "καλημέρα σε όλους τους φίλους",
    ]
    docs = corpus(list(enumerate(texts)))
    filtered_df = filter_by_language(docs, profiles)
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df.select("doc_id")) == [(0,), (1,)]
    assert rows(filter_by_language(docs, profiles, ["bb"]).select("doc_id")) == [(1,)]


def test_empty_profiles_predict_undetermined_and_drop_only_texts_without_letters(
    corpus,
):
    empty_profiles = fit_language_profiles(corpus([], LABELLED_SCHEMA))
    docs = corpus([(1, "word"), (2, "1")])
    assert rows(identify_languages(docs, empty_profiles)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert rows(filter_by_language(docs, empty_profiles).select("doc_id")) == [(1,)]


def test_empty_input_returns_no_predictions(corpus, profiles):
    assert rows(identify_languages(corpus([]), profiles)) == []


def test_fit_raises_when_max_languages_is_exceeded(corpus):
    with pytest.raises(TooManyCategoriesError):
        fit_language_profiles(corpus(TRAINING_ROWS, LABELLED_SCHEMA), max_languages=2)


def test_query_is_accurate_on_held_out_documents(spark):
    labels = dict(load_fixture_rows("sf0.01", "doc_id", "lang"))
    predictions = rows(queries.languages(spark, data_folder("sf0.01")))
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert [row[:2] for row in predictions] == expected_split
    assert (
        np.mean([lang == labels[i] for i, held_out, lang, _ in predictions if held_out])
        > 0.97
    )
