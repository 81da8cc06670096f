"""N-gram profiles and distances match a pure-Python reference and classify held-out texts."""

from collections import Counter

import pytest

from codecensus.llm import language_id
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

TRAINING_SCHEMA = "text STRING, lang STRING"
TRAINING_DOCS = [
    (generate_text(i, 80, language), language)
    for language in SYLLABLES
    for i in range(10)
]


def rank_ngrams(text, top_k):
    counts = Counter()
    letters = "".join(char if char.isalpha() else " " for char in text.lower())
    for word, frequency in Counter(letters.split()).items():
        for length in (1, 2, 3):
            for start in range(len(word) + 3 - length):
                counts[f" {word} "[start : start + length]] += frequency
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:top_k])}


LANGUAGE_PROFILES = {
    language: rank_ngrams(
        " ".join(text for text, label in TRAINING_DOCS if label == language), 100
    )
    for language in SYLLABLES
}


def predict_language(text):
    ngrams = rank_ngrams(text or "", 60)
    if not ngrams:
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else 100
                for ngram, rank in ngrams.items()
            ),
            lang,
        )
        for lang, ranks in LANGUAGE_PROFILES.items()
    )
    return language, 1 - distance / (100 * len(ngrams))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*TRAINING_DOCS, ("zzz " * 900, None), (None, "ka"), ("123", "digits")]
    return language_id.fit_profiles(
        create_df(spark, rows, TRAINING_SCHEMA).repartition(3), 100
    )


def test_profiles_count_all_labelled_texts(profiles):
    expected = [
        (lang, *entry)
        for lang, ranks in LANGUAGE_PROFILES.items()
        for entry in ranks.items()
    ]
    assert_same_rows(profiles.table, expected)


@pytest.mark.parametrize("languages_per_block", [128, 1])
def test_edge_case_predictions_match_reference(spark, profiles, languages_per_block):
    texts = [
        None,
        "",
        "12 ... \u00b2\x00",
        "KA-ko7ki",
        "\u4e2d\U00020000",
        "\u00c9",
        "\u00c9",
    ]
    texts += [
        generate_text(1, 40, "ou"),
        f"{generate_text(2, 150_000)} {generate_text(3, 250_000, 'ou')}",
    ]
    rows = [(i % 3 or None, text) for i, text in enumerate(texts)]
    result_df = language_id.with_language(
        create_texts_df(spark, rows), profiles, 60, languages_per_block
    )
    assert_same_rows(result_df, [(*row, *predict_language(row[1])) for row in rows])


def test_classifies_short_held_out_texts(spark, profiles):
    languages = list(SYLLABLES) * 600
    rows = [
        (i, generate_text(100 + i, 4, language)) for i, language in enumerate(languages)
    ]
    predictions = language_id.with_language(
        create_texts_df(spark, rows), profiles
    ).collect()
    assert sum(
        row.lang_pred == languages[row.doc_id] for row in predictions
    ) >= 0.99 * len(rows)


def test_drops_texts_with_unknown_language(spark, profiles):
    rows = [
        (1, generate_text(50, 3)),
        (2, None),
        (3, "42"),
        (4, "\u043c\u0438\u0440 \u0434\u043e\u043c"),
    ]
    docs_df = with_conflicting_columns(create_texts_df(spark, rows))
    filtered_df = language_id.filter_known_language(docs_df, profiles, 0.1)
    assert_columns_preserved(filtered_df)
    assert_columns_preserved(
        language_id.with_language(docs_df, profiles), ["lang_pred", "score"]
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), rows[:1])


def test_empty_input_and_empty_training_set(spark, profiles):
    assert (
        language_id.with_language(create_texts_df(spark, []), profiles).collect() == []
    )
    empty_profiles = language_id.fit_profiles(create_df(spark, [], TRAINING_SCHEMA))
    result_df = language_id.with_language(
        create_texts_df(spark, [(1, "ka")]), empty_profiles
    )
    assert_same_rows(result_df, [(1, "ka", "und", 0.0)])
