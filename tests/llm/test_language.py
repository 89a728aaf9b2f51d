"""Tests for language identification."""

import tracemalloc
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    create_partitioned_df,
    random_text,
    with_conflicting_columns,
)
from trendmill.llm import queries
from trendmill.llm.language import (
    MAX_NGRAM_LENGTH,
    identify_language,
    build_text_profiles,
    train_profiles,
)
from trendmill.runtime import UsageError

SCHEMA = "doc_id long, text string, lang string"


def reference_profile(texts, size: int) -> list[int]:
    counts = Counter()
    for text in texts:
        for is_word, letters in groupby((text or "").lower(), str.isalpha):
            word = f" {''.join(letters)} " * is_word
            for n in range(1, MAX_NGRAM_LENGTH + 1):
                counts.update(word[i : i + n] for i in range(len(word) - n + 1))
    del counts[" "]

    def hash_ngram(ngram: str) -> int:
        return (
            sum(ord(char) * 0x9E3779B1**power for power, char in enumerate(ngram[::-1]))
            % 2**32
        )

    return [
        ngram
        for _, ngram in sorted((-n, hash_ngram(ngram)) for ngram, n in counts.items())
    ][:size]


def reference_prediction(text, profiles: dict, size: int) -> tuple:
    if not (text_profile := reference_profile([text], 50)):
        return "und", 0

    def out_of_place_distance(profile: list[int]) -> int:
        ranks = {ngram: rank for rank, ngram in enumerate(profile)}
        return sum(
            abs(i - ranks[ngram]) if ngram in ranks else size
            for i, ngram in enumerate(text_profile)
        )

    distance, language = min(
        (out_of_place_distance(profile), lang) for lang, profile in profiles.items()
    )
    return language, pytest.approx(1 - distance / (size * len(text_profile)))


def test_profiles_and_predictions_match_reference(spark):
    rng = Random(2)
    train_rows = [
        (i, random_text(rng, 80, lang).title(), lang)
        for i, lang in enumerate([*SYLLABLES] * 4)
    ]
    # Duplicate one language under another label so that the two tie on every text.
    train_rows += [(i, text, "zz") for i, text, lang in train_rows if lang == "de"]
    train_rows += [
        train_rows[0],
        (20, None, "en"),
        (21, "123", "xx"),
        (22, random_text(rng, 50), None),
    ]
    held_out_rows = [
        (30 + i, random_text(rng, 9, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 3)
    ]
    edge_cases = [
        (None, "", None),
        (41, "4 + 4 😀", None),
        (42, "语言", None),
        (43, "a", None),
    ]
    edge_cases += [
        (44, random_text(rng, 30, "en") + " " + random_text(rng, 60_000, "ru"), "ru")
    ]

    profiles = train_profiles(
        with_conflicting_columns(create_partitioned_df(spark, train_rows, SCHEMA)),
        size=200,
    )
    expected = {
        lang: reference_profile(
            [text for _, text, label in train_rows if label == lang], 200
        )
        for lang in ("de", "en", "ru", "zz")
    }
    assert {
        lang: list(ngrams) for lang, ngrams in profiles.ranked_grams.items()
    } == expected

    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, train_rows + held_out_rows + edge_cases, SCHEMA)
    )
    results = identify_language(docs_df, profiles, text_grams=50).collect()
    assert len(results) == len(train_rows + held_out_rows + edge_cases)
    assert_columns_preserved(results, replaced=["score"])
    for row in results:
        assert (row.lang_pred, row.score) == reference_prediction(
            row.text, expected, 200
        )
        assert row.lang not in SYLLABLES or not row.text or row.lang_pred == row.lang


@pytest.mark.parametrize(
    "texts",
    [[""], ["a"], ["", "", "4 + 4 😀"], ["ab", "", "ab", "a\0b\nÉé-语言", "𠀀𠀁", "?"]],
)
def test_edge_case_texts_are_profiled_independently(texts):
    profiles = build_text_profiles(pa.array(texts), 400)
    assert [list(profiles.of(i)) for i in range(len(texts))] == [
        reference_profile([text], 400) for text in texts
    ]


def test_counts_ngram_with_zero_hash():
    # The first word is synthetic, constructed so that its four letters hash to zero.
    text = "一丈圉犿 ab ab"
    expected = reference_profile([text], 400)
    assert (
        0 in expected
        and list(build_text_profiles(pa.array([text]), 400).values) == expected
    )


def test_text_profile_peak_memory_is_under_40_bytes_per_char():
    texts = pa.array([random_text(Random(seed), 500, "en") for seed in range(80)])
    build_text_profiles(texts[:1], 400)
    tracemalloc.start()
    try:
        build_text_profiles(texts, 400)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 * texts.nbytes


def test_predicts_language_of_held_out_documents(spark, sample_tables):
    predictions_df = queries.predicted_languages(spark, sample_tables).where("held_out")
    rows = predictions_df.join(
        queries.read(spark, sample_tables, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98


def test_language_is_undetermined_without_training_data(spark):
    empty_df = create_partitioned_df(spark, [], SCHEMA)
    profiles = train_profiles(empty_df)
    assert identify_language(empty_df, profiles).collect() == []
    assert identify_language(
        create_partitioned_df(spark, [(1, "words")]), profiles
    ).first()[2:] == ("und", 0)


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(UsageError, match="more than 1 languages"):
        train_profiles(
            create_partitioned_df(spark, [(1, "a", "en"), (2, "b", "de")], SCHEMA),
            max_languages=1,
        )
