"""Tests for language identification: hypervector profiles and predictions on held-out texts."""

from collections import Counter

import numpy as np
import pytest

from fadeout.llm.language_id import (
    LanguageModel,
    HypervectorEncoder,
    filter_by_language,
)
from tests.llm.support import (
    SYLLABLES,
    assert_extra_columns_unchanged,
    collect_multiset,
    make_documents_df,
    physical_plan,
    random_text,
)

TRAINING_ROWS = [
    (i, random_text(i, 80, lang), lang) for lang in SYLLABLES for i in range(15)
]
TRAINING_ROWS += [
    (None, None, "en"),
    (1, "123", "digits"),
    (2, random_text(0, 80), None),
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_documents_df(spark, TRAINING_ROWS))


def test_profile_is_weighted_sum_of_trigram_hypervectors():
    encoder = HypervectorEncoder(256, seed=1)
    text = random_text(1, 900, "de")
    padded, expected = f" {text} ", np.zeros(256, int)
    for trigram, count in Counter(padded[i : i + 3] for i in range(len(text))).items():
        bits = [
            np.unpackbits(encoder.letter_vector(letter)[0]).astype(int)
            for letter in trigram
        ]
        expected += count.bit_length() * np.prod(
            [np.roll(1 - 2 * b, 8 * i) for i, b in enumerate(bits)], 0
        )
    assert (
        encoder.profile("?" + text.replace(" ", " -1\n").replace("e", "E")).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("n_texts", [0, 1, 3, 300])
def test_profile_sum_matches_sum_of_individual_profiles(n_texts):
    texts = [
        "",
        "12 ?!",
        random_text(0, 40_000, "ru"),
        *(random_text(i % 50, 60, "de") for i in range(297)),
    ][:n_texts]
    expected = sum(
        map(HypervectorEncoder(256, seed=1).profile, texts), np.zeros(256, int)
    )
    assert (
        HypervectorEncoder(256, seed=1).profile_sum(texts).tolist() == expected.tolist()
    )


def test_predicts_language_of_held_out_texts_without_shuffle(spark, model):
    rows = [
        (i, random_text(i, 12, lang), "wrong", lang)
        for lang in SYLLABLES
        for i in range(100, 140)
    ]
    rows += [
        (None, random_text(1, 200) + " " + random_text(1, 300_000, "ru"), None, "ru"),
        rows[0],
    ]
    predictions = model.predict(make_documents_df(spark, rows)).collect()
    assert len(predictions) == len(rows) and all(
        row.lang_pred == row.source and 0 < row.score <= 1 for row in predictions
    )
    assert_extra_columns_unchanged(predictions)
    assert "Exchange" not in physical_plan(
        model.predict(spark.range(3).selectExpr("string(id) AS text"))
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = model.predict(
        make_documents_df(spark, enumerate([None, "", "12 ?! 😀", "字"]))
    )
    *undetermined, unseen_script = (
        predictions_df.orderBy("doc_id").select("lang_pred", "score").collect()
    )
    assert (
        undetermined == [("und", 0.0)] * 3
        and unseen_script.lang_pred in SYLLABLES
        and unseen_script.score < 0.1
    )


def test_fit_is_independent_of_partitioning(spark, model):
    refitted = LanguageModel.fit(
        make_documents_df(spark, TRAINING_ROWS[::-1], n_partitions=1)
    )
    assert (
        refitted.languages == ("de", "en", "ru")
        and (refitted.prototypes == model.prototypes).all()
    )


@pytest.mark.parametrize("n_languages", [0, 3])
def test_model_save_load_round_trip(spark, model, tmp_path, n_languages):
    saved = LanguageModel(
        model.languages[:n_languages], model.prototypes[:n_languages], 7
    )
    path = tmp_path / "model"
    saved.save(spark, str(path))
    loaded = LanguageModel.load(spark, str(path))
    assert (loaded.languages, loaded.seed) == (saved.languages, 7)
    assert np.array_equal(loaded.prototypes, saved.prototypes)


def test_model_fitted_without_labels_predicts_undetermined(spark):
    documents_df = make_documents_df(spark, [(1, "some text")])
    assert collect_multiset(
        LanguageModel.fit(documents_df).predict(documents_df), "lang_pred", "score"
    ) == {("und", 0.0): 1}


def test_filter_applies_min_score_and_allowed_languages(spark, model):
    documents_df = make_documents_df(
        spark,
        enumerate([random_text(1, 50), random_text(1, 50, "ru"), None, "qxj zzq " * 9]),
    )
    filtered_df = filter_by_language(documents_df, model, 0.2)
    assert filtered_df.columns == documents_df.columns and collect_multiset(
        filtered_df, "doc_id"
    ) == Counter([(0,), (1,)])
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_multiset(
        filter_by_language(documents_df, model, 0.2, ["ru"]), "doc_id"
    ) == {(1,): 1}
