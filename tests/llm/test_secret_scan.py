"""Tests for the secret scanner on held-out findings. All keys and passwords are synthetic."""

import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from fadeout.llm.secret_scan import (
    FeatureExtractor,
    SecretFilter,
    find_candidates,
    frequent_words,
)
from tests.llm.support import (
    assert_extra_columns_unchanged,
    collect_multiset,
    make_documents_df,
    random_text,
)

WORDS = ["request", "handler", "factory", "manager", "service", "builder"]


def made_up_line(no):
    """Return a synthetic document row with one candidate, which is a credential when ``no`` is even."""
    rng = random.Random(no)
    value = "".join(
        rng.choices(
            rng.choice([string.ascii_letters + string.digits, "0123456789abcdef"]), k=32
        )
    )
    name = rng.choice(["api_key", "password", "authToken"])
    path = "src/settings.py"
    if no % 8 == 1:
        name = rng.choice(["commit", "checksum"])
    elif no % 8 == 3:
        value = "".join(word.title() for word in rng.sample(WORDS, 4))
    elif no % 8 == 5:
        value = rng.choice("x0*") * 32
    elif no % 8 == 7:
        path = "tests/fake_settings.py"
    return no, f'{random_text(no, 2)} {name} = "{value}" and so on', None, path


def make_labelled_candidates(spark, doc_ids):
    candidates_df = find_candidates(
        make_documents_df(spark, map(made_up_line, doc_ids))
    )
    return candidates_df.withColumn("is_secret", col("doc_id") % 2 == 0)


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretFilter.fit(
        make_labelled_candidates(spark, range(800)), WORDS, max_findings=600
    )


def test_classifier_removes_false_positives_from_held_out_findings(spark, scanner):
    held_out_df = make_labelled_candidates(spark, range(1000, 1400)).withColumns(
        {"features": lit(1), "row": lit(2)}
    )
    scored = scanner.score(held_out_df).collect()
    assert (
        len(scored) == 400
        and sum(row.is_secret == (row.doc_id % 2 == 0) for row in scored) >= 392
    )
    assert {(row.features, row.row) for row in scored} == {(1, 2)}
    nulls_df = held_out_df.limit(1).withColumns(
        dict.fromkeys(["path", "candidate"], lit(None).cast("string"))
    )
    assert 0 <= scanner.score(nulls_df).first().probability <= 1


def test_save_load_round_trip_preserves_scores(spark, scanner, tmp_path):
    scanner.save(spark, str(tmp_path))
    loaded = SecretFilter.load(spark, str(tmp_path))
    held_out_df = make_labelled_candidates(spark, range(1000, 1040))
    assert collect_multiset(loaded.score(held_out_df)) == collect_multiset(
        scanner.score(held_out_df)
    )


def test_only_secrets_are_redacted(spark, scanner):
    (_, secret, _, path), (_, non_secret, _, _) = made_up_line(0), made_up_line(1)
    redacted_text = secret.replace(secret.split('"')[1], "<SECRET>")
    template = "😀 {0}\n{1}\n{0}"
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, non_secret, non_secret),
        *[(None, secret, redacted_text)] * 2,
    ]
    cases += [
        (
            3,
            template.format(secret, random_text(1, 50_000)),
            template.format(redacted_text, random_text(1, 50_000)),
        )
    ]
    documents_df = make_documents_df(
        spark, [(doc_id, text, None, path) for doc_id, text, _ in cases]
    )
    redacted_df = scanner.redact(documents_df)
    assert_extra_columns_unchanged(rows := redacted_df.collect())
    assert redacted_df.columns == documents_df.columns
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        (doc_id, text) for doc_id, _, text in cases
    )


def test_single_class_training_data_flags_every_candidate(spark):
    findings_df = make_labelled_candidates(spark, [1, 3])
    assert collect_multiset(
        SecretFilter.fit(findings_df, []).score(findings_df), "probability", "is_secret"
    ) == {(1.0, True): 2}


def test_find_candidates_handles_edge_cases(spark):
    long_text = "é " * 300_000 + "pwd: 'hunter2!x'"
    rows = [(1, None), (2, ""), (3, long_text), *[(None, "😀 made-up_0123456789.")] * 2]
    assert collect_multiset(
        find_candidates(make_documents_df(spark, rows)),
        "doc_id",
        "start",
        "end",
        "candidate",
    ) == {
        (3, 600_006, 600_015, "hunter2!x"): 1,
        (None, 2, 20, "made-up_0123456789"): 2,
    }


def test_frequent_words_are_ranked_by_document_frequency(spark):
    texts = ["echo echo echo the", "word also X1yz", "word also", "word", None]
    assert frequent_words(make_documents_df(spark, enumerate(texts)), 2) == [
        "word",
        "also",
    ]


@pytest.mark.parametrize(
    "candidate, share", [("RequestHandler", 1), ("managerequest___", 13 / 16), ("", 0)]
)
def test_dictionary_coverage(candidate, share):
    assert FeatureExtractor(WORDS).coverage(candidate) == share
