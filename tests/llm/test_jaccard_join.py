"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from fadeout.llm import column_counts, jaccard_join
from fadeout.llm.batches import hash_words
from fadeout.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    overlap_counts,
    shingle_sets,
)
from fadeout.runtime import checkpoint
from tests.llm.support import (
    assert_extra_columns_unchanged,
    collect_multiset,
    make_documents_df,
    replace_random_words,
    connected_components,
    random_text,
)
from tests.support import count_shuffle_write_rows


def shingles(text, n_words):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    }


def brute_force_jaccard_join(rows, n_words, threshold):
    sets = [shingles(text, n_words) for _, text in rows]
    min_similarity = Fraction(str(threshold))

    def is_linked(a, b):
        return bool(sets[a]) and len(sets[a] & sets[b]) >= min_similarity * len(
            sets[a] | sets[b]
        )

    return sets, connected_components([doc_id for doc_id, _ in rows], is_linked)


def make_corpus():
    numbered_words = [f"w{i}" for i in range(200)]
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one ",
        "É",
        "é",
        "a b",
        "A\x0bB",
        "a\u00a0b",
        "x " * 50,
        "x x x x x",
    ]
    texts += [
        replace_random_words(random_text(group, 120), i, i % 5)
        for group in range(3)
        for i in range(25)
    ]
    texts += [
        f"{random_text('boilerplate', 40)} {random_text(i, i)}" for i in range(30)
    ]
    # Add subsets at the 0.9 and 0.8 threshold boundaries, and a transitive chain with dissimilar endpoints.
    texts += [" ".join(numbered_words[:size]) for size in (102, 92, 91, 104, 84, 83)]
    texts += [
        " ".join(numbered_words[start : start + 45]) for start in range(110, 150, 2)
    ]
    texts += [
        random_text("long", 30_000),
        replace_random_words(random_text("long", 30_000), 0, 100),
        *(random_text(i, 60) for i in range(9, 29)),
    ]
    rows = list(zip(random.Random(0).sample(range(-5, 999), len(texts)), texts))
    return [
        *rows,
        rows[20],
        rows[-1],
        (None, texts[30]),
        (None, "no id at all"),
        (rows[15][0], "a repeated id"),
    ]


@pytest.mark.parametrize(
    "n_words, threshold, block_rows", [(3, 0.9, 4), (5, 0.8, 1024), (1, 0.4, 16)]
)
def test_clusters_match_brute_force(spark, n_words, threshold, block_rows):
    rows = make_corpus()
    sets, components = brute_force_jaccard_join(rows, n_words, threshold)
    expected = Counter(
        (row[0], len(ngrams), *component[:2])
        for row, ngrams, component in zip(rows, sets, components)
    )
    assert (
        collect_multiset(
            cluster_near_duplicates(
                make_documents_df(spark, rows), n_words, threshold, block_rows
            )
        )
        == expected
    )


@pytest.mark.parametrize("block_rows", [1, 1024], ids=["with crowds", "without"])
def test_dedup_keeps_exactly_one_row_per_cluster(spark, block_rows):
    rows = make_corpus()
    documents_df = make_documents_df(spark, rows)
    deduped = drop_near_duplicates(documents_df, block_rows=block_rows)
    assert deduped.columns == documents_df.columns
    min_id_by_root = {
        root: doc_id for _, doc_id, root in brute_force_jaccard_join(rows, 5, 0.8)[1]
    }
    assert_extra_columns_unchanged(deduped := deduped.collect())
    assert Counter(row.doc_id for row in deduped) == Counter(min_id_by_root.values())


def test_dense_cluster_avoids_full_self_join_and_keeps_external_links(
    spark, monkeypatch
):
    dense_cluster = [f"{random_text('crowd', 100)} own{i}" for i in range(1000)]
    # A chain of near duplicates connected to one row of the cluster by a single link, right at the threshold.
    chain = [
        f"{dense_cluster[500]} {random_text('fringe', 24 * step)}" for step in (1, 2, 3)
    ]
    non_duplicate = f"{random_text('crowd', 100)} {random_text('stranger', 24)}"
    original_tile_rows = jaccard_join._tile_rows
    row_counts = []

    def spy_tile_rows(*args):
        tiled_df = checkpoint(original_tile_rows(*args))
        row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(jaccard_join, "_tile_rows", spy_tile_rows)
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, enumerate([*dense_cluster, *chain, non_duplicate])),
        block_rows=10,
    )
    # A full self-join would replicate each row of the cluster to 100 tiles.
    assert collect_multiset(deduped_df, "doc_id") == {(0,): 1, (1003,): 1} and sum(
        row_counts
    ) < 6 * len(dense_cluster)


def test_counts_shingles_across_bands_and_buckets_without_shuffling_a_row_per_shingle(
    spark, monkeypatch
):
    monkeypatch.setattr(column_counts, "BUCKET_GRAMS", 5000)
    monkeypatch.setattr(jaccard_join, "BAND_GRAMS", 5000)
    texts = [random_text(i, 2000) for i in range(100)]
    kept_ids = Counter()
    documents_df = make_documents_df(
        spark,
        enumerate([*texts, *(replace_random_words(text, 0, 10) for text in texts[:5])]),
    )
    n_shuffled = count_shuffle_write_rows(
        spark,
        lambda: kept_ids.update(
            collect_multiset(drop_near_duplicates(documents_df), "doc_id")
        ),
    )
    assert kept_ids == {(i,): 1 for i in range(100)} and n_shuffled < 100 * 2000 / 5


def test_word_hashes_match_iff_words_are_equal():
    texts = [
        "",
        " a\0 a\x08 \0a\ra\x0ea\x1c a",
        "é\u00a0é",
        "aaaaaaaabbbbbbbb\x0cbbbbbbbbaaaaaaaa ",
        "\0",
        " ",
        "a",
    ]
    texts += [
        f"{'a' * before}b{'a' * after}\t{'a' * after}"
        for before in range(20)
        for after in range(20)
    ]
    hashes, offsets = hash_words(pa.array(["left out", *texts])[1:])
    words = [word for text in texts for word in text.encode().split()]
    assert (offsets[1:] - offsets[:-1]).tolist() == [
        len(text.encode().split()) for text in texts
    ]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_overlap_counts_with_dense_and_sparse_columns():
    rng = random.Random(3)
    rows = [
        [*rng.sample(range(20), 10), *rng.sample(range(20, 9000), 200)]
        for _ in range(130)
    ]
    rows += [list(range(9000))] * 2
    for left, right in [(rows[:60], rows[60:]), (rows[-2:], rows[-3:])]:
        expected = [[len({*a} & {*b}) for b in right] for a in left]
        assert overlap_counts(pa.array(left), pa.array(right)).tolist() == expected


def test_shingles_respect_word_order_and_document_boundaries():
    ngrams, offsets = shingle_sets(pa.array(["a b", "", "b a", " a  b ", "a"]), 3)
    assert (
        offsets.tolist() == [0, 1, 1, 2, 3, 4]
        and ngrams[0] == ngrams[2]
        and len(set(ngrams)) == 3
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(make_documents_df(spark, []), threshold=0)
