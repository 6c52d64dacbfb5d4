"""Tests for suffix sorting against ``sorted``, and repeated passage removal against brute-force substring counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fadeout.llm.batches import lengths_to_offsets
from fadeout.llm.repeated_passages import remove_repeated_passages
from fadeout.llm.suffix_sort import DIFFERENCE_COVERS, SuffixSorter
from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_documents_df,
    replace_random_words,
    random_text,
)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize("depth", [21, 40, 100, 200])
def test_concatenated_buckets_form_suffix_array(depth):
    rng = random.Random(depth)
    base = bytes(rng.choices(b"\x00a\xff", k=500))
    edit_positions = [rng.randrange(500) for _ in range(25)]
    segments = [
        base[rng.randrange(40) : pos] + b"b" + base[pos + 1 :] for pos in edit_positions
    ]
    segments += [
        b"",
        b"short",
        b"\x00" * 300,
        b"ab" * 200,
        b"a" * 250 + b"\x00" + b"a" * 250,
    ]
    text = b"".join(segments)
    offsets = lengths_to_offsets(np.array([len(segment) for segment in segments]))
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8), offsets, depth).buckets(size=500)
    )
    suffix_array, is_group_start = (
        np.concatenate(part).tolist() for part in zip(*buckets)
    )

    prefixes = [text[pos : pos + depth] for pos in suffix_array]
    assert len(buckets) > 3 and prefixes == sorted(prefixes)
    assert sorted(suffix_array) == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - depth + 1)
    ]
    assert is_group_start == [a != b for a, b in zip([None, *prefixes], prefixes)]


def brute_force_passage_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def make_corpus(length):
    line = random_text("line", 80)
    repeated_passage = random_text("twice", 60, "ru")
    texts = [
        None,
        "",
        "tiny",
        "a" * length,
        "b" * (length + 1),
        "=" * 3000,
        "na" * 400,
        "one two three " * 40,
    ]
    texts += [
        f"{repeated_passage} between {repeated_passage}",
        line[: length // 2],
        line[length // 2 : length + 9],
    ]
    texts += [
        f"{random_text(i, 30, 'de')}{i}{line[: length - 20 + i]}{i}{random_text(-i, 30)}"
        for i in range(40)
    ]
    texts += [
        replace_random_words(random_text("near", 200), i, 3) for i in range(8)
    ] + [random_text("copy", 70)] * 12
    texts += [
        f"{random_text('long', 45_000)} {line}",
        *(random_text(i, 100, "ru") for i in range(10)),
    ]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (None, random_text("x", 90)),
        (None, repeated_passage),
        (9, random_text("y", 90)),
    ]


@pytest.mark.parametrize(
    "length, shard_bytes", [(200, 2**20), (200, 1500), (30, 20_000)]
)
def test_removal_matches_brute_force(spark, length, shard_bytes):
    rows = make_corpus(length)
    results = remove_repeated_passages(
        make_documents_df(spark, rows), length, shard_bytes
    ).collect()
    assert_extra_columns_unchanged(results)
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.remaining))
        for row in results
    )
    assert actual == Counter(brute_force_passage_dedup(rows, length))
