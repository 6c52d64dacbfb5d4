"""Tests for sequence packing: best-fit placement against a linear search, token ids against the tokenizer."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fadeout.llm import tokens
from fadeout.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tests.llm.support import collect_multiset, make_documents_df, random_text

WINDOW, END = 64, 70_000
TEXTS = [
    None,
    "",
    " \n",
    "It's  1984,\tÉTÉ e\u0301 \u0301ΟΔΟΣ\u00a0😀 <|endoftext|>x",
    random_text("long", 20_000),
]
TEXTS += [random_text(i, i % 37, "de") for i in range(200)]
ROWS = [*enumerate(TEXTS), (7, TEXTS[7]), (7, "another text"), (None, "no id")]


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_each_chunk_is_placed_in_best_fit_bin(window):
    rng = random.Random(window)
    packer = BestFitPacker(window)
    bin_usage = Counter()
    for length in (rng.randint(1, window) for _ in range(600)):
        best_fit_usage = max(
            (used for used in bin_usage.values() if used + length <= window), default=0
        )
        bin_id, offset = packer.place(length)
        assert offset == bin_usage[bin_id] == best_fit_usage
        bin_usage[bin_id] += length


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_every_token_is_packed_once_without_gaps(spark, name, by_word):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = Counter()
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for start in range(0, len(ids), WINDOW):
            expected[
                doc_id,
                start,
                len(ids),
                np.array(ids[start : start + WINDOW], "<u4").tobytes(),
            ] += 1

    packed_df = pack_documents(
        make_documents_df(spark, ROWS), tokenizer_file(name), END, WINDOW, by_word, 80
    )
    chunks = packed_df.collect()
    sequences = defaultdict(bytes)
    assert (
        Counter(
            (row.doc_id, row.start, row.doc_tokens, bytes(row.ids)) for row in chunks
        )
        == expected
    )
    for chunk in sorted(chunks, key=lambda row: row.offset):
        assert (4 * chunk.offset, 4 * chunk.length) == (
            len(sequences[chunk.sequence_id]),
            len(chunk.ids),
        )
        sequences[chunk.sequence_id] += chunk.ids
    lengths = [len(ids) // 4 for ids in sequences.values()]
    assert max(lengths) == WINDOW and sum(lengths) > 0.98 * WINDOW * len(lengths)


def test_packing_is_independent_of_partitioning(spark):
    first, second = (
        collect_multiset(
            pack_documents(
                make_documents_df(spark, ROWS[5:-3], n),
                tokenizer_file(),
                2,
                WINDOW,
                True,
                50,
            )
        )
        for n in (1, 3)
    )
    assert first == second


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def to_bytes(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (1, 2, 1, to_bytes(9)),
        (1, 0, 2, to_bytes(7, 8)),
        (2, 0, 2, to_bytes(5, 6)),
    ]
    chunks_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    assembled = collect_multiset(assemble_sequences(chunks_df, pad_id=300, window=5))
    assert assembled == Counter(
        [(1, 3, to_bytes(7, 8, 9, 300, 300)), (2, 2, to_bytes(5, 6))]
    )


def test_encoding_is_correct_when_word_cache_overflows(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 40)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = tokens.TextEncoder(tokenizer.to_str(), by_word=True)
    for text in TEXTS[5:40]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )
