"""Turning batches of texts into token ids inside a task."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fadeout.llm.batches import to_list_array, lengths_to_offsets, split_words

MAX_REMEMBERED_WORDS = 2_000_000
WORDS_PER_CALL = 1024
TEXTS_PER_CALL = 16


class TextEncoder:
    """A ``tokenizers`` definition that is applied without adding special tokens.

    Set ``by_word`` for a tokenizer that drops white space, so that a text's ids are those of its words in
    turn. Each distinct word is then encoded once, which is many times faster.
    """

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets of the texts among them."""
        if not self._by_word:
            return self._encode_texts(texts.to_pylist())
        vocabulary, indices, word_offsets = split_words(texts)
        per_word = self._look_up(vocabulary.cast(pa.string())).take(indices)
        return per_word.flatten().to_numpy(), per_word.offsets.to_numpy()[
            word_offsets
        ].astype(np.int64)

    def _encode_texts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        calls = (
            texts[first : first + TEXTS_PER_CALL]
            for first in range(0, len(texts), TEXTS_PER_CALL)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(call, add_special_tokens=False)
            for call in calls
        )
        ids = [np.array(text.ids, np.uint32) for text in chain.from_iterable(encoded)]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(text) for text in ids])
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word. The earliest words are remembered, and they include all frequent ones."""
        asked = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[asked[asked >= 0]] = np.flatnonzero(asked >= 0)
        new = words.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))
        calls = (
            new[first : first + WORDS_PER_CALL].to_pylist()
            for first in range(0, len(new), WORDS_PER_CALL)
        )
        word_ids = pa.concat_arrays([self._word_ids, *map(self._encode_words, calls)])
        if len(word_ids) <= MAX_REMEMBERED_WORDS:
            self._words, self._word_ids = pa.concat_arrays([self._words, new]), word_ids
        # Each batch replaces the memory by a slightly larger copy, and the pool would keep the old ones.
        pa.default_memory_pool().release_unused()
        return word_ids.take(places)

    def _encode_words(self, words: Sequence[str]) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            np.array(encoded.ids, np.uint32), lengths_to_offsets(lengths)
        )
