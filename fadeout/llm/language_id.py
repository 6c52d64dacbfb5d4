"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. An n-gram *binds* its letters by rotating each vector
by its position and multiplying them element-wise. A text's profile *bundles* its n-grams by summing them,
and a language's prototype is the sum of its texts' profiles. The predicted language is the one whose
prototype has the highest cosine similarity.

An n-gram that occurs c times has weight 1 + floor(log2(c)), so a repeated line cannot dominate the profile.
All sums are integers, so results are independent of batching and partitioning. Training shuffles one vector
per task and language, and prediction requires no shuffle.
"""

import hashlib
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain
from operator import ixor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from fadeout.functions.frames import create_report_df
from fadeout.llm.batches import run_start_mask
from fadeout.llm.staging import unique_column_name, text_or_empty
from fadeout.operators.skew import MAX_BROADCAST_BYTES

UNDETERMINED = "und"
NGRAM_SIZE = 3
CHUNK_CHARS = 2**17
CHUNKS_PER_SUM = 128
BUNDLE_GRAMS = 1500
LETTER_BITS = sys.maxunicode.bit_length()


class HypervectorEncoder:
    """Encodes texts as hypervectors, ignoring case and collapsing each run of non-letters into one space.

    Letter vectors are derived from the seed and packed eight dimensions per byte, with a set bit for -1.
    """

    def __init__(self, dimensions: int, seed: int):
        self._dimensions, self._seed = dimensions, seed
        self._letters = {" ": 0}
        self._letter_of_code = np.full(sys.maxunicode + 1, -1)
        self._vectors = self.letter_vector(" ")[:, None]

    def letter_vector(self, letter: str) -> np.ndarray:
        """Return the letter's vector for each n-gram position, rotated by one byte per position."""
        hasher = hashlib.shake_128(f"{self._seed}:{letter}".encode())
        bits = np.frombuffer(hasher.digest(self._dimensions // 8), np.uint8)
        return np.array([np.roll(bits, pos) for pos in range(NGRAM_SIZE)])

    def profile(self, text: str) -> np.ndarray:
        """Bundle all n-grams of a text into one vector. Very long texts are weighted per chunk."""
        return sum(map(self._bundle, self._weighed(text)))

    def profile_sum(self, texts: Iterable[str]) -> np.ndarray:
        """Sum the texts' profiles. Bundling is linear, so each n-gram's weights are aggregated first.

        This takes one bundle per bit of the summed weights, regardless of the number of texts.
        """
        total = np.zeros(self._dimensions, np.int64)
        for chunks in batched(
            chain.from_iterable(map(self._weighed, texts)), CHUNKS_PER_SUM
        ):
            grams, weights = np.unique(np.concatenate(chunks), return_counts=True)
            for bit in range(int(weights.max(initial=0)).bit_length()):
                total += self._bundle(grams[weights >> bit & 1 > 0]) << bit
        return total

    def _weighed(self, text: str) -> Iterator[np.ndarray]:
        """Yield the n-grams of each text chunk, repeated according to their weights."""
        text = f" {text} "
        for start in range(0, len(text), CHUNK_CHARS):
            grams, counts = self._count(
                text[start : start + CHUNK_CHARS + NGRAM_SIZE - 1]
            )
            yield np.repeat(grams, np.frexp(counts)[1])

    def _bundle(self, grams: np.ndarray) -> np.ndarray:
        total = np.full(self._dimensions, len(grams), np.int64)
        for start in range(0, len(grams), BUNDLE_GRAMS):
            total -= 2 * _count_bits(self._bind(grams[start : start + BUNDLE_GRAMS]))
        return total

    def _count(self, chunk: str) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        letter_ids = self._letter_of_code.take(code_points)
        if letter_ids.min() < 0:
            self._learn(np.unique(code_points[letter_ids < 0]))
            letter_ids = self._letter_of_code.take(code_points)
        letter_ids = letter_ids[(letter_ids > 0) | run_start_mask(letter_ids)]
        n_grams = max(len(letter_ids) - NGRAM_SIZE + 1, 0)
        grams = sum(
            letter_ids[pos : pos + n_grams] << pos * LETTER_BITS
            for pos in range(NGRAM_SIZE)
        )
        return np.unique(grams, return_counts=True)

    def _learn(self, code_points: np.ndarray) -> None:
        for code_point in code_points:
            letter = chr(code_point).lower()[0] if chr(code_point).isalpha() else " "
            self._letter_of_code[code_point] = self._letters.setdefault(
                letter, len(self._letters)
            )
        if new_letters := list(self._letters)[self._vectors.shape[1] :]:
            self._vectors = np.hstack(
                [
                    self._vectors,
                    np.stack(list(map(self.letter_vector, new_letters)), axis=1),
                ]
            )

    def _bind(self, grams: np.ndarray) -> np.ndarray:
        letter_ids = (
            grams >> pos * LETTER_BITS & 2**LETTER_BITS - 1 for pos in range(NGRAM_SIZE)
        )
        return reduce(
            ixor,
            (
                vectors.take(ids, axis=0)
                for vectors, ids in zip(self._vectors, letter_ids)
            ),
        )


def _count_bits(rows: np.ndarray) -> np.ndarray:
    """Count the rows that have each bit set, summing 15 rows at a time in 4-bit counters packed into words."""
    padding = np.zeros((-len(rows) % 15, rows.shape[1]), np.uint8)
    words = np.concatenate([rows, padding]).view(np.uint64).reshape(15, -1)
    nibbles = np.array(
        [(words >> shift & 0x1111111111111111).sum(axis=0) for shift in (3, 2, 1, 0)]
    )
    nibbles = nibbles.view(np.uint8).reshape(4, -1, rows.shape[1])
    return (
        np.concatenate([nibbles >> 4, nibbles & 15])
        .sum(axis=1, dtype=np.int16)
        .T.ravel()
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one unit-length prototype vector for each of the ``languages``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int

    @classmethod
    def fit(
        cls, documents: DataFrame, dimensions: int = 2048, seed: int = 0
    ) -> "LanguageModel":
        """Train on all rows with a non-null ``lang``, skipping languages whose texts contain no letters.

        Raises ``ValueError`` if there are too many languages to broadcast the model (over 4,096 by default).
        """

        def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = HypervectorEncoder(dimensions, seed)
            totals = defaultdict(int)
            for batch in batches:
                labels, texts = batch.columns
                for lang in labels.unique():
                    lang_texts = texts.filter(pc.equal(labels, lang))
                    totals[lang.as_py()] += encoder.profile_sum(
                        text.as_py() for text in lang_texts
                    )
            if totals:
                yield pa.record_batch(
                    {"lang": list(totals), "vector": list(totals.values())}
                )

        max_languages = MAX_BROADCAST_BYTES // (8 * dimensions)
        prototype_rows = (
            documents.filter("lang IS NOT NULL")
            .select("lang", text_or_empty())
            .mapInArrow(sum_profiles, "lang string, vector array<long>")
            .select("lang", posexplode("vector"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("total"))
            .groupBy("lang")
            .agg(sort_array(collect_list(struct("pos", "total"))).total.alias("vector"))
            .filter("exists(vector, total -> total != 0)")
            .orderBy("lang")
            .take(max_languages + 1)
        )
        if len(prototype_rows) > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")
        vectors = np.array([row.vector for row in prototype_rows], float).reshape(
            -1, dimensions
        )
        return cls(
            tuple(row.lang for row in prototype_rows), _l2_normalise(vectors), seed
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new single-row Parquet table for reuse on other corpora."""
        row = (
            list(self.languages),
            self.prototypes.shape[1],
            self.prototypes.ravel().tolist(),
            self.seed,
        )
        schema = "languages array<string>, dimensions int, prototypes array<double>, seed long"
        create_report_df(spark, [row], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).first()
        return cls(
            tuple(row.languages),
            np.reshape(row.prototypes, (-1, row.dimensions)),
            row.seed,
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its cosine similarity ``score`` (0 to 1), using only the text column.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
        has no languages. Ties go to the first language by name.
        """
        prediction_col = unique_column_name(documents, "answer")
        # Capture the fields instead of the model, whose class refers to modules that executors may lack.
        languages = self.languages
        prototypes = self.prototypes
        seed = self.seed

        @arrow_udf("lang_pred string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            return _predict_languages(texts, languages, prototypes, seed)

        # Mark the UDF as non-deterministic so that filtering on the prediction does not evaluate it twice.
        return (
            documents.withColumn(
                prediction_col, identify_language.asNondeterministic()(text_or_empty())
            )
            .withColumns(
                {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
            )
            .drop(prediction_col)
        )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the original rows predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model.
    """
    is_target_language = col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    predictions = model.predict(documents.select(struct("*").alias("row"), "text"))
    return predictions.filter(is_target_language & (col("score") >= min_score)).select(
        "row.*"
    )


def _predict_languages(
    texts: pa.Array, languages: Sequence[str], prototypes: np.ndarray, seed: int
) -> pa.Array:
    encoder = HypervectorEncoder(prototypes.shape[1], seed)
    predictions = []
    for text in (value.as_py() for value in texts):
        if languages and any(map(str.isalpha, text)):
            cosines = prototypes @ _l2_normalise(encoder.profile(text))
            predictions.append((languages[cosines.argmax()], cosines.max().clip(0, 1)))
        else:
            predictions.append((UNDETERMINED, 0.0))
    return pa.array(
        predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1)
