"""Scan for credentials, using a random forest to filter out false positives.

A high-recall regex extracts *candidates*: long tokens and quoted values. Most are benign, such as long words,
checksums and placeholders. A random forest trained on labelled findings classifies them by length, character
transitions, dictionary coverage, document path and surrounding words. Scanning and scoring need no shuffle.
"""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    flatten,
    inline,
    lit,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from fadeout.functions.frames import create_report_df
from fadeout.llm.staging import (
    DOCUMENT_KEY,
    join_to_documents,
    key_columns,
    stage,
    unique_column_name,
    text_or_empty,
)
from fadeout.runtime import checkpoint

CONTEXT_CHARS = 48
MIN_WORD, MAX_WORD = 4, 12
DICTIONARY_WORDS = 20_000
MAX_TRAINING_FINDINGS = 50_000
WORD_BUCKETS = 16
REDACTED = "<SECRET>"

# Keywords that usually indicate a credential, and keywords that usually indicate a benign value.
CREDENTIAL_WORDS = frozenset(
    "access api apikey auth authorization bearer credential credentials key passphrase passwd password "
    "private pwd secret token".split()
)
BENIGN_WORDS = frozenset(
    "build changeme checksum commit digest dummy etag example fake hash here id md placeholder request "
    "revision sample sha test tests uuid version your".split()
)

_CANDIDATE = re.compile(
    r"""[:=] ?["'](?P<quoted>[^\s"']{8,256})["']|(?<![\w+/-])(?P<token>[A-Za-z0-9_+/-]{16,}+)(?!\w)"""
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ASSIGNMENT = re.compile(r"""[:=]\s*["']?\Z""")
_FINDING_COLUMNS = ["path", "candidate", "before", "after"]


def find_candidates(documents: DataFrame, path_column: str = "source") -> DataFrame:
    """Return one row per candidate secret.

    The columns are ``doc_id``, ``path``, ``start``, ``end``, ``candidate``, ``before`` and ``after``. Offsets
    are in code points, and ``end`` is exclusive. A null or empty text has no candidates, and duplicate rows
    each produce their own.
    """
    return documents.select("doc_id", *_candidate_columns(path_column))


def frequent_words(documents: DataFrame, n_words: int = DICTIONARY_WORDS) -> list[str]:
    """Return the top ``n_words`` lowercase ASCII words by document frequency, breaking ties alphabetically."""
    words = documents.select(
        explode(array_distinct(split(text_or_empty(), " "))).alias("word")
    )
    counts = (
        words.filter(col("word").rlike(rf"\A[a-z]{{{MIN_WORD},{MAX_WORD}}}\z"))
        .groupBy("word")
        .count()
    )
    return [row.word for row in counts.orderBy(desc("count"), "word").take(n_words)]


class FeatureExtractor:
    """Converts a finding into a feature vector for the classifier."""

    def __init__(self, dictionary: Iterable[str]):
        self.words = (
            {word.lower() for word in dictionary} | CREDENTIAL_WORDS | BENIGN_WORDS
        )
        self._letter_pairs = {
            bigram for word in self.words for bigram in pairwise(word)
        }

    def describe(
        self, path: str, candidate: str, before: str, after: str
    ) -> list[float]:
        """Extract length, entropy, character class, transition, dictionary coverage, path and context features."""
        size = max(len(candidate), 1)
        char_classes = [_character_class(character) for character in candidate]
        transitions = Counter(pairwise(char_classes))
        preceding_words = _extract_words(before)
        return [
            len(candidate),
            -sum(n / size * math.log2(n / size) for n in Counter(candidate).values()),
            *(char_classes.count(char_class) / size for char_class in range(4)),
            *(
                transitions[source, target] / size
                for source in range(4)
                for target in range(4)
            ),
            sum(abs(ord(a) - ord(b)) <= 1 for a, b in pairwise(candidate)) / size,
            sum(bigram in self._letter_pairs for bigram in pairwise(candidate.lower()))
            / size,
            self.coverage(candidate),
            *_word_features(_extract_words(path)),
            *_word_features(preceding_words[-1:]),
            *_word_features(preceding_words[-4:-1]),
            *_word_features(_extract_words(after)[:3]),
            float(bool(_ASSIGNMENT.search(before))),
        ]

    def coverage(self, candidate: str) -> float:
        """Return the fraction of characters covered by dictionary words."""
        text = candidate.lower()
        n_covered = 0
        covered_end = 0
        for start in range(len(text)):
            for end in range(
                min(start + MAX_WORD, len(text)),
                max(start + MIN_WORD - 1, covered_end),
                -1,
            ):
                if text[start:end] in self.words:
                    n_covered = n_covered + end - max(start, covered_end)
                    covered_end = end
                    break
        return n_covered / max(len(text), 1)


@dataclass(frozen=True)
class SecretFilter:
    """A trained secret classifier.

    ``forest`` is ``None`` if the training data was missing a class, in which case every candidate is reported.
    """

    describer: FeatureExtractor
    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Iterable[str],
        max_findings: int = MAX_TRAINING_FINDINGS,
    ) -> "SecretFilter":
        """Train on rows from :func:`find_candidates` labelled with a boolean ``is_secret``.

        Unlabelled rows are skipped and findings are deduplicated. At most ``max_findings`` are used, up to half
        from each class. They are sampled by hash, so the model does not depend on partitioning.
        """
        extractor = FeatureExtractor(dictionary)
        distinct = findings.select(
            *_FINDING_COLUMNS, col("is_secret").cast("double").alias("label")
        ).distinct()
        sort_keys = [xxhash64(*_FINDING_COLUMNS), "label"]
        positives, negatives = (
            distinct.filter(col("label") == label)
            .orderBy(*sort_keys)
            .limit(max_findings // 2)
            for label in (1, 0)
        )
        training_df = (
            positives.union(negatives).repartition(1).sortWithinPartitions(*sort_keys)
        )
        training_df = checkpoint(
            _with_features(training_df, extractor).select("row.label", "features")
        )
        if training_df.select("label").distinct().count() < 2:
            return cls(extractor, None)
        return cls(
            extractor,
            RandomForestClassifier(numTrees=40, maxDepth=10, seed=0).fit(training_df),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its dictionary to a new directory. No findings are persisted."""
        if self.forest:
            self.forest.save(f"{path}/forest")
        row = (sorted(self.describer.words), self.forest is not None)
        create_report_df(
            spark, [row], "words array<string>, has_forest boolean"
        ).write.parquet(f"{path}/dictionary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecretFilter":
        """Load a filter written by :meth:`save`."""
        words, has_forest = spark.read.parquet(f"{path}/dictionary").first()
        return cls(
            FeatureExtractor(words),
            (
                RandomForestClassificationModel.load(f"{path}/forest")
                if has_forest
                else None
            ),
        )

    def score(self, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``probability`` and ``is_secret`` to :func:`find_candidates` rows, treating null strings as empty."""
        scored = findings.select(struct("*").alias("row"), lit(1.0).alias("chance"))
        if self.forest:
            predictions = self.forest.transform(
                _with_features(findings, self.describer)
            )
            scored = predictions.select(
                "row", vector_to_array(col("probability"))[1].alias("chance")
            )
        row = col("row").withField("probability", col("chance"))
        return scored.select(
            row.withField("is_secret", col("chance") >= threshold).alias("row")
        ).select("row.*")

    def redact(
        self, documents: DataFrame, path_column: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Replace each secret in ``text`` with ``REDACTED``. All rows are preserved, and null text stays null."""
        key = [*key_columns(), xxhash64(path_column).alias("path_key")]
        spans_col = unique_column_name(documents, "found")
        secrets = (
            self.score(
                documents.select(*key, *_candidate_columns(path_column)), threshold
            )
            .groupBy(*DOCUMENT_KEY, "path_key")
            .agg(
                sort_array(
                    collect_set(when(col("is_secret"), array("start", "end")))
                ).alias(spans_col)
            )
        )
        affected_text = when(F.size(spans_col) > 0, col("text"))
        redacted = arrow_udf(_replace_spans, "string")(
            affected_text, flatten(spans_col)
        )
        annotated = join_to_documents(documents, stage(secrets, "secrets"), key=key)
        return annotated.withColumn("text", coalesce(redacted, "text")).drop(spans_col)


def _candidate_columns(path_column: str) -> list[Column]:
    fields = {"start": pa.int64(), "end": pa.int64()} | dict.fromkeys(
        _FINDING_COLUMNS[1:], pa.string()
    )

    @arrow_udf(
        "array<struct<start: long, end: long, candidate: string, before: string, after: string>>"
    )
    def find_candidates_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(_iter_candidates(text.as_py())) for text in texts],
            pa.list_(pa.struct(fields)),
        )

    return [
        col(path_column).alias("path"),
        inline(find_candidates_udf(text_or_empty())),
    ]


def _replace_spans(texts: pa.Array, borders: pa.Array) -> pa.Array:
    """Replace spans with ``REDACTED``. ``borders`` holds each text's sorted, alternating start and end offsets."""
    replaced = []
    for text, span_offsets in zip(texts.to_pylist(), borders.to_pylist()):
        bounds = [0, *(span_offsets or []), None]
        replaced.append(
            text
            and REDACTED.join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
        )
    return pa.array(replaced, pa.string())


def _with_features(findings: DataFrame, extractor: FeatureExtractor) -> DataFrame:
    @arrow_udf("array<double>")
    def featurize(
        paths: pa.Array, candidates: pa.Array, before: pa.Array, after: pa.Array
    ) -> pa.Array:
        columns = (
            column.fill_null("").to_pylist()
            for column in (paths, candidates, before, after)
        )
        return pa.array(list(map(extractor.describe, *columns)), pa.list_(pa.float64()))

    return findings.select(
        struct("*").alias("row"),
        array_to_vector(featurize(*_FINDING_COLUMNS)).alias("features"),
    )


def _iter_candidates(text: str) -> Iterator[tuple[int, int, str, str, str]]:
    for match in _CANDIDATE.finditer(text):
        start, end = match.span(match.lastgroup)
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield start, end, text[start:end], before, after


def _character_class(character: str) -> int:
    return (
        0
        if character.islower()
        else 1 if character.isupper() else 2 if character.isdigit() else 3
    )


def _extract_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _word_features(words: list[str]) -> list[float]:
    """Return the distinct credential and benign keyword counts, followed by a hashed bag of words."""
    buckets = [0.0] * WORD_BUCKETS
    for word in words:
        buckets[zlib.crc32(word.encode()) % WORD_BUCKETS] = 1.0
    return [
        len(CREDENTIAL_WORDS.intersection(words)),
        len(BENIGN_WORDS.intersection(words)),
        *buckets,
    ]
