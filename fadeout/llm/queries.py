"""Queries that run each corpus operator on a full table in a data directory and return a compact report."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, length, octet_length, sha2, size

from fadeout.functions.frames import create_report_df
from fadeout.llm.embedding_dedup import cluster_embeddings
from fadeout.llm.exact_dedup import find_duplicate_groups
from fadeout.llm.jaccard_join import cluster_near_duplicates
from fadeout.llm.language_id import LanguageModel
from fadeout.llm.mixing import mix_sources
from fadeout.llm.packing import pack_documents
from fadeout.llm.personal_data import PII_TYPES, find_personal_data
from fadeout.llm.repeated_passages import remove_repeated_passages
from fadeout.llm.staging import text_or_empty
from fadeout.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from fadeout.sources.tables import read_with_inferred_schema

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's links and cluster at a cosine similarity of at least 0.9."""
    return cluster_embeddings(
        read_with_inferred_schema(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents ``held_out`` from training."""
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1").alias("held_out")
    documents = _documents(spark, data_dir).select("doc_id", held_out, "lang", "text")
    model = LanguageModel.fit(documents.filter("NOT held_out"))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's plain-text PII counts and span digest, plus all spans including obfuscated ones."""
    annotated = find_personal_data(_documents(spark, data_dir).select("doc_id", "text"))
    return annotated.withColumn(
        "plain", expr("filter(spans, span -> NOT span.disguised)")
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PII_TYPES
        ),
        sha2(_format_spans("plain"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
        expr("bigint(size(spans) - size(plain)) AS n_disguised"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position in the 4096-token sequences, with a checksum of its token ids."""
    return pack_for_training(_documents(spark, data_dir)).drop("ids")


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed chunks with ``ids`` and ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(
        documents, tokenizer_file, END_OF_DOCUMENT, by_word=True
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's links and cluster at a Jaccard similarity of at least 0.9 on three-word shingles."""
    clusters = cluster_near_duplicates(
        _documents(spark, data_dir), n_words=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, marking the row with the largest id as kept."""
    return find_duplicate_groups(_documents(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much 200-byte substring deduplication removes per document, with a digest of the remainder."""
    deduplicated = remove_repeated_passages(
        _documents(spark, data_dir).select("doc_id", "text"), min_bytes=200
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("remaining")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count in a corpus-sized mix of at most three epochs."""
    return mix_sources(_documents(spark, data_dir), SOURCE_WEIGHTS).report()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the URL rule applied to each page. Pages that match no rule are allowed."""
    rules = create_report_df(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(
        read_with_inferred_schema(spark, data_dir, "pages"), rules
    ).drop("url")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents")


def _format_spans(spans_column: str) -> Column:
    return expr(
        f"array_join(transform({spans_column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
