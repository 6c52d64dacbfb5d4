"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the
last preserve the input columns. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fadeout.llm.exact_dedup import drop_exact_duplicates
from fadeout.llm.jaccard_join import drop_near_duplicates
from fadeout.llm.language_id import LanguageModel, filter_by_language
from fadeout.llm.mixing import mix_sources
from fadeout.llm.queries import SOURCE_WEIGHTS, pack_for_training
from fadeout.llm.staging import stage
from fadeout.runtime import WorkingTables, open_session
from fadeout.sources.filesystem import require_absent
from fadeout.sources.tables import read_with_inferred_schema

# Cosine similarity to a language prototype: about 0 ± 0.022 for unrelated text, 0.5 for a paragraph in that language.
MIN_LANGUAGE_SCORE = 0.08


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the language labels and drop texts that are null, have no letters or match no language."""
    return filter_by_language(docs, LanguageModel.fit(docs), MIN_LANGUAGE_SCORE)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, including duplicate rows, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document can appear up to three times."""
    return mix_sources(docs, SOURCE_WEIGHTS).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and return its chunks with their ids and sequence positions."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    with WorkingTables() as working_tables:
        for stage_name, stage_fn in STAGES:
            docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
            working_tables.keep_only(docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    spark = open_session("corpus pipeline")
    require_absent(spark, args.output)
    with WorkingTables():
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
