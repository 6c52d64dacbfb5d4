"""Exact deduplication behind a two-pass Bloom filter, in built-in functions only.

The first pass enters every text's hash into a blocked Bloom filter: four bits of one 64-bit word. The
filter is a table of words built by an aggregation, so it may be as large as the corpus needs. Its bits
that were set more than once form a second filter, which is folded to a fixed size and broadcast. In the
second pass a row that misses this filter is certainly unique and passes straight through. Only the other
rows are shuffled and compared by SHA-256.

A full filter lets more rows into the shuffle but never changes a result. Up to eight repeated texts per
word, about 2% of the unique rows are let in.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    broadcast,
    col,
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftright,
    struct,
    xxhash64,
)

from fadeout.llm.staging import stage, text_or_empty
from fadeout.operators.skew import salted_join

MAX_FILTER_WORDS = 2**22
SEEN_WORDS_PER_ROW = 16
LANES = 4
LANE_BITS = 64 // LANES


def find_duplicate_groups(
    documents: DataFrame, filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical, with null as empty. Of each group exactly one row is kept: that
    with the largest id, one of them if the id is repeated, and a null id only if there is no other.
    The texts are read once; both passes run over their hashes.
    """
    rows = documents.select(
        "doc_id", _digest(), monotonically_increasing_id().alias("row_no")
    )
    rows = stage(rows, "digests")
    unique, suspects = _split_by_bloom_filter(
        rows, build_duplicate_filter(rows, filter_words), filter_words
    )
    groups = suspects.groupBy("text_sha256").agg(
        count("*").alias("n_rows"), F.max(struct("doc_id", "row_no")).alias("keeper")
    )
    compared = salted_join(suspects, groups, "text_sha256").selectExpr(
        "doc_id",
        "keeper.doc_id keep_id",
        "n_rows group_size",
        "row_no = keeper.row_no kept",
        "text_sha256",
    )
    passed = unique.selectExpr(
        "doc_id", "doc_id keep_id", "1L group_size", "true kept", "text_sha256"
    )
    return passed.unionByName(compared)


def drop_exact_duplicates(
    documents: DataFrame, filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """The rows that :func:`copy_groups` keeps, with all their columns. Unique texts are not shuffled."""
    repeats = build_duplicate_filter(
        stage(documents.select(_digest()), "digests"), filter_words
    )
    unique, suspects = _split_by_bloom_filter(
        documents.select(struct("*").alias("row"), _digest()), repeats, filter_words
    )
    keepers = suspects.groupBy("text_sha256").agg(
        max_by("row", struct("row.doc_id")).alias("row")
    )
    return unique.select("row.*").union(keepers.select("row.*"))


def build_duplicate_filter(digests: DataFrame, n_words: int) -> DataFrame:
    """A Bloom filter with every repeated ``text_sha256``: at most ``n_words`` rows of ``word``, ``bits``."""
    # Only words in use exist, so room costs nothing. Being a multiple, it folds onto the smaller filter.
    n_seen_words = (SEEN_WORDS_PER_ROW * digests.count() // n_words + 1) * n_words
    seen = digests.groupBy(_bloom_word_index(n_seen_words).alias("word")).agg(
        bit_or(_bloom_bit_mask()).alias("once"),
        bit_xor(_bloom_bit_mask()).alias("odd"),
        count("*").alias("n_rows"),
    )
    # If the bits set an even number of times explain all surplus, they are exactly those set twice.
    surplus = f"n_rows * {LANES} - bit_count(once)"
    twice = expr(f"if({surplus} = bit_count(once & ~odd), once & ~odd, once)")
    lanes = (
        shiftright(twice, lane * LANE_BITS).bitwiseAND(2**LANE_BITS - 1) != 0
        for lane in range(LANES)
    )
    folded = seen.filter(reduce(and_, lanes)).groupBy(
        (col("word") % n_words).alias("word")
    )
    return stage(folded.agg(bit_or(twice).alias("bits")), "repeat-filter")


def _split_by_bloom_filter(
    rows: DataFrame, repeats: DataFrame, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """The rows that are certainly unique, and the others."""
    probed = rows.join(
        broadcast(repeats), _bloom_word_index(n_words) == col("word"), "left"
    )
    hit = col("bits").bitwiseAND(_bloom_bit_mask()).eqNullSafe(_bloom_bit_mask())
    return probed.filter(~hit).select(rows.columns), probed.filter(hit).select(
        rows.columns
    )


def _digest() -> Column:
    return sha2(text_or_empty(), 256).alias("text_sha256")


def _bloom_word_index(n_words: int) -> Column:
    return pmod(xxhash64("text_sha256"), lit(n_words))


def _bloom_bit_mask() -> Column:
    places = (
        f"{lane * LANE_BITS} + pmod(hash({lane}, text_sha256), {LANE_BITS})"
        for lane in range(LANES)
    )
    return expr(" | ".join(f"shiftleft(1L, {place})" for place in places))
