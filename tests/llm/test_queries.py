"""The corpus queries and the pipeline on sample, odd and empty tables."""

import hashlib
import pickle
import subprocess
import sys
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.serializers import CloudPickleSerializer

import corpus_pipeline
from fadeout.llm import queries, queries_sql
from fadeout.runtime import materialize
from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support import assert_matches_sql

EXPECTED_SCHEMAS = {
    queries.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.personal_data_spans: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string,n_disguised:bigint",
    queries.packed_pieces: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
    "sequence_id:bigint,offset:bigint",
    queries.shingle_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint",
    queries.exact_duplicates: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.repeated_bytes: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,source:string",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
}
# Loads tasks as a worker would that lacks the library. A broadcast's number stands in for its value.
ISOLATED_WORKER_SCRIPT = """
import pickle, sys
from pyspark.core import broadcast
sys.modules["fadeout"], broadcast._from_id = None, int
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


@pytest.fixture(scope="module")
def no_rows_dir(sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no-rows")
    for table in ("documents.parquet", "embeddings.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}").empty_table(), folder / table
        )
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_an_empty_table_gives_the_columns_and_no_rows(spark, no_rows_dir, query):
    result = query(spark, no_rows_dir)
    assert (
        result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
        and result.collect() == []
    )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_task_code_loads_where_the_library_is_not_installed(
    spark, no_rows_dir, monkeypatch, query
):
    dumps, shipped = CloudPickleSerializer.dumps, []

    def record(serializer, task):
        shipped.append(dumps(serializer, task))
        return shipped[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", record)
    query(spark, no_rows_dir)
    loaded = subprocess.run(
        [sys.executable, "-c", ISOLATED_WORKER_SCRIPT],
        input=pickle.dumps(shipped),
        capture_output=True,
    )
    assert loaded.returncode == 0, loaded.stderr.decode()


def test_exact_duplicates_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        queries_sql.EXACT_DUPLICATES,
        sample_dir,
    )


def test_url_verdicts_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), queries_sql.URL_VERDICTS, sample_dir
    )


def test_held_out_languages_are_recognised(spark, sample_dir):
    truth = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    hits = [row.lang_pred == truth[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(truth) and sum(hits) >= 0.99 * len(hits)


def test_personal_data_report(spark, tmp_path):
    # Made up for the test.
    documents = make_documents_df(spark, [(1, "192.0.2.1 a [at] b.org c@d.org")])
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    digest = hashlib.sha256(b"email:23:30,ip:0:9").hexdigest()
    expected = (1, 1, 1, 0, 0, digest, "email:10:22,email:23:30,ip:0:9", 1)
    assert queries.personal_data_spans(spark, str(tmp_path)).collect() == [expected]


def test_each_stage_of_the_pipeline_takes_effect(spark):
    clean = [
        (no, random_text(no, 150), "en", ["a", "b", None][no % 3]) for no in range(30)
    ]
    copies = [
        (40, *clean[0][1:]),
        clean[1],
        (41, replace_random_words(clean[2][1], 0, 1), None, "a"),
    ]
    rejected = [(50, None, "en", "a"), (51, "", None, None), (None, "404 !", "en", "b")]
    docs = make_documents_df(spark, clean + copies + rejected)
    columns, outcomes = docs.columns, []
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = materialize(apply(spark, docs, ""), name)
        assert docs.columns == columns
        assert_extra_columns_unchanged(rows := docs.collect())
        outcomes.append(Counter(row.doc_id for row in rows))

    recognised, distinct, dissimilar, mixed = outcomes
    assert recognised == Counter([*range(30), 40, 1, 41])
    assert distinct == Counter([*range(1, 30), 40, 41]) and dissimilar == Counter(
        [*range(1, 30), 40]
    )
    # The targets are 18.75, 7.5 and 3.75 documents, and "a" is first in line for the two that are left over.
    assert Counter(row.source for row in rows) == {"a": 20, "b": 7, None: 3}
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    assert Counter(piece.doc_id for piece in pieces) == mixed
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


def test_the_pipeline_passes_an_empty_table_through(spark, no_rows_dir):
    assert corpus_pipeline.run(spark, no_rows_dir).collect() == []
