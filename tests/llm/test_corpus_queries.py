"""Tests for the built-in corpus queries on sample, edge-case and empty tables."""

import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from codecensus.llm import queries, sql
from tests.llm.corpus import TABLES, write_corpus
from tests.support import assert_same_rows, get_physical_plan, read_rows

QUERY_TO_SQL = {
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION_SQL,
    queries.host_quality: sql.HOST_QUALITY_SQL,
    queries.deduplicated_lines: sql.DEDUPLICATED_LINES_SQL,
    queries.near_copy_classes: sql.NEAR_COPY_CLASSES_SQL,
}
NO_UDF_QUERIES = [queries.url_verdicts, queries.deduplicated_lines, queries.source_mix]
OTHER_QUERIES = [
    queries.token_counts,
    queries.document_shards,
    queries.quality_scores,
    queries.languages,
]


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def test_queries_cover_all_rows_and_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    def run_query(query):
        df = query(spark, data_dir)
        return query, df.columns, df.collect()

    with ThreadPoolExecutor(4) as pool, duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for query, columns, rows in pool.map(
            run_query, {*QUERY_TO_SQL, *NO_UDF_QUERIES, *OTHER_QUERIES}
        ):
            input_rows = read_rows(
                data_dir, "pages" if query is queries.url_verdicts else "documents"
            )
            assert sorted(row[0] for row in rows) == sorted(
                row[0] for row in input_rows
            ), query
            if query in QUERY_TO_SQL:
                expected = conn.sql(QUERY_TO_SQL[query])
                assert columns == expected.columns
                assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("query", NO_UDF_QUERIES)
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, odd_corpus_dir, query):
    plan = get_physical_plan(query(spark, odd_corpus_dir))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query", [queries.token_counts, queries.quality_scores, queries.languages]
)
def test_scoring_uses_single_udf_without_shuffle(spark, odd_corpus_dir, query):
    plan = get_physical_plan(query(spark, odd_corpus_dir))
    assert "Exchange" not in plan
    assert set(re.findall(r"pythonUDF\d+", plan)) == {"pythonUDF0"}


def test_quality_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = {doc_id: quality for doc_id, quality, _ in read_rows(sample_dir, "labels")}
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(
        row.predicted == labels[row.doc_id] for row in held_out_rows
    ) >= 0.95 * len(held_out_rows)

    flipped_labels = [
        (doc_id, label ^ (assign_fold(doc_id, 4) == 2), 0)
        for doc_id, label in labels.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=read_rows(sample_dir, "documents"), labels=flipped_labels
    )
    assert_same_rows(queries.quality_scores(spark, data_dir), rows)


def test_language_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_rows(sample_dir, "documents")
    languages = {doc_id: language for doc_id, _, language, *_ in docs}
    rows = queries.languages(spark, sample_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == languages[row.doc_id] for row in held_out_rows
    ) >= 0.97 * len(held_out_rows)

    masked_docs = [
        (doc_id, text, language if assign_fold(doc_id, 5) else "leak", None, 0)
        for doc_id, text, language, *_ in docs
    ]
    assert_same_rows(
        queries.languages(spark, write_corpus(tmp_path, documents=masked_docs)), rows
    )


def test_shard_sizes_are_balanced(spark, sample_dir):
    texts = {
        doc_id: text.encode() for doc_id, text, *_ in read_rows(sample_dir, "documents")
    }
    shard_sizes = [0] * queries.NUM_SHARDS
    for row in queries.document_shards(spark, sample_dir).collect():
        assert row[1:4] == (
            len(texts[row.doc_id]) + 8,
            zlib.crc32(texts[row.doc_id]),
            "bytes",
        )
        shard_sizes[row.shard] += row.size
    max_doc_bytes = max(map(len, texts.values()))
    assert all(
        abs(size - sum(shard_sizes) / len(shard_sizes)) <= max_doc_bytes
        for size in shard_sizes
    )
