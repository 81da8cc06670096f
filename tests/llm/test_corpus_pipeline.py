"""Tests that pipeline stages drop the bad documents they target and preserve the rest."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    TABLES,
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df

BENCHMARK_ITEM = generate_text("item", 25)
CLEAN_DOCS = {i: generate_text(i, 60 + i) for i in range(60)} | {
    60: generate_text(60, 50_000),
    None: generate_text(61, 70),
}
BAD_DOCS_BY_STAGE = {
    "language_id": {
        100: None,
        101: "",
        102: "1 2 3",
        103: "\u4e2d\u6587 \u6587\u672c " * 20,
    },
    "jaccard_join": {
        110: CLEAN_DOCS[1],
        111: CLEAN_DOCS[2].upper(),
        112: f"{CLEAN_DOCS[3]} kako",
    },
    "decontamination": {
        120: f"{generate_text(120, 200)} {BENCHMARK_ITEM} {generate_text(121, 200)}"
    },
}
TEXTS = CLEAN_DOCS | {
    doc_id: text
    for bad_docs in BAD_DOCS_BY_STAGE.values()
    for doc_id, text in bad_docs.items()
}
DOCUMENTS = [
    (
        doc_id,
        text,
        "ka" if doc_id in CLEAN_DOCS and doc_id != 5 else None,
        ["a", "b", None][i % 3],
        None,
    )
    for i, (doc_id, text) in enumerate([*TEXTS.items(), (7, CLEAN_DOCS[7])])
]


def test_each_stage_drops_only_targeted_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[(1, BENCHMARK_ITEM)])
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS, TABLES["documents"]))
    expected_dtypes = docs.dtypes
    expected_ids = set(TEXTS)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name in BAD_DOCS_BY_STAGE:
            expected_ids -= set(BAD_DOCS_BY_STAGE[name])
            actual_ids = [row.doc_id for row in docs.select("doc_id").collect()]
            assert set(actual_ids) == expected_ids
            assert len(actual_ids) == len(expected_ids) + (name == "language_id")
    assert_columns_preserved(docs, ["shard", "slot"])


def test_run_mixes_documents_and_assigns_contiguous_slots(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=DOCUMENTS, benchmark=[(1, BENCHMARK_ITEM)]
    )
    rows = corpus_pipeline.run(spark, data_dir).collect()

    doc_counts = Counter(row.doc_id for row in rows)
    assert set(doc_counts) == set(CLEAN_DOCS)
    assert set(doc_counts.values()) == {1, 2}
    assert all(row.text == CLEAN_DOCS[row.doc_id] for row in rows)
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
