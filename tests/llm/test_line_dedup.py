"""Deduplication removes repeats of three-line windows, matching a sequential set-based reference."""

import random

from codecensus.llm.line_dedup import deduplicate_lines
from tests.llm.corpus import (
    assert_columns_preserved,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def deduplicate_lines_sequentially(docs):
    seen = set()
    for doc_id, text in sorted(docs):
        lines, removed = text.split("\n"), set()
        for start, window in enumerate(zip(lines, lines[1:], lines[2:])):
            if window in seen:
                removed.update(range(start, start + 3))
            seen.add(window)
        remaining_lines = (line for i, line in enumerate(lines) if i not in removed)
        yield doc_id, "\n".join(remaining_lines), len(lines), len(removed)


def test_random_and_very_long_texts_match_sequential_reference(spark):
    rng = random.Random(7)
    docs = [
        (i, "\n".join(rng.choices("abcdefghij", k=rng.randint(1, 25))))
        for i in range(120)
    ]
    docs += [(200 + i, f"{i}\nhot\npassage\nof\nlines\n{i}") for i in range(60)]
    docs.append((-1, "\n".join(str(rng.randrange(60)) for _ in range(100_000))))
    deduplicated_df = deduplicate_lines(create_texts_df(spark, docs))
    assert_same_rows(
        deduplicated_df.drop("removed_spans"), deduplicate_lines_sequentially(docs)
    )


def test_removed_spans_blank_lines_and_edge_case_rows(spark):
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd", 4, []),
        (1, "a\nb\nc\nd", "a\nb\nc\nd", 4, []),
        (2, "x\n a\r\n\nb\t\nc\n\ny\nb\nc\nd\n", "x\n\ny\n", 11, [(1, 4), (7, 9)]),
        (3, "a\nb\nc\nb\nc\nd", "", 6, [(0, 5)]),
        (4, "a\nb", "a\nb", 2, []),
        (5, "A\nb\nc\n\n\n\n\n", "A\nb\nc\n\n\n\n\n", 8, []),
        (6, "z\nz\nz\nz", "z", 4, [(1, 3)]),
        (7, "", "", 1, []),
        (8, None, None, 0, []),
        (None, "a\nb\nc\ne", "e", 4, [(0, 2)]),
    ]
    expected = [
        (
            doc_id,
            expected_text,
            n_lines,
            sum(last - first + 1 for first, last in spans),
            spans,
        )
        for doc_id, _, expected_text, n_lines, spans in cases
    ]
    assert_same_rows(
        deduplicate_lines(create_texts_df(spark, [c[:2] for c in cases])), expected
    )


def test_rows_with_duplicate_ids_keep_one_occurrence(spark):
    deduplicated_df = deduplicate_lines(
        create_texts_df(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert sorted(row.n_removed_lines for row in deduplicated_df.collect()) == [0, 3]


def test_empty_input_and_conflicting_columns(spark):
    assert deduplicate_lines(create_texts_df(spark, [])).collect() == []
    docs_df = with_conflicting_columns(create_texts_df(spark, [(1, "a\nb\nc")]))
    assert_columns_preserved(deduplicate_lines(docs_df))
