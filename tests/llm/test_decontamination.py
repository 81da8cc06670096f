"""Tests that positional index lookups match a brute-force n-gram scan of every document."""

import random
import re

import pytest

from codecensus.llm import decontamination, inverted_index
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
CONTAMINATION_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids"]


def terms(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def find_contamination_brute_force(docs, items, window_size):
    windows = [
        (item_id, words[start : start + window_size])
        for item_id, words in ((item_id, terms(text)) for item_id, text in items)
        for start in range(max(len(words) - window_size + 1, bool(words)))
    ]
    for doc_id, text in docs:
        words, matched_positions, matched_item_ids = terms(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words)):
                if words[start : start + len(window)] == window:
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def test_multi_segment_index_matches_brute_force_on_small_vocabulary(spark, tmp_path):
    rng = random.Random(5)

    def generate_random_text(word_limit):
        return " ".join(rng.choices("aAbc\u00e9\u00c9", k=rng.randrange(word_limit)))

    docs = [(i, generate_random_text(60)) for i in range(150)]
    items = [(i, generate_random_text(12)) for i in range(5, 30)]
    index = inverted_index.write_index(
        create_texts_df(spark, docs), f"{tmp_path}/index", 500
    )

    assert index.select("segment").distinct().count() > 15
    result = decontamination.measure_contamination_from_index(
        index, create_df(spark, items, ITEMS_SCHEMA), 4
    )
    assert_same_rows(
        result.select(CONTAMINATION_COLUMNS),
        find_contamination_brute_force(docs, items, 4),
    )


def test_contamination_matches_brute_force_on_edge_cases(spark):
    passage = generate_text(1, 14)
    head = passage.split()[:7]
    tail = passage.split()[7:]
    docs = [
        (1, None),
        (2, ""),
        (3, " ".join(head)),
        (4, " ".join(tail)),
        (5, f"{generate_text(2, 200_000)} {passage.upper().replace(' ', '_ -\n')}."),
        (6, passage),
        (6, passage),
        (6, "Short, item!"),
        (None, "unnamed words " * 500),
    ]
    items = [(9, passage), (10, passage), (10, "short item"), (None, "unnamed")]
    items += [(1, None), (2, "?")]
    result = decontamination.measure_contamination(
        create_texts_df(spark, docs).coalesce(1).orderBy("doc_id"),
        create_df(spark, items, ITEMS_SCHEMA),
    )
    assert_same_rows(
        result.select(CONTAMINATION_COLUMNS),
        find_contamination_brute_force(docs, items, 10),
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 100], ids=["one-block", "several-blocks"]
)
def test_proximity_matches_allow_gaps_within_slop(spark, tmp_path, block_bytes):
    texts = [
        "x a b c d",
        "a x b c x d x",
        "a x x b c x d",
        "a c b d",
        "a a b b c d",
        "e e",
        "e",
    ]
    index = inverted_index.write_index(
        create_texts_df(spark, enumerate(texts)), f"{tmp_path}/index"
    )
    items = create_df(
        spark, [(1, "a b c d"), (2, "e e"), (3, "a absent")], ITEMS_SCHEMA
    )

    phrases = decontamination.build_item_windows(items)
    matches = inverted_index.find_phrase_matches(index, phrases, 2, block_bytes)
    assert_same_rows(
        matches.select("identity.doc_id", *matches.columns[1:]),
        [
            (0, "1", 1, 5, True),
            (1, "1", 0, 6, False),
            (4, "1", 1, 6, False),
            (5, "2", 0, 2, True),
        ],
    )


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, "a leak"),
        (1, "clean"),
        (None, "leak"),
        (None, None),
        (2, "too"),
        (2, "too"),
    ]
    docs = with_conflicting_columns(create_texts_df(spark, rows))
    clean_docs = decontamination.decontaminate(
        docs, create_df(spark, [(0, "Leak")], ITEMS_SCHEMA)
    )
    assert_columns_preserved(clean_docs)
    assert_same_rows(clean_docs.select("doc_id", "text"), [rows[1], *rows[3:]])


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_tables(spark, docs, items):
    result = decontamination.measure_contamination(
        create_texts_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(
        result.select(CONTAMINATION_COLUMNS),
        find_contamination_brute_force(docs, items, 10),
    )
