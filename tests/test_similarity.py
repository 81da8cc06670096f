"""Tests for detecting near-duplicate repositories and function clones."""

import random
from itertools import combinations

import pytest

from codecensus.analytics import set_pairs
from codecensus.analytics.clones import find_renamed_clones
from codecensus.analytics.similarity import find_similar_repos
from codecensus.queries import duplication
from tests import plain
from tests.support import assert_same_rows, create_source_files_df, create_df, read_rows

ORIGINAL_CODE = """\
def total_price(orders, tax):
    total = 0
    for order in orders:
        if order.state == "open" and order.count > 0:
            total += order.count * order.price
        else:
            skipped.append((order.name, "closed # for good"))
    total = round(total * (1 + tax), 2)
    log.info("total %s of %s", total, len(orders))
    return total
"""
UNRELATED_CODE = """\
def read_table(path):
    with open(path) as source:
        rows = [line.split(",") for line in source if line.strip()]
    try:
        header, *rest = rows
    except ValueError:
        return {}
    return {row[0]: dict(zip(header, row)) for row in rest}
"""
STATEMENT_TEMPLATES = [
    "{0} = {1}({2}, {3})",
    "{0} = [{1} for {1} in {2} if {3}]",
    "{0}.{1}({2} + {3} * 2)",
    "if {0} > {1}: {2} = {3}",
    "{0}[{1}] = {2}.{3}",
    "while {0}: {1} -= {2}({3})",
]


def find_similar_pairs_brute_force(rows):
    line_sets = {
        key: set(lines) for key, lines in plain.get_code_lines_by_repo(rows).items()
    }
    keys = sorted(key for key in line_sets if len(line_sets[key]) >= 20)
    scored_pairs = (
        (
            a,
            b,
            len(line_sets[a] & line_sets[b]),
            len(line_sets[a] & line_sets[b]) / len(line_sets[a] | line_sets[b]),
        )
        for a, b in combinations(keys, 2)
    )
    return {pair for pair in scored_pairs if pair[3] >= 0.8}


def make_near_duplicate_repos():
    """Generate file rows for 12 groups of exact and near-duplicate repositories, plus some ineligible ones."""
    rng = random.Random(5)
    rows = [
        (key, "a.py", "\n".join(map(str, range(19)))) for key in ("tiny", "tiny-fork")
    ]
    rows += [
        ("unreadable", "a.py", None),
        ("prose", "a.txt", "\n".join(map(str, range(50)))),
    ]
    for group in range(12):
        lines = ["import os", *(f"f{group}_{i} = 1" for i in range(99))]
        for variant, num_dropped in enumerate([0, 0, 0, 4, 9, 9, 15, 20, 30]):
            repo_lines = rng.sample(lines, len(lines) - num_dropped) + [
                f"own_{variant}"
            ] * (num_dropped % 2)
            key = f"r{rng.random()}"
            rows += [
                (key, "a.py", "\n".join(repo_lines[:60])),
                (key, "b.PY", "\r\n".join(repo_lines[40:])),
            ]
    return rows


@pytest.mark.parametrize("lines_per_shard", [50_000, 23])
def test_finds_exact_and_near_duplicate_repos(spark, lines_per_shard):
    actual_df = find_similar_repos(
        create_source_files_df(spark, make_near_duplicate_repos()),
        lines_per_shard=lines_per_shard,
    )
    assert_same_rows(
        actual_df, find_similar_pairs_brute_force(make_near_duplicate_repos())
    )


def test_widely_vendored_library_adds_no_false_positive_candidates(spark, monkeypatch):
    """Repositories have a Jaccard similarity of about 0.7; only matching a/b pairs reach the 0.8 threshold."""
    library = "".join(f"vendored_{line} = 1\n" for line in range(40))
    rows = [
        (
            f"{prefix}{i}",
            "a.py",
            library + "".join(f"own_{i}_{n}\n" for n in range(num_extra_lines)),
        )
        for i in range(1000)
        for prefix, num_extra_lines in (("a", 8), ("b", 9))
    ]
    original_measure = set_pairs._measure
    candidate_counts = []

    def measure_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_measure(pairs_df, *args)

    monkeypatch.setattr(set_pairs, "_measure", measure_spy)
    actual_df = find_similar_repos(create_source_files_df(spark, rows))
    assert_same_rows(actual_df, [(f"a{i}", f"b{i}", 48, 48 / 49) for i in range(1000)])
    assert candidate_counts == [1000]


def test_similar_repos_match_brute_force_on_sample(spark, sample_dir):
    actual_df = duplication.similar_repos(spark, sample_dir)
    assert_same_rows(
        actual_df, find_similar_pairs_brute_force(read_rows(sample_dir, "source_files"))
    )


def test_similar_sets_match_brute_force_at_50_percent_threshold(spark):
    rng = random.Random(4)
    sets = [
        set(rng.sample(range(i % 40, i % 40 + 14), rng.randint(1, 12)))
        for i in range(300)
    ]
    rows = [
        (set_id, len(items), item, item)
        for set_id, items in enumerate(sets)
        for item in items
    ]
    items_df = create_df(
        spark, rows, "set_id BIGINT, size BIGINT, high BIGINT, low BIGINT"
    )

    actual = [
        (*sorted(row[:2]), row.shared)
        for row in set_pairs.find_similar_sets(items_df, 0.5).collect()
    ]
    pairs = combinations(enumerate(sets), 2)
    expected = [
        (i, j, len(a & b)) for (i, a), (j, b) in pairs if 2 * len(a & b) >= len(a | b)
    ]
    assert_same_rows(actual, expected)


@pytest.fixture
def measured_pairs(monkeypatch):
    """Record how many candidate pairs get a full set comparison in each `_measure` call."""
    original_measure = set_pairs._measure
    candidate_counts = []

    def measure_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_measure(pairs_df, *args)

    monkeypatch.setattr(set_pairs, "_measure", measure_spy)
    return candidate_counts


def find_connected_components(pairs):
    components = {}
    for a, b in pairs:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_spanning_pairs_preserve_connected_components(
    spark, monkeypatch, measured_pairs
):
    monkeypatch.setattr(set_pairs, "CROWDED_BUCKET_SETS", 10)
    monkeypatch.setattr(set_pairs, "_COMMON_HOLDERS", 200)
    rng = random.Random(7)
    sets = [set(rng.sample(range(40), rng.randint(4, 14))) for _ in range(400)]
    rows = [
        (set_id, len(items), item, item)
        for set_id, items in enumerate(sets)
        for item in items
    ]
    items_df = create_df(
        spark, rows, "set_id BIGINT, size BIGINT, high BIGINT, low BIGINT"
    )

    actual = set_pairs.find_spanning_pairs(items_df, 0.5, items_per_shard=11).collect()

    pairs = combinations(enumerate(sets), 2)
    expected = {(i, j) for (i, a), (j, b) in pairs if 2 * len(a & b) >= len(a | b)}
    assert {tuple(sorted(pair)) for pair in actual} <= expected
    assert find_connected_components(actual) == find_connected_components(expected)
    assert sum(measured_pairs) < 5 * len(expected)


def test_edited_clone_group_avoids_all_pairs_comparison(spark, measured_pairs):
    suffixes = (
        " ".join(f"{'+-'[int(bit)]} 1" for bit in f"{i:09b}") for i in range(400)
    )
    rows = [
        ("r", f"{i}.py", f"{ORIGINAL_CODE[:-1]} {suffix}\n")
        for i, suffix in enumerate(suffixes)
    ]

    clones = find_renamed_clones(create_source_files_df(spark, rows)).collect()

    assert [row.group_size for row in clones] == [400] * 400
    assert sum(measured_pairs) < 2 * 400


def test_classifies_each_clone_type(spark):
    reformatted = ORIGINAL_CODE.replace(", ", ",\n            ").replace(
        "= 0\n", "= 0  # start\n\n"
    )
    renamed = (
        ORIGINAL_CODE.replace("order", "gr\u00f6\u00dfe")
        .replace("total", "t")
        .replace("2", "4")
    )
    edited = ORIGINAL_CODE.replace("    return", "    assert total >= 0\n    return")
    as_method = "".join(f"\t{line}\r\n" for line in renamed.splitlines())
    rows = [
        ("a", "first.py", f"import os\n\n{ORIGINAL_CODE}\nx = 1\n{UNRELATED_CODE}"),
        (
            "b",
            "copied.py",
            ORIGINAL_CODE.replace("total_price(orders, tax)", "cost(a=f(1),\n) -> int"),
        ),
        ("c", "reformatted.py", reformatted),
        ("d", "renamed.py", f"print 'not Python 3'\r\nclass Cart:\r\n{as_method}"),
        ("e", "edited.py", f"async {edited}"),
        ("f", "verbatim_only.py", UNRELATED_CODE),
        ("f", "notes.txt", ORIGINAL_CODE),
        ("f", "short.py", "def a(x):\n    return x\ndef b(y):\n    return y\ndef (\n"),
        ("f", "unreadable.py", None),
        ("f", "endless_signature.py", "def f" + ") -> " * 100_000),
    ]
    expected = [
        ("a", "first.py", 3, "total_price", "first"),
        ("b", "copied.py", 1, "cost", "copied"),
        ("c", "reformatted.py", 1, "total_price", "reformatted"),
        ("d", "renamed.py", 3, "t_price", "renamed"),
        ("e", "edited.py", 1, "total_price", "edited"),
    ]
    expected_short = [
        ("f", "short.py", 1, "a", "first"),
        ("f", "short.py", 3, "b", "renamed"),
    ]
    clones = find_renamed_clones(create_source_files_df(spark, rows)).collect()
    assert_same_rows(
        [row[:-1] for row in clones],
        [(*row, 5, "a", "first.py", 3) for row in expected]
        + [(*row, 2, "f", "short.py", 1) for row in expected_short],
    )
    assert {row.tokens for row in clones if row.path == "short.py"} == {2}


def test_finds_injected_clones_among_structurally_similar_functions(spark):
    """All functions share the same six statement templates, but only true clones should be grouped."""
    rng = random.Random(6)

    def generate_statement():
        return rng.choice(STATEMENT_TEMPLATES).format(
            *(f"v{rng.randrange(8)}_" for _ in range(4))
        )

    def render_function(body):
        return "def f():\n" + "".join(f"    {line}\n" for line in body)

    rows = []
    for i in range(200):
        body = [generate_statement() for _ in range(20)]
        rows.append(("origin", f"{i}.py", render_function(body)))
        if i < 100:
            body.insert(rng.randrange(len(body)), generate_statement())
            rows.append(
                ("paste", f"{i}.py", render_function(body).replace("_", "_renamed"))
            )

    clones = find_renamed_clones(create_source_files_df(spark, rows)).collect()
    assert all(row.path == row.first_path for row in clones)
    assert sum(row.repo_key == "paste" for row in clones) == 100
