"""Tests for the line parsing rules, using hand-computed cases and generated files."""

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from codecensus.functions import files as file_rules
from codecensus.functions import lines as line_rules
from codecensus.operators import lines, metrics, totals
from tests import plain
from tests.support import assert_same_rows, create_source_files_df, create_df

# (content, expected physical lines)
LINE_SPLIT_CASES = [
    (None, []),
    ("", []),
    ("\n", [""]),
    ("a", ["a"]),
    ("a\n", ["a"]),
    ("a\n\n", ["a", ""]),
    ("a\r\n", ["a"]),
    ("a\n\r", ["a", ""]),
    ("a\r\r\n", ["a", ""]),
    ("a\r\nb\rc\n", ["a", "b", "c"]),
    ("a\fb\u2028c\x85", ["a\fb\u2028c\x85"]),
]

LINE_KIND_CASES = {
    '"""doc"""': "fence",
    "# x = 1": "comment",
    "": "blank",
    " \t\f\x00": "blank",
    "    # note": "code",
    "\u00a0": "code",
    "\ufeff# c": "code",
    '    """doc"""': "code",
    "'''doc": "code",
}

# line -> (library, whether it is a bad import)
IMPORT_CASES = {
    "import os": ("os", False),
    "import os, sys": ("os,", False),
    "import os.path as p": ("os.path", False),
    "from . import x": (".", False),
    "from a.b import c": ("a.b", False),
    " import os": ("import", False),
    "    import os": (None, False),
    "\timport os": ("os", False),
    "import  os": (None, False),
    "import \t": (None, False),
    "important = 1": ("=", False),
    "Import os": (None, False),
    "importlib.reload(m)": (None, True),
    "    importlib.reload(m)": (None, False),
    "import ": (None, True),
    "import\tos": (None, True),
    "from_id=1": (None, True),
}

PARAMETER_COUNT_CASES = {
    "def f(a, b):": 2,
    "def f():": None,
    "def f( ):": 1,
    "def f(a,b,):": 2,
    "def f(a, ):": 2,
    "def f(,):": 0,
    "def f(,a):": 2,
    "def f(a=(1,2), b, c):": 2,
    "def f(a,": None,
    "def )f(a):": 1,
    "    def m(self, a):": None,
    "async def f(a):": None,
    "default = g(1, 2, 3)": 3,
}

ASSIGNMENT_COUNT_CASES = {
    "x = 1": 1,
    "x=1": 0,
    "x == 1": 1,
    "x += 1": 0,
    "x+= 1": 1,
    "x = []": 0,
    "a = b = c": 1,
    "a = bb = c": 1,
    "a = 1; b = 2": 2,
    "d[k] = v": 0,
    "\u00e9 = \u00fc": 1,
    "e\u0301 = \U0001d465": 1,
    "\U0001d465\U0001f680= 1": 1,
    "# x = 1": 1,
    "w" * 200_000 + " = 1": 1,
}

LOOP_INDENT_CASES = {
    "for i in r:": 0,
    "\tfor i in r:": 1,
    "    format(x)": 4,
    "    async for i in r:": None,
    "while x:": None,
    "x = [a for a in b]": None,
}

# indentation of each loop line in a file -> nesting score
NESTING_CASES = {
    (): 0,
    (0,): 1,
    (0, 0, 0): 3,
    (0, 4, 8): 3,
    (4, 4, 4): 1,
    (4, 8, 8): 3,
    (4, 0, 0): 1,
    (8, 4, 8): 1,
    (0, 4, 0, 4): 2,
    (4, 8, 12, 4, 8): 4,
}


def create_one_line_files_df(spark, texts):
    """Create one source file per text, using the text as the repository key."""
    return create_source_files_df(spark, [(text, "f.py", text) for text in texts])


def collect_values_by_text(df, column):
    return {row.repo_key: row[column] for row in df.collect()}


def drop_null_values(expected):
    return {text: value for text, value in expected.items() if value is not None}


def test_splits_lines_only_on_lf_cr_and_crlf(spark):
    files_df = create_source_files_df(
        spark, [("r", f"{i}.py", text) for i, (text, _) in enumerate(LINE_SPLIT_CASES)]
    )
    expected = [
        ("r", f"{i}.py", line_no, line)
        for i, (_, expected_lines) in enumerate(LINE_SPLIT_CASES)
        for line_no, line in enumerate(expected_lines, 1)
    ]
    assert_same_rows(lines.source_lines(files_df), expected)


def test_filters_files_by_case_insensitive_suffix(spark):
    python_paths = [".py", "a.pY", "_b/.c/d.PY"]
    other_paths = [
        "a.pyc",
        "a.py.bak",
        "a.py/README",
        "a.py ",
        "a.py\n",
        "happy",
        "a.c++",
    ]
    files_df = create_source_files_df(
        spark, [("r", path, None) for path in python_paths + other_paths]
    )
    assert sorted(
        row.path for row in lines.filter_python_files(files_df).collect()
    ) == sorted(python_paths)
    assert [
        row.path for row in lines.filter_python_files(files_df, ".C++").collect()
    ] == ["a.c++"]


def test_classifies_lines(spark):
    kind_col = file_rules.classify_lines(array("line"))[0]
    classified_df = create_df(
        spark, [(line,) for line in LINE_KIND_CASES], "line STRING"
    ).select("line", kind_col)
    assert dict(classified_df.collect()) == LINE_KIND_CASES


def test_one_line_docstring_opens_block_and_state_resets_per_file(spark):
    text = 'a\n"""one"""\nb\n"""\nc\n"""\nd'
    files_df = create_source_files_df(spark, [("r", "a.py", text), ("r", "b.py", "e")])
    rows = lines.docstring_blocks(files_df).orderBy("path", "line_no").collect()
    assert [row.in_doc for row in rows] == [
        False,
        True,
        True,
        False,
        False,
        True,
        True,
        False,
    ]
    assert [row.line_no for row in rows if row.is_fence] == [2, 4, 6]
    expected_code = [
        ("r", "a.py", 1, "a"),
        ("r", "a.py", 5, "c"),
        ("r", "b.py", 1, "e"),
    ]
    assert_same_rows(lines.code_lines(files_df), expected_code)


def test_extracts_libraries_and_flags_bad_imports(spark):
    actual = collect_values_by_text(
        lines.import_table(create_one_line_files_df(spark, IMPORT_CASES)), "library"
    )
    assert actual == drop_null_values(
        {text: library for text, (library, _) in IMPORT_CASES.items()}
    )
    bad_imports_df = create_one_line_files_df(spark, IMPORT_CASES).filter(
        line_rules.is_bad_import(col("content"))
    )
    assert {row.content for row in bad_imports_df.collect()} == {
        text for text in IMPORT_CASES if IMPORT_CASES[text][1]
    }


def test_counts_parameters(spark):
    functions_df = lines.function_table(
        create_one_line_files_df(spark, PARAMETER_COUNT_CASES)
    )
    assert collect_values_by_text(functions_df, "params") == drop_null_values(
        PARAMETER_COUNT_CASES
    )


def test_counts_assignments(spark):
    assignments_df = lines.assignment_table(
        create_one_line_files_df(spark, ASSIGNMENT_COUNT_CASES)
    )
    assert (
        collect_values_by_text(assignments_df, "assignments") == ASSIGNMENT_COUNT_CASES
    )


def test_extracts_loop_indentation(spark):
    loops_df = lines.loop_table(create_one_line_files_df(spark, LOOP_INDENT_CASES))
    assert collect_values_by_text(loops_df, "for_col") == drop_null_values(
        LOOP_INDENT_CASES
    )


def test_nesting_score_is_relative_to_first_indented_loop(spark):
    file_rows = [
        (
            str(indents),
            "f.py",
            "".join(" " * indent + "for a in b:\n" for indent in indents),
        )
        for indents in NESTING_CASES
    ]
    scores = collect_values_by_text(
        metrics.file_nesting(create_source_files_df(spark, file_rows)), "score"
    )
    assert scores == {str(indents): score for indents, score in NESTING_CASES.items()}


FRAGMENTS = st.sampled_from(
    [
        "\n",
        "\n",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\n  ",
        "\t",
        "\f",
        '\n"""',
        "#",
        "\nimport ",
        "from",
    ]
    + [
        "for",
        "\n    for",
        "\ndef f(",
        "(",
        ")",
        ",",
        "=",
        " = ",
        "a",
        "b.c",
        "\u00e9",
        "\u2028",
    ]
)
CORPORA = st.lists(
    st.lists(FRAGMENTS, min_size=5, max_size=60).map("".join), min_size=60
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(contents=CORPORA)
def test_metrics_match_reference_implementation_on_generated_files(spark, contents):
    rows = [(f"r{i % 20}", f"{i}.py", content) for i, content in enumerate(contents)]
    assert_same_rows(
        totals.repo_metrics(create_source_files_df(spark, rows)),
        plain.compute_repo_metrics(rows),
    )
