"""Tests for metrics computed from the Python abstract syntax tree (AST)."""

import ast
import warnings
from contextlib import suppress
from statistics import fmean

from codecensus.analytics.structure import compute_ast_metrics
from codecensus.queries import metrics
from tests import plain
from tests.support import assert_same_rows, create_source_files_df, read_rows

ALL_BLOCK_TYPES_CODE = """\
def f(a, /, b, *c, d, **e):
    async def g():
        async for x in y: pass
    return lambda q: [z for z in q]
class A:
    def m(self): "for x in y: def no(a)"
try:
    while a: pass
    else:
        for b in c: pass
except* E:
    for b in c: pass
finally:
    for b in c: pass
match a:
    case 1:
        with b:
            for b in c: pass
"""


def test_counts_statements_at_any_depth_without_executing_code(spark, tmp_path):
    marker = tmp_path / "marker"
    rows = [
        ("blocks", "a.py", ALL_BLOCK_TYPES_CODE),
        ("accepted", "mark.py", "\ufeffdef f(a): pass\rfor a in b: pass\r\n"),
        ("accepted", "cookie.py", "# coding: no-such-codec\nx = '\u00e9\\d'"),
        ("accepted", "grammar_only.py", "return 1"),
        ("accepted", "unreadable.py", None),
        ("accepted", "acts.py", f"open({str(marker)!r}, 'w')"),
        ("rejected", "two.py", "def f(a):\n    print 'a'"),
        ("rejected", "nul.py", "x = 1\x00"),
        ("rejected", "two_marks.py", "\ufeff\ufeffx = 1"),
        ("rejected", "deep.py", "(" * 5000),
        ("prose", "a.txt", "def f(): pass"),
    ]
    expected = [
        ("blocks", 1, 0, 3, 2.0, 6),
        ("accepted", 5, 0, 1, 1.0, 1),
        ("rejected", 0, 4, 0, None, 0),
        ("prose", 0, 0, 0, None, 0),
    ]
    assert_same_rows(compute_ast_metrics(create_source_files_df(spark, rows)), expected)
    assert not marker.exists()


def test_sample_metrics_match_full_ast_walk(spark, sample_dir):
    expected = []
    for key, files in plain.group_python_files_by_repo(
        read_rows(sample_dir, "source_files")
    ).items():
        trees = []
        for content in files.values():
            with suppress(SyntaxError), warnings.catch_warnings(action="ignore"):
                text = "".join(f"{line}\n" for line in plain.physical_lines(content))
                trees.append(ast.parse(text.removeprefix("\ufeff")))
        nodes = [node for tree in trees for node in ast.walk(tree)]
        signatures = [
            node.args
            for node in nodes
            if isinstance(node, ast.FunctionDef | ast.AsyncFunctionDef)
        ]
        param_counts = [
            len(sig.posonlyargs + sig.args + sig.kwonlyargs)
            + bool(sig.vararg)
            + bool(sig.kwarg)
            for sig in signatures
        ]
        loop_count = sum(
            isinstance(node, ast.For | ast.AsyncFor | ast.While) for node in nodes
        )
        avg_params = fmean(param_counts) if param_counts else None
        expected.append(
            (
                key,
                len(trees),
                len(files) - len(trees),
                len(param_counts),
                avg_params,
                loop_count,
            )
        )
    assert_same_rows(metrics.parsed_repo_metrics(spark, sample_dir), expected)
