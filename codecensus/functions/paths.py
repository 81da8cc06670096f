"""Column functions for repository paths, which are relative and ``/``-separated as in Git."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    left,
    length,
    lit,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
)

PYTHON_SUFFIX = ".py"


def has_suffix(path: Column, suffix: str = PYTHON_SUFFIX) -> Column:
    """Return whether the path ends with ``suffix``, ignoring case."""
    return path.rlike(rf"(?i){re.escape(suffix)}\z")


def strip_python_suffix(python_path: Column) -> Column:
    return left(python_path, length(python_path) - len(PYTHON_SUFFIX))


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def folder_segments(path: Column) -> Column:
    """Return the directory segments of a path, e.g. ``[a, b]`` for ``a/b/c.py``."""
    segments = split(path, "/")
    return F.slice(segments, 1, size(segments) - 1)


def ancestor_paths(segments: Column) -> Column:
    """Return all ancestor paths including the root, e.g. ``['', a, a/b]`` for ``[a, b]``."""
    depths = sequence(lit(0), size(segments))
    return transform(depths, lambda depth: array_join(F.slice(segments, 1, depth), "/"))


def top_level_name(path: Column) -> Column:
    """Return a Python file's top-level module or package name, as imported from the root."""
    package = substring_index(path, "/", 1)
    return when(path.contains("/"), package).otherwise(strip_python_suffix(path))
