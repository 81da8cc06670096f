"""Scan checkout directories on a shared mount into a table of files.

Spark's built-in file readers are unsuitable: they skip empty files and names that start with ``_``
or ``.``, such as ``__init__.py``, all of which count towards the metrics.
"""

import os
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from codecensus.functions import paths
from codecensus.scaling.expansion import flat_map_rows, repartition_by_row_count
from codecensus.storage.scratch import materialize

SCANNED_FILES_SCHEMA = "repo_key STRING, path STRING, size_bytes BIGINT, content STRING"
ENTRIES_PER_WALK = 10_000
FOLDERS_PER_TASK = 1_000
FILES_PER_TASK = 10_000

# Paths are kept as bytes until the final step because file names may not be valid UTF-8.
_ENTRIES_SCHEMA = "repo_key STRING, folder STRING, path BINARY, is_folder BOOLEAN"
_READ_ERRORS = (FileNotFoundError, NotADirectoryError, PermissionError)


def source_tree_scan(
    roots: DataFrame,
    suffix: str = paths.PYTHON_SUFFIX,
    entries_per_walk: int = ENTRIES_PER_WALK,
) -> DataFrame:
    """Return ``(repo_key, path, size_bytes, content)`` for every regular file under ``roots``.

    ``roots`` has columns ``(repo_key, folder)``. Only files ending in ``suffix`` are read;
    ``content`` is null for other files and unreadable ones. A missing folder produces no rows.
    Symlinks are neither listed nor followed, so a repository cannot expose the host's files.

    Reads are distributed across tasks per file. Listing is also distributed: once a walk has
    visited ``entries_per_walk`` entries, it defers its remaining subfolders to the next pass.
    """
    pending = roots.filter(col("folder").isNotNull()).select(
        "repo_key", "folder", lit(b"").alias("path")
    )
    walk = partial(_walk, budget=entries_per_walk)
    folder_count = pending.count()
    file_count = 0
    listings = []
    while folder_count or not listings:
        entries = materialize(
            flat_map_rows(
                repartition_by_row_count(pending, folder_count, FOLDERS_PER_TASK),
                walk,
                _ENTRIES_SCHEMA,
            )
        )
        is_folder = col("is_folder")
        pending = entries.filter(is_folder).drop("is_folder")
        listings.append(entries.filter(~is_folder).drop("is_folder"))
        folder_count, new_file_count = entries.agg(
            count_if(is_folder), count_if(~is_folder)
        ).first()
        file_count += new_file_count
    files = repartition_by_row_count(
        reduce(DataFrame.union, listings), file_count, FILES_PER_TASK
    )
    return flat_map_rows(
        files, partial(_read_file, suffix=suffix.lower()), SCANNED_FILES_SCHEMA
    )


def _walk(repo_key: str, root: str, start: bytes, budget: int) -> Iterator[tuple]:
    unvisited = deque([start])
    while unvisited and budget > 0:
        parent = unvisited.popleft()
        try:
            listing = os.scandir(os.path.join(root.encode(), parent))
        except _READ_ERRORS:
            continue
        with listing:
            for entry in listing:
                budget -= 1
                path = os.path.join(parent, entry.name)
                if entry.is_dir(follow_symlinks=False):
                    unvisited.append(path)
                elif entry.is_file(follow_symlinks=False):
                    yield repo_key, root, path, False
    for path in unvisited:
        yield repo_key, root, path, True


def _read_file(
    repo_key: str, root: str, raw_path: bytes, suffix: str
) -> Iterator[tuple]:
    file = Path(os.fsdecode(os.path.join(root.encode(), raw_path)))
    path = raw_path.decode(errors="backslashreplace")
    size = content = None
    with suppress(*_READ_ERRORS):
        size = file.lstat().st_size
        if path.lower().endswith(suffix):
            content = file.read_bytes().decode(errors="replace")
    yield repo_key, path, size, content
