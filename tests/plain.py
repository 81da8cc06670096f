"""Naive pure-Python reference implementations of the metrics, used to verify the Spark versions."""

import math
import re
from collections import defaultdict
from itertools import accumulate
from statistics import fmean

from tests.support import read_rows

WHITE_SPACE = "".join(map(chr, range(0x21)))

# Python's \w does not match combining accents.
_WORD = r"\w\u0300-\u036f"
_ASSIGNMENT_PATTERN = rf"(?<![{_WORD}])[{_WORD}]+[^{_WORD}]=[^{_WORD}]+[{_WORD}]+"


def physical_lines(content):
    return [line.decode() for line in (content or "").encode().splitlines()]


def code_lines(content):
    lines = physical_lines(content)
    delimiter_counts = accumulate(line.startswith('"""') for line in lines)
    return [
        line
        for line, count in zip(lines, delimiter_counts)
        if count % 2 == 0
        and not line.startswith(('"""', "#"))
        and line.strip(WHITE_SPACE)
    ]


def libraries(content):
    matches = (
        re.match(r"(?=[\x00-\x20]*(?:import|from))[^ ]* ([^ ]*)", line)
        for line in code_lines(content)
    )
    return [match[1] for match in matches if match and match[1].strip(WHITE_SPACE)]


def parameter_counts(content):
    matches = (
        re.match(r"def[^(]*\(([^)]+)\)", line) for line in physical_lines(content)
    )
    param_lists = [match[1].rstrip(",") for match in matches if match]
    return [params.count(",") + bool(params) for params in param_lists]


def compute_nesting_score(content):
    matches = (re.match(r"([\x00-\x20]*)for", line) for line in code_lines(content))
    indents = [len(match[1]) for match in matches if match]
    return sum(
        indent > next(filter(None, indents[:i]), -1) for i, indent in enumerate(indents)
    )


def group_python_files_by_repo(rows):
    """Return ``{repo_key: {path: content}}`` in path order, keeping repos with no Python files."""
    repos = defaultdict(dict)
    for repo_key, path, content in sorted(rows, key=lambda row: row[:2]):
        repos[repo_key].update({path: content} if path.lower().endswith(".py") else {})
    return repos


def get_code_lines_by_repo(rows):
    """Map each repository key to the code lines of all its Python files."""
    return {
        repo_key: [line for content in files.values() for line in code_lines(content)]
        for repo_key, files in group_python_files_by_repo(rows).items()
    }


def metrics(contents):
    """Compute a repository's six metrics from its Python file contents, given in path order."""

    def flat_map(extract):
        return [value for content in contents for value in extract(content)]

    def mean(values):
        return fmean(values) if values else 0.0

    code = flat_map(code_lines)
    return (
        len(code),
        f"[{','.join(dict.fromkeys(flat_map(libraries)))}]",
        mean([compute_nesting_score(content) for content in contents]),
        100 * (len(code) - len(set(code))) / len(code) if code else math.nan,
        mean(flat_map(parameter_counts)),
        mean(
            [
                len(re.findall(_ASSIGNMENT_PATTERN, line))
                for line in flat_map(physical_lines)
            ]
        ),
    )


def compute_repo_metrics(rows):
    return [
        (key, *metrics(files.values()))
        for key, files in group_python_files_by_repo(rows).items()
    ]


def topic_records(data_dir):
    """Return the URL topic's distinct ``(partition_id, record_offset, url, logged_at)`` records.

    Records are sorted by timestamp, partition and offset.
    """
    records = {
        (
            partition,
            offset,
            None if value is None else value.decode(errors="replace"),
            logged_at,
        )
        for topic, partition, offset, _, value, logged_at in read_rows(
            data_dir, "topic_records"
        )
        if topic == "users"
    }
    return sorted(records, key=lambda record: (record[3], record[0], record[1]))


def read_topic_urls(data_dir):
    return [url for _, _, url, _ in topic_records(data_dir)]


def read_remote_files(data_dir, include_private=False):
    """Return ``(remote_url, path, text)`` for the regular files on each remote's master branch."""
    remotes = read_rows(data_dir, "git_remotes")
    urls = {
        remote: url
        for remote, url, is_public in remotes
        if is_public or include_private
    }
    return [
        (urls[remote], path, raw.decode(errors="replace"))
        for remote, branch, path, is_link, raw in read_rows(data_dir, "git_entries")
        if remote in urls and branch == "master" and not is_link
    ]


def compute_remote_metrics(data_dir, include_private=False):
    return {
        url: values
        for url, *values in compute_repo_metrics(
            read_remote_files(data_dir, include_private)
        )
    }
