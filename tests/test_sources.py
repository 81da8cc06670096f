"""Tests for cloning real local Git repositories and scanning real directories."""

import os
import shutil
import subprocess
import time
import tracemalloc

import pytest

from codecensus import schemas
from codecensus.plans.report import run_checkout_report
from codecensus.scaling import expansion
from codecensus.sources import git_client
from codecensus.sources.checkouts import source_tree_scan
from codecensus.sources.git import FetchOptions, fetch_all, fetch_repo, repo_fetch
from codecensus.sources.git_client import FetchError, empty_clone, shallow_clone
from codecensus.storage import scratch
from tests import repositories
from tests.support import assert_same_rows, commit_tree, create_df, git, write_tree

REPOS_SCHEMA = "repo_key STRING, repository_url STRING"

# The malformed UTF-8 is synthetic test data.
EDGE_CASE_FILES = {
    "__init__.py": b"",
    ".hidden/_deep/er/a b [1].PY": b"\xef\xbb\xbfx\r\n",
    '\u4f8b/"quoted"\ttab\n.py': b"caf\xe9 \xf0\x9f \xed\xa0\x80\x00",
    "folder.py/README": b"text",
    "stubs/api.pyi": b"def f(): ...",
}
EXPECTED_PYTHON_CONTENTS = {
    "__init__.py": "",
    ".hidden/_deep/er/a b [1].PY": "\ufeffx\r\n",
    '\u4f8b/"quoted"\ttab\n.py': "caf\ufffd \ufffd \ufffd\ufffd\ufffd\x00",
}


@pytest.fixture
def awkward_tree(tmp_path):
    root = write_tree(tmp_path / "awkward", EDGE_CASE_FILES)
    external_dir = write_tree(tmp_path / "outside", {"host.py": "import host"})
    (root / "file_link.py").symlink_to(external_dir / "host.py")
    (root / "folder_link").symlink_to(external_dir)
    (root / "dangling.py").symlink_to("nowhere")
    (root / "__init__.py").chmod(0o755)
    return root


def fetch(spark, tmp_path, urls, **options):
    repos_df = create_df(spark, urls.items(), REPOS_SCHEMA)
    options = FetchOptions(
        protocols=("file",), work_dir=str(tmp_path / "work"), **options
    )
    return repo_fetch(repos_df, str(tmp_path / "fetched"), options)


def test_fetch_reads_master_and_reports_each_failure(spark, tmp_path, awkward_tree):
    tagged_repo = write_tree(tmp_path / "tagged", {"a.py": "x"})
    urls = {
        "good": commit_tree(awkward_tree) + "//",
        "no-python": commit_tree(write_tree(tmp_path / "text", {"a.txt": "x"})),
        "main-only": commit_tree(
            write_tree(tmp_path / "main", {"a.py": "x"}), "fix/master"
        ),
        "tag-only": commit_tree(tagged_repo, "Master"),
        "missing": (tmp_path / "missing").as_uri(),
        "null": None,
    }
    git(tagged_repo, "tag", "master")

    expected = [
        ("good", path, text, None) for path, text in EXPECTED_PYTHON_CONTENTS.items()
    ]
    expected += [(key, None, None, "no_branch") for key in ("main-only", "tag-only")]
    expected += [(key, None, None, "unreachable") for key in ("missing", "null")]
    assert_same_rows(fetch(spark, tmp_path, urls), expected)
    assert os.listdir(tmp_path / "work") == []


def test_branch_and_suffix_are_configurable(spark, tmp_path, awkward_tree):
    urls = {"r": commit_tree(awkward_tree, "main")}
    fetched_df = fetch(spark, tmp_path, urls, branch="main", suffix=".PYI")
    assert_same_rows(fetched_df, [("r", "stubs/api.pyi", "def f(): ...", None)])


def test_shallow_clone_writes_only_packfile_and_minimal_metadata(tmp_path):
    url = commit_tree(write_tree(tmp_path / "remote", {"a.py": "x"}))
    with shallow_clone(url, "master", ["file"], 10, str(tmp_path / "work")) as clone:
        assert list(clone.files(".py")) == [("a.py", b"x")]
        (clone_dir,) = (tmp_path / "work").iterdir()
        entry_names = {
            path.name for path in clone_dir.rglob("*") if path.parent.name != "pack"
        }
    assert entry_names == {"HEAD", "FETCH_HEAD", "shallow", "refs", "objects", "pack"}


def test_fetch_supports_sha256_object_format(tmp_path):
    remote = write_tree(tmp_path / "remote", {"a.py": "x"})
    git(remote, "init", "--object-format=sha256", "--initial-branch=master")
    options = FetchOptions(protocols=("file",))
    rows = fetch_repo(options, str(tmp_path / "work"), "r", commit_tree(remote))
    assert list(rows) == [("r", "a.py", "x", None)]


def test_branch_named_refs_heads_master_does_not_match_master(tmp_path):
    url = commit_tree(
        write_tree(tmp_path / "remote", {"a.py": "x"}), "refs/heads/master"
    )
    rows = fetch_repo(
        FetchOptions(protocols=("file",)), str(tmp_path / "work"), "r", url
    )
    assert list(rows) == [("r", None, None, "no_branch")]


def fetch_sequentially(tmp_path, repos):
    options = FetchOptions(
        protocols=("file",), stall_seconds=3, attempts=1, clones_at_once=1
    )
    return list(fetch_all(options, str(tmp_path / "work"), iter(repos)))


def test_sequential_fetches_are_isolated(tmp_path):
    trees = {key: {f"{key}.py": key} for key in ("plain", "sha256", "hung", "main")}
    trees["fork"] = {"plain.py": "plain", "sub/new.py": "new"}
    trees["deep"] = {"d/" * 40 + "a.py": "deep"}
    trees["wide"] = {f"{i:0200}.py": str(i) for i in range(400)}
    roots = {key: write_tree(tmp_path / key, files) for key, files in trees.items()}
    git(roots["sha256"], "init", "--object-format=sha256", "--initial-branch=master")
    urls = {key: commit_tree(root) for key, root in roots.items() if key != "main"}
    urls |= {
        "main": commit_tree(roots["main"], "main"),
        "gone": (tmp_path / "gone").as_uri(),
    }
    os.mkfifo(tmp_path / "hung/.git/packed-refs")
    fetch_order = [key for other_key in urls for key in ("plain", other_key)] + [
        "plain"
    ]

    expected = {
        key: [(key, *file, None) for file in files.items()]
        for key, files in trees.items()
    }
    errors = {"hung": "timeout", "main": "no_branch", "gone": "unreachable"}
    expected |= {key: [(key, None, None, error)] for key, error in errors.items()}
    fetched_rows = fetch_sequentially(
        tmp_path, [(key, urls[key]) for key in fetch_order]
    )
    assert fetched_rows == [row for key in fetch_order for row in expected[key]]
    assert os.listdir(tmp_path / "work") == []


def test_packfile_is_deleted_immediately_after_reading(tmp_path):
    url = commit_tree(write_tree(tmp_path / "remote", {"a.py": "x"}))
    with empty_clone("master", ["file"], 10, str(tmp_path / "work")) as clone:
        with clone.holding(url):
            assert list(clone.files(".py")) == [("a.py", b"x")]
        remaining_files = {
            path.name for path in (tmp_path / "work").rglob("*") if path.is_file()
        }
    assert remaining_files == {"HEAD", "FETCH_HEAD"}


@pytest.mark.parametrize(
    ("bound", "readers"), [("_PACKS_PER_READER", 2), ("_BYTES_PER_READER", 6)]
)
def test_reader_restarts_at_pack_or_byte_limit(
    tmp_path, monkeypatch, git_calls, bound, readers
):
    monkeypatch.setattr(git_client, bound, 3)
    url = commit_tree(write_tree(tmp_path / "remote", {"a.py": "x"}))
    assert (
        fetch_sequentially(tmp_path, [("r", url)] * 6) == [("r", "a.py", "x", None)] * 6
    )
    assert git_calls() == {"fetch": 6, "cat-file": readers}


def test_clones_default_to_shared_folder_and_are_cleaned_up(
    spark, tmp_path, awkward_tree, monkeypatch
):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(scratch, "shared_folder", lambda _: shared_dir.as_uri())
    repos_df = create_df(spark, [("r", commit_tree(awkward_tree))], REPOS_SCHEMA)

    fetched_df = repo_fetch(
        repos_df, f"{tmp_path}/fetched", FetchOptions(protocols=("file",))
    )

    assert fetched_df.count() == len(EXPECTED_PYTHON_CONTENTS)
    assert os.listdir(shared_dir) == []


@pytest.mark.parametrize(
    ("speaker", "error"), [("fatal", OSError), ("remote", FetchError)]
)
def test_disk_full_error_fails_task_only_when_local(
    tmp_path, monkeypatch, speaker, error
):
    # Stub git with a script that simulates a disk-full error.
    script = f"#!/bin/sh\necho '{speaker}: write error: No space left on device' >&2\nexit 128\n"
    (write_tree(tmp_path, {"git": script}) / "git").chmod(0o755)
    monkeypatch.setenv("PATH", str(tmp_path))
    clone = shallow_clone("file:///repo", "master", ["file"], 10, str(tmp_path))
    with pytest.raises(error), clone:
        pass


def test_hung_clone_times_out_without_failing_other_clones(spark, tmp_path):
    urls = {
        key: commit_tree(write_tree(tmp_path / key, {"a.py": "x"}))
        for key in ("good", "hung")
    }
    # Git blocks indefinitely when opening a FIFO that has no writer.
    os.mkfifo(tmp_path / "hung/.git/packed-refs")

    start_time = time.monotonic()
    fetched_df = fetch(spark, tmp_path, urls, stall_seconds=3, attempts=1)

    assert time.monotonic() - start_time < 60
    assert_same_rows(
        fetched_df, [("good", "a.py", "x", None), ("hung", None, None, "timeout")]
    )
    assert os.listdir(tmp_path / "work") == []


@pytest.fixture
def fetch_through(tmp_path, monkeypatch):
    """Fetch two files through a test git wrapper that injects a script before one subcommand."""
    url = commit_tree(write_tree(tmp_path / "remote", {"a.py": "x", "b.py": "y"}))

    def fetch_with_wrapper(command, script):
        wrapper = f'case "$*" in *" {command} "*) {script};; esac\nexec {shutil.which("git")} "$@"'
        (
            write_tree(tmp_path / "bin", {"git": f"#!/bin/sh\n{wrapper}\n"}) / "git"
        ).chmod(0o755)
        monkeypatch.setenv("PATH", str(tmp_path / "bin"), os.pathsep)
        options = FetchOptions(protocols=("file",), stall_seconds=1.5, attempts=2)
        return [
            row[1:] for row in fetch_repo(options, str(tmp_path / "work"), "r", url)
        ]

    return fetch_with_wrapper


@pytest.mark.parametrize(
    "script",
    [
        "for step in 1 2 3 4 5 6 7 8; do echo Receiving objects >&2; sleep 0.4; done",
        '[ -e "$0.tried" ] || { touch "$0.tried"; sleep 60; }',
        '[ -e "$0.tried" ] || { touch "$0.tried"; echo fatal: early EOF >&2; exit 128; }',
    ],
    ids=["slow", "stalled-once", "cut-off-once"],
)
def test_slow_or_interrupted_clone_completes(fetch_through, script):
    assert fetch_through("fetch", script) == [("a.py", "x", None), ("b.py", "y", None)]


@pytest.mark.parametrize(
    ("second_reply", "error"),
    [
        ("echo $blob missing", "unreadable"),
        ("echo $blob blob 9; echo cut", "unreadable"),
        ("head -c 1000000 /dev/zero >&2", "unreadable"),
        ("sleep 60", "timeout"),
    ],
    ids=["missing", "short", "noisy", "silent"],
)
def test_failure_after_first_file_returns_only_error_row(
    fetch_through, second_reply, error
):
    script = f"read blob; echo $blob blob 1; echo x; read blob; {second_reply}; exit"
    assert fetch_through("cat-file", script) == [(None, None, error)]


def test_listing_million_path_tree_uses_bounded_memory(tmp_path):
    remote = write_tree(tmp_path / "remote", {})
    url = commit_tree(remote)

    def write_git_object(text, *command):
        return subprocess.check_output(
            ["git", *command], cwd=remote, input=text, text=True
        ).strip()

    blob_entry = entry = (
        f"100644 blob {write_git_object('x', 'hash-object', '-w', '--stdin')}"
    )
    for _ in range(6):
        tree_entries = "".join(f"{entry}\t{name}\n" for name in range(10))
        entry = f"040000 tree {write_git_object(tree_entries, 'mktree')}"
    tree_id = write_git_object(f"{entry}\tmany\n{blob_entry}\tz.py\n", "mktree")
    git(
        remote,
        "update-ref",
        "refs/heads/master",
        git(remote, "commit-tree", "-mMany", tree_id),
    )

    tracemalloc.start()
    rows = list(
        fetch_repo(FetchOptions(protocols=("file",)), str(tmp_path / "work"), "r", url)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert rows == [("r", "z.py", "x", None)]
    assert peak_bytes < 2 << 20


# These malicious URLs are synthetic test data.
@pytest.mark.parametrize(
    "template",
    [
        "{repo}",
        "file://{repo}",
        "--upload-pack=touch {marker}",
        "ext::sh -c touch% {marker}",
        "ssh://-oProxyCommand=touch {marker}/x",
        "https://git.example.com/a\x00b",
        "https://git.example.com/" + "{repo}" * 9000,
    ],
    ids=["path", "file", "option", "helper", "ssh", "nul", "overlong"],
)
def test_untrusted_urls_cannot_read_local_repos_or_run_commands(tmp_path, template):
    repo = write_tree(tmp_path / "local", {"a.py": "x"})
    marker = tmp_path / "marker"
    commit_tree(repo)
    url = template.format(repo=repo, marker=marker)
    clone = shallow_clone(url, "master", FetchOptions().protocols, 10, str(tmp_path))
    with pytest.raises(FetchError, match="unreachable"), clone:
        pass
    assert not marker.exists()


@pytest.mark.parametrize("entries_per_walk", [1, 1000])
def test_scan_finds_all_files_and_skips_symlinks(
    spark, tmp_path, awkward_tree, entries_per_walk
):
    folders = {
        "r": str(awkward_tree),
        "missing": str(tmp_path / "missing"),
        "null": None,
    }
    roots_df = create_df(spark, folders.items(), "repo_key STRING, folder STRING")
    expected = [
        ("r", path, len(raw), EXPECTED_PYTHON_CONTENTS.get(path))
        for path, raw in EDGE_CASE_FILES.items()
    ]
    assert_same_rows(
        source_tree_scan(roots_df, entries_per_walk=entries_per_walk), expected
    )


def test_scan_keeps_non_utf8_filenames_distinct(spark, tmp_path):
    filenames = [os.fsdecode(name) for name in (b"\xe9.txt", b"\xe8.txt")]
    root = write_tree(tmp_path, dict.fromkeys(filenames, "x"))
    roots_df = create_df(spark, [("r", str(root))], "repo_key STRING, folder STRING")
    expected = [("r", "\\xe9.txt", 1, "x"), ("r", "\\xe8.txt", 1, "x")]
    assert_same_rows(source_tree_scan(roots_df, suffix=".txt"), expected)


def test_checkout_report_matches_table_based_report(spark, tmp_path):
    checkouts = [
        (f"{repositories.HOST}/{key}", str(write_tree(tmp_path / key, files)))
        for key, files in repositories.FILES.items()
    ]
    output = run_checkout_report(
        create_df(spark, checkouts, schemas.CHECKOUTS), f"{tmp_path}/out"
    )
    assert_same_rows(output.results.read(), repositories.records())


def test_flat_map_expands_one_row_into_multiple_batches(spark):
    row_count = 2 * expansion.BATCH_ROWS + 1
    df = expansion.flat_map_rows(
        spark.range(1), lambda _: zip(range(row_count)), "number BIGINT"
    )
    assert [row.number for row in df.collect()] == list(range(row_count))
