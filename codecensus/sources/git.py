"""Clone Git repositories in parallel on the executors and load their files into a table."""

import marshal
import tempfile
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from typing import IO

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from codecensus import schemas
from codecensus.functions import paths, urls
from codecensus.functions.files import decode_utf8
from codecensus.scaling.expansion import flat_map_partitions, repartition_by_row_count
from codecensus.sources.git_client import Clone, FetchError, empty_clone
from codecensus.sources.tables import read_parquet
from codecensus.storage.filesystem import to_local_path
from codecensus.storage.scratch import temporary_folder

DEFAULT_BRANCH = "master"
FETCHED_FILES_SCHEMA = f"{schemas.SOURCE_FILES}, fetch_error STRING"
CLONES_PER_TASK = 100
MAX_CLONES_PER_TASK = 500

_INITIAL_BACKOFF_SECONDS = 1
_SPOOL_MEMORY_BYTES = 4 << 20


@dataclass(frozen=True)
class FetchOptions:
    """Options for cloning repositories.

    Attributes:
        branch: The single branch to read.
        suffix: Case-insensitive path suffix of the files to read.
        protocols: Allowed URL schemes. URLs are untrusted, so any other scheme is reported as
            ``unreachable``.
        stall_seconds: Abort a clone with ``timeout`` after this long without progress. There is
            no time limit while it keeps making progress.
        attempts: Maximum attempts per clone. Stalls and network errors are retried.
        clones_at_once: Concurrent clones per task, so a slow remote does not block the others.
        repos_per_portion: Number of repositories a report job clones before appending their
            records. By default, batches start with a small number per core and then grow.
        clone_url: Maps a submitted URL to the URL to clone, for example on a mirror.
        work_dir: A mounted directory for each task's in-progress clones. Defaults to the
            directory of ``spark.checkpoint.dir``; override it if that is not a mount.
    """

    branch: str = DEFAULT_BRANCH
    suffix: str = paths.PYTHON_SUFFIX
    protocols: tuple[str, ...] = ("https", "http", "git")
    stall_seconds: float = 300
    attempts: int = 3
    clones_at_once: int = 4
    repos_per_portion: int | None = None
    clone_url: Callable[[Column], Column] = urls.without_trailing_slashes
    work_dir: str | None = None


def repo_fetch(
    repos: DataFrame, table: str, options: FetchOptions = FetchOptions()
) -> DataFrame:
    """Clone each ``(repo_key, repository_url)`` into a new Parquet ``table`` and return it.

    The schema is ``(repo_key, path, content, fetch_error)``, with one row per file. A failed
    clone produces one row with only its key and ``fetch_error``, and does not affect the others.
    The table is written eagerly so that downstream actions cannot trigger another clone.
    """
    spark = repos.sparkSession
    repo_urls = repos.select(
        "repo_key", options.clone_url(col("repository_url")).alias("url")
    )
    repo_count = repo_urls.count()
    partitioned = repartition_by_row_count(
        repo_urls,
        repo_count,
        _clones_per_task(repo_count, spark.sparkContext.defaultParallelism),
    )
    # Tasks delete their own clones; deleting this folder cleans up any left by lost executors.
    with temporary_folder(spark, "clones") as shared_work_dir:
        fetch = partial(
            fetch_all, options, to_local_path(options.work_dir or shared_work_dir)
        )
        flat_map_partitions(partitioned, fetch, FETCHED_FILES_SCHEMA).write.parquet(
            table
        )
    return read_parquet(spark, table, FETCHED_FILES_SCHEMA)


def _clones_per_task(repo_count: int, num_cores: int) -> int:
    """Return the number of clones per task, keeping the task count low for a large backlog.

    Each task has the overhead of starting its own readers and writing its own file. Tasks are
    sized to run in full waves, because a partial final wave would leave cores idle.
    """
    num_waves = max(1, -(-repo_count // (num_cores * MAX_CLONES_PER_TASK)))
    return max(CLONES_PER_TASK, repo_count // (num_cores * num_waves))


def fetch_repo(
    options: FetchOptions, work_dir: str, repo_key: str, url: str | None
) -> Iterable[tuple]:
    """Eagerly clone one remote and return either all its file rows or a single error row."""
    with _new_clone(options, work_dir) as clone:
        return _fetch_with_retries(clone, options, work_dir, repo_key, url)


def _new_clone(options: FetchOptions, work_dir: str) -> AbstractContextManager[Clone]:
    return empty_clone(
        options.branch, options.protocols, options.stall_seconds, work_dir
    )


def _fetch_with_retries(
    clone: Clone, options: FetchOptions, work_dir: str, repo_key: str, url: str | None
) -> Iterable[tuple]:
    for attempt in count(1):
        # Buffer the rows until every file has been read, spilling to disk if necessary.
        spool = tempfile.SpooledTemporaryFile(_SPOOL_MEMORY_BYTES, dir=work_dir)
        try:
            with clone.holding(url):
                for path, raw in clone.files(options.suffix):
                    marshal.dump(
                        (repo_key, path, raw.decode(errors="replace"), None), spool
                    )
            return _read_spooled_rows(spool)
        except FetchError as error:
            spool.close()
            if not error.is_transient or attempt >= options.attempts:
                return [(repo_key, None, None, str(error))]
        time.sleep(_INITIAL_BACKOFF_SECONDS * 2 ** (attempt - 1))


def _read_spooled_rows(spool: IO[bytes]) -> Iterator[tuple]:
    with spool:
        end_offset = spool.tell()
        spool.seek(0)
        while spool.tell() < end_offset:
            yield marshal.load(spool)


def fetch_all(
    options: FetchOptions, work_dir: str, repos: Iterator[Iterable]
) -> Iterator[tuple]:
    """Clone a task's ``(repo_key, url)`` pairs concurrently, yielding rows in completion order."""
    with ExitStack() as stack, ThreadPoolExecutor(options.clones_at_once) as pool:
        running, idle = {}, []
        while True:
            for repo in islice(repos, options.clones_at_once - len(running)):
                clone = (
                    idle.pop()
                    if idle
                    else stack.enter_context(_new_clone(options, work_dir))
                )
                running[
                    pool.submit(_fetch_with_retries, clone, options, work_dir, *repo)
                ] = clone
            if not running:
                return
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                idle.append(running.pop(future))
                yield from future.result()


def hosted_files(entries: DataFrame, branch: str = DEFAULT_BRANCH) -> DataFrame:
    """Return the files on one branch of a Git host's export (``schemas.GIT_ENTRIES``).

    Files are keyed by remote ID to avoid passing their contents through a join just to look up
    the URL; ``public_remotes`` provides that mapping. Symlinks are excluded.
    """
    return entries.filter((col("branch_name") == branch) & ~col("is_link")).select(
        col("remote_id").cast("string").alias("repo_key"),
        "path",
        decode_utf8(col("file_bytes")).alias("content"),
    )


def public_remotes(remotes: DataFrame) -> DataFrame:
    """Return ``(remote_url, checkout_key)`` for each public remote in an export."""
    return remotes.filter("is_public").select(
        "remote_url", col("remote_id").cast("string").alias("checkout_key")
    )
