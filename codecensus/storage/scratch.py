"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from codecensus.storage.filesystem import FileSystem, unique_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder that lasts as long
    as the process: on a cluster no other machine could read such a folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="codecensus-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return unique_path(shared_folder(spark), label)


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary subdirectory of the shared directory."""
    parent = shared_folder(spark)
    return FileSystem(spark, parent).temporary_folder(parent, label)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage and avoid recomputation when it is reused."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def write_scratch_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared directory and read it back. The files are retained."""
    return _write_and_reload(df, scratch_path(df.sparkSession, label))


class ScratchTables:
    """Stores DataFrames like ``materialize``, but as Parquet instead of checkpoints.

    This costs slightly more per call, but gives readers column pruning and accurate size
    statistics. Checkpoints inherit size estimates, which grow unbounded in iterative self-joins.
    """

    def __init__(self, scratch_dir: str) -> None:
        self.folder = scratch_dir
        self._paths: dict[DataFrame, str] = {}

    def __call__(self, df: DataFrame) -> DataFrame:
        path = unique_path(self.folder, "table")
        table = _write_and_reload(df, path)
        self._paths[table] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete any of ``tables`` written by this instance. They must not be read afterwards."""
        for table in tables:
            if path := self._paths.pop(table, None):
                FileSystem(table.sparkSession, path).remove(path)


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[ScratchTables]:
    """Yield a table store that is deleted on exit. Checkpoint any result needed afterwards."""
    with temporary_folder(spark, label) as scratch_dir:
        yield ScratchTables(scratch_dir)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
