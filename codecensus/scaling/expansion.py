"""Flat-map helpers that use a Python function to expand a row, such as a URL, into many rows."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_CHARACTERS = 16 << 20
BATCH_ROWS = 10_000


def repartition_by_row_count(
    df: DataFrame, row_count: int, rows_per_task: int
) -> DataFrame:
    """Repartition small but expensive rows that Spark would otherwise process in one task.

    The partition count keeps all cores busy and each task small enough to retry cheaply.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(1, min(row_count, num_cores), row_count // rows_per_task)
    return df.repartition(num_partitions, *df.columns)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Replace each row with the tuples yielded by ``func(*row)``, which runs on the executors.

    Output is streamed in batches of bounded size, so one row may expand to more data than fits
    in memory.
    """
    return flat_map_partitions(
        df, lambda rows: chain.from_iterable(starmap(func, rows)), schema
    )


def flat_map_partitions(
    df: DataFrame, func: Callable[[Iterator[Iterable]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``flat_map_rows``, but ``func`` gets a whole partition, allowing concurrent work."""
    spark_schema = StructType.fromDDL(schema)
    arrow_row_type = pa.struct(to_arrow_schema(spark_schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row.values() for batch in batches for row in batch.to_pylist())
        for chunk in _bounded_chunks(func(input_rows)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_row_type))

    return df.mapInArrow(map_partition, spark_schema)


def _bounded_chunks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, char_count = [], 0
    for row in rows:
        chunk.append(row)
        char_count += sum(len(value) for value in row if isinstance(value, str))
        if char_count >= BATCH_CHARACTERS or len(chunk) >= BATCH_ROWS:
            yield chunk
            chunk, char_count = [], 0
    if chunk:
        yield chunk
