"""Read Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from codecensus import schemas


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``schemas.TABLES`` from ``data_dir``."""
    return read_parquet(
        spark, table_path(data_dir, table_name), schemas.TABLES[table_name]
    )


def read_source_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of source file contents, repartitioning it for analysis if needed.

    Source text compresses well and is expensive to analyse, so the table is repartitioned if its
    splits would use at most half of the cores. Large tables are never shuffled here.
    """
    files_df = read_parquet(spark, path, schemas.SOURCE_FILES)
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * files_df.rdd.getNumPartitions() <= parallelism:
        return files_df.repartition(parallelism, "repo_key", "path")
    return files_df


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``source_files`` table from ``data_dir``, partitioned for analysis."""
    return read_source_files(spark, table_path(data_dir, "source_files"))


def read_stdlib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of Python standard library modules from ``data_dir``."""
    return read_table(spark, data_dir, "stdlib_modules")
