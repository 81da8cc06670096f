"""Find third-party imports, excluding the standard library and a repository's own modules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    concat,
    count,
    lit,
    posexplode_outer,
    regexp_extract,
    transform,
)

from codecensus.functions import paths
from codecensus.operators.lines import FILE_KEY, filter_python_files
from codecensus.operators.metrics import with_file_counters

PACKAGE_NAME = r"^[A-Za-z_][A-Za-z0-9_]*"
# Import parsing yields these values for relative imports and lines indented by one space.
INVALID_PACKAGE_NAMES = ("", "import", "from")


def imported_packages(libraries: Column) -> Column:
    """Extract distinct top-level package names: ``a.b`` and ``a,`` both map to ``a``."""
    names = transform(
        libraries, lambda library: regexp_extract(library, PACKAGE_NAME, 0)
    )
    return array_except(names, lit(list(INVALID_PACKAGE_NAMES)))


def extract_top_level_names(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, path, names)`` for each Python file.

    ``names`` holds the file's own top-level module name, followed by the packages it imports.
    """
    local_module = paths.top_level_name(col("path"))
    names = concat(array(local_module), imported_packages(col("libraries")))
    return with_file_counters(filter_python_files(files)).select(
        *FILE_KEY, names.alias("names")
    )


def count_package_uses(top_level_names: DataFrame, stdlib: DataFrame) -> DataFrame:
    """Return ``(repo_key, package, files)``: the number of files importing each package.

    Takes the output of ``extract_top_level_names``. A single aggregation both counts imports and
    identifies the repository's own modules. ``stdlib`` must have a ``module_name`` column.
    """
    return (
        top_level_names.select(
            "repo_key", posexplode_outer("names").alias("at", "package")
        )
        .groupBy("repo_key", "package")
        .agg(count("*").alias("files"), bool_or(col("at") == 0).alias("is_own"))
        .filter(~col("is_own"))
        .join(stdlib, col("package") == col("module_name"), "left_anti")
        .drop("is_own")
    )


def external_libraries(files: DataFrame, stdlib: DataFrame) -> DataFrame:
    """Return the distinct ``(repo_key, package)`` pairs, referred to elsewhere as ``uses``."""
    return count_package_uses(extract_top_level_names(files), stdlib).drop("files")
