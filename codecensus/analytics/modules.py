"""Per-repository import graphs, with cycle, reachability and change impact analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    greatest,
    inline,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    translate,
    when,
)

from codecensus.functions import arrays, paths
from codecensus.functions import lines as line_rules
from codecensus.graphs.cycles import find_strongly_connected_components
from codecensus.graphs.reach import find_nearest_seeds
from codecensus.operators.lines import FILE_KEY, filter_python_files, split_files
from codecensus.scaling.joins import salted_join
from codecensus.storage.scratch import materialize

PACKAGE_FILE = "__init__.py"
MAIN_FILE = "__main__.py"
MAIN_GUARD = "if __name__"
# Captures the leading dots of an imported name, and the dotted name after them.
MODULE_NAME_PATTERN = r"^(\.*+)([A-Za-z0-9_.]*+)"


def module_import_edges(files: DataFrame) -> DataFrame:
    """Resolve imports to files in the same repository.

    Returns ``(repo_key, path, target_path, line_no)``. Absolute imports resolve from the
    repository root, and relative imports from the importing file's directory upwards. A package
    takes precedence over a module of the same name. ``line_no`` is the first line with that edge.
    """
    return _resolve_imports(_extract_modules(files))


def find_import_cycles(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, path, group_path, group_size)`` for each file in an import cycle."""
    edges = module_import_edges(files).drop("line_no").toDF("repo_key", "src", "dst")
    return find_strongly_connected_components(edges).toDF(
        *FILE_KEY, "group_path", "group_size"
    )


def compute_entry_point_reachability(files: DataFrame) -> DataFrame:
    """Compute each file's import distance from the nearest entry point script.

    Returns ``(repo_key, path, hops, code_lines)``. ``hops`` is null for a file that is unreachable
    from every entry point, which may indicate dead code.
    """
    modules = _extract_modules(files)
    edges = _resolve_imports(modules).drop("line_no").toDF("repo_key", "src", "dst")
    entry_points = (
        modules.filter("is_script").select(*FILE_KEY).toDF("repo_key", "node")
    )
    reachable = find_nearest_seeds(edges, entry_points).withColumnRenamed(
        "node", "path"
    )
    return modules.join(reachable, list(FILE_KEY), "left").select(
        *FILE_KEY, "hops", "code_lines"
    )


def compute_change_impact(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(repo_key, path, hops, changed_path)`` for changed files and their dependents."""
    modules = _extract_modules(files)
    reverse_edges = _resolve_imports(modules).select("repo_key", "target_path", "path")
    changed = modules.join(
        changes.select(*FILE_KEY).distinct(), list(FILE_KEY), "left_semi"
    )
    impacted = find_nearest_seeds(
        reverse_edges.toDF("repo_key", "src", "dst"),
        changed.select(*FILE_KEY).toDF("repo_key", "node"),
    )
    return impacted.toDF(*FILE_KEY, "hops", "changed_path")


def _extract_modules(files: DataFrame) -> DataFrame:
    """Materialize each Python file's imports and metadata, so contents are read only once."""

    def parse_import(line_no: Column) -> Column:
        library = line_rules.library(element_at("code_in_place", line_no))
        return struct(line_no.alias("line_no"), library.alias("library"))

    imports = transform(
        arrays.find_positions(col("code_in_place"), line_rules.is_import), parse_import
    )
    is_script = (paths.file_name(col("path")) == MAIN_FILE) | exists(
        "code", lambda line: line.startswith(MAIN_GUARD)
    )
    return materialize(
        split_files(filter_python_files(files)).select(
            *FILE_KEY,
            is_script.alias("is_script"),
            arrays.count(col("code")).alias("code_lines"),
            F.filter(imports, lambda entry: entry["library"].isNotNull()).alias(
                "imports"
            ),
        )
    )


def _resolve_imports(modules: DataFrame) -> DataFrame:
    imports = materialize(_extract_import_paths(modules))
    resolved = salted_join(
        imports, _build_module_lookup(modules), ["repo_key", "package_path"], ["path"]
    )
    is_package = col("target_path") == col("package_path")
    return (
        resolved.filter(is_package | col("may_be_module"))
        .filter(col("target_path") != col("path"))
        .groupBy(*FILE_KEY, "target_path")
        .agg(F.min("line_no").alias("line_no"))
    )


def _extract_import_paths(modules: DataFrame) -> DataFrame:
    """Return each import with the ``package_path`` its target would have as a package."""
    import_level = length(regexp_extract("library", MODULE_NAME_PATTERN, 1))
    module_name = regexp_extract("library", MODULE_NAME_PATTERN, 2)
    folder_segments = paths.folder_segments(col("path"))
    depth = when(col("dots") == 0, 0).otherwise(size(folder_segments) - col("dots") + 1)
    has_name = col("name") != ""
    package_path = concat_ws(
        "/",
        F.slice(folder_segments, 1, greatest(depth, lit(0))),
        when(has_name, translate("name", ".", "/")),
        lit(PACKAGE_FILE),
    )
    return (
        modules.select(*FILE_KEY, inline("imports"))
        .withColumns({"dots": import_level, "name": module_name})
        .filter((depth >= 0) & (has_name | (col("dots") > 0)))
        .select(
            *FILE_KEY,
            "line_no",
            package_path.alias("package_path"),
            has_name.alias("may_be_module"),
        )
    )


def _build_module_lookup(modules: DataFrame) -> DataFrame:
    """Map each ``package_path`` to its target file, preferring a package over a module."""
    path = col("path")
    stem = when(path.endswith(paths.PYTHON_SUFFIX), paths.strip_python_suffix(path))
    package_key = when(paths.file_name(path) == PACKAGE_FILE, path)
    module_key = concat(stem, lit(f"/{PACKAGE_FILE}"))
    candidates = posexplode(array(package_key, module_key)).alias(
        "preference", "package_path"
    )
    return (
        modules.select(*FILE_KEY, candidates)
        .filter(col("package_path").isNotNull())
        .groupBy("repo_key", "package_path")
        .agg(min_by("path", "preference").alias("target_path"))
    )
