"""Clone detection for functions that were copied and then renamed, reformatted or lightly edited.

Function bodies with the same normalized token sequence, or *shape* (see ``functions.tokens``),
are clones by definition and are deduplicated first. The distinct shapes are then compared by
exact Jaccard similarity of their token shingles (see ``set_pairs``), and the matches are
clustered with connected components.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    explode,
    first,
    inline,
    monotonically_increasing_id,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from codecensus.analytics.set_pairs import find_spanning_pairs
from codecensus.functions import arrays, tokens
from codecensus.functions.digests import digest
from codecensus.graphs.components import connected_components
from codecensus.operators.lines import (
    FILE_KEY,
    LINE_KEY,
    filter_python_files,
    split_files,
)
from codecensus.scaling.joins import salted_join
from codecensus.storage.scratch import materialize, scratch_tables

MIN_SIMILARITY = 0.5
SHINGLE_TOKENS = 14


def find_renamed_clones(
    files: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return one row per cloned function, excluding groups that contain only verbatim copies.

    Returns ``(repo_key, path, line_no, function_name, kind, group_size, first_repo_key,
    first_path, first_line_no, tokens)``. ``kind`` describes how the body relates to that of the
    group's ``first`` function: ``copied``, ``reformatted``, ``renamed`` or ``edited``. There is no
    minimum function length. Very short functions, such as getters, produce false positives, so
    filter on ``tokens``, the token count of the body, to exclude them.
    """
    with scratch_tables(files.sparkSession, "functions") as store:
        functions = store(_extract_functions(files))
        shapes = store(_shingle_token_sequences(functions))
        components = connected_components(
            store(_build_similarity_edges(shapes, min_similarity))
        )
        shape_groups = shapes.join(
            components.toDF("shape_no", "group"), "shape_no", "left"
        ).select("shape", "shape_no", coalesce("group", "shape_no").alias("group"))
        members = salted_join(functions, shape_groups, ["shape"], LINE_KEY).drop(
            "shape", "shape_tokens"
        )
        return _add_group_metadata(materialize(members))


def _add_group_metadata(members: DataFrame) -> DataFrame:
    groups = (
        members.groupBy("group")
        .agg(
            count("*").alias("group_size"),
            F.min(struct(*LINE_KEY, "text_hash", "token_hash", "shape_no")).alias(
                "first"
            ),
            (F.min("text_hash") < F.max("text_hash")).alias("varies"),
        )
        .filter("varies")
    )

    def matches_first(name: str) -> Column:
        return col(name) == col(f"first.{name}")

    kind = (
        when(
            matches_first("repo_key")
            & matches_first("path")
            & matches_first("line_no"),
            "first",
        )
        .when(matches_first("text_hash"), "copied")
        .when(matches_first("token_hash"), "reformatted")
        .when(matches_first("shape_no"), "renamed")
        .otherwise("edited")
    )
    return salted_join(members, groups, ["group"], LINE_KEY).select(
        *LINE_KEY,
        "function_name",
        kind.alias("kind"),
        "group_size",
        *(col(f"first.{name}").alias(f"first_{name}") for name in LINE_KEY),
        "tokens",
    )


def _extract_functions(files: DataFrame) -> DataFrame:
    """Return one row per function with its body hashes and normalized tokens."""

    def summarize_tokens(body_tokens: Column) -> Column:
        def build_summary(normalized_body: Column) -> Column:
            return struct(
                size(body_tokens).alias("tokens"),
                xxhash64(array_join(body_tokens, " ")).alias("token_hash"),
                digest(normalized_body).alias("shape"),
                normalized_body.alias("shape_tokens"),
            )

        return array(
            arrays.let(
                array_join(tokens.normalize_tokens(body_tokens), " "), build_summary
            )
        )

    body = col("body")
    return (
        split_files(filter_python_files(files))
        .select(*FILE_KEY, inline(tokens.extract_functions(col("lines"))))
        .withColumn("body", tokens.function_body(col("text")))
        .select(
            *LINE_KEY,
            tokens.function_name(col("text")).alias("function_name"),
            xxhash64(body).alias("text_hash"),
            inline(arrays.let(tokens.tokenize(body), summarize_tokens)),
        )
    )


def _shingle_token_sequences(functions: DataFrame) -> DataFrame:
    """Return each distinct shape with its shingle hashes and an ID, stable once materialized."""

    def hash_shingles(shape_tokens: Column) -> Column:
        return transform(
            arrays.range_from_one(size(shape_tokens) - SHINGLE_TOKENS + 1),
            lambda start: xxhash64(
                array_join(F.slice(shape_tokens, start, SHINGLE_TOKENS), " ")
            ),
        )

    shapes = functions.groupBy("shape").agg(first("shape_tokens").alias("shape_tokens"))
    return shapes.select(
        "shape",
        monotonically_increasing_id().alias("shape_no"),
        array_distinct(arrays.let(split("shape_tokens", " "), hash_shingles)).alias(
            "runs"
        ),
    )


def _build_similarity_edges(shapes: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``(src, dst)`` edges spanning all shapes whose shingles meet the Jaccard threshold."""
    shingle_sets = shapes.select(
        col("shape_no").alias("set_id"), size("runs").alias("size"), "runs"
    )
    shingles = shingle_sets.select("set_id", "size", explode("runs").alias("high"))
    pairs = find_spanning_pairs(shingles.withColumn("low", col("high")), min_similarity)
    return pairs.toDF("src", "dst")
