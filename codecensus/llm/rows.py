"""Document join keys and helpers for passing input columns through an operator."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, translate, xxhash64

from codecensus.scaling.joins import lookup_join


def identity() -> Column:
    """Return a non-null document join key that sorts by ``doc_id``, nulls last.

    The key includes a text hash to distinguish rows with the same ID but different texts. Unlike
    a row number, it is deterministic across task retries.
    """
    return struct(
        col("doc_id").isNull().alias("is_unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


IDENTITY_TYPE = "STRUCT<is_unnamed: BOOLEAN, doc_id: BIGINT, text_hash: BIGINT>"


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)


def unpack_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Undo ``pack_rows`` and append ``extra_columns``, replacing input columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *extra_columns)


def anti_join_by_identity(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``identity`` is not in the materialized table ``keys_df``."""
    return _join_by_identity(docs, keys_df, "left_anti")


def semi_join_by_identity(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``identity`` is in the materialized table ``keys_df``."""
    return _join_by_identity(docs, keys_df, "left_semi")


def _join_by_identity(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    packed_df = pack_rows(docs, identity=identity())
    return unpack_rows(
        lookup_join(
            packed_df, keys_df.select("identity"), ["identity"], ["identity"], how
        )
    )
