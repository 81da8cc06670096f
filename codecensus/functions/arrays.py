"""Helpers that extend Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas and generators, so without this
    a whole file could be split again for each of its lines.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def count(values: Column) -> Column:
    """Return the number of elements as a 64-bit integer."""
    return size(values).cast("bigint")


def total(
    values: Column, func: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Sum ``func`` over the elements, returning 0 for an empty array."""
    return aggregate(
        values, lit(0).cast("bigint"), lambda acc, value: acc + func(value)
    )


def find_positions(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the 1-based positions of the elements that satisfy ``predicate``."""
    return array_compact(
        transform(values, lambda value, index: when(predicate(value), index + 1))
    )


def range_from_one(last: Column) -> Column:
    """Return ``[1, ..., last]``. Unlike ``sequence``, this is empty when ``last`` is below 1."""
    return when(last >= 1, sequence(lit(1), last)).otherwise(array())


def value_counts(values: Column) -> Column:
    """Return a ``(value, first_at, copies)`` struct per distinct element; ``first_at`` is 1-based.

    This is a group-by within a single row: sort the array, then run-length encode it.
    """

    def encode_runs(sorted_entries: Column) -> Column:
        def mark_run_start(entry: Column, index: Column) -> Column:
            return when(
                (index == 0)
                | (entry["value"] != get(sorted_entries, index - 1)["value"]),
                index,
            )

        def summarize_runs(run_starts: Column) -> Column:
            return transform(
                run_starts,
                lambda start, index: struct(
                    sorted_entries[start]["value"].alias("value"),
                    (sorted_entries[start]["at"] + 1).alias("first_at"),
                    (
                        coalesce(get(run_starts, index + 1), size(sorted_entries))
                        - start
                    ).alias("copies"),
                ),
            )

        return let(
            array_compact(transform(sorted_entries, mark_run_start)), summarize_runs
        )

    entries = transform(
        values, lambda value, index: struct(value.alias("value"), index.alias("at"))
    )
    return let(sort_array(entries), encode_runs)
