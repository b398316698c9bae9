"""Array expressions that are not built into Spark. All are at most O(n log n) for n elements.

Spark re-evaluates expressions inside a lambda for every element, so arrays passed to these
functions should be column references or lambda variables. Use ``let`` to bind other expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    transform,
    when,
    zeroifnull,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, binding ``value`` to a lambda variable so it is evaluated once."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(items: Column) -> Column:
    return transform(items, lambda _, index: index)


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan, doubling the offset on each pass."""

    def add_shifted(sums: Column, offset: Column) -> Column:
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - offset)))

    return aggregate(_powers_of_two(size(numbers)), numbers, add_shifted)


def count_below(sorted_items: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_items, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(reverse(_powers_of_two(size(sorted_items))), lit(0), advance)


def map_runs(
    items: Column,
    key: Callable[[Column], Column],
    func: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``func`` to the first and last index of each run of items with the same ``key``."""

    def is_run_start(index: Column) -> Column:
        return coalesce(key(items[index]) != key(get(items, index - 1)), lit(True))

    def transform_runs(starts: Column) -> Column:
        def transform_run(start: Column, run_index: Column) -> Column:
            return func(start, coalesce(get(starts, run_index + 1), size(items)) - 1)

        return transform(starts, transform_run)

    return let(F.filter(indices(items), is_run_start), transform_runs)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th item of ``replacements``."""
    parts = split(text, pattern)
    return array_join(
        zip_with(parts, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array if ``text`` is null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def _powers_of_two(limit: Column) -> Column:
    exponents = sequence(lit(0), length(F.bin(limit)) - 1)
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )
