"""Column expressions for comma-separated lists and arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.text import strip_whitespace

LIST_SEPARATOR = ", "


def split_list(text: Column, any_white_space: bool = False) -> Column:
    """Split on commas and trim spaces from each element. Empty elements are preserved; null returns [].

    With `any_white_space`, tabs, line breaks and no-break spaces are trimmed as well.
    """
    if any_white_space:
        return F.coalesce(F.split(strip_whitespace(text), r"(?U)\s*,\s*"), F.array())
    return F.coalesce(F.split(F.trim(text), " *, *"), F.array())


def sorted_distinct(items: Column) -> Column:
    """Deduplicate an array and sort it in code-point order."""
    return F.sort_array(F.array_distinct(items))


def join_list(items: Column) -> Column:
    """Join an array into a comma-separated string."""
    return F.array_join(items, LIST_SEPARATOR)


def concat_distinct_names(name: Column) -> Column:
    """Aggregate distinct non-null names into a comma-separated string in code-point order, or null if none."""
    names = F.collect_set(name)
    return F.when(F.size(names) > 0, join_list(F.sort_array(names)))


def element_or_empty(items: Column, index: int) -> Column:
    """Return the element at the zero-based `index`, or '' if it is out of bounds."""
    return F.coalesce(F.get(items, index), F.lit(""))


def contains_any(items: Column, values: Sequence[str]) -> Column:
    """Return whether any array element exactly matches one of `values`."""
    return F.arrays_overlap(items, F.lit(list(values)).cast("array<string>"))


def multi_hot_encode(items: Column, categories: Column) -> Column:
    """Return a 0/1 flag for each element of the `categories` array, indicating whether `items` contains it."""
    return F.transform(
        categories, lambda category: F.array_contains(items, category).cast("int")
    )
