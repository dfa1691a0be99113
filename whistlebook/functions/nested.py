"""Helpers for array and struct columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def struct_of(**fields: Column | str) -> Column:
    """Build a struct from the given fields, each a Column or a column name."""
    return F.named_struct(
        *(part for name, value in fields.items() for part in (F.lit(name), value))
    )


def inline_structs(structs: Iterable[Column]) -> Column:
    """Explode a row into one row per struct, with the struct fields as columns."""
    return F.inline(F.array(*structs))


def array_or_empty(items: Column | str) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(items, F.array())


def count_where(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy `predicate`, as a bigint; 0 for a null array."""
    return F.array_size(F.filter(array_or_empty(items), predicate)).cast("bigint")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often the lambdas in `func` reference it."""
    return F.get(F.transform(F.array(value), func), 0)


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown. Use with `withColumn`.

    Spark pushes a filter through a projection by inlining the projected expression, which would reparse a page for
    every predicate on the result. It never pushes such a filter through a generator.
    """
    return F.explode(F.array(value))
