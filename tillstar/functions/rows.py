"""Helpers for building multi-column predicates and exploding one row into many."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.isnull(name) for name in columns)


def make_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals. Strings are treated as literals, not column names."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Generate one row per struct, with the struct fields as columns."""
    return F.inline(F.array(*structs))


def prevent_inlining(expr: Column) -> Column:
    """Wrap `expr` so the optimizer cannot inline it into each downstream filter and projection."""
    return F.explode(F.array(expr))
