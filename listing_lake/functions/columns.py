"""General-purpose column expression helpers."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return is_true(condition).cast("int")


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def distinct_elements(array: ColumnOrName) -> Column:
    """Remove nulls and duplicates from the array."""
    return F.array_except(array, F.array(F.lit(None)))


def explode_with_total(array: str) -> Column:
    """Explode into one row per distinct non-null element, plus a null row for the total.

    Grouping by the result gives per-element counts and the total row count in one aggregation.
    """
    return F.expr(f"explode(array_union(coalesce({array}, array()), array(NULL)))")


def evaluate_once(expression: Column) -> Column:
    """Evaluate the expression once per row, regardless of how often it is referenced downstream.

    Catalyst inlines a projected expression into every filter that references it, which would
    reparse a document or rerun a UDF. A generator acts as an optimization barrier. Use at most one
    per ``select``.
    """
    return F.explode(F.array(expression))


def bind_once(expression: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the expression, evaluating it once however often ``func`` references it."""
    return F.transform(F.array(expression), lambda value: func(value))[0]


def rename_fields_by_position(struct: Column, schema: StructType) -> Column:
    """Rename the struct's fields to ``_0``, ``_1`` and so on to avoid ambiguous field names."""
    return struct.cast(
        StructType([StructField(f"_{i}", f.dataType) for i, f in enumerate(schema)])
    )
