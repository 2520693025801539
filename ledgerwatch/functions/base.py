"""Helpers shared by the column functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*[as_column(value).alias(name) for name, value in fields.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
