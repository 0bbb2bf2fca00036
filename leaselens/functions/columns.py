"""Small helpers shared by the other expression modules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as the built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def null_as_false(condition: Column) -> Column:
    """Treat a null condition as false, so that it can be negated or stored as a flag."""
    return condition.eqNullSafe(True)


def descending(number: ColumnOrName) -> Column:
    """Return a descending sort key for an integer, for use inside a struct. Unlike negation, this can't overflow."""
    return bitwise_not(number)
