"""Column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, crc32, lit

from leaselens.functions.columns import ColumnOrName, to_column


def text_bytes(text: ColumnOrName) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty. Passing bytes keeps invalid UTF-8 from failing a task."""
    return coalesce(to_column(text), lit("")).cast("binary")


def in_fold(id_col: ColumnOrName, fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the ID as a string, modulo ``n_folds``, equals ``fold``. Null IDs are in no fold."""
    return (crc32(to_column(id_col).cast("string")) % n_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not a substring of any column name in ``df``."""
    name = f"_{base_name}"
    while any(name in existing.lower() for existing in df.columns):
        name += "_"
    return name
