"""Keep rejected rows in the same query plan as valid rows, so that a feed is scanned only once for both."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, struct, when


def with_reject_reason(df: DataFrame, reason: Column) -> DataFrame:
    """Set ``reject_reason``, which is null for valid rows. A reason set by an earlier step takes precedence."""
    existing_reason = ["reject_reason"] if "reject_reason" in df.columns else []
    return df.withColumn("reject_reason", coalesce(*existing_reason, reason))


def build_rejected_struct(source_df: DataFrame) -> Column:
    """Build the ``rejected`` struct from the columns of ``source_df`` and the reject reason. It is null for valid rows."""
    row = struct(*source_df.drop("reject_reason").columns, "reject_reason")
    return when(isnotnull("reject_reason"), row).alias("rejected")


def extract_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows, flattening the ``rejected`` struct into top-level columns."""
    return validated_df.filter(isnotnull("rejected")).select("rejected.*")
