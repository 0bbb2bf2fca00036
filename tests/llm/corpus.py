"""Small test corpora. All languages, words and texts are synthetic."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sa", "vi", "no"],
    "bb": ["sch", "ü", "ber", "ich", "ung", "ge", "ren", "pf"],
    "cc": ["é", "eau", "que", "lle", "oi", "ment", "vi", "ç"],
}


class TextGenerator(Random):
    """Generates random text in the synthetic languages."""

    def words(self, count, lang="aa"):
        return [
            "".join(self.choices(SYLLABLES[lang], k=self.randint(1, 4)))
            for _ in range(count)
        ]

    def text(self, count, lang="aa"):
        return " ".join(self.words(count, lang))


def documents(spark, rows):
    """Build a three-partition DataFrame of documents from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return make_jvm_df(spark, rows_with_length, DOCUMENT_SCHEMA)


def make_numbered_documents(spark, texts):
    return documents(spark, enumerate(texts))


def make_jvm_df(spark, rows, schema):
    """Build a JVM-backed DataFrame, so that any Python step in a query plan comes from the operator under test."""
    empty_df = spark.createDataFrame([], schema)
    table = pa.Table.from_pylist(
        [dict(zip(empty_df.columns, row)) for row in rows],
        to_arrow_schema(empty_df.schema),
    )
    return spark.createDataFrame(table).repartition(3)


def with_extra_columns(df, *names):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def fail_first_task_attempt(df):
    """Return the same rows, but make the first attempt of every task fail after emitting them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def run_duckdb_sql(sql, **tables):
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).fetchall()
