"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the schema of
``documents``, including any extra columns. Each result is written to shared storage and read back,
so losing an executor only reruns its tasks in the current stage. Every stage returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from leaselens.distributed.scratch import compute_to_scratch
from leaselens.llm.decontamination import drop_contaminated
from leaselens.llm.language import filter_known_languages, learn_profiles
from leaselens.llm.line_dedup import drop_boilerplate, filter_original_pages
from leaselens.llm.packing import assemble_sequences, pack_documents
from leaselens.llm.queries import read_table
from leaselens.llm.simhash import drop_near_duplicates
from leaselens.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn language profiles from the labelled documents and drop texts that match none or are null or empty."""
    return filter_known_languages(docs, learn_profiles(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, drop documents left blank and recompute ``n_chars``.

    Line frequencies are computed on original pages only, so duplicates reach the next stage with their body
    intact. No lines are removed from documents without a source, and duplicate rows are each cleaned.
    """
    cleaned = drop_boilerplate(
        docs, host="source", counted=filter_original_pages(docs, host="source")
    )
    return cleaned.filter(col("text").rlike(r"\S")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near-duplicate documents, keeping one row with the smallest id per cluster.

    Rows that share an id count as one document, and rows with a null id are dropped. Null and empty texts
    are duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``.

    Rows that share an id, including a null id, are dropped together. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into segments of 1,024-token sequences that each match the corpus mixture.

    A null text is treated as empty, a null source is its own source, and duplicate rows are each packed.
    """
    return pack_documents(docs, window=1024, end_id=0).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Once a stage's output is written, its intermediate input and all its scratch data are deleted.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return compute_to_scratch(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    """Run the pipeline and write the assembled sequences to Parquet."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the sequences"
    )
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), args.data_dir)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
