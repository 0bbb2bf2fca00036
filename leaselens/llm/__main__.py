"""``python -m leaselens.llm JOB --data-dir DIR --output DIR`` applies one operator to a directory of tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leaselens.llm import queries
from leaselens.llm.chat_tables import format_turns
from leaselens.llm.chat_template import format_chats
from leaselens.llm.url_filter import classify_urls
from leaselens.session import build_session


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training text and loss mask for each JSON record in chat_records (record_id, record)."""
    return format_chats(
        queries.read_table(spark, data_dir, "chat_records"), ["record_id"]
    )


def formatted_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training text and loss mask for each conversation in conversations (conv_id, turn, role, text)."""
    return format_turns(queries.read_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using url_rules (host, path, verdict) and url_blocklist (url)."""
    return classify_urls(
        *(
            queries.read_table(spark, data_dir, name)
            for name in ("pages", "url_rules", "url_blocklist")
        )
    )


JOBS = {
    "languages": queries.document_languages,
    "toxicity": queries.toxicity_scores,
    "near-duplicates": queries.near_duplicates,
    "exact-duplicates": queries.exact_duplicates,
    "contamination": queries.benchmark_contamination,
    "boilerplate": queries.texts_without_boilerplate,
    "archive-trial": queries.archived_pages,
    "packing": queries.packed_pieces,
    "collocations": queries.collocations,
    "neighbours": queries.nearest_embeddings,
    "whitening": queries.whitened_embeddings,
    "chats": formatted_chats,
    "conversations": formatted_turns,
    "urls": url_verdicts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, in the given session or in a new one with the recommended settings."""
    parser = argparse.ArgumentParser(
        prog="leaselens.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder of tables, each named <table>.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
    args = parser.parse_args(argv)
    result_df = JOBS[args.job](
        spark or build_session(f"leaselens.llm {args.job}"), args.data_dir
    )
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
