"""Tests for CLI jobs that read user-supplied tables. The chat record and URLs are synthetic."""

from leaselens.llm.__main__ import main
from tests.helpers import values
from tests.llm.corpus import make_jvm_df

TABLES = {
    "chat_records": (
        [(1, '{"prompt": "Hi", "response": "Hello"}')],
        "record_id bigint, record string",
    ),
    "pages": (
        [(1, "http://a.example/"), (2, "http://b.example/"), (3, "http://c.test")],
        "page_id bigint, url string",
    ),
    "url_rules": (
        [("a.example", "/", "block")],
        "host string, path string, verdict string",
    ),
    "url_blocklist": ([("https://www.c.test/",)], "url string"),
}


def test_writes_results_to_output_path(spark, tmp_path):
    for table_name, (rows, schema) in TABLES.items():
        make_jvm_df(spark, rows, schema).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    for job in ("chats", "urls"):
        main([job, "--data-dir", str(tmp_path), "--output", f"{tmp_path}/{job}"], spark)

    assert values(spark.read.parquet(f"{tmp_path}/chats"), "text") == [
        "[INST]Hi[/INST]\n<s>Hello</s>\n"
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/urls").orderBy("page_id"), "verdict"
    ) == ["block", "allow", "block"]
