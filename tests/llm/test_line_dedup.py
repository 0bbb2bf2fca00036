"""Tests for per-site boilerplate line removal."""

from collections import Counter
from itertools import zip_longest

import pytest

from leaselens.llm import queries
from leaselens.llm.line_dedup import drop_boilerplate, filter_original_pages
from leaselens.llm.urls import url_host
from tests.helpers import to_multiset
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_jvm_df,
    run_duckdb_sql,
    with_extra_columns,
)

pytestmark = pytest.mark.usefixtures("scattered")


def cleaned_texts(docs_df):
    return dict(drop_boilerplate(docs_df, "source").select("doc_id", "text").collect())


def reference_drop_boilerplate(rows):
    for row in rows:
        site_texts = {
            other.text or ""
            for other in rows
            if other.source == row.source and row.source is not None
        }
        page_counts = Counter(
            line
            for text in site_texts
            for line in {line.strip(" \t\r") for line in text.split("\n")} - {""}
        )
        boilerplate = {
            line
            for line, count in page_counts.items()
            if count >= 3 and count / len(site_texts) > 0.01
        }
        lines = (row.text or "").split("\n")
        yield row.doc_id, row.text and "\n".join(
            line for line in lines if line.strip(" \t\r") not in boilerplate
        )


def test_drops_line_only_on_sites_where_it_exceeds_max_ratio(spark):
    cases = [
        ("http://a.example/1", "Menu\nfirst\n\nhalf", "first\n\nhalf"),
        ("http://A.example/2", " Menu\r\nhalf\n\nMenu", "half\n"),
        ("http://a.example/3", "Menu", ""),
        ("http://a.example/4", None, None),
        ("http://b.example/", "Menu\nMenu\nMenu", "Menu\nMenu\nMenu"),
        ("http://c.example/", "twice", "twice"),
        ("http://c.example/", "twice", "twice"),
    ]
    pages_df = with_extra_columns(
        make_jvm_df(spark, cases, "url string, text string, wanted string"),
        "host",
        "_lines",
        "a.b",
    )
    cleaned_df = drop_boilerplate(pages_df, url_host("url"), max_ratio=0.5, min_pages=2)
    assert cleaned_df.columns == pages_df.columns
    assert to_multiset(
        cleaned_df.select("url", "text", "wanted").collect()
    ) == to_multiset((url, text, text) for url, _, text in cases)


def test_default_ratio_drops_lines_on_more_than_one_percent_of_pages(spark):
    generator = TextGenerator(3)
    page_counts = {
        "Home": 150,
        "Accueil": 40,
        "Startseite": 15,
        "Inicio": 6,
        "a quotation": 5,
    }
    injected_lines = [line for line, count in page_counts.items() for _ in range(count)]
    pages = list(
        zip_longest(
            [generator.text(20) for _ in range(500)], injected_lines, fillvalue=""
        )
    )
    docs_df = documents(
        spark,
        [(doc_id, "\n".join(page), None, "site") for doc_id, page in enumerate(pages)],
    )
    expected = [
        f"{body}\n{line}" if line in ("", "a quotation") else body
        for body, line in pages
    ]
    assert cleaned_texts(docs_df) == dict(enumerate(expected))


def test_duplicate_pages_do_not_affect_boilerplate_detection(spark):
    bodies = [f"own words {i}" for i in range(3)]
    texts = [f"Menu\n{text}" for text in bodies] + ["a story\nin two lines"] * 400
    docs_df = documents(
        spark, [(doc_id, text, None, "site") for doc_id, text in enumerate(texts)]
    )
    assert cleaned_texts(docs_df) == dict(enumerate(bodies + texts[3:]))


def test_drops_template_even_when_it_is_the_entire_page(spark):
    bodies = [f"own {i}" for i in range(50)]
    texts = [f"A long menu\n{line}\nA long footer" for line in bodies] + [
        "A long menu\nA long footer"
    ] * 200
    docs_df = documents(
        spark, [(doc_id, text, None, "site") for doc_id, text in enumerate(texts)]
    )
    assert cleaned_texts(docs_df) == dict(enumerate(bodies + [""] * 200))


@pytest.mark.parametrize(("min_pages", "dropped"), [(2, 1), (3, 0)])
def test_respects_min_pages_threshold(spark, min_pages, dropped):
    docs_df = documents(
        spark, [(doc_id, f"Menu\nown {doc_id}", None, "site") for doc_id in range(2)]
    )
    cleaned_df = drop_boilerplate(
        docs_df, "source", min_pages=min_pages, count_as="n_chars"
    )
    assert (cleaned_df.columns, [row.n_chars for row in cleaned_df.collect()]) == (
        docs_df.columns,
        [dropped] * 2,
    )


def test_counting_only_original_pages_keeps_near_duplicate_bodies_and_drops_menu(spark):
    generator = TextGenerator(2)
    body = [generator.words(60) for _ in range(3)]

    def make_near_duplicate(variant):
        words = [list(line) for line in body]
        words[variant % 3][variant // 3 * 19] = "edited"
        return "\n".join(map(" ".join, words))

    texts = [
        *map(make_near_duplicate, range(12)),
        *(generator.text(20) for _ in range(3)),
        "",
    ]
    docs_df = documents(
        spark,
        [(doc_id, f"Menu\n{text}", None, "site") for doc_id, text in enumerate(texts)],
    )
    cleaned_df = drop_boilerplate(
        docs_df, "source", counted=filter_original_pages(docs_df, "source")
    )
    assert dict(cleaned_df.select("doc_id", "text").collect()) == dict(enumerate(texts))


def test_random_sites_match_python_and_sql_references(spark):
    generator = TextGenerator(1)
    line_pool = ["", " ", *generator.words(60)]
    sources = ["big"] * 8 + ["small", "tiny", None]

    def generate_text():
        return "\n".join(
            generator.choices(
                line_pool,
                [1 / (rank + 1) for rank in range(len(line_pool))],
                k=generator.randrange(15),
            )
        )

    docs_df = documents(
        spark,
        [
            (
                doc_id,
                generate_text() if doc_id % 20 else None,
                None,
                generator.choice(sources),
            )
            for doc_id in range(200)
        ],
    )
    cleaned_df = drop_boilerplate(
        docs_df.select("doc_id", "source", "text"), "source", count_as="lines_dropped"
    )
    assert dict(cleaned_df.select("doc_id", "text").collect()) == dict(
        reference_drop_boilerplate(docs_df.collect())
    )
    assert to_multiset(cleaned_df.collect()) == to_multiset(
        run_duckdb_sql(queries.TEXTS_WITHOUT_BOILERPLATE_SQL, documents=docs_df)
    )


def test_handles_very_long_pages_and_empty_input(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(30_000))
    docs_df = documents(
        spark,
        [(doc_id, f"{boilerplate}\nown {doc_id}", None, "site") for doc_id in range(3)],
    )
    assert cleaned_texts(docs_df) == {0: "own 0", 1: "own 1", 2: "own 2"}
    assert drop_boilerplate(documents(spark, []), "source").collect() == []


def test_sample_documents_match_reference_sql(spark, sample_dir):
    actual = queries.texts_without_boilerplate(spark, sample_dir).collect()
    docs_df = queries.read_table(spark, sample_dir, "documents")
    assert to_multiset(actual) == to_multiset(
        run_duckdb_sql(queries.TEXTS_WITHOUT_BOILERPLATE_SQL, documents=docs_df)
    )
    assert any(row.lines_dropped for row in actual)
