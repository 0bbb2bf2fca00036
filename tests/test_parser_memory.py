"""Tests that the parser's memory usage stays bounded on large feeds. All responses are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from leaselens.distributed.batches import map_texts
from leaselens.jobs import collect
from leaselens.sources import responses
from tests.helpers import AS_OF, populate_registry, table

RESPONSES, PADDING = 120, 100_000


@pytest.fixture
def feed(spark):
    """Return 12 MB of responses in a single partition, in a new session with no batch size configured."""
    entry_template = (
        "<entry><ip>10.0.0.{0}</ip><mac>m{0}</mac>" + " " * PADDING + "</entry>"
    )
    rows = [
        {"doc_id": doc_id, "polled_at": AS_OF, "xml": entry_template.format(doc_id)}
        for doc_id in range(RESPONSES)
    ]
    return table(spark.newSession(), "lease_docs", rows).coalesce(1)


@pytest.fixture
def only_small_batches(monkeypatch):
    """Patch the parser to raise MemoryError on any batch larger than 5 MB."""

    def map_texts_with_size_limit(texts, *args):
        if texts.nbytes > 5 << 20:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return map_texts(texts, *args)

    monkeypatch.setattr(responses, "map_texts", map_texts_with_size_limit)


def test_map_texts_does_not_materialize_entire_batch_as_python_objects():
    texts = pa.array([None, "", *(f"word{i} " * 1000 for i in range(500))])
    pa.array([["warm-up"]])
    tracemalloc.start()
    words = map_texts(
        texts,
        lambda text: None if text is None else text.split(),
        pa.list_(pa.string()),
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert words.to_pylist() == [None, [], *([f"word{i}"] * 1000 for i in range(500))]
    assert peak_bytes < texts.nbytes


def test_responses_are_read_in_small_batches(feed, only_small_batches):
    assert responses.read_leases(feed).count() == RESPONSES


def test_leases_are_collected_in_small_batches(spark, store, feed, only_small_batches):
    collect.collect_leases(populate_registry(store), feed, table(spark, "mac_vendors"))
    assert store.read("devices").count() == RESPONSES


def test_unprocessed_responses_are_collected_in_small_batches(
    spark, store, feed, only_small_batches
):
    vendors = table(spark, "mac_vendors")
    collect.collect_new_responses(
        populate_registry(store), feed.filter("doc_id = 0"), vendors
    )
    collect.collect_new_responses(store, feed, vendors)
    assert store.read("devices").count() == RESPONSES
