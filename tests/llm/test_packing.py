"""Tests that sequence packing matches a token-by-token deficit round-robin over the reference tokenizer's output."""

import os
from collections import Counter, defaultdict, deque
from fractions import Fraction
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leaselens.llm import packing, queries
from leaselens.llm.mixture import Queues, build_schedule
from leaselens.llm.packing import assemble_sequences, pack_documents
from leaselens.llm.tokens import WordEncoder, read_tokenizer
from tests.llm.corpus import (
    TextGenerator,
    documents,
    fail_first_task_attempt,
    with_extra_columns,
)

TEXT_FRAGMENTS = [
    "the",
    "Über",
    "é",
    "'s",
    "'",
    "re",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    ".",
    "12",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
]
TEXT_FRAGMENTS += ["\u3000", "世", "😀", "\0", "×", "—", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(read_tokenizer())


def to_token_stream(pieces, window):
    """Return (doc_id, position in document, token ID) for each token in sequence order, asserting there are no gaps."""
    stream = []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.sequence_id * window + piece.offset == len(stream)
        assert 0 < piece.length == len(piece.ids) // 4 <= window - piece.offset
        stream += [
            (piece.doc_id, *token)
            for token in enumerate(
                np.frombuffer(piece.ids, "<u4").tolist(), piece.start
            )
        ]
    return stream


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array([text.encode() for text in texts]))
    assert [
        token_ids.tolist()
        for token_ids in np.split(encoded.values, encoded.bounds[1:-1])
    ] == list(map(ids_of, texts))


def test_rejects_context_dependent_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.mark.parametrize("partitions", [1, 5])
def test_deficits_carry_across_windows_and_partitions(spark, ids_of, partitions):
    generator = TextGenerator(1)
    weights = {"a": 9, "b": 5, "c": 2}
    window = 20
    rows = [
        (doc_id, generator.text(generator.randrange(25)), None, generator.choice("abc"))
        for doc_id in range(90)
    ]
    queues = defaultdict(deque)
    deficits = Counter()
    expected = []
    for doc_id, text, _, source in rows:
        queues[source].extend(
            (doc_id, *token) for token in enumerate([*ids_of(text), 0])
        )
    all_tokens = sorted(token for queue in queues.values() for token in queue)
    while all(queues.values()):
        for source, weight in weights.items():
            deficits[source] += Fraction(window * weight, 16)
            while deficits[source] >= 1 and queues[source]:
                expected.append(queues[source].popleft())
                deficits[source] -= 1

    sorted_df = (
        documents(spark, rows)
        .repartitionByRange(partitions, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    stream = to_token_stream(
        pack_documents(sorted_df, window=window, weights=weights).collect(), window
    )
    assert len(expected) > 50 * window
    assert stream[: len(expected)] == expected
    assert sorted(stream) == all_tokens


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.floats(0.01, 10)), min_size=1, max_size=6
    ),
    st.integers(1, 40),
)
def test_schedule_emits_each_token_once_and_fills_rounds(queues, window):
    totals, weights = map(np.array, zip(*queues))
    schedule = build_schedule(totals, weights, window)
    non_empty = np.flatnonzero(totals)
    turns = schedule.cut(
        Queues(non_empty, totals[non_empty], weights[non_empty] % 1),
        0 * non_empty,
        totals[non_empty],
    )
    emitted = [
        (non_empty[run], start + offset)
        for run, _, start, size in zip(*turns)
        for offset in range(size)
    ]
    assert emitted == [
        (queue, token) for queue, total in enumerate(totals) for token in range(total)
    ]
    assert schedule.firsts[-1] <= totals.sum() / window + 2 * len(totals)


def test_schedule_is_exact_for_trillions_of_tokens():
    totals = np.array([10**13, 2 * 10**13 + 7, 12_345])
    schedule = build_schedule(totals.sum(keepdims=True), np.ones(1), 1024)
    queues = Queues(0 * totals, totals, np.zeros(3))
    turns = schedule.cut(queues, totals - 5000, np.full(3, 5000))
    assert np.bincount(turns.run, turns.size).tolist() == [5000] * 3
    assert (turns.period.max(), set(turns.size[turns.run == 0][1:-1])) == (
        totals.sum() // 1024,
        {341, 342},
    )


def test_packs_edge_case_rows_and_many_sources_with_task_retries(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, "long text " * 30_000, None, "big"),
    ]
    rows += [(doc_id, "a b c", None, f"source {doc_id}") for doc_id in range(10, 30)]
    docs_df = fail_first_task_attempt(
        with_extra_columns(documents(spark, rows), "queue", "ids", "start")
    )
    stream = to_token_stream(pack_documents(docs_df).collect(), 1024)
    assert Counter(stream) == Counter(
        (row[0], *token) for row in rows for token in enumerate([*ids_of(row[1]), 0])
    )
    assert pack_documents(documents(spark, [])).collect() == []


def reference_deficit_round_robin(queues, window):
    total = sum(map(len, queues.values()))
    quanta = {
        source: Fraction(window * len(queues[source]), total)
        for source in sorted(queues)
    }
    deficits = {
        source: Fraction(crc32(source.encode()), 2**32) * (quanta[source] < 1)
        for source in queues
    }
    while any(queues.values()):
        for source, quantum in quanta.items():
            deficits[source] += quantum
            while deficits[source] >= 1 and queues[source]:
                deficits[source] -= 1
                yield queues[source].popleft()


@pytest.mark.parametrize(("sources", "words"), [(200, 30), (5000, 1)])
def test_tracks_deficit_per_source_with_many_sources(
    spark, scattered, ids_of, monkeypatch, sources, words
):
    generator = TextGenerator(2)
    queues = defaultdict(deque)
    rows = [
        (doc_id, generator.text(words), None, f"source {doc_id % sources}")
        for doc_id in range(2 * sources)
    ]
    rows += [
        (-1, generator.text(6000), None, "a third"),
        (-2, generator.text(words), None, None),
    ]
    for doc_id, text, _, source in rows:
        queues[source or ""].extend(
            (doc_id, *token) for token in enumerate([*ids_of(text), 0])
        )
    monkeypatch.setattr(packing, "_BLOCK_TOKENS", 5000)
    sorted_df = (
        documents(spark, rows)
        .repartitionByRange(3, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    stream = to_token_stream(pack_documents(sorted_df).collect(), 1024)

    assert stream == list(reference_deficit_round_robin(queues, 1024))
    is_large_source = np.array([doc_id == -1 for doc_id, *_ in stream])
    assert (
        np.abs(
            is_large_source[: len(stream) // 1024 * 1024].reshape(-1, 1024).mean(axis=1)
            - is_large_source.mean()
        ).max()
        < 0.1
    )


@pytest.mark.parametrize(("words", "padding"), [(10, 5), (11, 0)])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, ids_of, words, padding
):
    pieces_df = pack_documents(
        documents(spark, [(1, " the" * words)]), window=8, end_id=70_000
    )
    sequences = sorted(assemble_sequences(pieces_df, window=8, pad_id=9).collect())
    token_ids = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), "<u4"
    ).tolist()
    assert token_ids == [*ids_of(" the" * words), 70_000, *[9] * padding]


def test_sample_windows_match_corpus_source_mixture(spark, sample_dir, ids_of):
    token_ids_by_doc = {
        row.doc_id: [*ids_of(row.text), 0]
        for row in queries.read_table(spark, sample_dir, "documents").collect()
    }
    window_counts = defaultdict(Counter)
    corpus_counts = Counter()
    for piece in queries.packed_pieces(spark, sample_dir).collect():
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            crc32(np.array(token_ids[piece.start :][: piece.length], "<u4")),
        )
        window_counts[piece.sequence_id][piece.source] += piece.length
        corpus_counts[piece.source] += piece.length

    assert corpus_counts.total() == sum(map(len, token_ids_by_doc.values()))
    for sequence_id in range(len(window_counts) - 1):
        assert window_counts[sequence_id].total() == 1024
        assert all(
            abs(
                window_counts[sequence_id][source]
                - 1024 * count / corpus_counts.total()
            )
            < len(corpus_counts)
            for source, count in corpus_counts.items()
        )
