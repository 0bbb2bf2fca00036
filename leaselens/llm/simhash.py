"""Near-duplicate detection by SimHash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lower,
    lpad,
    min_by,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from leaselens.distributed.components import connected_components
from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import scratch_table
from leaselens.functions.columns import ColumnOrName
from leaselens.llm.columns import text_bytes
from leaselens.llm.memory import use_small_batches
from leaselens.llm.pivots import find_spanning_edges

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text. A bit is set if over half of the shingles' XXH64 hashes set it.

    Text is split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text yields zero.
    """

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprint_udf(text_bytes(text))


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest id in the
    component) for each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``; empty and
    null texts are not special-cased. Duplicate rows get identical results. A row with a null id adds no
    edges, and is assigned a component only if it shares its fingerprint with a row that has an id. Empty
    input produces empty output, and extra columns are ignored regardless of name.

    Fingerprints are deduplicated before the search, so large groups of copies add no search cost.
    """
    use_small_batches(documents.sparkSession)
    fingerprints = scratch_table(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    nodes = scratch_table(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(find_spanning_edges(nodes.dropna(), max_distance))
    return lookup_join(
        lookup_join(fingerprints, nodes, "fingerprint"), components, "node", "left"
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        coalesce("component", "node").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each ``find_near_duplicates`` component.

    Rows that share an id are treated as one document, represented by the row whose JSON serialization
    sorts first. Rows with a null id are dropped.

    Only dropped or duplicated ids are joined back, which avoids shuffling the text as long as Spark can
    broadcast those ids.
    """
    valid_docs = documents.filter(isnotnull("doc_id"))
    by_id = find_near_duplicates(valid_docs, shingle_words, max_distance).groupBy(
        "doc_id"
    )
    id_stats = by_id.agg(
        bool_or(col("doc_id") == col("component_id")).alias("stays"),
        count("*").alias("copies"),
    )
    affected_ids = scratch_table(
        id_stats.filter("NOT stays OR copies > 1").drop("copies")
    )

    join_condition = valid_docs["doc_id"] == affected_ids["doc_id"]
    duplicate_rows = valid_docs.join(
        affected_ids.filter("stays"), join_condition, "left_semi"
    ).select(struct("*").alias("row"))
    deduplicated = duplicate_rows.groupBy("row.doc_id").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return valid_docs.join(affected_ids, join_condition, "left_anti").union(
        deduplicated.select("row.*")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )
