"""Maintain the compacted lease archive, which grows with the number of distinct leases rather than polls.

Summing sightings isn't idempotent, so the archive is committed together with a ledger of processed
entries. The ledger is a bitmap with one bit per ``seq`` and one 64-bit word per row. Unlike a high-water
mark on ``seq``, it still allows late-arriving entries to be processed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    expr,
    isnull,
    lit,
)

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.ranges import (
    compute_range_boundaries,
    range_conditions,
    batch_range_filter,
)
from leaselens.distributed.scratch import materialize, scratch_scope, scratch_table
from leaselens.operators.leases import sift_entries
from leaselens.operators.rejects import extract_rejected_rows
from leaselens.operators.sightings import (
    LEASE_KEY_COLUMNS,
    aggregate_sightings,
    leases_to_sightings,
)
from leaselens.sources.quarantine import quarantine
from leaselens.sources.store import Store
from leaselens.streaming.live_table import LiveTable

COMPACT_LEASES = LiveTable("compact_leases", LEASE_KEY_COLUMNS)

_LEDGER_TABLE = "compacted_entries"

# An entry's word index in the ledger, and its bit mask within that word.
_WORD_INDEX_EXPR = "shiftright(seq, 6)"
_BIT_MASK_EXPR = "shiftleft(1L, int(seq & 63))"


def compact_leases(
    archive: Store,
    raw_entries: DataFrame,
    instalments: int = 1,
    stop_after: int | None = None,
) -> int:
    """Merge unprocessed raw entries into ``COMPACT_LEASES``, and return the number of entries processed.

    Entries are batched by consecutive ``seq`` ranges, and each batch is committed with its quarantined rows
    and ledger rows. ``stop_after`` limits the number of batches in this run. Only existing leases that recur
    in a batch are rewritten. Raises RuntimeError, and commits nothing from that batch, unless every entry
    yields exactly one sighting or rejected row; two different entries with the same ``seq`` fail this check.
    """
    COMPACT_LEASES.create(
        archive, leases_to_sightings(sift_entries(raw_entries)).schema
    )
    with scratch_scope(archive.spark):
        pending = materialize(_build_ledger(raw_entries))
        if archive.paths(_LEDGER_TABLE):
            pending = materialize(
                _exclude_processed(pending, _read_processed_bits(archive, pending))
            )
        range_filters = range_conditions(
            "word", compute_range_boundaries(pending, "word", instalments)
        )
        return sum(
            _compact_pending_entries(archive, raw_entries, pending.filter(cond))
            for cond in range_filters[:stop_after]
        )


def _build_ledger(entries: DataFrame) -> DataFrame:
    """Aggregate entries into ledger rows. ``repeats`` flags the words that contain a duplicate ``seq``."""
    bits = bit_or(expr(_BIT_MASK_EXPR))
    has_duplicates = count("*") > bit_count(bits)
    return entries.groupBy(expr(_WORD_INDEX_EXPR).alias("word")).agg(
        bits.alias("bits"), has_duplicates.alias("repeats")
    )


def _read_processed_bits(archive: Store, ledger: DataFrame) -> DataFrame:
    """Return the processed bits, as ``taken``, of each stored word within the range of ``ledger``."""
    in_range = archive.read(_LEDGER_TABLE).filter(batch_range_filter(ledger, "word"))
    return in_range.groupBy("word").agg(bit_or("bits").alias("taken"))


def _exclude_processed(df: DataFrame, processed_bits: DataFrame) -> DataFrame:
    """Clear the already processed ``bits`` of each row's ``word``, and drop the rows with no bits left."""
    remaining = df.join(processed_bits, "word", "left").withColumn(
        "bits", expr("bits & ~nvl(taken, 0)")
    )
    return remaining.filter("bits != 0").drop("taken")


def _compact_pending_entries(
    archive: Store, raw_entries: DataFrame, pending: DataFrame
) -> int:
    with archive.step():
        batch_ledger, entries = pending, raw_entries
        if archive.paths(_LEDGER_TABLE):
            # A concurrent run may have processed some entries since this one started. Unless entries arrive
            # late, almost nothing in their range is already processed, so the exclusion needs no shuffle.
            processed_bits = scratch_table(_read_processed_bits(archive, pending))
            indexed = raw_entries.withColumns(
                {"word": expr(_WORD_INDEX_EXPR), "bits": expr(_BIT_MASK_EXPR)}
            )
            batch_ledger, entries = _exclude_processed(
                pending, processed_bits
            ), _exclude_processed(indexed, processed_bits).drop("word", "bits")
        agg_exprs = (
            F.min("word"),
            F.max("word"),
            F.sum(bit_count("bits")),
            bool_or("repeats"),
        )
        min_word, max_word, entry_count, has_duplicates = batch_ledger.agg(
            *agg_exprs
        ).first()
        if not entry_count:
            return 0
        entries = entries.filter(col("seq").between(64 * min_word, 64 * max_word + 63))
        validated = scratch_table(
            sift_entries(entries.distinct() if has_duplicates else entries)
        )

        rejected = materialize(extract_rejected_rows(validated))
        sightings = leases_to_sightings(validated.filter(isnull("rejected")))
        existing = materialize(_read_matching_leases(archive, sightings))
        merged = materialize(aggregate_sightings(sightings.unionByName(existing)))
        deltas = (
            merged.select("sightings")
            .union(existing.select(-col("sightings")))
            .union(rejected.select(lit(1)))
        )
        if (output_count := deltas.agg(F.sum("sightings")).first()[0]) != entry_count:
            raise RuntimeError(
                f"took {entry_count} entries, but sightings and rejects grew by {output_count}"
            )

        COMPACT_LEASES.upsert(archive, merged)
        quarantine(archive, "raw_leases", rejected)
        archive.log(_LEDGER_TABLE, batch_ledger.drop("repeats"))
    return entry_count


def _read_matching_leases(archive: Store, sightings: DataFrame) -> DataFrame:
    """Return the archived rows whose lease key appears in ``sightings``."""
    keys = sightings.select(*LEASE_KEY_COLUMNS).distinct()
    return COMPACT_LEASES.read(
        archive,
        lambda df: lookup_join(df, keys, keys.columns, "semi", match_nulls=True),
    )
