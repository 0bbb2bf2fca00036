"""Mine the top collocations per language by Dice score, using best-first branch and bound.

Phrases form a prefix tree in which each child appends one word. A longer phrase occurs at most as
often as its prefix, and its suffix at least as often as the phrase itself. So if a prefix occurs ``a``
times and its first word ``w`` times, the split after that word limits the score of the prefix and all
its descendants to ``SCORE_SCALE * 2a / (w + a)``. This is its *upper bound*.

The *frontier* starts as all frequent bigrams. Each iteration takes a batch of the phrases with the highest
bounds and counts their extensions in one pass over the corpus. This determines which of them are absorbed
by a longer phrase, and adds their children. A language's *cutoff* is the k-th best score among its finalized,
unabsorbed phrases. Nodes with a bound below the cutoff are pruned, and the search ends when the frontier is empty.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    when,
    zeroifnull,
)

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import compute_to_scratch, scratch_table
from leaselens.llm.columns import text_bytes
from leaselens.llm.memory import use_small_batches
from leaselens.llm.phrase_counts import count_extensions, count_unigrams_and_bigrams

# The maximum score, reached when a phrase's parts only ever occur together.
SCORE_SCALE = 1_000_000
UNDETERMINED_LANGUAGE = "und"

# The first iteration expands this many candidates per requested result. The batch size then doubles each iteration,
# so the number of corpus passes is logarithmic in the size of the search. This does not affect the results.
_INITIAL_CANDIDATE_FACTOR = 5

_PHRASES_PER_TASK = 50_000

# Many phrases can tie at the cutoff, so a partial top-k is first taken within this many hash buckets.
_RANKING_BUCKETS = 256

_PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    documents: DataFrame,
    top: int = 2000,
    min_count: int = 30,
    max_words: int = 4,
    absorbing_percent: int = 80,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang``, with ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Each ``text`` is ASCII-lowercased, split into segments at ``.,;:!?`` and line breaks, and tokenized on spaces
    and tabs. A candidate is an n-gram of 2 to ``max_words`` words within a segment that occurs at least
    ``min_count`` times. ``a`` is its count and ``n`` is the language's total word count. Its score is the minimum
    Dice coefficient over all two-way splits, in millionths and rounded down. ``l`` and ``r`` are the counts of the
    left and right parts at that split (the first one, on ties). A candidate is absorbed, and dropped, if a longer
    candidate that contains it occurs at least ``absorbing_percent`` percent as often. Score ties are broken by
    ``a`` descending, then by the phrase's UTF-8 bytes.

    All counts and arithmetic are exact. Null text is treated as empty and a null language as ``und``. Rows are
    not deduplicated, and texts are never truncated. Invalid UTF-8 is replaced with U+FFFD. A language with
    fewer than ``top`` candidates has fewer rows, and empty input gives empty output. Other columns are ignored,
    regardless of their names.
    """
    if min(top, min_count, max_words - 1, absorbing_percent) < 1:
        raise ValueError(
            "top, min_count and absorbing_percent must be positive, and max_words at least 2"
        )
    use_small_batches(documents.sparkSession)
    lang = make_valid_utf8(coalesce("lang", lit(UNDETERMINED_LANGUAGE)))
    texts_df = documents.select(
        text_bytes(lang).alias("lang"),
        text_bytes(make_valid_utf8("text")).alias("text"),
    )

    def search() -> DataFrame:
        base_counts_df = count_unigrams_and_bigrams(texts_df, min_count)
        n_partitions = ceil(base_counts_df.count() / _PHRASES_PER_TASK) or 1

        def materialize(df: DataFrame) -> DataFrame:
            return scratch_table(df.coalesce(n_partitions))

        nodes_df = materialize(
            _score_phrases(
                base_counts_df.filter("words = 2"), base_counts_df, max_words
            )
        )
        long_counts_df = base_counts_df.limit(0)
        width = top
        while batch_size := (
            batch_df := materialize(
                _top_k_with_ties(
                    nodes_df.filter("is_open"),
                    "bound",
                    _INITIAL_CANDIDATE_FACTOR * width,
                )
            )
        ).count():
            extensions_df = count_extensions(
                texts_df, batch_df, 4 * batch_size, min_count
            )
            long_counts_df = materialize(long_counts_df.union(extensions_df).distinct())
            child_counts_df = lookup_join(
                extensions_df.withColumn("prefix", _without_last_word()),
                _as_prefix(batch_df),
                ["lang", "prefix"],
            )
            children_df = _score_phrases(
                child_counts_df.drop("prefix"),
                base_counts_df.union(long_counts_df),
                max_words,
            )
            finalized_df = _drop_absorbed_phrases(
                batch_df, extensions_df, absorbing_percent
            ).withColumn("is_open", lit(False))
            updated_df = materialize(
                nodes_df.join(batch_df, _PHRASE_KEY, "left_anti")
                .unionByName(finalized_df)
                .unionByName(children_df)
            )
            nodes_df = materialize(_prune_by_upper_bound(updated_df, top))
            width = 2 * width
        return _rank_phrases(
            nodes_df,
            base_counts_df.filter("words = 0").selectExpr("lang", "count AS n"),
            top,
        ).coalesce(n_partitions)

    return compute_to_scratch(documents.sparkSession, search)


def dice_score(joint: str, left: str, right: str) -> Column:
    """Compute ``floor(SCORE_SCALE * 2 * joint / (left + right))`` from three count columns, exactly and without overflow."""
    return expr(
        f"{2 * SCORE_SCALE} * {joint}::DECIMAL(20) DIV ({left}::DECIMAL(20) + {right})"
    )


def _score_phrases(
    phrases_df: DataFrame, counts_df: DataFrame, max_words: int
) -> DataFrame:
    """Compute each phrase's ``score`` and upper ``bound``. ``is_open`` marks those that a longer phrase may still absorb."""
    splits_df = phrases_df.withColumnRenamed("count", "a").withColumn(
        "cut", explode(expr("sequence(1, words - 1)"))
    )
    for count_col, index_expr in (("l", "cut"), ("r", "cut - words")):
        parts_df = splits_df.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {index_expr})")
        )
        splits_df = lookup_join(
            parts_df,
            counts_df.selectExpr("lang", "phrase AS part", f"count AS {count_col}"),
            ["lang", "part"],
        )
    min_split = F.min(
        struct(dice_score("a", "l", "r").alias("score"), "cut", "l", "r")
    ).alias("worst")
    scored_df = splits_df.groupBy(*_PHRASE_KEY, "words", "a").agg(
        min_split, F.min(dice_score("a", "l", "a")).alias("bound")
    )
    return scored_df.select(
        "*", "worst.*", (col("words") < max_words).alias("is_open")
    ).drop("worst", "cut")


def _without_last_word() -> Column:
    return expr("substring_index(phrase, ' ', words - 1)")


def _as_prefix(nodes_df: DataFrame) -> DataFrame:
    return nodes_df.selectExpr("lang", "phrase AS prefix")


def _drop_absorbed_phrases(
    batch_df: DataFrame, extensions_df: DataFrame, percent: int
) -> DataFrame:
    """Drop the phrases that have an extension occurring at least ``percent`` percent as often.

    Checking one-word extensions is enough: any longer absorbing phrase contains one that is at least as frequent.
    """
    subphrase = explode(
        array(_without_last_word(), expr("substring_index(phrase, ' ', 1 - words)"))
    )
    max_counts_df = (
        extensions_df.select("lang", subphrase.alias("phrase"), "count")
        .groupBy(*_PHRASE_KEY)
        .agg(F.max("count").alias("f"))
    )
    joined_df = batch_df.join(max_counts_df, _PHRASE_KEY, "left")
    return joined_df.filter(
        f"f IS NULL OR 100 * f::DECIMAL(20) < {percent} * a::DECIMAL(20)"
    ).drop("f")


def _top_k_cutoffs(nodes_df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Return the k-th largest value, as ``bar``, for each language with at least ``k`` rows.

    The window runs over a histogram, so it processes only one row per distinct value.
    """
    histogram_df = nodes_df.groupBy("lang", value_col).count()
    cumulative_df = histogram_df.withColumn(
        "filled",
        F.sum("count").over(Window.partitionBy("lang").orderBy(desc(value_col))),
    )
    return (
        cumulative_df.filter(col("filled") >= k)
        .groupBy("lang")
        .agg(F.max(value_col).alias("bar"))
    )


def _top_k_with_ties(nodes_df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Return the top ``k`` nodes per language by ``value_col``, including ties at the cutoff."""
    return _filter_by_cutoff(
        nodes_df, col(value_col), _top_k_cutoffs(nodes_df, value_col, k)
    )


def _prune_by_upper_bound(nodes_df: DataFrame, top: int) -> DataFrame:
    upper_bound = when(col("is_open"), col("bound")).otherwise(col("score"))
    return _filter_by_cutoff(
        nodes_df,
        upper_bound,
        _top_k_cutoffs(nodes_df.filter("NOT is_open"), "score", top),
    )


def _filter_by_cutoff(
    nodes_df: DataFrame, value: Column, cutoffs_df: DataFrame
) -> DataFrame:
    return (
        lookup_join(nodes_df, cutoffs_df, "lang", "left")
        .filter(value >= zeroifnull("bar"))
        .drop("bar")
    )


def _rank_phrases(phrases_df: DataFrame, totals_df: DataFrame, top: int) -> DataFrame:
    ranked_df = phrases_df
    for partition_cols in (
        ["lang", pmod(F.hash("phrase"), lit(_RANKING_BUCKETS))],
        ["lang"],
    ):
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(
                desc("score"), desc("a"), "phrase"
            )
        )
        ranked_df = ranked_df.withColumn("rank", rank.cast("long")).filter(
            col("rank") <= top
        )
    return ranked_df.join(totals_df, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
