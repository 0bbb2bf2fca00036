"""Queries that run each operator with its production settings on a directory of ``<table>.parquet`` tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, crc32, lit, posexplode

from leaselens.distributed.scratch import create_scratch_folder
from leaselens.llm.collocations import mine_collocations
from leaselens.llm.columns import in_fold
from leaselens.llm.decontamination import contamination_report, unchecked_items
from leaselens.llm.exact_dedup import find_exact_duplicates
from leaselens.llm.language import identify_language, learn_profiles
from leaselens.llm.line_dedup import drop_boilerplate
from leaselens.llm.packing import pack_documents
from leaselens.llm.simhash import find_near_duplicates
from leaselens.llm.top_k import top_k_search
from leaselens.llm.toxicity import DEFAULT_THRESHOLD, flag_toxic
from leaselens.llm.vectors import is_valid_vector, pad_vector, quantize_vector
from leaselens.llm.warc_reader import read_archives, resolve_revisits
from leaselens.llm.warc_writer import extract_page_id, write_archives
from leaselens.llm.whitening import fit_whitening
from leaselens.sources.tables import table_path

# The pages table has no fetch timestamp, so all WARC records use this fixed date.
CAPTURED_AT = datetime(2024, 1, 31)

# DuckDB reference queries that the tests compare some of the results against.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (SELECT doc_id, source, page, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
          FROM (SELECT doc_id, source, md5(text) AS page, string_split(text, chr(10)) AS parts FROM documents))
), page_lines AS (
    SELECT DISTINCT source, page, bare FROM lines WHERE bare <> ''
), boilerplate AS (
    SELECT source, bare, count(*) AS holders
    FROM page_lines
    JOIN (SELECT source, count(DISTINCT coalesce(text, '')) AS total FROM documents GROUP BY source) USING (source)
    GROUP BY source, bare, total
    HAVING count(*) >= 3 AND count(*) / total > 0.01
), judged AS (
    SELECT doc_id, line, number, holders IS NOT NULL AS goes FROM lines LEFT JOIN boilerplate USING (source, bare)
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text,
           count(*) FILTER (goes) AS lines_dropped
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(lines_dropped, 0)::INTEGER AS lines_dropped
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

COLLOCATIONS_SQL = r"""
WITH folded AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS piece
    FROM folded
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([piece[i : i + size - 1] FOR i IN range(1, len(piece) - size + 2)]) AS words
          FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces))
    GROUP BY ALL
    HAVING f >= 30
), absorbed AS (
    SELECT lang, words
    FROM (SELECT lang, f AS longer, unnest([words[2:], words[:-2], words[3:], words[:-3], words[2:-2]]) AS words
          FROM counts WHERE len(words) > 2)
    JOIN counts USING (lang, words)
    WHERE 100 * longer >= 80 * f
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, first.f AS l, rest.f AS r,
           (2000000::HUGEINT * c.f // (first.f + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts ANTI JOIN absorbed USING (lang, words)) c
    JOIN counts first ON first.lang = c.lang AND first.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(piece))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.vector, c.vector) DESC, c.vec_id)::INTEGER
           AS rank,
       c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", 2, 4)
    prediction = identify_language(
        "text", learn_profiles(documents.filter(~is_held_out))
    )
    predictions = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with a fifth of the documents ``held_out`` from training.

    ``predicted`` uses a fixed threshold of 0.5, while ``flagged`` uses the per-language threshold.
    """
    is_held_out = in_fold("doc_id", 0, 5)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = flag_toxic(read_table(spark, data_dir, "documents"), train_labels)
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "flagged",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy that exact deduplication keeps."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and how many items were too short to check."""
    benchmark = read_table(spark, data_dir, "benchmark")
    report = contamination_report(read_table(spark, data_dir, "documents"), benchmark)
    return report.withColumn(
        "unchecked_items", lit(unchecked_items(benchmark).count()).cast("bigint")
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-site boilerplate lines from each document, using ``source`` as the site."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return drop_boilerplate(documents, host="source", count_as="lines_dropped")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through scratch WARC files and return the record metadata for each page."""
    output_dir = create_scratch_folder(spark)
    written_count = write_archives(
        read_table(spark, data_dir, "pages"), output_dir, CAPTURED_AT
    )
    records = resolve_revisits(read_archives(spark, output_dir))
    if (read_count := records.count()) != written_count:
        raise RuntimeError(
            f"wrote {written_count} records, but read {read_count} back from {output_dir}"
        )
    return records.select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), window=1024, end_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language by association score."""
    return mine_collocations(
        read_table(spark, data_dir, "documents"), top=2000, min_count=30, max_words=4
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by inner product, quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding", 256).alias("vector")
    )
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the embeddings, quantized to steps of 1/64, using the top 16 principal components.

    Returns one row per embedding and component, along with fit quality metrics.
    """
    valid_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding")
    )
    dim = valid_embeddings.agg(F.max(array_size("embedding"))).first()[0] or 0
    vectors = valid_embeddings.select(
        "vec_id",
        quantize_vector(pad_vector("embedding", dim), 64, offset=1_000_000).alias(
            "vector"
        ),
    )
    model = fit_whitening(vectors, components=16)
    projected = vectors.withColumns(
        {
            "deviation": model.centre.deviation("vector"),
            "coordinates": model.whiten("vector"),
        }
    )
    return projected.select(
        "vec_id", "deviation", posexplode("coordinates").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(model.centre.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained.tolist())
        .cast("array<double>")[col("index")]
        .alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )
