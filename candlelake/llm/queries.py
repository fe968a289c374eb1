"""Predefined corpus queries over a folder containing the tables below as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    lit,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from candlelake.functions.evaluation import projection_barrier
from candlelake.llm import whitening
from candlelake.llm.byte_repeats import remove_byte_repeats
from candlelake.llm.domains import DomainClassifier, fit_domain_classifier
from candlelake.llm.lexicon import Lexicon
from candlelake.llm.main_text import extract_main_text
from candlelake.llm.mixing import fit_document_rates
from candlelake.llm.multiprobe import approximate_neighbours
from candlelake.llm.near_duplicates import near_duplicate_components
from candlelake.llm.packing import pack_documents
from candlelake.llm.passages import remove_repeated_passages
from candlelake.llm.pivot_search import exact_top_k
from candlelake.llm.sharding import write_shards
from candlelake.llm.token_counts import TokenRollup
from candlelake.llm.tokens import load_tokenizer
from candlelake.llm.toxicity import learn_lexicon, score_toxicity
from candlelake.llm.vectors import filter_valid_vectors
from candlelake.workspace import create_scratch_folder

TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}

# Hold out 20% of the labels from training for model evaluation.
HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 5 = 0"

# Tokenizer vocabularies for which token totals are tracked.
VOCABULARIES = ("byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken")

# Target token shares: high-quality text per language, and low-quality text across all languages.
LOW_QUALITY = "low_quality"
DOMAIN_TARGETS = {"en": 0.42, "de": 0.2, "fr": 0.2, "es": 0.13, LOW_QUALITY: 0.05}

# Brute-force (all-pairs) DuckDB equivalents of two of the queries, for small tables.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), members AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), paths AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT paths.doc_id, other_id FROM paths JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN paths USING (doc_id) GROUP BY doc_id, n_shingles
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), scores AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_inner_product(q.vector, r.vector)::BIGINT AS score
    FROM vectors q JOIN vectors r ON q.vec_id != r.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table, selecting only the columns these queries use."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet").select(
        *TABLES[table_name]
    )


def train_toxicity_lexicon(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """Train a toxicity lexicon on the labels outside the holdout set."""
    return learn_lexicon(documents, labels.filter(f"NOT {HOLDOUT_CONDITION}"))


def train_domain_classifier(
    documents: DataFrame, labels: DataFrame
) -> DomainClassifier:
    """Train a classifier for the ``DOMAIN_TARGETS`` domains, excluding the holdout set."""
    train_labels = labels.filter(f"NOT {HOLDOUT_CONDITION}").select("doc_id", "quality")
    domain_labels = train_labels.join(
        documents.select("doc_id", "lang"), "doc_id"
    ).selectExpr(
        "doc_id",
        f"CASE quality WHEN 1 THEN lang WHEN 0 THEN '{LOW_QUALITY}' END AS domain",
    )
    return fit_domain_classifier(documents, domain_labels)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of five-word shingles."""
    return near_duplicate_components(read_table(spark, folder, "documents"), percent=85)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def feed_totals(feed: DataFrame) -> DataFrame:
    """Apply a change feed; return document and token totals by source, language and tokenizer."""
    rollup = TokenRollup(
        feed.sparkSession, create_scratch_folder(feed.sparkSession, "token-rollup")
    )
    rollup.apply_feed(feed, [load_tokenizer(name) for name in VOCABULARIES])
    return rollup.totals()


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-document sampling rates that meet the target weights at the same corpus size."""
    documents = read_table(spark, folder, "documents")
    classifier = train_domain_classifier(documents, read_table(spark, folder, "labels"))
    return fit_document_rates(
        documents, classifier, DOMAIN_TARGETS, tokenizer=load_tokenizer()
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    documents = read_table(spark, folder, "documents")
    lexicon = train_toxicity_lexicon(documents, read_table(spark, folder, "labels"))
    return score_toxicity(documents, lexicon).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return pack_documents(read_table(spark, folder, "documents"), load_tokenizer())


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 5 matches for every 50th embedding, with components quantized to 1/256."""
    quantized_df = filter_valid_vectors(
        read_table(spark, folder, "embeddings")
    ).selectExpr("vec_id", "transform(vector, x -> floor(256 * x)) AS embedding")
    top_k_df = exact_top_k(quantized_df.filter("vec_id % 50 = 0"), quantized_df, k=5)
    return top_k_df.withColumn("score", col("score").try_cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as 16 shuffled shards and return each document's shard and slot."""
    output_path = f"{create_scratch_folder(spark, 'shards')}/documents"
    return write_shards(
        read_table(spark, folder, "documents"), output_path, shards=16
    ).selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) + 1 AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th embedding using LSH."""
    embeddings = read_table(spark, folder, "embeddings")
    return approximate_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings, k=20
    )


def byte_repeat_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes; return removal stats and a digest of the rest."""
    return remove_byte_repeats(
        read_table(spark, folder, "documents"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (bytes, span) -> bytes + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 16 whitened components of each embedding, fitted on deduplicated vectors.

    Values are quantized to 1/64 and offset by one million, so the covariance is only accurate if
    they are centred before multiplying. ``deviation`` is the exact squared distance from the mean
    times ``n`` squared, or null if it overflows a long.
    """
    quantized = expr(
        "transform(embedding, c -> try_add(floor(64 * double(c)), 1000000))"
    )
    quantized_df = (
        read_table(spark, folder, "embeddings")
        .filter("forall(embedding, c -> abs(c) < double('inf'))")
        .select("vec_id", projection_barrier(quantized.alias("embedding")))
    )
    distinct_df = whitening.deduplicate_vectors(quantized_df)
    model = whitening.fit_whitening(distinct_df, components=16, count_copies=False)
    whitened_df = whitening.whiten_distinct(distinct_df, model)

    n = lit(model.moments.weight).cast("long")
    sums_sql = ", ".join(map(str, model.moments.sums))
    scaled_diffs = zip_with(
        "embedding",
        expr(f"try_cast(array({sums_sql}) AS array<long>)"),
        lambda x, total: try_subtract(try_multiply(n, coalesce(x, lit(0))), total),
    )
    squared_diffs = transform(scaled_diffs, lambda diff: try_multiply(diff, diff))
    deviation = aggregate(squared_diffs, expr("0L"), try_add)
    explained_variance = lit(model.explained.tolist()).cast("array<double>")
    return (
        whitening.join_whitened(
            quantized_df.withColumn("deviation", deviation), whitened_df
        )
        .selectExpr("vec_id", "deviation", "posexplode(whitened) AS (axis, whitened)")
        .select(
            "vec_id",
            expr("axis + 1 AS component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(explained_variance, "axis").alias("explained"),
            lit(whitening.identity_error(whitened_df, count_copies=False)).alias(
                "identity_error"
            ),
        )
    )
