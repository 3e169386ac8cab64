"""Queries that run each operator on a full table in a corpus directory, using production settings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from stagetrace.llm import recipes, toxicity, warc
from stagetrace.llm.decontamination import find_contamination
from stagetrace.llm.language import identify_languages
from stagetrace.llm.mixing import mix_sources, word_count
from stagetrace.llm.simhash import find_near_duplicates
from stagetrace.llm.tables import read_table
from stagetrace.llm.token_counts import BPETokenCounter, count_tokens
from stagetrace.llm.url_filter import apply_url_rules
from stagetrace.llm.vector_search import to_fixed_point, top_inner_products
from stagetrace.storage.scratch import work_folder, checkpoint_to_parquet

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, recipes.train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", recipes.is_toxicity_holdout().alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and flag whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, recipes.train_language_model(docs))
    return predictions.select(
        "doc_id", recipes.is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and report how each payload was stored."""
    archive_dir = work_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir, keep_content=False)
    )
    return warc.resolve_payloads(captures).drop("url")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the URL allow/block rules to each page. Pages that match no rule are allowed."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_array).toDF("host", "path", "verdict")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).drop("url")


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture, with one row per document and epoch. Sampling needs only sizes, not the text."""
    docs = recipes.with_domain(read_table(spark, data_dir, "documents"))
    config = recipes.TRAINING_MIX
    sizes = checkpoint_to_parquet(
        docs.select("doc_id", *config.weights, word_count().alias("n_tokens")),
        "document-sizes",
    )
    return mix_sources(sizes, config, tokens=col("n_tokens"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, with vectors quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", to_fixed_point(col("embedding"), 256)
    )
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), BPETokenCounter.from_file(VOCABULARY)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and hash the matching item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
