"""Predefined queries that run each corpus operator on a full table and report metrics and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm import (
    bpe,
    embedding_dedup,
    pii,
    quality,
    recipe,
    sharding,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)
from ringledger.llm.pii_formats import PII_FORMATS
from ringledger.llm.spans import listed
from ringledger.sources.tables import read_table


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and the decoded bytes."""
    vocabulary = recipe.load_vocabulary()
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.pack_token_ids("token_ids"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out by one shard."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + recipe.RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(records_df, recipe.NUM_SHARDS)
    return sharded_df.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", recipe.NUM_SHARDS + 1)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    return toxicity.score_documents(
        docs_df, recipe.train_toxicity_model(spark, docs_df, data_dir)
    ).select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash fingerprint."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn("fingerprint", simhash.to_hex("fingerprint"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("format_spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    detections = pii.detect_pii(read_table(spark, data_dir, "documents"))
    return detections.spans().select(
        "doc_id",
        *(count_spans(pii_format.kind) for pii_format in PII_FORMATS),
        F.sha2(listed(F.col("format_spans")), 256).alias("base_sha256"),
        listed(F.concat("format_spans", "learned_spans")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and pick one representative per group."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the source mix takes from each document."""
    return recipe.plan_source_mix(
        read_table(spark, data_dir, "documents")
    ).per_document()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    docs_df = read_table(spark, data_dir, "documents")
    counts_df = token_counts.count_tokens(docs_df, recipe.load_tokenizer())
    return counts_df.withColumn("over_limit", F.col("n_tokens") > recipe.CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    pages_df = read_table(spark, data_dir, "pages")
    rules_df = url_filter.create_rules_df(spark, recipe.URL_RULES)
    return url_filter.classify_urls(
        pages_df, url_filter.build_page_lexicon(pages_df), rules_df
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes line-level filtering."""
    return quality.clean_lines(read_table(spark, data_dir, "documents")).drop(
        "clean_text"
    )
