"""Train a toxicity classifier on labelled documents and use it to score a corpus."""

from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringledger.llm.batches import limit_arrow_batch_size
from ringledger.llm.columns import sanitized_text
from ringledger.llm.subword_model import SubwordModel, TrainingConfig, fit

TOXICITY_THRESHOLD = 0.7
DOCS_PER_CLASS = 3_000
BYTES_PER_CLASS = 12 * 2**20


def held_out() -> Column:
    """Return a predicate that holds out a third of the documents for evaluation, by ``doc_id`` hash."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = DOCS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Fit a model on a bounded sample of the documents in ``labels (doc_id, toxic)``.

    Up to ``docs_per_class`` documents per class are sampled by id hash, so runs are reproducible.
    If their full texts exceed ``bytes_per_class``, the longest are dropped. Texts are deduplicated.
    Labels other than 0 and 1 are ignored, and a text with both labels is treated as toxic. Unless
    both classes have examples, the model classifies nothing as toxic.
    """
    matched_labels = labels.select("doc_id", F.col("toxic").cast("int")).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    shuffled = matched_labels.distinct().orderBy(
        F.xxhash64("doc_id", F.lit(config.seed))
    )
    clean, toxic = (
        shuffled.filter(F.col("toxic") == label).limit(docs_per_class)
        for label in (0, 1)
    )
    text_bytes = F.octet_length("text")
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .groupBy(sanitized_text().alias("text"))
        .agg(F.max("toxic").alias("toxic"))
        .withColumn(
            "so_far",
            F.sum(text_bytes).over(
                Window.partitionBy("toxic").orderBy(text_bytes, "text")
            ),
        )
        .filter(F.col("so_far") <= bytes_per_class)
        .toArrow()
        .sort_by("text")
    )
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config)


def save_model(spark: SparkSession, model: SubwordModel, path: str) -> None:
    """Write a model to a new Parquet directory so later runs can score without retraining."""
    arrays = {
        field.name: [getattr(model, field.name).ravel()] for field in fields(model)
    }
    spark.createDataFrame(pa.table(arrays)).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> SubwordModel:
    buckets, embeddings, weights, bias = map(np.array, spark.read.parquet(path).first())
    weights = weights.reshape(-1, len(bias))
    return SubwordModel(
        buckets.astype(int), embeddings.reshape(-1, len(weights)), weights, bias
    )


def score_documents(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each input row, without a shuffle.

    The score is the maximum over all passages and depends only on the text, so identical texts get
    identical scores. Null or empty text scores the same as text with no informative words. Empty
    input produces empty output.
    """
    return docs.select("doc_id", _score(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: SubwordModel) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    return F.arrow_udf(lambda texts: pa.array(model.score(texts)), "double")(
        sanitized_text()
    )
