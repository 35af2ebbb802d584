"""From raw documents to a mixed corpus of token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is materialized as Parquet in the session's shared directory and read back by the next
stage, so losing an executor never recomputes more than one stage.

Every stage processes texts without truncation and returns empty output for empty input. All but
the last pass extra columns through, regardless of their names or null values.
"""

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm import bpe, pii, recipe, simhash, toxicity
from ringledger.llm.offsets import with_positions
from ringledger.session import job_session
from ringledger.sources.storage import Folder
from ringledger.sources.tables import read_table
from ringledger.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Only the text is scored, so duplicate rows are kept or dropped together. Null or empty text
    scores the same as text with no informative words. All documents are kept unless both classes
    have labelled examples.
    """
    return toxicity.drop_toxic(docs, recipe.train_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each near-duplicate cluster.

    Null, empty and blank texts form one cluster. Exact duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``.

    Rows without PII, including null and empty texts, are unchanged. Duplicate rows are preserved.
    """
    return pii.detect_pii(docs).redacted()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each repeated as often as the source mix samples it.

    Null and empty texts are never sampled, and a null source is treated as its own source.
    Duplicate rows are sampled separately, and ties are broken by ``doc_id``.
    """
    return recipe.plan_source_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id, position, token_ids, n_tokens`` and ``decoded_sha256``.

    ``position`` is the row's zero-based index in the training order and distinguishes duplicate
    rows. Null or empty text produces no token ids.
    """
    vocabulary = recipe.load_vocabulary()
    return bpe.encode(with_positions(docs), vocabulary, carry=["position"]).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "decoded_sha256": F.sha2(bpe.decode("token_ids", vocabulary), 256),
        }
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output.

    If ``output`` is set, each stage is checkpointed there as ``<stage>-<attempt>``. Rerunning with
    the same directory skips completed stages. Existing output is never overwritten.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if output is None:
            docs = materialize(stage(spark, docs, sf_dir))
            continue
        output_dir = Folder(spark, output)
        attempt_glob = f"{name}-[0-9]*"
        if not output_dir.finished(attempt_glob):
            path = output_dir / f"{name}-{len(output_dir.names(attempt_glob)) + 1}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(output_dir / output_dir.finished(attempt_glob)[0])
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the stages' results; the same one resumes"
    )
    args = parser.parse_args()
    with job_session("corpus", None, os.environ) as spark:
        run(spark, args.data_dir, args.output)


if __name__ == "__main__":
    main()
