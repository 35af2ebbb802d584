"""Shared configuration for the predefined corpus queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from ringledger.llm import mixing, toxicity
from ringledger.llm.bpe import Vocabulary
from ringledger.llm.subword_model import SubwordModel
from ringledger.llm.token_counts import ByteLevelTokenizer
from ringledger.settings import SettingsError
from ringledger.sources.tables import read_table

NUM_SHARDS = 40
# Bytes a shard stores per document in addition to its text.
RECORD_OVERHEAD_BYTES = 16
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
EPOCHS = 2
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the BPE ranks used for encoding. The directory defaults to ``TOKENIZER_DIR``."""
    return Vocabulary.load(_tokenizer_file_path(tokenizer_dir, "byte_bpe_50k.tiktoken"))


def load_tokenizer(tokenizer_dir: str | None = None) -> ByteLevelTokenizer:
    """Load the tokenizer used for token counts. The directory defaults to ``TOKENIZER_DIR``."""
    return ByteLevelTokenizer.load(
        _tokenizer_file_path(tokenizer_dir, "byte_bpe_50k.json")
    )


def train_toxicity_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> SubwordModel:
    """Train a toxicity model on the ``labels`` table in ``data_dir``, excluding held-out rows."""
    labels_df = read_table(spark, data_dir, "labels")
    return toxicity.train(docs_df, labels_df.filter(~toxicity.held_out()))


def plan_source_mix(docs_df: DataFrame) -> mixing.MixPlan:
    return mixing.plan_mix(
        docs_df, mixing.round_robin_weights(SOURCE_WEIGHTS), BUDGET_SHARE, EPOCHS
    )


def _tokenizer_file_path(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SettingsError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)
