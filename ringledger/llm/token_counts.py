"""Compute exact token counts without materializing token ids.

BPE never merges across pre-tokens, so a text's token count is the sum of frequency times piece
count over its distinct pre-tokens. Each distinct pre-token in the corpus is encoded only once.
"""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ringledger.llm.batches import count_pairs, map_batches
from ringledger.llm.columns import sanitized_text
from ringledger.llm.pretokens import Pretokens
from ringledger.operators.joins import salted_join
from ringledger.workspace import materialize

MAX_COMMON_PRETOKENS = 2**18
MAX_COMMON_PRETOKEN_BYTES = 64
BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level BPE tokenizer defined in the JSON format of the ``tokenizers`` library."""

    definition: str
    special_strings: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> "ByteLevelTokenizer":
        """Load a tokenizer from a local file, rejecting custom pre-tokenization or normalization."""
        spec = json.loads(Path(path).read_bytes())
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or spec["normalizer"]
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("lstrip", "rstrip", "single_word")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        return cls(
            json.dumps(spec | {"truncation": None, "padding": None}),
            tuple(longest_first),
        )

    def split(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
        """Return each pre-token's text index, the pre-tokens, and each text's special token count."""
        if self.special_strings:
            special_pattern = "|".join(map(re.escape, self.special_strings))
            segments = pc.split_pattern_regex(texts, special_pattern)
        else:
            segments = pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
        pretokens = Pretokens(segments.flatten()).pieces()
        text_indices = segments.value_parent_indices().take(
            pretokens.value_parent_indices()
        )
        special_counts = segments.value_lengths().to_numpy() - 1
        return (
            text_indices.to_numpy(),
            pc.dictionary_encode(pretokens.values),
            special_counts,
        )

    def count_pieces(self, pretokens: pa.Array) -> pa.Array:
        encode = self._library.encode
        counts = (
            len(encode(text, add_special_tokens=False))
            for text in pretokens.to_pylist()
        )
        return pa.array(counts, pa.int64())

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)


def count_pretoken_pieces(docs: DataFrame, tokenizer: ByteLevelTokenizer) -> DataFrame:
    """Return each distinct ``pretoken`` with its corpus ``frequency`` and number of ``pieces``."""

    def count_batch_pretokens(batch: pa.RecordBatch) -> list:
        _, pretokens, _ = tokenizer.split(batch["text"])
        return [pretokens.dictionary, np.bincount(pretokens.indices.to_numpy())]

    frequency_schema = "pretoken string, frequency long"
    frequencies = (
        map_batches(
            docs.select(sanitized_text().alias("text")),
            count_batch_pretokens,
            frequency_schema,
        )
        .groupBy("pretoken")
        .agg(F.sum("frequency").alias("frequency"))
    )
    return map_batches(
        frequencies,
        lambda batch: [*batch.columns, tokenizer.count_pieces(batch["pretoken"])],
        f"{frequency_schema}, pieces long",
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    max_common_pretokens: int = MAX_COMMON_PRETOKENS,
) -> DataFrame:
    """Return ``doc_id`` and the full text's ``n_bytes`` and ``n_tokens`` for each input row.

    Frequencies are joined to piece counts in two steps. Up to ``max_common_pretokens`` of the most
    frequent pre-tokens, which would be hot keys, are broadcast and joined map-side. The rest go
    through a shuffle join, so the limit never affects the counts.

    Each special string counts as one token, and null or empty text has zero tokens. Rows with null
    or duplicate ids are preserved. Empty input produces empty output.
    """
    piece_counts = materialize(count_pretoken_pieces(docs, tokenizer))
    common_pretokens = _select_frequent_pretokens(piece_counts, max_common_pretokens)
    # Materialize the row ids before joining on them, so a task retry cannot change them.
    partial_counts = materialize(
        _count_common_tokens(docs, tokenizer, common_pretokens).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_frequencies = partial_counts.select(
        "row", F.explode("rare").alias("pretoken", "times")
    )
    rare_counts = (
        salted_join(rare_frequencies, piece_counts, "pretoken", "row")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("pieces")).alias("rare_tokens"))
    )
    n_tokens = F.col("common_tokens") + F.zeroifnull("rare_tokens")
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _select_frequent_pretokens(piece_counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` frequent short pre-tokens, using a histogram cutoff to avoid a sort."""
    short_pretokens = piece_counts.filter(
        F.octet_length("pretoken") <= MAX_COMMON_PRETOKEN_BYTES
    )
    binned = short_pretokens.withColumn(
        "grade", F.floor(BINS_PER_DOUBLING * F.log2("frequency"))
    )
    histogram = sorted(binned.groupBy("grade").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, running_totals)
        if total <= limit
    ]
    return (
        binned.filter(F.col("grade").isin(top_bins))
        .select("pretoken", "pieces")
        .toArrow()
    )


def _count_common_tokens(
    docs: DataFrame, tokenizer: ByteLevelTokenizer, common_pretokens: pa.Table
) -> DataFrame:
    """Return each text's ``common_tokens`` count and a frequency map of its ``rare`` pre-tokens."""
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        common_pretokens.combine_chunks()
    )

    def count_batch_tokens(batch: pa.RecordBatch) -> list:
        text_indices, pretokens, special_counts = tokenizer.split(batch["text"])
        vocabulary = pretokens.dictionary
        lookup = broadcast_lookup.value
        text_ids, pretoken_ids, frequencies = count_pairs(
            text_indices, pretokens.indices.to_numpy()
        )
        matched_counts = lookup["pieces"].take(
            pc.index_in(vocabulary, lookup["pretoken"])
        )
        piece_counts = matched_counts.fill_null(0).to_numpy()[pretoken_ids]
        token_counts = (
            np.bincount(text_ids, frequencies * piece_counts, len(batch)).astype(
                np.int64
            )
            + special_counts
        )
        is_rare = piece_counts == 0
        offsets = np.searchsorted(text_ids[is_rare], np.arange(len(batch) + 1))
        rare_frequencies = pa.MapArray.from_arrays(
            offsets, vocabulary.take(pretoken_ids[is_rare]), frequencies[is_rare]
        )
        return [
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            token_counts,
            rare_frequencies,
        ]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, n_bytes long, common_tokens long, rare map<string, long>"
    )
    return map_batches(
        docs.select("doc_id", sanitized_text().alias("text")),
        count_batch_tokens,
        schema,
    )
