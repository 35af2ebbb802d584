"""Byte-level BPE: encode text to token ids and decode token ids to bytes.

Long texts are split into overlapping chunks that are pre-tokenized in parallel. A chunk that starts
inside a pre-token has incorrect boundaries at first, but agrees with the previous chunk from their
first shared boundary onward. The text is regrouped at these sync boundaries into segments, which
are also encoded in parallel. A text that fits in one chunk is encoded directly, without a shuffle.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ringledger.llm.batches import map_batches
from ringledger.llm.columns import sanitized_text
from ringledger.llm.pretokens import BOUNDARY_CONTEXT_CHARS, Pretokens

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to token id, which is also the token's merge rank."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a local ``.tiktoken`` file. Executors receive its contents and don't need the file."""
        entries = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts to token ids, running BPE once per distinct pre-token."""
        pretokens = Pretokens(texts).pieces()
        dict_array = pc.dictionary_encode(pretokens.values)
        ids_per_pretoken = map(
            self._merger.encode_ordinary, dict_array.dictionary.to_pylist()
        )
        ids = pa.array(ids_per_pretoken, pa.list_(pa.int32())).take(dict_array.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pretokens.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it is null or contains an unknown id."""
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self._tokens))
        )
        return _concatenate(
            ids, self._tokens.take(pc.if_else(in_range, ids.values, None))
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        """A tiktoken encoding that treats its entire input as a single pre-token."""
        return tiktoken.Encoding(
            "merges", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the ``carry`` columns and ``token_ids``.

    Token ids cover the whole text, exclude special tokens, and do not depend on the chunk or
    overlap size. Null or empty text yields no tokens, rows with a null or duplicate ``doc_id`` are
    preserved, and empty input yields empty output. Row order is not guaranteed.
    """
    if not BOUNDARY_CONTEXT_CHARS < overlap_chars <= chunk_chars:
        raise ValueError(
            f"The overlap must exceed {BOUNDARY_CONTEXT_CHARS} characters and fit in a chunk"
        )
    texts = docs.select(
        F.struct("doc_id", *carry).alias("row"), sanitized_text().alias("text")
    )
    fits_in_chunk = F.length("text") <= chunk_chars

    chunks = _split_overlapping_chunks(
        texts.filter(~fits_in_chunk), chunk_chars, overlap_chars
    )
    segments = _stitch_segments(
        _with_sync_boundaries(chunks, chunk_chars, overlap_chars)
    )
    encoded_long = (
        _encode_text_column(segments, vocabulary)
        .groupBy("document", "copies")
        .agg(F.flatten(_collect_ordered("segment", "token_ids")).alias("token_ids"))
        .select("document.row", "token_ids", F.explode(F.sequence(F.lit(1), "copies")))
    )
    encoded_short = _encode_text_column(texts.filter(fits_in_chunk), vocabulary)
    return encoded_short.union(encoded_long.select(encoded_short.columns)).select(
        "row.*", "token_ids"
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to their concatenated raw bytes, or to null for null or unknown ids.

    The result is binary because a slice of tokens may end inside a multi-byte character.
    """
    return F.arrow_udf(lambda ids: vocabulary.decode(ids), "binary")(token_ids)


def pack_token_ids(token_ids: Column | str) -> Column:
    """Pack token ids as little-endian uint32, the format that training data loaders memory-map."""

    def pack(ids: pa.Array) -> pa.Array:
        uint32_ids = np.asarray(ids.values).astype("<u4")
        return _concatenate(
            ids, pa.array(uint32_ids).view(pa.binary(4)).cast(pa.binary())
        )

    return F.arrow_udf(pack, "binary")(token_ids)


def _split_overlapping_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split each text into chunks that overlap the start of the next, distributed across tasks.

    Duplicate rows are collapsed and counted in ``copies``.
    """
    chunk_pattern = F.lit(
        f"(?s)(?=(.{{1,{chunk_chars + overlap_chars}}}+)).{{1,{chunk_chars}}}+"
    )
    chunks = F.posexplode(F.regexp_extract_all("text", chunk_pattern, 1))
    return (
        texts.select(F.struct("row", F.xxhash64("text")).alias("document"), "text")
        .select("document", chunks.alias("index", "chunk"))
        .groupBy("document", "index", "chunk")
        .agg(F.count("*").alias("copies"))
    )


def _with_sync_boundaries(
    chunks: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Trim each chunk to its non-overlapping text (``own``) and add its sync boundary (``seam``).

    The sync boundary is the first pre-token boundary shared with the previous chunk. It is null
    when a single pre-token spans the whole overlap.
    """
    clean_ends_udf = F.arrow_udf(
        lambda texts: Pretokens(texts).clean_ends(), "array<int>"
    )
    tail_ends = F.filter(
        "ends",
        lambda end: end.between(chunk_chars, F.col("length") - BOUNDARY_CONTEXT_CHARS),
    )
    trimmed_chunks = chunks.withColumns(
        {"ends": clean_ends_udf("chunk"), "length": F.length("chunk")}
    ).select(
        "document",
        "copies",
        "index",
        F.left("chunk", F.lit(chunk_chars)).alias("own"),
        F.array_prepend(F.filter("ends", lambda end: end <= overlap_chars), 0).alias(
            "head"
        ),
        F.transform(tail_ends, lambda end: end - chunk_chars).alias("tail"),
    )
    shared_boundaries = F.array_intersect(
        "head", F.lag("tail").over(_document_window())
    )
    return trimmed_chunks.withColumn(
        "seam", F.when(F.col("index") == 0, 0).otherwise(F.array_min(shared_boundaries))
    )


def _stitch_segments(chunks: DataFrame) -> DataFrame:
    """Assemble the ``text`` between consecutive sync boundaries, repartitioned by ``segment``."""
    split_offset = F.zeroifnull("seam")
    segment = F.col("segment")
    before = F.struct(
        (segment - 1).alias("segment"), F.left("own", split_offset).alias("part")
    )
    after = F.struct(segment, F.substr("own", split_offset + 1).alias("part"))
    return (
        chunks.withColumn("segment", F.count("seam").over(_document_window()))
        .select("document", "copies", "index", F.inline(F.array(before, after)))
        .repartition("document", "segment")
        .groupBy("document", "copies", "segment")
        .agg(F.array_join(_collect_ordered("index", "part"), "").alias("text"))
    )


def _encode_text_column(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    passthrough_schema = df.drop("text").schema
    passthrough_cols = passthrough_schema.names
    return map_batches(
        df,
        lambda batch: [
            *batch.select(passthrough_cols).columns,
            vocabulary.encode(batch["text"]),
        ],
        StructType(
            [*passthrough_schema, StructField("token_ids", ArrayType(IntegerType()))]
        ),
    )


def _document_window() -> WindowSpec:
    return Window.partitionBy("document").orderBy("index")


def _collect_ordered(order_col: str, value_col: str) -> Column:
    """Collect a document's ``value_col`` values into an array sorted by ``order_col``."""
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def _concatenate(lists: pa.ListArray, parts: pa.Array) -> pa.Array:
    """Concatenate the byte strings in ``parts`` that correspond to each list's elements."""
    joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, parts), b"")
    return pc.if_else(lists.is_valid(), joined, None)
