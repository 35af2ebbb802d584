"""Segment concatenated names such as ``cheappillsonline`` into words using a unigram model."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.batches import limit_arrow_batch_size
from ringledger.llm.columns import extract_all_matches, sanitized_text
from ringledger.operators.joins import salted_join
from ringledger.workspace import materialize

# A run of letters. Runs longer than the maximum DNS label length are split into several names.
LETTER_RUN_PATTERN = r"\p{L}{1,63}+"
# A word in prose. Parts of URLs and email addresses are excluded, as they are what needs segmenting.
PROSE_WORD_PATTERN = r"(?<![\p{L}./@-])\p{L}++(?![.-]\p{L}|@)"
MAX_WORD_LENGTH = 24
# An out-of-vocabulary word gets a count of 1, multiplied by this for each letter after the first.
LETTER_PROBABILITY = 1 / 26
# Minimum relative frequency for seed words, about that of a familiar but infrequent word.
LISTED_SHARE = 1e-4


@dataclass(frozen=True)
class Lexicon:
    """Corpus word frequencies: ``counts`` with columns ``(word, count)``, and their ``total``."""

    counts: DataFrame
    total: int

    @classmethod
    def of(cls, docs_df: DataFrame, seed_words: Sequence[str] = ()) -> "Lexicon":
        """Build a lexicon from the words in the ``text`` column, always including ``seed_words``."""
        words = F.explode(
            extract_all_matches(F.lower(sanitized_text()), PROSE_WORD_PATTERN)
        ).alias("word")
        corpus_words_df = docs_df.select(words).filter(
            F.length("word") <= MAX_WORD_LENGTH
        )
        seed_words_df = docs_df.sparkSession.range(1).select(
            F.explode(F.lit(list(seed_words)).cast("array<string>"))
        )
        counts_df = materialize(
            corpus_words_df.union(seed_words_df).groupBy("word").count()
        )
        total = counts_df.agg(F.zeroifnull(F.sum("count"))).first()[0] + 1
        min_count = F.when(
            F.col("word").isin(*seed_words), math.ceil(LISTED_SHARE * total)
        )
        return cls(counts_df.withColumn("count", F.greatest("count", min_count)), total)


def extract_letter_runs(text: Column | str) -> Column:
    """Extract the lowercased runs of letters from a text."""
    return extract_all_matches(F.lower(text), LETTER_RUN_PATTERN)


def segment(names_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each distinct ``name`` with its most likely segmentation as ``words``.

    Each name's substrings are joined to the lexicon, so the lexicon is never truncated or
    collected to the driver.
    """

    def segment_batch(names: pa.Array, word_counts: pa.Array) -> pa.Array:
        pairs = zip(names.to_pylist(), word_counts.to_pylist())
        segmentations = (
            viterbi(name, dict(counts or ()), total) for name, counts in pairs
        )
        return pa.array(segmentations, pa.list_(pa.string()))

    limit_arrow_batch_size(names_df.sparkSession)
    total = lexicon.total
    name_length = F.length("name")
    distinct_names_df = materialize(names_df.select("name").distinct())
    max_substring_length = F.least(
        F.lit(MAX_WORD_LENGTH), name_length - F.col("start") + 1
    )
    substrings_df = (
        distinct_names_df.withColumn(
            "start", F.explode(F.sequence(F.lit(1), name_length))
        )
        .withColumn("letters", F.explode(F.sequence(F.lit(1), max_substring_length)))
        .select("name", F.substr("name", "start", "letters").alias("word"))
    )
    known_words_df = (
        salted_join(substrings_df, lexicon.counts, "word", "name")
        .groupBy("name")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("word", "count"))).alias("inside")
        )
    )
    words = F.arrow_udf(segment_batch, "array<string>")("name", "inside")
    return distinct_names_df.join(known_words_df, "name", "left").select(
        "name", words.alias("words")
    )


def viterbi(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the segmentation of ``name`` that maximises the product of word probabilities."""

    def neg_log_prob(word: str) -> float:
        return math.log(total / counts.get(word, LETTER_PROBABILITY ** (len(word) - 1)))

    best_paths = [(0.0, [])]
    for end in range(1, len(name) + 1):
        min_cost, start = min(
            (best_paths[i][0] + neg_log_prob(name[i:end]), i) for i in range(end)
        )
        best_paths.append((min_cost, [*best_paths[start][1], name[start:end]]))
    return best_paths[-1][1]
