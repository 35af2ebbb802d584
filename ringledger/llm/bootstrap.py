"""Bootstrapped extraction: induce lexical patterns from known values to discover new values.

A *pattern* is the one or two words before a value, or the two after it. Patterns and values form
a bipartite graph over which confidence propagates from the seeds, as in Pantel and Pennacchiotti
(2006). A pattern's confidence is the mean confidence of its distinct values, times its *purity*:
the fraction of its phrase's occurrences in the whole corpus that are adjacent to a value. Purity
prevents common words such as "the" from becoming high-confidence patterns. A value's confidence is
the maximum confidence of its patterns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.columns import extract_all_matches, evaluate_once
from ringledger.operators.joins import HotKeys, salted_join
from ringledger.workspace import MaterializedTable, materialize, scratch

CONTEXT_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Maximum number of phrase hashes (8 bytes each) to broadcast for filtering the corpus scan.
BROADCAST_PHRASES = 2_000_000


@dataclass(frozen=True)
class BootstrapThresholds:
    """A pattern must reach ``min_confidence`` and match at least ``min_support`` trusted values."""

    min_confidence: float = 0.4
    min_support: int = 3
    iterations: int = 5


@dataclass(frozen=True)
class BootstrapResult:
    """The ``patterns (side, phrase, confidence, support)`` and ``values (value, confidence)``.

    The values include the seeds, with a confidence of 1.
    """

    patterns: DataFrame
    values: DataFrame


def extract_context_patterns(before: Column, after: Column) -> Column:
    """Return a value's ``(side, phrase)`` patterns, given the text before and after it."""
    left_words = _extract_context_words(before)
    right_words = _extract_context_words(after)

    def build_pattern(side: str, words: Column, start: int, length: int) -> Column:
        phrase = F.array_join(F.slice(words, start, length), " ").alias("phrase")
        return F.when(
            F.size(words) >= length, F.struct(F.lit(side).alias("side"), phrase)
        )

    specs = (
        ("before", left_words, -1, 1),
        ("before", left_words, -2, 2),
        ("after", right_words, 1, 2),
    )
    return F.array_compact(F.array(*(build_pattern(*spec) for spec in specs)))


def bootstrap(
    mentions: DataFrame,
    seeds: DataFrame,
    texts: DataFrame,
    thresholds: BootstrapThresholds = BootstrapThresholds(),
) -> BootstrapResult:
    """Propagate confidence from ``seeds (value)`` over ``mentions (value, patterns)`` in ``texts``.

    Confidence never decreases, so iteration stops early once the total confidence converges.
    """
    if thresholds.iterations < 1:
        raise ValueError("Bootstrapping needs at least one iteration")
    with scratch(mentions.sparkSession) as workspace:
        edges = workspace.keep(
            mentions.select("value", F.explode("patterns").alias("pattern"))
            .groupBy("pattern", "value")
            .agg(F.count("*").alias("mentions"))
        ).rows
        induced_patterns = workspace.keep(
            edges.groupBy("pattern")
            .agg(F.count("*").alias("values"), F.sum("mentions").alias("mentions"))
            .filter(F.col("values") >= thresholds.min_support)
            .withColumn("phrase", F.xxhash64("pattern.phrase"))
        )
        purity = F.least(F.col("mentions") / F.col("uses"), F.lit(1.0))
        candidate_patterns = workspace.keep(
            induced_patterns.rows.join(
                _count_phrase_occurrences(texts, induced_patterns), "phrase"
            )
            .filter(purity >= thresholds.min_confidence)
            .select("pattern", (purity / F.col("values")).alias("share"))
        ).rows
        graph = workspace.keep(
            salted_join(edges.drop("mentions"), candidate_patterns, "pattern", "value")
        ).rows
        hot_keys = {key: HotKeys(graph, key) for key in ("pattern", "value")}

        total_confidence = F.round(F.zeroifnull(F.sum("confidence")), 3)
        seed_values = (
            seeds.select("value").distinct().withColumn("confidence", F.lit(1.0))
        )
        trusted_values = workspace.keep(seed_values, total=total_confidence)
        for _ in range(thresholds.iterations):
            trusted_edges = salted_join(
                graph, trusted_values.rows, "value", "pattern", busy=hot_keys["value"]
            )
            accepted_patterns = workspace.keep(
                _select_confident_patterns(trusted_edges, thresholds)
            ).rows
            candidate_values = salted_join(
                graph, accepted_patterns, "pattern", "value", busy=hot_keys["pattern"]
            )
            previous_values, trusted_values = trusted_values, workspace.keep(
                _merge_by_max_confidence(candidate_values, trusted_values.rows),
                total=total_confidence,
            )
            if trusted_values.figures == previous_values.figures:
                break
        patterns = accepted_patterns.select("pattern.*", "confidence", "support")
        return BootstrapResult(materialize(patterns), materialize(trusted_values.rows))


def _select_confident_patterns(
    trusted_edges: DataFrame, thresholds: BootstrapThresholds
) -> DataFrame:
    confidence = F.round(F.sum(F.col("share") * F.col("confidence")), 9)
    return (
        trusted_edges.groupBy("pattern")
        .agg(confidence.alias("confidence"), F.count("*").alias("support"))
        .filter(F.col("confidence") >= thresholds.min_confidence)
        .filter(F.col("support") >= thresholds.min_support)
    )


def _merge_by_max_confidence(
    candidate_values: DataFrame, trusted_values: DataFrame
) -> DataFrame:
    all_values = trusted_values.union(candidate_values.select(trusted_values.columns))
    return all_values.groupBy("value").agg(F.max("confidence").alias("confidence"))


def _count_phrase_occurrences(
    texts: DataFrame, induced_patterns: MaterializedTable
) -> DataFrame:
    """Count the occurrences (``uses``) of the induced phrases in ``texts``, keyed by phrase hash.

    If there are too many to broadcast, all phrases are counted and the caller's join filters them.
    """

    def build_ngrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        bigrams = F.zip_with(
            words, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
        )
        return F.concat(words, bigrams)

    phrases = texts.select(
        F.explode(
            evaluate_once(_extract_context_words(F.col("text")), build_ngrams)
        ).alias("phrase")
    )
    phrase_hashes = phrases.select(F.xxhash64("phrase").alias("phrase"))
    if induced_patterns.count <= BROADCAST_PHRASES:
        phrase_hashes = phrase_hashes.join(
            F.broadcast(induced_patterns.rows.select("phrase")), "phrase", "semi"
        )
    return phrase_hashes.groupBy("phrase").agg(F.count("*").alias("uses"))


def _extract_context_words(text: Column) -> Column:
    return extract_all_matches(F.lower(text), CONTEXT_WORD_PATTERN)
