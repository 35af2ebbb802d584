"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated once per epoch. A document's virtual finish
time is the source's cumulative word count, including that document, divided by the source's
target. Sorting by finish time interleaves the queues so that any contiguous range of the mix has
the target proportions. The mix is truncated at the word budget. Planning shuffles only document
sizes, never the text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.columns import (
    WORD_PATTERN,
    count_matches,
    document_key,
    join_source_rows,
    sanitized_text,
)
from ringledger.llm.offsets import (
    hash_to_unit_interval,
    with_offsets,
    with_sorted_offsets,
)
from ringledger.operators.joins import salted_join
from ringledger.workspace import materialize

# Decimal sums are order-independent, so targets are deterministic across reruns.
WEIGHT_TYPE = "decimal(38, 18)"


def weights_by_name(weights: Mapping[str, float], others: float = 0) -> Column:
    """Look up each source's weight, defaulting to ``others`` for unlisted and null sources."""
    entries = (
        F.lit(item)
        for name, weight in weights.items()
        for item in (name, float(weight))
    )
    weight_map = F.create_map(*entries).cast("map<string, double>")
    return F.coalesce(weight_map[F.col("source")], F.lit(float(others)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_rank") % len(weights)
    ]


@dataclass(frozen=True)
class MixPlan:
    """A sampling and ordering plan for ``docs``.

    ``targets`` has one row per source. ``schedule`` has one row per document occurrence, with its
    ``epoch``, virtual ``finish`` time and contiguous, zero-based ``position`` in the mix.
    """

    docs: DataFrame
    sized: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def per_document(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` for each input row."""
        sampled_words = self.schedule.groupBy("row").agg(F.sum("size").alias("taken"))
        joined_df = salted_join(self.sized, self.targets, "queue", "row").join(
            sampled_words, "row", "left"
        )
        return joined_df.withColumn("taken", F.zeroifnull("taken")).select(
            "document.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the input rows in mix order, repeated once per scheduled occurrence."""
        mixed_df = join_source_rows(
            self.docs, self.schedule.select("document", "position"), "source"
        )
        return mixed_df.orderBy("position").select("row.*")


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``(doc_id, text, source)`` rows with ``budget_share`` times their word count.

    The budget is split across any number of sources in proportion to ``weight``, an expression
    over ``source``, ``source_size`` and ``source_rank`` (zero-based, in code point order). Each
    target is capped at ``epochs`` times the source size, and the excess is redistributed by weight.
    Documents are never split, and none is repeated until its source has completed an epoch. The
    mix is deterministic for a given seed.

    Null is treated as a regular source. Sources without a positive weight and documents with no
    words, including null texts, are never sampled. Duplicate rows are queued separately, ties in
    finish time are broken by ``doc_id``, and empty input produces an empty mix.
    """
    if budget_share < 0 or epochs < 1:
        raise ValueError(
            "The budget cannot be negative, and there must be at least one epoch"
        )
    doc_sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            document_key("source").alias("document"),
            F.struct("source").alias("queue"),
            count_matches(sanitized_text(), WORD_PATTERN).alias("size"),
        )
    )
    sources = materialize(_with_source_weights(doc_sizes, weight))
    budget = budget_share * sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
    targets = _allocate_budget(sources, budget, epochs)
    finish_times = materialize(
        _compute_virtual_finish_times(doc_sizes, targets, epochs, seed)
    )
    # Words are spread uniformly over finish times up to 1, then grow sparser; log1p limits skew.
    interleaved_df = with_offsets(
        finish_times,
        groups=[],
        order=["finish", "document", "row", "epoch"],
        progress=F.log1p("finish"),
        position=F.lit(1),
        spent=F.col("size"),
    )
    return MixPlan(
        docs,
        doc_sizes,
        targets,
        interleaved_df.filter(F.col("spent") + F.col("size") <= budget),
    )


def _with_source_weights(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    sources = (
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", F.col("queue.source"))
    )
    ranked_sources = with_sorted_offsets(
        sources, F.asc_nulls_last("source"), source_rank=F.lit(1)
    )
    return ranked_sources.withColumn(
        "weight", F.greatest(weight, F.lit(0.0)).cast(WEIGHT_TYPE)
    )


def _allocate_budget(sources: DataFrame, budget: float, epochs: int) -> DataFrame:
    """Allocate the budget by water-filling, redistributing until no further source hits its cap.

    Each iteration runs one aggregation and one Newton step on ``level``, the words per unit of
    weight, so a few iterations are enough even for millions of sources.
    """
    capacity = epochs * F.col("source_size")
    weight = F.col("weight")
    level, prev_uncapped_weight = 0.0, None
    while True:
        is_uncapped = weight * level < capacity
        capped_words, uncapped_weight = (
            sources.filter(weight > 0)
            .agg(
                F.zeroifnull(F.sum(F.when(~is_uncapped, capacity))),
                F.sum(F.when(is_uncapped, weight)),
            )
            .first()
        )
        if uncapped_weight in (None, prev_uncapped_weight):
            return sources.withColumn("target", F.least(capacity, weight * level))
        level = max(level, (budget - capped_words) / float(uncapped_weight))
        prev_uncapped_weight = uncapped_weight


def _compute_virtual_finish_times(
    doc_sizes: DataFrame, targets: DataFrame, epochs: int, seed: int
) -> DataFrame:
    hashed_df = doc_sizes.filter(F.col("size") > 0).withColumn(
        "draw", F.xxhash64("document", F.lit(seed))
    )
    queues = with_offsets(
        hashed_df,
        ["queue"],
        ["draw", "row"],
        hash_to_unit_interval("draw"),
        ahead=F.col("size"),
    )
    cumulative_words = (
        F.col("epoch") * F.col("source_size") + F.col("ahead") + F.col("size")
    )
    return (
        salted_join(queues, targets.filter(F.col("target") > 0), "queue", "row")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .select(
            "row",
            "document",
            "size",
            "epoch",
            (cumulative_words / F.col("target")).alias("finish"),
        )
    )
