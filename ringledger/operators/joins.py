"""Skew-aware joins that distribute hot keys across tasks by salting."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.operators.partitions import repartition_by_size
from ringledger.operators.sketches import heavy_hitters

# A key with more than this fraction of the rows is hot, so there are at most a few thousand.
BUSY_SHARE = 0.001
# With this many salts, a key with a third of the rows splits into parts near the hot-key threshold.
SALTS = 256
SALT = "_salt"
# A key with fewer rows than salts is not worth salting, regardless of its share of the rows.
FEWEST_BUSY_ROWS = SALTS


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def hot_key_fingerprints(key: str, count_col: str, total: int) -> Column:
    """Collect hot-key hashes for :class:`HotKeys` from the per-key row counts in ``count_col``."""
    is_hot = F.col(count_col) >= max(BUSY_SHARE * total, FEWEST_BUSY_ROWS)
    return F.collect_set(F.when(is_hot, F.xxhash64(key)))


class HotKeys:
    """Keys that account for a large share of a table's rows, detected lazily in one sketch pass.

    Hot keys only affect partitioning: results are the same whichever keys are treated as hot.
    Callers that already have per-key counts can pass the key hashes as ``known`` to skip the pass.
    """

    def __init__(
        self, df: DataFrame, *keys: str, known: Sequence[int] | None = None
    ) -> None:
        self._rows = df
        self._keys = keys
        self._known = known

    @cached_property
    def fingerprints(self) -> list[int]:
        """The hot-key hashes. A small table cannot overload a task, so it has none."""
        if self._known is not None:
            return list(self._known)
        if is_broadcastable(self._rows):
            return []
        candidates = heavy_hitters(
            self._rows, F.xxhash64(*self._keys), BUSY_SHARE
        ).collect()
        return [
            row["item"] for row in candidates if row["estimate"] >= FEWEST_BUSY_ROWS
        ]

    def include(self, *keys: str) -> Column:
        if not self.fingerprints:
            return F.lit(False)
        # A SQL expression needs a single JVM call, whereas isin would make one per value.
        hash_list = ", ".join(map(str, self.fingerprints))
        return F.expr(f"xxhash64({', '.join(keys)}) IN ({hash_list})")

    def spread(self, facts: DataFrame, key: str, spread_by: str) -> DataFrame:
        """Add a salt column that splits each hot key's rows by the hash of ``spread_by``.

        The salt is deterministic, so a retried task sends each row to the same partition.
        """
        return facts.withColumn(SALT, F.pmod(F.hash(spread_by), self._parts(key)))

    def repeat(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Add a salt column to a lookup table, replicating each hot key's rows once per salt."""
        return lookup_df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._parts(key) - 1))
        )

    def _parts(self, key: str) -> Column:
        return F.when(self.include(key), SALTS).otherwise(1)


def salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    busy: HotKeys | None = None,
    growth: int | None = None,
) -> DataFrame:
    """Run an inner, left or semi join for facts that cannot be pre-aggregated by ``key``.

    A lookup table within the broadcast threshold is broadcast, so the facts are not shuffled.
    Otherwise a shuffle join is used, with hot keys salted. Pass ``busy`` to reuse hot-key detection
    across joins, and the facts' memory expansion factor as ``growth`` to size the shuffle of an
    inner or left join with :func:`repartition_by_size`.
    """

    def maybe_repartition(df: DataFrame, *keys: str) -> DataFrame:
        return repartition_by_size(df, *keys, growth=growth) if growth else df

    if is_broadcastable(lookup_df):
        return facts.join(F.broadcast(lookup_df), key, how)
    busy = busy or HotKeys(facts, key)
    if not busy.fingerprints:
        return maybe_repartition(facts, key).join(lookup_df, key, how)
    salted_df = maybe_repartition(busy.spread(facts, key, spread_by), key, SALT)
    return salted_df.join(busy.repeat(lookup_df, key), [key, SALT], how).drop(SALT)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join that treats null join keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    busy: HotKeys | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add the named group aggregates to every row, like a window partitioned by ``keys``.

    Regular groups use a window, which takes one shuffle. Rows with hot keys are not shuffled:
    their aggregates, at most ``2 / BUSY_SHARE`` rows, are attached with a broadcast join.
    """
    is_hot = (busy or HotKeys(df, *keys)).include(*keys)
    group_window = Window.partitionBy(*keys)
    regular_df = df.filter(~is_hot).withColumns(
        {name: aggregate.over(group_window) for name, aggregate in aggregates.items()}
    )
    hot_df = df.filter(is_hot)
    hot_agg_df = hot_df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return regular_df.unionByName(
        null_safe_join(hot_df, F.broadcast(hot_agg_df), keys, "inner")
    )
