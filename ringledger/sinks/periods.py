"""Time and key ranges covered by a batch, used as pushdown filters to skip Parquet pages."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import batched
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.times import HOUR, MINUTE, time_bucket_index

MAX_RANGES = 32
# Keys are grouped by a prefix of this many bytes, so there are at most 65,536 groups.
KEY_PREFIX_BYTES = 2


def minute_index(time_col: str) -> Column:
    return time_bucket_index(F.col(time_col), MINUTE)


def collect_distinct_hours(time_col: str) -> Column:
    """Return an aggregate expression collecting the distinct hour indexes of ``time_col``."""
    return F.collect_set(time_bucket_index(F.col(time_col), HOUR))


@dataclass(frozen=True)
class MinuteRanges:
    """Inclusive ``(first, last)`` ranges of minute indexes, in ascending order."""

    minutes: tuple[tuple[int, int], ...]

    @classmethod
    def covering(
        cls, ranges: Iterable[tuple[int, int]], margin: timedelta = timedelta()
    ) -> Self:
        """Pad ranges by ``margin`` and merge to at most ``MAX_RANGES``, smallest gaps first."""
        margin_minutes = math.ceil(margin / MINUTE)
        starts = []
        ends = []
        for start, end in sorted(ranges):
            if ends and start - margin_minutes <= ends[-1] + 1:
                ends[-1] = max(ends[-1], end + margin_minutes)
            else:
                starts.append(start - margin_minutes)
                ends.append(end + margin_minutes)
        gaps = sorted(zip(ends, starts[1:]), key=lambda gap: gap[0] - gap[1])
        gap_bounds = [bound for gap in sorted(gaps[: MAX_RANGES - 1]) for bound in gap]
        bounds = [*starts[:1], *gap_bounds, *ends[-1:]]
        return cls(tuple(zip(bounds[::2], bounds[1::2])))

    @classmethod
    def of_hours(cls, hours: Iterable[int], margin: timedelta = timedelta()) -> Self:
        """Build minute ranges from the result of :func:`collect_distinct_hours`."""
        return cls.covering(((60 * hour, 60 * hour + 59) for hour in hours), margin)

    def each_meets(self, start: Column, end: Column) -> list[Column]:
        """Return one predicate per range, true if that range overlaps ``[start, end]``."""
        return [(end >= low) & (start <= high) for low, high in self.minutes]

    def meet(self, start: Column, end: Column) -> Column:
        return reduce(or_, self.each_meets(start, end), F.lit(False))


def key_range_filter(keys_df: DataFrame, key_col: str) -> Column:
    """Build a filter matching nulls and a few ranges that cover all string keys in ``keys_df``."""
    key = F.col(key_col)
    prefix_groups = keys_df.dropna(subset=key_col).groupBy(
        F.substring(key.cast("binary"), 1, KEY_PREFIX_BYTES)
    )
    ranges = sorted(
        bounds for _, *bounds in prefix_groups.agg(F.min(key), F.max(key)).collect()
    )
    range_batches = batched(ranges, 1 + len(ranges) // MAX_RANGES)
    return reduce(
        or_,
        (key.between(batch[0][0], batch[-1][1]) for batch in range_batches),
        key.isNull(),
    )
