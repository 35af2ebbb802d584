"""Test the block-partitioned operators against sequential Python reference implementations."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from ringledger.functions.times import DAY, MINUTE, time_bucket_index
from ringledger.operators.intervals import daily_peak_concurrency, find_streaks
from ringledger.operators.ordered import (
    aggregate_as_of,
    with_preceding_max,
    with_previous_row,
)
from tests.support import assert_rows_equal, at, make_df

START = at("2025-01-01")
POINT_SCHEMA = "key string, ts timestamp_ntz, value double"
parametrize_block_size = pytest.mark.parametrize(
    "block", [MINUTE, 15 * MINUTE, DAY], ids=str
)


def points(seed, per_key=60):
    """Generate random points sorted by key and timestamp, with unique timestamps per key."""
    rng = Random(seed)
    return [
        (key, START + minute * MINUTE, float(rng.randrange(10)))
        for key in "ab"
        for minute in sorted(rng.sample(range(150), per_key))
    ]


@parametrize_block_size
def test_previous_row_across_block_boundaries(spark, block):
    rows = points(1)
    expected = [
        (key, ts, prev_row[2] if prev_row and prev_row[0] == key else None)
        for prev_row, (key, ts, _) in zip([None, *rows], rows)
    ]
    block_index = time_bucket_index(F.col("ts"), block)
    result_df = with_previous_row(
        make_df(spark, POINT_SCHEMA, rows), ["key"], ["ts"], block_index, ["value"]
    )
    assert_rows_equal(result_df.select("key", "ts", "previous.value"), expected)


@parametrize_block_size
def test_preceding_max_across_block_boundaries(spark, block):
    rows = [(key, ts, value + ts.minute) for key, ts, value in points(6)]
    expected = [
        (
            key,
            ts,
            value,
            max((v for k, t, v in rows if k == key and t < ts), default=None),
        )
        for key, ts, value in rows
    ]
    df = make_df(spark, POINT_SCHEMA, rows)
    block_index = time_bucket_index(F.col("ts"), block)
    assert_rows_equal(
        with_preceding_max(df, ["key"], ["ts"], block_index, F.col("value")), expected
    )


@parametrize_block_size
def test_aggregate_as_of_uses_version_effective_at_event_time(spark, block):
    versions = points(2, per_key=6)
    events = [*points(3), *versions, (None, START + DAY, 1.0), ("a", None, 1.0)]
    expected = Counter()
    for key, ts, value in events:
        version_times = [
            valid_from
            for k, valid_from, _ in versions
            if k == key and ts and valid_from <= ts
        ]
        expected[key, max(version_times, default=None)] += value
    input_dfs = make_df(spark, POINT_SCHEMA, events), make_df(
        spark, POINT_SCHEMA, versions
    ).drop("value")
    totals_df = aggregate_as_of(*input_dfs, "key", "ts", ["value"], block)
    result_df = totals_df.groupBy("key", "version.ts").sum("value")
    assert_rows_equal(result_df, [(*group, total) for group, total in expected.items()])


@parametrize_block_size
def test_streaks_across_block_boundaries(spark, block):
    rows, max_gap, streaks = points(4), 4 * MINUTE, []
    for (_, meets_condition), group in groupby(rows, lambda row: (row[0], row[2] >= 2)):
        prev_ts = None
        for row in group if meets_condition else ():
            if prev_ts is None or row[1] - prev_ts > max_gap:
                streaks.append([])
            streaks[-1].append(row)
            prev_ts = row[1]
    expected = [
        (*streak[0][:2], streak[-1][1], len(streak), max(row[2] for row in streak))
        for streak in streaks
    ]
    result_df = find_streaks(
        make_df(spark, POINT_SCHEMA, rows), ["key"], F.col("value") >= 2, max_gap, block
    )
    assert_rows_equal(result_df, expected)


@parametrize_block_size
def test_peak_concurrency_across_block_and_day_boundaries(spark, block):
    rng = Random(5)
    starts = [START + 30 * MINUTE * rng.randrange(500) for _ in range(40)]
    intervals = [
        (start, start + 30 * MINUTE * rng.choice([-1, 0, 1, 9, 200]))
        for start in starts
    ]
    intervals.append((START + 20 * DAY, START + 23 * DAY))
    peaks = {}
    for ts in sorted([*starts, *(START + day * DAY for day in range(30))]):
        concurrency = sum(start <= ts < end for start, end in intervals)
        if concurrency > peaks.get(ts.date(), (0,))[0]:
            peaks[ts.date()] = (concurrency, ts)
    intervals_df = make_df(
        spark, "opens timestamp_ntz, closes timestamp_ntz", intervals
    )
    result_df = daily_peak_concurrency(intervals_df, [], "opens", "closes", block)
    assert_rows_equal(result_df, [(day, *peak) for day, peak in peaks.items()])
