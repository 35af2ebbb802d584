import math
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ringledger.functions.labels import label_matches
from ringledger.functions.times import HOUR, MINUTE
from ringledger.operators import partitions, series
from ringledger.schemas import METRIC_SAMPLES
from tests.support import assert_rows_equal, at, collect_column, make_df, sample

# Start two minutes before a block boundary so that every series below spans two blocks.
START = at("2025-01-01 00:58")


def minute(offset):
    return START + offset * MINUTE


def make_series_df(spark, values_by_minute):
    return make_df(
        spark,
        METRIC_SAMPLES,
        [sample(minute(m), "m", v) for m, v in values_by_minute.items()],
    )


def test_values_are_forward_filled_for_up_to_five_minutes(spark):
    values_df = series.current_values(
        make_series_df(spark, {0: 1.0, 2.5: 2.0, 4: math.nan})
    )
    expected = [(minute(m), 1.0 if m < 3 else 2.0) for m in range(8)]
    assert_rows_equal(values_df.select("eval_time", "value"), expected)


def test_series_key_ignores_label_order_and_null_labels(spark):
    samples = [
        sample(START, "m", 1.0, b="2", a="1"),
        sample(START, "m", 5.0, a="1", c=None, b="2"),
        sample(START, "m", 9.0, a="1,b=2"),
    ]
    points_df = series.to_points(make_df(spark, METRIC_SAMPLES, samples))
    assert sorted(collect_column(points_df, "value")) == [5.0, 9.0]


@pytest.mark.parametrize("period", [None, MINUTE, HOUR])
def test_downsampling_deduplicates_timestamps_and_drops_invalid_values(spark, period):
    values = [
        (0, 1.0),
        (0, 4.0),
        (0, 4.0),
        (1, 2.0),
        (1.5, None),
        (1.6, math.inf),
        (2, 7.0),
    ]
    samples = [sample(minute(m), "m", value, a="1", b=None) for m, value in values]
    samples += [
        sample(None, "m", 5.0),
        sample(START, None, 6.0),
        {"ts": START, "value": 8.0},
    ]
    points_df = series.to_points(make_df(spark, METRIC_SAMPLES, samples), period)
    first_hour = at("2025-01-01 00:00")
    second_hour = at("2025-01-01 01:00")
    expected = [
        ("m", {"a": "1"}, "a=1", first_hour, 2, 2.0, 4.0, 3.0, 2.0),
        ("m", {"a": "1"}, "a=1", second_hour, 1, 7.0, 7.0, 7.0, 7.0),
        ("m", {}, "", None, 1, 5.0, 5.0, 5.0, None),
        (None, {}, "", first_hour, 1, 6.0, 6.0, 6.0, 6.0),
        (None, None, None, first_hour, 1, 8.0, 8.0, 8.0, 8.0),
    ]
    assert_rows_equal(series.downsample(points_df, HOUR), expected)


def test_downsampling_preserves_bytes_of_edge_case_labels(spark):
    # Synthetic label values; the last two are deliberately invalid UTF-8.
    strings = [
        "",
        " ",
        "null",
        "1,b=2",
        '"],["\\',
        "\0\n",
        "\xe9",
        "e\u0301",
        "\U0001f4de",
        "\ufffd",
    ]
    label_values = [*(text.encode() for text in strings), b"\xfe", b"\xff"]
    raw_df = make_df(
        spark,
        "ts timestamp_ntz, raw binary",
        [(START, value) for value in label_values],
    )
    samples_df = raw_df.selectExpr(
        "ts", "'m' metric", "map('a', string(raw)) labels", "1D value"
    )
    hourly_df = series.downsample(series.to_points(samples_df, HOUR), HOUR)
    actual = collect_column(
        hourly_df.select(F.col("label_text").cast("binary")), "label_text"
    )
    assert sorted(actual) == sorted(b"a=" + value for value in label_values)


def test_hour_of_scrapes_stays_in_one_partition_but_dense_hour_is_split(spark):
    intervals = {"scraped": timedelta(seconds=5), "dense": timedelta(milliseconds=7)}
    samples = [
        sample(minute(2) + n * intervals[name], name, 1.0)
        for name in intervals
        for n in range(700)
    ]
    max_partitions = spark.sparkContext.defaultParallelism + 16
    with patch.multiple(partitions, TASK_BYTES=1, MOST_TASKS=max_partitions):
        points_df = series.to_points(make_df(spark, METRIC_SAMPLES, samples), HOUR)
    partition_sizes_df = points_df.groupBy("metric", F.spark_partition_id()).count()
    max_partition_rows = dict(
        partition_sizes_df.groupBy("metric").max("count").collect()
    )
    assert max_partition_rows["scraped"] == 700
    assert max_partition_rows["dense"] < 140


def test_counter_decrease_is_treated_as_reset(spark):
    points_df = series.to_points(
        make_series_df(spark, {0: 10.0, 1: 15.0, 2: 3.0, 3: 8.0})
    )
    rates_df = series.counter_rates(points_df).select(
        "window_start", "increase", "rate_per_second"
    )
    windows = {
        -3: (5, 60),
        -2: (8, 120),
        -1: (13, 180),
        0: (13, 180),
        1: (8, 120),
        2: (5, 60),
    }
    assert_rows_equal(
        rates_df,
        [
            (minute(m), float(delta), delta / secs)
            for m, (delta, secs) in windows.items()
        ],
    )


def test_rate_window_must_be_multiple_of_step(spark):
    with pytest.raises(ValueError, match="whole number"):
        series.counter_rates(
            series.to_points(make_series_df(spark, {})), timedelta(seconds=90)
        )


def test_quantiles_are_interpolated_and_capped_at_last_finite_bound(spark):
    histograms = {
        "filled": {10.0: 5.0, 20.0: 9.0, math.inf: 10.0},
        "empty": {10.0: 0.0, math.inf: 0.0},
        "no finite bound": {math.inf: 3.0},
        "no total": {10.0: 3.0},
    }
    rows = [
        (name, *bucket)
        for name, buckets in histograms.items()
        for bucket in buckets.items()
    ]
    buckets_df = make_df(spark, "name string, bound double, cumulative double", rows)
    probabilities = {"p20": 0.2, "p50": 0.5, "p70": 0.7, "p99": 0.99}
    quantiles_df = series.histogram_quantiles(buckets_df, ["name"], probabilities)
    assert_rows_equal(quantiles_df, [("filled", 4.0, 10.0, 15.0, 20.0)])


def test_label_regex_requires_full_match(spark):
    samples = [
        sample(START, "m", 0.0, pod=pod) for pod in ("a", "b", "ab", "b\n", None)
    ]
    matched_df = make_df(spark, METRIC_SAMPLES, samples).filter(
        label_matches("pod", "a|b|")
    )
    assert collect_column(matched_df.select(F.col("labels")["pod"]), 0) == [
        "a",
        "b",
        None,
    ]
