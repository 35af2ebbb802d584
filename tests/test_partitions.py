"""Test that partition counts for memory-intensive stages scale with input size."""

import re
from unittest.mock import patch

import pytest

from ringledger.analytics.revenue import revenue_history
from ringledger.operators import joins, partitions
from ringledger.operators.partitions import repartition_by_size, estimate_source_bytes
from ringledger.plans.catalog import QUERIES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    recorded_writes,
    get_query_sql,
)

# (query name, last partitioning key) for each shuffle that must scale with input size.
SIZED_SHUFFLES = [
    ("revenue_by_plan_at_call_time", "customer_id"),
    ("revenue_cube", "customer_id"),
    ("counter_rate", "ts"),
    ("counter_rate", "block"),
    ("metric_hourly_rollup", "part"),
    ("unusual_usage_scores", "facts"),
    ("lake_superseded_runs", "cdr_id"),
    ("revenue_history", "remark"),
]


def get_fixed_partition_counts(plan, last_key):
    """Return the partition counts of shuffles on `last_key` that AQE cannot coalesce."""
    return [
        int(n)
        for n in re.findall(rf"\b{last_key}#\w+, (\d+)\), REPARTITION_BY_NUM", plan)
    ]


def get_sized_partition_counts(df, **options):
    return get_fixed_partition_counts(
        get_physical_plan(repartition_by_size(df, "id", growth=2, **options)), "id"
    )


def run_query_as_large_input(spark, data_dir, query_name):
    """Run a query as if its input were large, check it against SQL, and return its plans and partition count."""
    max_partitions = spark.sparkContext.defaultParallelism + 16
    with patch.multiple(
        partitions, TASK_BYTES=1, MOST_TASKS=max_partitions
    ), recorded_writes() as write_plans:
        result_df = QUERIES[query_name](spark, data_dir)
    plans = [*write_plans, get_physical_plan(result_df)]
    assert_matches_sql(result_df, data_dir, get_query_sql(query_name))
    return plans, max_partitions


def test_partition_count_scales_with_input_size(spark):
    rows_per_task = partitions.TASK_BYTES // 16
    assert get_sized_partition_counts(spark.range(1000 * rows_per_task)) == [1000]
    assert get_sized_partition_counts(spark.range(6000 * rows_per_task)) == [6000]
    assert get_sized_partition_counts(spark.range(10**6 * rows_per_task)) == [
        partitions.MOST_TASKS
    ]


def test_small_and_unknown_sizes_use_default_partition_count(spark):
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    assert estimate_source_bytes(unknown_size_df) is None
    assert get_sized_partition_counts(unknown_size_df) == []
    assert get_sized_partition_counts(spark.range(1000)) == []
    assert (
        get_sized_partition_counts(spark.range(10**12), sized_by=spark.range(1000))
        == []
    )


@pytest.mark.parametrize(("name", "last_key"), SIZED_SHUFFLES)
def test_large_input_increases_partitions_without_changing_results(
    spark, odd_dir, name, last_key
):
    expected = QUERIES[name](spark, odd_dir).collect()
    max_partitions = spark.sparkContext.defaultParallelism + 16
    with patch.multiple(
        partitions, TASK_BYTES=1, MOST_TASKS=max_partitions
    ), recorded_writes() as plans:
        result_df = QUERIES[name](spark, odd_dir)
    assert get_fixed_partition_counts(
        "\n".join([*plans, get_physical_plan(result_df)]), last_key
    ) == [max_partitions]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize(
    ("busy_from", "last_key"), [(10**6, "object_key"), (2, joins.SALT)]
)
def test_join_with_large_object_listing_is_repartitioned_by_size(
    spark, odd_dir, no_broadcast, busy_from, last_key
):
    with patch.object(joins, "FEWEST_BUSY_ROWS", busy_from):
        (plan,), max_partitions = run_query_as_large_input(
            spark, odd_dir, "lake_superseded_runs"
        )
    assert get_fixed_partition_counts(plan, last_key) == [
        max_partitions,
        max_partitions,
    ]


def test_small_lake_and_large_source_join_is_sized_for_both_sides(spark):
    lake_df = (
        spark.range(10)
        .selectExpr("string(id) AS cdr_id")
        .repartition(3, "cdr_id")
        .distinct()
    )
    source_df = spark.range(10**12).toDF("cdr_id")
    plan = get_physical_plan(
        revenue_history(source_df, lake_df, spark.range(10).toDF("remark"))
    )
    assert f"{partitions.MOST_TASKS}), ENSURE_REQUIREMENTS" in plan
    assert partitions.MOST_TASKS in get_fixed_partition_counts(plan, "cdr_id")


def test_revenue_history_handles_duplicate_and_null_ids_and_special_column_names(spark):
    source_df = spark.sql("SELECT * FROM VALUES (1), (1), (NULL) AS calls(cdr_id)")
    lake_df = spark.sql("SELECT * FROM VALUES ('1'), ('2'), (NULL) AS calls(cdr_id)")
    legacy_df = spark.range(3).selectExpr("'a'", "id > 0").toDF("old.note", "odd`name")
    history_df = revenue_history(source_df, lake_df, legacy_df).select(
        "origin", "total_calls"
    )
    assert_rows_equal(history_df, [("source", 3), ("lake", 2), ("legacy", 2)])


def test_large_batch_is_repartitioned_by_size_for_sort_and_write(spark, odd_dir):
    plans, max_partitions = run_query_as_large_input(
        spark, odd_dir, "stream_lake_revenue"
    )
    incoming_calls_plan, _totals_plan, counted_calls_plan, _result_plan = plans
    assert get_fixed_partition_counts(incoming_calls_plan, "cdr_id") == [max_partitions]
    assert get_fixed_partition_counts(counted_calls_plan, "cdr_id") == [max_partitions]


def test_merged_calls_are_repartitioned_by_size_on_write_and_read(spark, odd_dir):
    (*write_plans, read_plan), max_partitions = run_query_as_large_input(
        spark, odd_dir, "lake_merge_runs"
    )
    assert [
        get_fixed_partition_counts(plan, "cdr_id")
        for plan in write_plans
        if "cdr_id" in plan
    ] == [[max_partitions]] * 3
    assert get_fixed_partition_counts(read_plan, "cdr_id") == [max_partitions]
    assert "Sort" not in read_plan.partition("Exchange")[2]
