"""Test the main queries' physical plans for column pruning, predicate pushdown and shuffles."""

import re

import pytest

from ringledger.plans.catalog import QUERIES
from tests.support import get_physical_plan, recorded_writes


@pytest.fixture
def plan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield lambda name: get_physical_plan(QUERIES[name](spark, data_dir))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("revenue_by_call_type", ["call_type", "cost"]),
        ("revenue_by_service", ["customer_id", "service_type", "cost"]),
        ("summary", ["customer_id", "duration_seconds", "cost"]),
        ("peak_concurrent_calls", ["call_start_time", "call_end_time", "service_type"]),
    ],
)
def test_single_scan_reads_only_required_columns(plan, name, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan(name))
    assert re.findall(r"(\w+):", schema) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("running_pods", "EqualTo(metric"),
        ("metric_regex_select", "In(metric"),
        ("application_dashboard_refresh", "In(metric"),
        ("counter_rate", "StringEndsWith(metric"),
        ("latest_run_scan", "StringStartsWith(object_key"),
    ],
)
def test_predicate_is_pushed_down_to_single_scan(plan, name, pushed):
    (filters,) = re.findall(r"PushedFilters: (.*), ReadSchema", plan(name))
    assert pushed in filters


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("normalize_cdr", 0),
        ("latest_object", 1),
        ("approx_unique_customers", 1),
        ("summary", 2),
        ("churn_risk", 2),
        ("cdr_column_profile", 2),
        ("metric_latest", 2),
        ("counter_rate", 2),
    ],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert plan(name).count("Exchange ") == shuffles


def test_rollup_shuffles_samples_by_compact_series_key_and_hour(spark, data_dir):
    with recorded_writes() as plans:
        QUERIES["metric_hourly_rollup"](spark, data_dir)
    (write_plan,) = plans
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", write_plan)[-1]
    assert re.findall(r"(\w+)#", shuffle_keys) == [
        "metric",
        "label_json",
        "broken_labels",
        "part",
    ]
    assert "from_json" not in write_plan.partition("partial_avg")[2]


def test_top_customers_limit_is_applied_before_ranking_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan("top_customers_by_service"))
