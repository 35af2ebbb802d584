"""Tests that compare dashboard panels with the reference SQL for the corresponding charts."""

import pytest

from ringledger.functions.times import TimeRange
from ringledger.monitoring.dashboards import application_dashboard, operator_dashboard
from ringledger.plans import monitoring_sql as charts
from ringledger.schemas import METRIC_SAMPLES
from ringledger.sources.tables import read_table
from tests.support import assert_rows_equal, at, make_df, run_sql, sample

LAST_IN_BUCKET_SQL = """
QUALIFY eval_time = max(eval_time) OVER (
    PARTITION BY {}, time_bucket(INTERVAL 15 MINUTE, eval_time))
"""


@pytest.fixture(scope="module")
def applications(spark, odd_dir):
    return application_dashboard(read_table(spark, odd_dir, "metric_samples")).collect()


@pytest.fixture(scope="module")
def operator(spark, odd_dir):
    return operator_dashboard(read_table(spark, odd_dir, "metric_samples")).collect()


@pytest.fixture
def assert_shows(odd_dir):
    """Return a helper that compares panels, selected by title substring, with a SQL result."""

    def assert_panels_match(dashboard_rows, title_substring, sql):
        columns, expected = run_sql(odd_dir, sql)
        points = [
            [row[name] for name in columns]
            for row in dashboard_rows
            if title_substring in row.panel
        ]
        assert expected
        assert_rows_equal(points, expected)

    return assert_panels_match


@pytest.mark.parametrize(
    ("draw", "lines"), [(application_dashboard, 19), (operator_dashboard, 31)]
)
def test_dashboard_includes_all_panel_legends(spark, data_dir, draw, lines):
    dashboard_df = draw(read_table(spark, data_dir, "metric_samples"))
    assert dashboard_df.select("section", "panel", "legend").distinct().count() == lines


def test_requested_resources_per_namespace_and_overall(applications, assert_shows):
    sql = f"""
    SELECT eval_time, namespace, grouping(namespace) = 1 AS overall, legend, sum(amount) AS value
    FROM ({charts.RESOURCE_REQUESTS})
    UNPIVOT (amount FOR legend IN (
        driver_amount AS drivers, executor_amount AS executors, total_amount AS total))
    WHERE resource = 'cpu' GROUP BY eval_time, legend, ROLLUP (namespace)
    """
    assert_shows(applications, "cpu requested", sql)


def test_stat_panel_shows_last_point_per_time_bucket(applications, assert_shows):
    sql = f"""
    SELECT * FROM (
        SELECT eval_time, namespace, grouping(namespace) = 1 AS overall, sum(executors) AS value
        FROM ({charts.RUNNING_PODS}) GROUP BY eval_time, ROLLUP (namespace)
    ) {LAST_IN_BUCKET_SQL.format("namespace, overall")}
    """
    assert_shows(applications, "executors running", sql)


def test_missing_pods_count_as_zero(spark):
    pod_samples = [
        sample(
            "2025-01-01",
            "kube_pod_labels",
            1.0,
            namespace=name,
            label_spark_role="driver",
        )
        for name in "ab"
    ]
    dashboard_df = application_dashboard(make_df(spark, METRIC_SAMPLES, pod_samples))
    driver_counts = {"a": 1.0, "b": 1.0, None: 2.0}
    expected = [("drivers running", *item) for item in driver_counts.items()]
    expected += [("executors running", name, 0.0) for name in driver_counts]
    assert_rows_equal(dashboard_df.select("panel", "namespace", "value"), expected)


def test_memory_panels_show_each_series(applications, assert_shows):
    sql = f"SELECT eval_time, label_text, value FROM ({charts.METRIC_REGEX_SELECT})"
    assert_shows(applications, "driver ", sql)


@pytest.mark.parametrize(
    ("panel", "metrics"),
    [
        ("executor heap", "spark_executor_jvm%"),
        ("scheduler messages", "%dagscheduler%"),
        ("listener bus", "%livelistenerbus%"),
    ],
)
def test_application_series_use_app_namespace_label(
    applications, assert_shows, panel, metrics
):
    sql = f"""{charts.SERIES_CTES}
    SELECT eval_time, labels['app_namespace'] AS namespace, label_text, value FROM instants
    WHERE metric LIKE '{metrics}'
    """
    assert_shows(applications, panel, sql)


def test_namespace_filter_applies_to_all_panels(spark, odd_dir, applications):
    filtered_df = application_dashboard(
        read_table(spark, odd_dir, "metric_samples"), "a|z"
    )
    expected = [row for row in applications if row.namespace == "a"]
    assert_rows_equal(filtered_df.filter("NOT overall"), expected)
    totals = [
        (row.panel, row.eval_time, row.value)
        for row in expected
        if row.section == "cluster"
    ]
    assert_rows_equal(
        filtered_df.filter("overall").select("panel", "eval_time", "value"), totals
    )


@pytest.mark.parametrize("draw", [application_dashboard, operator_dashboard])
def test_time_range_filters_points(spark, data_dir, draw):
    samples_df = read_table(spark, data_dir, "metric_samples")
    time_range = TimeRange(at("2025-02-28 00:00"), at("2025-02-28 00:15"))
    expected = draw(samples_df).filter(time_range.holds("eval_time")).collect()
    assert expected
    assert_rows_equal(draw(samples_df, during=time_range), expected)


def test_failed_jobs_require_both_operands(operator, assert_shows):
    sql = f"""
    SELECT eval_time, failed AS value FROM ({charts.FAILED_JOBS}) {LAST_IN_BUCKET_SQL.format("true")}
    """
    assert_shows(operator, "jobs failed", sql)


def test_gauges_show_latest_depth_and_threshold_band(operator, assert_shows):
    sql = f"""
    SELECT label_text, sample_ts AS eval_time, depth AS value, band FROM ({charts.THRESHOLD_BAND})
    """
    assert_shows(operator, "depth", sql)


def test_queue_stats_show_last_non_null_value(operator, assert_shows):
    sql = f"""
    SELECT label_text, coalesce(sample_ts, range_start) AS eval_time, value
    FROM ({charts.LAST_NOT_NULL})
    """
    stat_rows = [
        row for row in operator if row.kind == "stat" and row.section != "jobs"
    ]
    assert_shows(stat_rows, "", sql)


def test_rates_are_timestamped_at_window_end(operator, assert_shows):
    window_end_expr = "window_start + INTERVAL 5 MINUTE AS eval_time"
    means_sql = f"""
    SELECT {window_end_expr}, mean_seconds AS value FROM ({charts.MEAN_DURATION}) WHERE value IS NOT NULL
    """
    quantiles_sql = f"""
    SELECT controller AS section, {window_end_expr}, legend, value FROM ({charts.HISTOGRAM_QUANTILES})
    UNPIVOT (value FOR legend IN (p50, p90, p99)) WHERE metric LIKE 'workqueue_queue%'
    """
    assert_shows(operator, "time per successful job", means_sql)
    assert_shows(operator, "waiting time", quantiles_sql)
