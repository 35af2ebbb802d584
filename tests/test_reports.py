from decimal import Decimal

import pytest

from ringledger.analytics.reports import REPORTS, CallReports
from ringledger.schemas import SOURCE_CALLS
from ringledger.sources.tables import read_table
from tests.support import collect_column, make_df


def make_call_reports(spark, calls, **options):
    return CallReports(make_df(spark, SOURCE_CALLS, calls), **options)


def test_churn_risk_thresholds_are_five_and_ten_calls(spark):
    calls = [
        {"customer_id": str(count)} for count in (4, 5, 9, 10) for _ in range(count)
    ]
    risk_df = make_call_reports(spark, calls).churn_risk().orderBy("total_calls")
    assert collect_column(risk_df, "churn_risk_level") == [
        "High",
        "Medium",
        "Medium",
        "Low",
    ]


def test_only_summary_counts_null_customer_id(spark):
    reports = make_call_reports(
        spark, [{"customer_id": customer_id} for customer_id in ("a", None, "b", "a")]
    )
    assert collect_column(reports.revenue_by_service(), "unique_customers") == [2]
    assert collect_column(reports.summary(), "unique_customers") == [3]


def test_null_cost_call_is_counted_but_excluded_from_average(spark):
    calls = [{"cost": cost} for cost in ("1", "2", None, "3")]
    assert tuple(make_call_reports(spark, calls).revenue_by_call_type().first()) == (
        None,
        6.0,
        2.0,
        4,
    )


@pytest.mark.parametrize("name", [name for name in REPORTS if name != "churn_risk"])
def test_reports_are_sorted_descending_with_nulls_last(spark, name):
    costs = {"a": None, "b": "-1", "c": "5", "d": "2"}
    key_columns = ("customer_id", "service_type", "call_type")
    calls = [
        dict.fromkeys(key_columns, key) | {"cost": cost} for key, cost in costs.items()
    ]
    assert collect_column(make_call_reports(spark, calls).by_name(name), 0) == [
        "c",
        "d",
        "b",
        "a",
    ]


def test_exact_reports_preserve_decimal_precision(spark):
    calls = [{"cost": "16777216.99"}]
    assert collect_column(
        make_call_reports(spark, calls).summary(), "total_revenue"
    ) == [16777216.0]
    exact_reports = make_call_reports(spark, calls, exact=True)
    assert collect_column(exact_reports.summary(), "total_revenue") == [
        Decimal("16777216.99")
    ]


def test_shared_scan_avoids_rereading_source(spark, odd_dir):
    reports = CallReports(read_table(spark, odd_dir, "cdr_records")).share_scan()
    for report_df in [reports.summary(), *map(reports.by_name, REPORTS)]:
        assert "cdr_records" not in str(report_df.inputFiles())
