from datetime import date

from pyspark.sql import functions as F

from ringledger.analytics.reconciliation import reconcile
from ringledger.functions.times import HOUR, floor_time
from ringledger.operators.conform import canonicalize_calls, canonicalize_customers
from ringledger.schemas import CANONICAL_CALLS, SOURCE_CALLS
from tests.support import assert_rows_equal, at, collect_column, make_df, with_call_ids


def conform_values(spark, column_name, raw_values):
    df = make_df(spark, f"{column_name} string", [(value,) for value in raw_values])
    return dict(zip(raw_values, collect_column(canonicalize_calls(df), column_name)))


def test_fills_missing_columns_with_typed_nulls_and_drops_extra_columns(spark):
    calls_df = canonicalize_calls(
        make_df(spark, "CDR_ID bigint, remark string", [(7, "x")])
    )
    assert calls_df.schema.simpleString() == CANONICAL_CALLS.simpleString()
    assert_rows_equal(calls_df, [("7", *[None] * 9)])


# The malformed values in the next three tests are synthetic.
def test_parses_duration_strings(spark):
    valid = {" +7 ": 7, "-1.9": -1, "2147483647": 2**31 - 1}
    expected = valid | dict.fromkeys(["2147483648", "1e3", "7s", "", "\t7"])
    assert conform_values(spark, "duration_seconds", expected) == expected


def test_parses_cost_strings(spark):
    expected = {" .5": 0.5, "-25e-2": -0.25} | dict.fromkeys(
        ["NaN", "Infinity", "1f", "1,5"]
    )
    assert conform_values(spark, "cost", expected) == expected


def test_parses_timestamp_strings(spark):
    valid = {
        "2024-02-29": "2024-02-29 00:00:00",
        " 2024-10-05T23:59:59.9999999": "2024-10-05 23:59:59",
        "2025-03-09 02:30:00": "2025-03-09 02:30:00",
    }
    invalid = [
        "2023-02-29",
        "2024-10-05 24:00:00",
        "2024-10-05 01:02:03Z",
        "2024-10",
        "2024-1-5",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert conform_values(spark, "created_at", expected) == expected


def test_formats_timezone_aware_timestamps_in_utc(spark):
    # Both instants are 01:30 in New York because of the DST fall-back transition.
    instants = ["2024-11-03 05:30:00", "2024-11-03 06:30:00"]
    customers_df = make_df(
        spark, "registration_date timestamp", [(at(f"{t}Z"),) for t in instants]
    )
    assert (
        collect_column(canonicalize_customers(customers_df), "registration_date")
        == instants
    )


def test_floor_time_handles_pre_epoch_timestamps(spark):
    df = make_df(spark, "t timestamp_ntz", [("1969-12-31 23:59:59.5",)])
    assert_rows_equal(
        df.select(floor_time(F.col("t"), HOUR)), [(at("1969-12-31 23:00"),)]
    )


def test_reconcile_detects_missing_duplicate_and_modified_calls(spark):
    rows = [
        {"call_start_time": f"2025-01-0{day}", "call_type": "x"} for day in range(1, 6)
    ]
    source_df = make_df(spark, SOURCE_CALLS, with_call_ids(rows))
    unchanged, _, duplicate, repriced, swapped = (
        r.asDict() for r in canonicalize_calls(source_df).collect()
    )
    repriced |= {"cost": 1.0}
    swapped |= {"call_type": None, "service_type": "x"}
    lake_df = make_df(
        spark,
        CANONICAL_CALLS,
        [unchanged, duplicate, duplicate, duplicate, repriced, swapped],
    )
    result_df = reconcile(source_df, lake_df).select(
        "call_date", "lake_calls", "identical"
    )
    lake_counts = {1: 1, 2: 0, 3: 3, 4: 1, 5: 1}
    assert_rows_equal(
        result_df, [(date(2025, 1, day), n, day == 1) for day, n in lake_counts.items()]
    )
