"""Tests for finding committed files without needlessly replicating each run's _SUCCESS marker."""

import re

import pytest

from ringledger.analytics.copies import get_committed_files
from ringledger.operators.joins import SALT
from ringledger.plans.catalog import QUERIES
from tests.support import (
    assert_matches_sql,
    collect_column,
    make_df,
    get_physical_plan,
    recorded_writes,
    get_query_sql,
)

COMPLETED_RUN_QUERIES = [
    "lake_repriced_calls",
    "lake_superseded_runs",
    "revenue_by_plan_at_call_time",
    "revenue_history",
    "stream_lake_revenue",
    "lake_merge_runs",
]


@pytest.mark.parametrize("name", COMPLETED_RUN_QUERIES)
def test_broadcast_join_does_not_replicate_success_markers(spark, odd_dir, name):
    with recorded_writes() as plans:
        result_df = QUERIES[name](spark, odd_dir)
    plan_text = "\n".join([*plans, get_physical_plan(result_df)])
    assert re.search(r"BroadcastHashJoin \[folder#", plan_text)
    assert not re.search(r"Generate .*\[folder#", plan_text)
    assert_matches_sql(result_df, odd_dir, get_query_sql(name))


def test_salts_skewed_folder_when_broadcast_is_disabled(spark, no_broadcast):
    committed_keys = [
        *(f"crowded/{n}" for n in range(50)),
        "crowded/_SUCCESS",
        "empty/_SUCCESS",
    ]
    objects = [
        (key, "2025-01-01") for key in (*committed_keys, "stopped/0", "crowded/below/0")
    ]
    files_df = get_committed_files(
        make_df(spark, "object_key string, last_modified timestamp_ntz", objects)
    )
    assert SALT in get_physical_plan(files_df)
    assert sorted(collect_column(files_df, "object_key")) == sorted(committed_keys)
