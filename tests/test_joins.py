import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ringledger.operators.joins import (
    SALT,
    HotKeys,
    is_broadcastable,
    salted_join,
    with_group_aggregates,
)
from tests.support import assert_rows_equal, get_physical_plan

NUM_ROWS = 9000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the keys are -1, a third null, and the rest unique."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, -1).when(bucket == 1, F.col("id"))
    return spark.range(NUM_ROWS, numPartitions=4).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(-1, NUM_ROWS // 2).selectExpr("id AS key", "-id AS found")


def test_only_small_tables_are_broadcastable(spark):
    assert is_broadcastable(spark.range(1000))
    assert not is_broadcastable(spark.range(10**15))


def test_only_hot_keys_are_salted(facts, no_broadcast):
    hot_keys = HotKeys(facts, "key")
    assert len(hot_keys.fingerprints) == 2
    salt_counts_df = hot_keys.spread(facts, "key", "id").groupBy("key", SALT).count()
    assert salt_counts_df.agg(F.max("count")).first()[0] < NUM_ROWS / 100
    assert salt_counts_df.filter((F.col("key") >= 0) & (F.col(SALT) != 0)).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_unsalted_join(facts, lookup, no_broadcast, how):
    joined_df = salted_join(facts, lookup, "key", "id", how)
    assert SALT in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, facts.join(lookup, "key", how).collect())


def test_small_lookup_avoids_shuffling_fact_table(facts, lookup):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        salted_join(facts, lookup, "key", "id")
    )


def test_group_aggregates_match_window_function(facts, no_broadcast):
    expected_df = facts.withColumn("first", F.min("id").over(Window.partitionBy("key")))
    assert_rows_equal(
        with_group_aggregates(facts, ["key"], first=F.min("id")), expected_df.collect()
    )


def test_empty_non_broadcastable_table_has_no_hot_keys(facts, no_broadcast):
    assert HotKeys(facts.filter("id < 0"), "key").fingerprints == []
