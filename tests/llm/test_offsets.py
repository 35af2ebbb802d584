from pyspark.sql import functions as F

from ringledger.llm.offsets import with_positions
from ringledger.workspace import materialize
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal


def test_positions_follow_write_order_when_larger_files_are_read_first(spark):
    increasing_size_df = spark.range(400, numPartitions=20).withColumn(
        "text", F.sequence(F.lit(0), "id")
    )
    materialized_df = materialize(
        with_conflicting_columns(increasing_size_df).withColumn(
            "_metadata", F.lit("mine")
        )
    )
    result_df = with_positions(materialized_df)
    assert result_df.columns == materialized_df.columns
    assert_rows_equal(
        result_df.select("id", "position", "_metadata"),
        [(n, n, "mine") for n in range(400)],
    )


def test_assigns_positions_without_input_files(spark, no_broadcast):
    descending_df = spark.range(50).orderBy(F.desc("id"))
    assert_rows_equal(with_positions(descending_df), [(n, 49 - n) for n in range(50)])
