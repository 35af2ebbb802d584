import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ringledger.llm import queries
from ringledger.llm.offsets import with_offsets
from ringledger.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    shard_for_key,
    write_shards,
)
from tests.support import assert_rows_equal, collect_column


@pytest.fixture
def numbered(spark):
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(6000).select(F.col("id").alias("doc_id"), source.alias("source"))


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_vectorized_jump_hash_matches_scalar_reference():
    def scalar_jump_hash(key, num_shards):
        shard, next_shard = None, 0
        while next_shard < num_shards:
            shard = next_shard
            key = (key * 2862933555777941757 + 1) % 2**64
            next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
        return shard

    keys = np.random.default_rng(1).integers(0, 2**64, 2000, np.uint64)
    for num_shards in (1, 2, 40, 100_000):
        assert jump_hash(keys, num_shards).tolist() == [
            scalar_jump_hash(int(key), num_shards) for key in keys
        ]


def test_adding_shards_reassigns_only_proportional_share_of_rows(numbered):
    assignments = numbered.select(
        "doc_id", shard_for_key("doc_id", 8), shard_for_key("doc_id", 10)
    ).collect()
    reassigned = [(doc_id, new) for doc_id, old, new in assignments if old != new]
    assert_rows_equal(
        find_reassigned_rows(numbered, 8, 10).select("doc_id", "shard"), reassigned
    )
    assert len(reassigned) / len(assignments) == pytest.approx(0.2, abs=0.02)
    assert all(
        650 < row_count < 850
        for row_count in Counter(old for _, old, _ in assignments).values()
    )


def test_hot_key_maps_to_one_shard_with_contiguous_slots(numbered):
    rows = assign_shards(numbered, 5, key="source").collect()
    assert len({row.shard for row in rows if row.source == "hot"}) == 1
    assert_contiguous_slots(rows)


def test_slots_do_not_depend_on_partitioning(spark, numbered):
    expected = assign_shards(numbered, 7).collect()
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert_rows_equal(
        assign_shards(other_session.createDataFrame(numbered.toArrow()), 7), expected
    )


def test_offsets_match_window_prefix_sum(spark):
    df = spark.range(500).withColumn("group", F.nullif(F.col("id") % 3, F.lit(0)))
    prefix_sum = F.sum("id").over(Window.partitionBy("group").orderBy("id")) - F.col(
        "id"
    )
    result_df = with_offsets(
        df, ["group"], ["id"], F.col("id") / 500, before=F.col("id")
    )
    assert_rows_equal(result_df, df.withColumn("before", prefix_sum).collect())


def test_assigns_slots_to_all_edge_case_rows(awkward, no_documents):
    sharded_df = assign_shards(awkward, 3)
    assert_contiguous_slots(sharded_df.collect())
    assert_rows_equal(
        sharded_df.drop("shard", "slot"), awkward.drop("shard", "slot").collect()
    )
    assert assign_shards(no_documents, 3).collect() == []


def test_shard_files_are_written_in_slot_order(numbered, tmp_path):
    write_shards(numbered, str(tmp_path / "out"), 3, rows_per_file=700)
    sharded_df = assign_shards(numbered, 3).orderBy("slot")
    for shard in range(3):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        written_ids = [
            n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert len(files) > 1
        assert written_ids == collect_column(
            sharded_df.filter(F.col("shard") == shard), "doc_id"
        )


def test_shard_layout_covers_every_document(spark, data_dir, corpus):
    rows = queries.shard_layout(spark, data_dir).collect()
    encoded_docs = ((doc["doc_id"], doc["text"].encode()) for doc in corpus)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in encoded_docs
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in rows)
    assert_contiguous_slots(rows)
