import os
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from penumbra.runtime import storage
from penumbra.runtime.frames import (
    cached,
    collect_bounded,
    session_options,
    create_small_dataframe,
)
from penumbra.runtime.joins import find_hot_keys, lookup_join, salted_join
from penumbra.sinks.keyed import KeyedTable
from tests.comparing import assert_same_rows
from tests.samples import get_query_plan

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (one third hot key, one third null keys) and a lookup table."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(9000).selectExpr("id", key_expr), spark.range(5000).selectExpr(
        "id key", "-id v"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("limit", [0, 10**6])
def test_lookup_join_matches_plain_join(skewed, how, limit):
    skewed_df, lookup_df = skewed
    joined_df = lookup_join(
        skewed_df, lookup_df, "key", spread_by="id", how=how, max_broadcast_bytes=limit
    )
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )


def test_lookup_join_broadcasts_only_small_tables(spark, skewed):
    with session_options(spark, FORCE_SHUFFLE_CONF):
        broadcast_plan = get_query_plan(lookup_join(*skewed, "key", spread_by="id"))
        shuffle_plan = get_query_plan(
            lookup_join(*skewed, "key", spread_by="id", max_broadcast_bytes=99)
        )
    assert "SortMergeJoin" in shuffle_plan and "SortMergeJoin" not in broadcast_plan


def test_salting_distributes_hot_and_null_keys_across_partitions(spark, skewed):
    hot_keys = find_hot_keys(skewed[0], "key")
    with session_options(spark, FORCE_SHUFFLE_CONF):
        joined_df = salted_join(*skewed, "key", hot_keys, spread_by="id", how="left")
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 9000 / 4


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "rows", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), "rows", limit=3)


def test_cached_preserves_existing_cache(spark):
    persisted_df = spark.range(5).persist()
    with cached(spark.range(5)):
        pass
    assert persisted_df.storageLevel.useMemory
    persisted_df.unpersist()


def test_partitions_are_materialized_in_shared_folder(spark):
    partitions = storage.materialize_partitions(
        spark.range(6).selectExpr("id", "id div 2 - 1 AS part"), "part"
    )
    assert [(value, df.count()) for value, df in partitions] == [
        (-1, 2),
        (0, 2),
        (1, 2),
    ]
    shared_dir = storage.shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for _, df in partitions for file in df.inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert storage.unique_path(session, "run").startswith("hdfs:///shared/run-")


def test_failed_write_leaves_no_partial_output(spark, tmp_path, out_dir):
    with pytest.raises(ZeroDivisionError), storage.publishing(
        spark, out_dir
    ) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        assert not os.path.exists(out_dir)
        raise ZeroDivisionError
    assert os.listdir(tmp_path) == []


def test_small_upsert_does_not_compact_large_table(spark, out_dir):
    table = KeyedTable(
        spark, out_dir, "id bigint, value bigint", ["id"], compact_every=1
    )
    table.create(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"))
    table.upsert(create_small_dataframe(spark, [(7, 0)], table.schema), 1)
    assert storage.list_partition_values(spark, f"{out_dir}/snapshots", "version") == [
        0
    ]
    assert table.read().filter("id = 7").collect() == [(7, 0)]


def test_keyed_table_keeps_latest_rows_across_replays_and_compaction(spark, out_dir):
    table = KeyedTable(spark, out_dir, "key int, value int", ["key"], compact_every=2)
    expected = {}
    assert table.read().isEmpty()
    batches = [{1: 0, 2: 0, None: 0}, {2: 1}, {}, {3: 3, 1: 3}, {None: 4, 3: 4}]
    for version, batch in enumerate(batches):
        assert table.upsert(
            create_small_dataframe(spark, batch.items(), table.schema), version
        )
        assert not table.upsert(
            create_small_dataframe(spark, [(1, 99)], table.schema), version
        )
        expected |= batch
        assert_same_rows(table.read().collect(), expected.items())
    assert storage.list_partition_values(spark, f"{out_dir}/snapshots", "version") == [
        1,
        3,
    ]
    with pytest.raises(FileExistsError):
        table.create(table.read())
