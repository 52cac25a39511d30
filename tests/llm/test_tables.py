"""Tests for salted joins, running totals, temporary work tables and connected components."""

import random
from collections import defaultdict
from itertools import pairwise

from pyspark.sql.functions import col, expr, spark_partition_id

from penumbra.llm.components import connected_components
from penumbra.llm.tables import (
    flag_members,
    salted_join_groups,
    with_offsets,
    work_tables,
)
from penumbra.runtime.frames import session_options, create_small_dataframe
from penumbra.runtime.storage import exists


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(8000).selectExpr("id", "if(id % 2 = 0, -1, id) AS key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_options(spark, shuffle_join_conf):
        joined_df = salted_join_groups(
            skewed_df,
            skewed_df.groupBy("key").count(),
            "key",
            size="count",
            spread_by="id",
        )
        rows = joined_df.select("id", "count", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, 1 if n % 2 else 4000) for n in range(8000)
    ]
    partition_ids = [row[2] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 2000


def test_flags_all_members_with_few_false_positives(spark):
    flagged_df = flag_members(spark.range(20_000), spark.range(0, 20_000, 7), "member")
    flagged_ids = {row.id for row in flagged_df.filter("member").collect()}
    assert (
        set(range(0, 20_000, 7)) <= flagged_ids and len(flagged_ids) < 20_000 / 7 + 10
    )


def test_offsets_accumulate_across_chunks(spark):
    df = spark.range(200).selectExpr("id", "id % 3 AS team")
    chunk = expr("id div 17")
    offsets_df = with_offsets(
        df, "start", col("id"), group="team", chunk=chunk, order=["id"]
    )
    assert {row.id: row.start for row in offsets_df.collect()} == {
        n: sum(range(n % 3, n, 3)) for n in range(200)
    }


def test_work_tables_are_deleted_on_context_exit(spark):
    with work_tables(spark) as materialize:
        path = materialize(spark.range(3)).inputFiles()[0]
        assert exists(spark, path)
    assert not exists(spark, path)


def test_finds_path_star_and_pair_components_across_partitions(spark):
    nodes = random.Random(1).sample(range(-(2**40), 2**40), 900)
    path = nodes[:400]
    star = nodes[400:800]
    pairs = list(zip(nodes[800:850], nodes[850:]))
    edges = [*pairwise(path), *((leaf, star[0]) for leaf in star), *pairs, *pairs]
    with work_tables(spark) as materialize:
        edges_df = create_small_dataframe(spark, edges, "a long, b long")
        node_roots = connected_components(
            edges_df, materialize, links_per_task=60
        ).collect()
    components = defaultdict(list)
    for node, root in node_roots:
        components[root].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [path, star, *pairs])
    )
