import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from riskloom.llm import components
from riskloom.llm.components import (
    connected_components,
    cluster_candidates,
    with_group_aggregates,
)
from riskloom.llm.scratch import ScratchStorage
from riskloom.session import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import brute_force_component_labels

ENTRY_SCHEMA = "bucket long, node long, priority long"


def labels_to_root_pairs(labels: list[int]) -> list[tuple]:
    return [(node, root) for node, root in enumerate(labels) if node != root]


def test_connected_components_handles_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, node) for node in range(100, 151)],
        (160, 161),
        (161, 160),
    ]
    with ScratchStorage(spark) as scratch:
        actual = collect_sorted_rows(
            connected_components(
                create_local_df(spark, edges, "a long, b long"), scratch
            )
        )
    undirected_edges = {*edges, *[edge[::-1] for edge in edges]}
    assert actual == labels_to_root_pairs(
        brute_force_component_labels(range(162), lambda *pair: pair in undirected_edges)
    )


def test_group_aggregates_use_skew_join_for_hot_key(spark, configure, as_if_large):
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    configure({f"spark.sql.adaptive.{name}": "1k" for name in size_settings})
    skewed_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id", "if(id % 10 = 0, id, 1) AS root"
    )
    result_df = with_group_aggregates(skewed_df, "root", count("*").alias("size"))
    assert (
        sorted(row.size for row in result_df.collect())
        == [1] * 2_000 + [18_000] * 18_000
    )
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_finds_edges_between_non_pivot_nodes(spark, monkeypatch):
    monkeypatch.setattr(components, "TILE_ENTRIES", 16)
    rng = random.Random(1)
    values = [rng.randrange(600) for _ in range(150)]
    entries_df = create_local_df(
        spark, [(node % 2, node, 0) for node in range(150)], ENTRY_SCHEMA
    )
    records_df = create_local_df(
        spark, list(enumerate(values)), "node long, record long"
    )

    def verify_pairs(pairs_df):
        return pairs_df.withColumn("linked", F.abs(col("left") - col("right")) < 4)

    with ScratchStorage(spark) as scratch:
        actual = collect_sorted_rows(
            cluster_candidates(entries_df, records_df, verify_pairs, scratch)
        )
    expected = brute_force_component_labels(
        range(150), lambda a, b: a % 2 == b % 2 and abs(values[a] - values[b]) < 4
    )
    roots = [dict(actual).get(node, node) for node in range(150)]
    assert list(map(roots.index, roots)) == expected
    assert actual == labels_to_root_pairs(roots)


def test_large_bucket_comparisons_stay_linear_with_unmatched_pivot(spark):
    nodes_df = spark.range(5000).toDF("node")
    pair_counts = []

    def verify_pairs(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.withColumn("linked", least("left", "right") > 0)

    with ScratchStorage(spark) as scratch:
        entries_df = nodes_df.selectExpr(
            "node div 5000 AS bucket", "node", "node AS priority"
        )
        actual = collect_sorted_rows(
            cluster_candidates(
                entries_df,
                nodes_df.selectExpr("node", "node AS record"),
                verify_pairs,
                scratch,
            )
        )
    assert actual == [(node, 1) for node in range(2, 5000)]
    assert sum(pair_counts) < 3 * 5000


def test_scratch_storage_deletes_temp_tables_and_keeps_results(spark):
    with ScratchStorage(spark) as scratch:
        temp_df = scratch.table(spark.range(3), "passing")
        result_df = scratch.result(temp_df, "lasting")
    assert result_df.count() == 3
    with pytest.raises(Exception, match="does not exist"):
        spark.read.parquet(*temp_df.inputFiles())
