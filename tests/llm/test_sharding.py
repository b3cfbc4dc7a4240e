from collections import Counter

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from riskloom.llm import queries
from riskloom.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, table, add_conflicting_columns


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(shard_names(37))
    assert set(Counter(lookup_table).values()) == {
        TABLE_SIZE // 37,
        TABLE_SIZE // 37 + 1,
    }
    assert build_lookup_table(shard_names(37)[::-1]) == lookup_table


def test_removing_shard_reassigns_few_other_slots():
    *remaining, removed = shard_names(50)
    before = build_lookup_table([*remaining, removed])
    after = build_lookup_table(remaining)
    assert (
        sum(old not in (new, removed) for old, new in zip(before, after))
        < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    "shards, size",
    [([], 7), (["a", "a"], 7), (["a"], 9), (["a", "b", "c"], 2), (["a"], 2**31 - 1)],
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_shards_from_lookup_table_without_shuffle(spark):
    sharded_df = assign_shards(
        spark.range(500).withColumn("slot", pmod(xxhash64("id"), lit(101))),
        "abc",
        "id",
        101,
    )
    lookup_table = build_lookup_table("abc", 101)
    assert [row.shard == lookup_table[row.slot] for row in sharded_df.collect()] == [
        True
    ] * 500
    assert (
        "hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_writes_each_document_exactly_once(spark, data_dir, texts, tmp_path):
    written_df = queries.shard_documents(spark, data_dir, str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "n_bytes") == [
        (doc_id, len(text.encode())) for doc_id, text in texts.items()
    ]
    assert len(list(tmp_path.glob("shards/shard=*"))) > queries.N_SHARDS * 0.9


def test_handles_edge_case_rows(spark, tmp_path):
    documents_df = table(
        spark,
        [
            None,
            "",
            generate_text(0, 100_000),
            (None, "no id"),
            (7, "twice"),
            (7, "twice"),
        ],
    )
    documents_df = add_conflicting_columns(documents_df).withColumn("shard", lit(0))
    written_df = write_shards(documents_df, str(tmp_path / "odd"), ["a", "b"])
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(
        documents_df.drop("shard")
    )
    assert collect_sorted_rows(written_df.filter("doc_id = 7"), "shard") in (
        [("a",)] * 2,
        [("b",)] * 2,
    )
    assert (
        write_shards(table(spark, []), str(tmp_path / "empty"), ["a"]).collect() == []
    )
