"""Cluster bucketed candidates into groups of verified near duplicates, using only DataFrame operations.

Every aggregation is partially computed before its shuffle, and every join is a plain equi-join whose skewed keys are
split by adaptive query execution (AQE). No bucket or component needs to fit in a single task.
"""

import itertools
import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from riskloom.llm.scratch import ScratchStorage
from riskloom.operators.joins import explode_salts, salt

PairPredicate = Callable[[Column, Column], Column]

# Pivot passes stop once there are at most this many unresolved pairs per bucket entry.
PAIRS_PER_ENTRY = 8
# When generating the remaining pairs, large buckets are salted into square tiles of about this many entries per side.
TILE_ENTRIES = 1024
# Computing prefilter features (`traits`) is only worthwhile for nodes in buckets larger than this.
PREFILTER_THRESHOLD = 3
# Buckets larger than this skip pair enumeration if the caller provides another way to link them.
LARGE_BUCKET_THRESHOLD = 2 * PAIRS_PER_ENTRY
# The bitmap filter is broadcast to every executor. Reaching its size cap only raises the false positive rate.
KEYS_PER_SIEVE_WORD, MAX_SIEVE_WORDS = 8, 1 << 20
# With mostly unique keys, the small first-level aggregation hash map fills quickly and then only adds lookup overhead.
HIGH_CARDINALITY_SETTINGS = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}


def join_aggregates(
    rows: DataFrame, aggregates: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `aggregates` on an integer `key` that may be skewed.

    Spark only splits a skewed key if both sides come directly from a shuffle. Recomputing the key hides the aggregate's
    existing partitioning from the optimizer, which forces that shuffle.
    """
    return rows.join(aggregates.withColumn(key, col(key).bitwiseXOR(0)), key, how)


def with_group_aggregates(rows: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Add per-`key` aggregates to each row. Unlike a window function, this never needs a whole group in one task."""
    return join_aggregates(rows, rows.groupBy(key).agg(*agg_exprs), key)


def connected_components(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Run distributed union-find on materialized `edges(a, b)`, returning `(node, root)` for each non-root node.

    A component's root is its smallest node. Each pass hooks every root under its smallest neighbour, compresses paths
    and remaps the edges to the new roots. Every tree with an edge merges within two passes, giving O(log n) passes.
    """
    roots = edges.toDF("node", "root").limit(0)
    edges = edges.filter("a != b")
    while not edges.isEmpty():
        parents = edges.groupBy(greatest("a", "b").alias("node")).agg(
            F.min(least("a", "b")).alias("root")
        )
        roots = _compress_paths(
            roots.union(scratch.table(parents, "hooks", sparse=True)), scratch
        )
        remapped_edges = _replace_with_parent(
            _replace_with_parent(edges, "a", roots), "b", roots
        )
        edges = scratch.table(
            remapped_edges.filter("a != b").select("a", "b"), "links", sparse=True
        )
    return roots


def _replace_with_parent(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace the node in `column` with its parent, if any, and flag updated rows with `has_moved`."""
    updates = {
        "has_moved": col("parent").isNotNull(),
        column: coalesce("parent", column),
    }
    return (
        rows.join(parents.toDF(column, "parent"), column, "left")
        .withColumns(updates)
        .drop("parent")
    )


def _compress_paths(parents: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Flatten a materialized forest to `(node, root)` by pointer jumping. Each pass divides path lengths by three."""
    while True:
        compressed = _replace_with_parent(
            _replace_with_parent(parents.toDF("node", "root"), "root", parents),
            "root",
            parents,
        )
        compressed = scratch.table(compressed, "roots", sparse=True)
        parents = compressed.select("node", "root")
        if compressed.filter("has_moved").isEmpty():
            return parents


def with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`. An isolated node is its own root."""
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key`, a 64-bit hash, appears in the materialized table `keys`.

    A broadcast bitmap filter drops most non-matching rows before the shuffle. A semi-join then removes false positives.
    """
    n_words = min(MAX_SIEVE_WORDS, keys.count() // KEYS_PER_SIEVE_WORD + 1)
    word_index = pmod(shiftright(key, 6), lit(n_words))
    bit_mask = expr(f"shiftleft(1L, {key} & 63)")
    bitmap = keys.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    in_bitmap = (word_index == col("sieve_word")) & (
        col("sieve_bits").bitwiseAND(bit_mask) != 0
    )
    candidates = rows.join(broadcast(bitmap), in_bitmap, "left_semi")
    return candidates.join(keys.select(key).hint("shuffle_hash"), key, "left_semi")


def drop_singleton_buckets(entries: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Return the entries whose `bucket` has more than one entry."""
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    with scratch.settings(HIGH_CARDINALITY_SETTINGS):
        shared_buckets = scratch.table(
            shared_buckets.select("bucket"), "shared-buckets", sparse=True
        )
    return filter_by_keys(entries, shared_buckets, "bucket")


def _always_true(left: Column, right: Column) -> Column:
    return lit(True)


def cluster_candidates(
    entries: DataFrame,
    records: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    scratch: ScratchStorage,
    prefilter: PairPredicate = _always_true,
    compute_features: Callable[[DataFrame], DataFrame] | None = None,
    verify_remaining: Callable[[DataFrame], DataFrame] | None = None,
    link_large_buckets: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the `(node, root)` components equivalent to testing all pairs in each bucket. Any member may be the root.

    `entries(bucket, node, priority)` holds the candidates and `records(node, record)` the values to compare. `verify`
    receives node pairs `a` and `b` with their records `left` and `right`, and adds a `linked` column.
    `prefilter` is a cheap check on two entries' features (`traits`) that avoids fetching their records. Either the
    entries include that column, or `compute_features` derives `(node, traits)` from the records of unresolved entries.

    To avoid enumerating all pairs in a bucket, each node is compared with one pivot, initially the node with the lowest
    priority. This resolves a duplicate group of any size with linear work. Passes repeat as long as they halve the
    unresolved pairs. All remaining cross-component pairs are then tested, so no edge is missed. A node can appear in
    many of them. If provided, `verify_remaining` receives these pairs materialized, without records, and adds `linked`.

    When `compute_features` is set, `link_large_buckets` can handle the large buckets. It takes their entries and the
    feature table and returns edges `(a, b)` between roots. At most a few pairs per entry are then enumerated.
    """
    pivot_prefilter = prefilter
    if "traits" not in entries.columns:
        entries = entries.withColumn("traits", lit(0))
        pivot_prefilter = _always_true

    def evaluate_pairs(pairs: DataFrame) -> DataFrame:
        results = verify(_with_records(pairs, records)).select(*pairs.columns, "linked")
        return scratch.table(results, "verdicts", sparse=True)

    tested_pairs = evaluate_pairs(
        _pivot_pairs(
            entries.withColumn("root", col("node")), col("priority"), pivot_prefilter
        )
    )
    # Each node was compared with a single pivot that sorts before it, so these edges already form a forest.
    roots = _compress_paths(tested_pairs.filter("linked").select("a", "b"), scratch)
    prev_n_pairs = math.inf
    for iteration in itertools.count():
        entries = scratch.table(
            _unresolved_entries(entries, roots), "undecided", sparse=True
        )
        n_entries, n_pairs = entries.agg(count("*"), F.sum("n_outside")).first()
        if not n_entries:
            return roots
        if n_pairs <= PAIRS_PER_ENTRY * n_entries or 2 * n_pairs > prev_n_pairs:
            break
        results = evaluate_pairs(
            _pivot_pairs(entries, xxhash64("node", lit(iteration)), pivot_prefilter)
        )
        roots = _merge_components(roots, results, scratch)
        tested_pairs = tested_pairs.union(results)
        prev_n_pairs = n_pairs

    result_dfs = []
    if compute_features:
        prefilter_records = records.join(
            entries.filter(col("size") > PREFILTER_THRESHOLD), "node", "left_semi"
        )
        features = scratch.table(
            compute_features(prefilter_records), "traits", sparse=True
        )
        entries = entries.drop("traits")
        is_large = col("size") > LARGE_BUCKET_THRESHOLD
        if link_large_buckets and not entries.filter(is_large).isEmpty():
            edges = link_large_buckets(entries.filter(is_large), features)
            edges = edges.select(
                array("a", "b").alias("roots"), lit(True).alias("linked")
            )
            result_dfs.append(scratch.table(edges, "verdicts", sparse=True))
            entries = entries.filter(~is_large)
        entries = entries.join(features, "node", "left")
    remaining_pairs = _exclude_tested_pairs(
        _cross_component_pairs(entries, prefilter), tested_pairs
    )
    if verify_remaining is None:
        result_dfs.append(evaluate_pairs(remaining_pairs))
    else:
        results = verify_remaining(
            scratch.table(remaining_pairs, "open-pairs", sparse=True)
        ).filter("linked")
        result_dfs.append(scratch.table(results, "verdicts", sparse=True))
    return _merge_components(
        roots,
        reduce(DataFrame.union, (df.select("roots", "linked") for df in result_dfs)),
        scratch,
    )


def _merge_components(
    roots: DataFrame, results: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Merge the components whose `roots` are linked in the verification results."""
    edges = results.filter("linked").select(
        col("roots")[0].alias("a"), col("roots")[1].alias("b")
    )
    return (
        roots
        if edges.isEmpty()
        else _compress_paths(roots.union(connected_components(edges, scratch)), scratch)
    )


def _pivot_pairs(
    entries: DataFrame, priority: Column, prefilter: PairPredicate
) -> DataFrame:
    """Pair each node `a` with the best-ranked pivot `b` of its buckets that belongs to a different component."""
    rank = struct(
        priority.alias("priority"),
        xxhash64("node").alias("draw"),
        "node",
        "root",
        "traits",
    )
    return (
        with_group_aggregates(entries, "bucket", F.min(rank).alias("pivot"))
        .filter(
            (col("root") != col("pivot.root"))
            & prefilter(col("traits"), col("pivot.traits"))
        )
        .groupBy(col("node").alias("a"))
        .agg(F.min("root").alias("root"), F.min("pivot").alias("pivot"))
        .select(
            "a",
            col("pivot.node").alias("b"),
            array("root", "pivot.root").alias("roots"),
        )
    )


def _unresolved_entries(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the entries of buckets spanning multiple components, flagging those outside the largest component."""
    entries_with_roots = with_root(entries.select("bucket", "node", "traits"), roots)
    unresolved_buckets = (
        entries_with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "root")).alias("largest"),
        )
        .withColumn("n_outside", col("size") - col("largest.count"))
        .filter(col("n_outside") > 0)
    )
    is_outside = col("root") != col("largest.root")
    return (
        join_aggregates(entries_with_roots, unresolved_buckets, "bucket")
        .withColumn("is_outside", is_outside)
        .drop("largest")
    )


def _cross_component_pairs(entries: DataFrame, prefilter: PairPredicate) -> DataFrame:
    """Pair entries outside a bucket's largest component with its entries in other components, subject to `prefilter`."""
    n_rows, n_columns = (
        ceil(col(count_col) / TILE_ENTRIES) for count_col in ("n_outside", "size")
    )

    def build_join_side(
        rows: DataFrame, tile_row: Column, tile_column: Column, alias: str
    ) -> DataFrame:
        entry = struct("node", "root", "is_outside").alias(alias)
        features = col("traits").alias(f"of_{alias}")
        return rows.select(
            "bucket",
            tile_row.alias("row"),
            tile_column.alias("column"),
            entry,
            features,
        )

    outside_entries = build_join_side(
        entries.filter("is_outside"),
        salt("node", n_rows),
        explode_salts(n_columns),
        "x",
    )
    all_entries = build_join_side(
        entries, explode_salts(n_rows), salt("node", n_columns), "y"
    )
    is_canonical_pair = ~col("y.is_outside") | (col("x.node") < col("y.node"))
    passes_prefilter = coalesce(prefilter(col("of_x"), col("of_y")), lit(True))
    return (
        outside_entries.join(all_entries, ["bucket", "row", "column"])
        .filter((col("x.root") != col("y.root")) & is_canonical_pair & passes_prefilter)
        .select(
            col("x.node").alias("a"),
            col("y.node").alias("b"),
            array("x.root", "y.root").alias("roots"),
        )
    )


def _exclude_tested_pairs(pairs: DataFrame, tested_pairs: DataFrame) -> DataFrame:
    """Deduplicate `pairs` and remove `tested_pairs` in a single shuffle, ignoring node order within a pair."""
    roots = array(F.min(array_min("roots")), F.max(array_max("roots")))
    return (
        pairs.unionByName(tested_pairs.filter("NOT linked"), allowMissingColumns=True)
        .groupBy(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
        .agg(roots.alias("roots"), count("linked").alias("n_verdicts"))
        .filter(col("n_verdicts") == 0)
        .drop("n_verdicts")
    )


def _with_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    for node_col, record_col in (("a", "left"), ("b", "right")):
        pairs = pairs.join(
            records.select(
                col("node").alias(node_col), col("record").alias(record_col)
            ),
            node_col,
        )
    return pairs
