"""Link texts in large buckets by edit distance without creating a row per pair.

Texts that share a long passage collide in many of the same buckets, and distance bounds cannot tell which are duplicates.
These buckets are merged into bucket groups (`crowd`), which Spark partitions into tiles of bounded size. Each tile
evaluates its pairs once and returns fewer edges than it has texts. No match is missed, so the number of comparisons is
still quadratic in the number of similar texts, but the pairs are never joined, shuffled or materialized.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from riskloom.llm.batches import lengths_to_offsets
from riskloom.llm.components import join_aggregates, with_group_aggregates
from riskloom.llm.edit_distance import (
    CHARS_PER_BATCH,
    TILE_BYTES,
    verify_pairs,
    edit_limits,
)
from riskloom.llm.grams import BITMAP_WORDS, bitmap_lower_bounds
from riskloom.llm.scratch import ScratchStorage
from riskloom.operators.joins import explode_salts, salt

# A tile covers the pairs between two groups of texts. Groups stay small until there are enough for good parallelism.
MIN_GROUP_TEXTS = 128
MAX_GROUP_TEXTS = 1024
ENOUGH_GROUPS = 8
# Nodes sampled per bucket to pick its bucket group. This only affects placement: all its pairs are covered in any group.
N_REPRESENTATIVES = 16
PAIRS_PER_BATCH = 1024
MAX_TEXT_LENGTH = 2**31 - 1


def link_large_buckets(
    entries: DataFrame,
    features: DataFrame,
    texts: DataFrame,
    max_percent: int,
    max_edits: int | None,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return edges `(a, b)` between roots that produce the same components as testing all pairs in each bucket.

    `entries(bucket, size, node, root)`, `texts(node, text)` and `features(node, traits, n_bytes)` must be materialized.
    Only a text's features (`ngram_counts`) go to all its tiles. The text is joined only where it has a candidate pair.
    """

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.take(np.unique(_candidate_pairs(tile, max_percent, max_edits)[:2]))

    def find_edges(tile: pa.Table) -> pa.Table:
        return _spanning_forest(tile, _candidate_pairs(tile, max_percent, max_edits))

    members = scratch.table(
        _assign_length_blocks(entries, features, max_percent), "crowds", sparse=True
    )
    n_groups = col("n_groups")
    tiled = members.select(
        "*", salt("node", n_groups).alias("group"), explode_salts(n_groups).alias("met")
    )
    tile_id = xxhash64("cell", least("group", "met"), greatest("group", "met"))
    side_flags = (col("group") <= col("met")).alias("is_row"), (
        col("group") >= col("met")
    ).alias("is_column")
    tiled = tiled.select(
        tile_id.alias("tile"),
        *side_flags,
        "node",
        "root",
        "buckets",
        "is_guest",
        "traits.*"
    )

    # Set the partition count explicitly: Spark sizes partitions by bytes, a poor proxy for the compute cost here.
    n_tiled_rows = members.agg(F.sum("n_groups")).first()[0] or 0
    n_cores = entries.sparkSession.sparkContext.defaultParallelism
    n_partitions = 1 + max(
        min(4 * n_cores, n_tiled_rows // MIN_GROUP_TEXTS),
        n_tiled_rows // (8 * MAX_GROUP_TEXTS),
    )
    candidates = (
        tiled.repartition(n_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(filter_candidates, tiled.schema)
    )
    with_texts = candidates.join(
        texts.select("node", "text").hint("shuffle_hash"), "node"
    ).repartition(n_partitions, "tile")
    return with_texts.groupBy("tile").applyInArrow(find_edges, "a long, b long")


def _group_buckets(entries: DataFrame) -> DataFrame:
    """Assign each bucket a group id (`crowd`): the largest bucket containing any of its representative nodes."""
    largest = entries.groupBy("node").agg(
        F.max(struct("size", "bucket")).alias("largest")
    )
    representatives = entries.groupBy("bucket", salt("node", N_REPRESENTATIVES)).agg(
        F.min("node").alias("node")
    )
    return (
        join_aggregates(representatives, largest, "node")
        .groupBy("bucket")
        .agg(F.max("largest")["bucket"].alias("crowd"))
    )


def _assign_length_blocks(
    entries: DataFrame, features: DataFrame, max_percent: int
) -> DataFrame:
    """Return each node with its `buckets` once per block (`cell`), keyed by bucket group and length class.

    A pair is compared in its longer text's class. Shorter texts replicated into that class are flagged `is_guest`.
    """

    def length_class(length: Column) -> Column:
        return F.length(F.bin(length))

    grouped_entries = join_aggregates(entries, _group_buckets(entries), "bucket")
    length = col("traits.length")
    max_match_length = (
        ceil(length * 100 / (100 - max(0, max_percent)))
        if max_percent < 100
        else lit(MAX_TEXT_LENGTH)
    )
    members = (
        grouped_entries.groupBy("crowd", "node", "root")
        .agg(collect_list("bucket").alias("buckets"))
        .join(features, "node")
        .withColumn(
            "class",
            explode(sequence(length_class(length), length_class(max_match_length))),
        )
        .withColumns(
            {
                "cell": xxhash64("crowd", "class"),
                "is_guest": col("class") > length_class(length),
            }
        )
    )
    n_groups = greatest(
        least(count("*") / MIN_GROUP_TEXTS, lit(ENOUGH_GROUPS)),
        count("*") / MAX_GROUP_TEXTS,
        2 * F.sum("n_bytes") / TILE_BYTES,
    )
    return with_group_aggregates(
        members, "cell", ceil(n_groups).alias("n_groups")
    ).drop("crowd", "class", "n_bytes")


def _shared_bucket_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated index pairs of row-side and column-side entries that share a bucket."""
    is_row, is_column = (tile[side].to_numpy() for side in ("is_row", "is_column"))
    buckets = tile["buckets"].combine_chunks()
    bucket_ids = buckets.flatten().to_numpy()
    parent_indices = pc.list_parent_indices(buckets).to_numpy()
    order = np.argsort(bucket_ids)
    shares_bucket = np.zeros((len(tile), len(tile)), bool)
    for members in np.split(
        parent_indices[order], np.flatnonzero(np.diff(bucket_ids[order])) + 1
    ):
        shares_bucket[members[is_row[members], None], members[is_column[members]]] = (
            True
        )
    a, b = np.nonzero(shares_bucket)
    is_canonical_pair = (a < b) | ~shares_bucket[b, a]
    return a[is_canonical_pair], b[is_canonical_pair]


def _candidate_pairs(
    tile: pa.Table, max_percent: int, max_edits: int | None
) -> np.ndarray:
    """Return indices and edit limits of cross-component pairs that pass the lower-bound filters, likeliest first."""
    roots, lengths, is_replica = (
        tile[name].to_numpy() for name in ("root", "length", "is_guest")
    )
    bitmaps = pc.list_flatten(tile["bitmap"]).to_numpy().reshape(-1, BITMAP_WORDS)
    a, b = _shared_bucket_pairs(tile)
    limits = edit_limits(np.maximum(lengths[a], lengths[b]), max_percent, max_edits)
    length_diffs = np.abs(lengths[a] - lengths[b])
    is_candidate = (
        (roots[a] != roots[b])
        & ~(is_replica[a] & is_replica[b])
        & (length_diffs <= limits)
    )
    a, b, limits, lower_bounds = (
        column[is_candidate] for column in (a, b, limits, length_diffs)
    )
    for start in range(0, len(a), PAIRS_PER_BATCH):
        batch = slice(start, start + PAIRS_PER_BATCH)
        lower_bounds[batch] = bitmap_lower_bounds(
            bitmaps[a[batch]], bitmaps[b[batch]], lower_bounds[batch]
        )
    indices = np.flatnonzero(lower_bounds <= limits)
    return np.stack([a, b, limits])[
        :, indices[np.argsort(lower_bounds[indices] / (limits[indices] + 1))]
    ]


def _spanning_forest(tile: pa.Table, pairs: np.ndarray) -> pa.Table:
    """Build a spanning forest of the tile's matches, skipping verification of pairs that are already connected."""
    texts = np.array(tile["text"].to_pylist(), object)
    roots = tile["root"].to_numpy().copy()
    edges = []
    batch_boundaries = np.diff(
        lengths_to_offsets(tile["length"].to_numpy()[pairs[:2]].max(axis=0))[:-1]
        // CHARS_PER_BATCH
    )
    for batch in np.split(pairs, np.flatnonzero(batch_boundaries) + 1, axis=1):
        a, b, limits = batch[:, roots[batch[0]] != roots[batch[1]]]
        is_match = verify_pairs(texts[a], texts[b], limits)
        for i, j in zip(a[is_match], b[is_match]):
            if roots[i] != roots[j]:
                edges.append((roots[i], roots[j]))
                roots[roots == roots[i]] = roots[j]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])
