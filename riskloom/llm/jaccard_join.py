"""Cluster documents with an exact Jaccard similarity self-join on word n-grams.

Under any global shingle ordering, two similar sets must share at least one shingle in their prefixes (their first few
shingles). Candidate pairs must therefore have overlapping prefixes under several orderings before their full sets are
compared (multiple prefix filtering, Rong et al. 2013). Every ordering puts rare shingles first, which keeps common
passages out of the prefixes.

1. Count the shingles exclusive to each document with a packed aggregation over the corpus. These sort first and cannot
   match, so documents whose prefix contains only exclusive shingles are pruned.
2. Collapse the remaining documents into one node per distinct shingle set.
3. Sort each node's shingles by frequency, and bucket the nodes by their prefix shingles under the first ordering.
4. Apply the other orderings' prefix filters to the candidate pairs from each bucket, then verify the remaining pairs.

Text is split on ASCII whitespace, A-Z is lowercased, and shingles are identified by 64-bit hashes. A text shorter than
the shingle size yields one shingle, and long texts are not truncated. Null, empty and blank texts have no shingles and
never match. Rows with null or duplicate ids are matched normally. Empty input produces an empty result.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    to_json,
    xxhash64,
)

from riskloom.llm.batches import (
    chunk_slices,
    to_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    tokenize,
)
from riskloom.llm.components import (
    join_aggregates,
    cluster_candidates,
    with_root,
    with_group_aggregates,
)
from riskloom.llm.packed import PACKED_SCHEMA, PackedAggregate, run_start_mask
from riskloom.llm.scratch import ScratchStorage
from riskloom.llm.text import document_key, keyed_rows, text_or_empty

WORD_BYTES = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
# Shingle counting is partitioned by hash range, with one slice per this many bytes of text.
TEXT_BYTES_PER_SLICE = 1 << 24
NO_OWNER = np.iinfo(np.int64).min


@dataclass(frozen=True)
class SetSimilarity:
    """Link two documents when the Jaccard similarity of their shingle sets is at least `min_percent` percent."""

    shingle_words: int = 5
    min_percent: int = 75
    n_orders: int = 3

    def prefix_length(self, size: int) -> int:
        """Return one plus the maximum number of a set's `size` shingles that can be missing from a matching set."""
        return size * (100 - self.min_percent) // 100 + 1

    def is_enough(self, n_common: Column, left: Column, right: Column) -> Column:
        return 100 * n_common.cast("long") >= self.min_percent * (
            left["size"] + right["size"] - n_common
        )

    def may_link(self, left: Column, right: Column) -> Column:
        """Positional filter: check that the threshold is reachable if the bucket's shingle is the first one shared."""
        return self.is_enough(least(left["remaining"], right["remaining"]), left, right)

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Add a `linked` flag, intersecting the sets only if their prefixes overlap under every additional ordering."""
        left, right = col("left"), col("right")
        filters = [
            arrays_overlap(left["prefixes"][n], right["prefixes"][n])
            for n in range(self.n_orders - 1)
        ]
        n_common = F.size(array_intersect(left["shared"], right["shared"]))
        return pairs.withColumn(
            "linked", reduce(and_, [*filters, self.is_enough(n_common, left, right)])
        )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    data, offsets = to_bytes_and_offsets(texts)
    tokens = tokenize(data.lower(), offsets, WORD_BYTES)
    # Zero-pad each text so that a short text still yields one full shingle.
    padding = shingle_words - 1
    padded = np.insert(tokens.hashes, np.repeat(tokens.bounds[1:], padding), 0)
    rolling_hashes = padded[: len(padded) - padding]
    for step in range(1, shingle_words):
        rolling_hashes = (
            mix64(rolling_hashes) + padded[step : len(rolling_hashes) + step]
        )

    sets = []
    for row, (token_start, token_end) in enumerate(pairwise(tokens.bounds.tolist())):
        start = token_start + row * padding
        count = max(token_end - token_start - padding, min(token_end - token_start, 1))
        hashes = np.sort(rolling_hashes[start : start + count])
        sets.append(hashes[run_start_mask(hashes)[:-1]])
    return sets


def _owner_hash() -> Column:
    """Return a bijective hash of `doc_id`, aliased as `owner`."""
    return xxhash64(col("doc_id").cast("long")).alias("owner")


def _sole_owner(owners: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.where(np.diff(bounds) == 1, owners[bounds[:-1]], NO_OWNER)


def _count_exclusive_shingles(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Compute `n_private` per `owner`: a lower bound on the number of its shingles found in no other document.

    Shingles are identified by 32 bits within a slice, so a rare collision only makes one appear shared. Duplicate ids
    are excluded from the result.
    """
    n_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_slices = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / TEXT_BYTES_PER_SLICE),
    )
    shingle_agg = PackedAggregate(n_slices, _sole_owner, np.uint32)
    owner_agg = PackedAggregate(
        n_slices, lambda counts, bounds: np.add.reduceat(counts, bounds[:-1])
    )

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
        ):
            sets = _shingle_sets(rows["text"], shingle_words)
            yield shingle_agg.pack(
                np.concatenate(sets),
                np.repeat(rows["owner"].to_numpy(), list(map(len, sets))),
            )

    def count_by_owner(shingles: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
        return owner_agg.pack(
            *np.unique(owners[owners != NO_OWNER].view(np.uint64), return_counts=True)
        )

    def to_record_batch(owners: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"owner": owners.view(np.int64), "n_private": counts})

    packed = documents.select(
        _owner_hash(), text_or_empty("text").alias("text")
    ).mapInArrow(pack_shingles, PACKED_SCHEMA)
    partial_counts = shingle_agg.reduce(packed, count_by_owner, PACKED_SCHEMA)
    return (
        owner_agg.reduce(partial_counts, to_record_batch, "owner long, n_private long")
        .unionByName(
            documents.select(_owner_hash(), lit(1).alias("row")),
            allowMissingColumns=True,
        )
        .groupBy("owner")
        .agg(F.sum("n_private").alias("n_private"), F.count("row").alias("n_rows"))
        .filter(col("n_rows") == 1)
        .repartition(n_slices)
    )


def _document_sets(
    documents: DataFrame, exclusive_counts: DataFrame, similarity: SetSimilarity
) -> DataFrame:
    """Return each row's `key`, set `size`, `digest` and `shingles`. The last two are null for pruned rows."""

    def shingles_if_candidate(
        shingles: np.ndarray, n_exclusive: int
    ) -> np.ndarray | None:
        is_candidate = len(shingles) and n_exclusive < similarity.prefix_length(
            len(shingles)
        )
        return shingles.view(np.int64) if is_candidate else None

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
        ):
            sets = _shingle_sets(rows["text"], similarity.shingle_words)
            candidate_sets = list(
                map(
                    shingles_if_candidate,
                    sets,
                    rows["n_private"].fill_null(0).to_pylist(),
                )
            )
            digests = [
                None if shingles is None else hashlib.sha256(shingles).digest()
                for shingles in candidate_sets
            ]
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "size": list(map(len, sets)),
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": pa.array(candidate_sets, pa.list_(pa.int64())),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), "text", _owner_hash())
    joined = texts.join(exclusive_counts.hint("shuffle_hash"), "owner", "left")
    schema = "key struct<doc_id: long, text_hash: long>, size long, digest binary, shingles array<long>"
    return joined.select(
        document_key(), text_or_empty("text").alias("text"), "n_private"
    ).mapInArrow(build_sets, schema)


def _build_prefix_sets(nodes: DataFrame, similarity: SetSimilarity) -> DataFrame:
    """Return candidate nodes with their `shared` shingles in the first ordering and their `prefixes` for the others.

    The first ordering sorts by frequency, the number of nodes containing a shingle. The others sort by the frequency's
    log2 magnitude and break ties pseudorandomly. A full prefix consists of the node's exclusive shingles followed by
    its first `n_prefix` shared shingles.
    """
    shingles = nodes.select("node", explode("shingles").alias("shingle"))
    shared_counts = shingles.groupBy("shingle").count().filter(col("count") > 1)
    shared_by_node = (
        join_aggregates(shingles, shared_counts.hint("shuffle_hash"), "shingle")
        .repartition("node")
        .groupBy("node")
        .agg(collect_list(struct("shingle", "count")).alias("shared"))
        .join(nodes.select("node", "size"), "node")
        .select("node", "size", "shared.shingle", "shared.count")
    )

    def build_row(node: int, size: int, hashes: np.ndarray, counts: np.ndarray) -> dict:
        n_prefix = max(0, similarity.prefix_length(size) - (size - len(hashes)))
        tiebreakers = [
            mix64(hashes.view(np.uint64) + np.uint64(seed))
            for seed in range(1, similarity.n_orders)
        ]
        ranks = [
            np.frexp(counts)[1].astype(np.uint64) << 58 | tiebreaker >> 6
            for tiebreaker in tiebreakers
        ]
        # 32 bits are enough for filtering: a collision only sends an extra pair to verification.
        prefixes = [np.sort(rank)[:n_prefix].astype(np.int32) for rank in ranks]
        shared = hashes[np.lexsort((hashes, counts))]
        return {
            "node": node,
            "size": size,
            "n_prefix": n_prefix,
            "shared": shared,
            "prefixes": prefixes,
        }

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        list_fields = {
            "shared": pa.list_(pa.int64()),
            "prefixes": pa.list_(pa.list_(pa.int32())),
        }
        schema = pa.schema(
            dict.fromkeys(["node", "size", "n_prefix"], pa.int64()) | list_fields
        )
        for batch in batches:
            offsets = lengths_to_offsets(batch["shingle"].value_lengths().to_numpy())[
                1:-1
            ]
            columns = [batch[name].to_pylist() for name in ("node", "size")]
            columns += [
                np.split(batch[name].flatten().to_numpy(), offsets)
                for name in ("shingle", "count")
            ]
            yield pa.RecordBatch.from_pylist(
                [row for row in map(build_row, *columns) if row["n_prefix"]], schema
            )

    output_schema = "node long, size long, n_prefix long, shared array<long>, prefixes array<array<int>>"
    return shared_by_node.mapInArrow(compute_prefixes, output_schema)


def _find_duplicate_groups(
    documents: DataFrame, similarity: SetSimilarity
) -> DataFrame:
    """Return each row's `key`, set `size` and the `first` key of its group, which is null for pruned rows."""
    with ScratchStorage(documents.sparkSession) as scratch:
        exclusive_counts = scratch.table(
            _count_exclusive_shingles(documents, similarity.shingle_words),
            "private-shingles",
        )
        sets = scratch.table(
            _document_sets(documents, exclusive_counts, similarity), "shingle-sets"
        )
        nulls_last_key = struct(col("key.doc_id").isNull().alias("has_no_id"), "key")
        nodes = (
            sets.filter(col("digest").isNotNull())
            .groupBy("digest", "size")
            .agg(
                first("shingles").alias("shingles"),
                F.min(nulls_last_key).alias("first_copy"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        nodes = scratch.table(nodes, "distinct-sets")
        prefix_sets = scratch.table(
            _build_prefix_sets(nodes, similarity), "ordered-sets"
        )

        # The set with the highest fraction of shared shingles is most likely the original, so prefer it as the pivot.
        entries = prefix_sets.select(
            "node",
            "size",
            F.size("shared").alias("n_shared"),
            posexplode(F.slice("shared", 1, col("n_prefix").cast("int"))).alias(
                "position", "bucket"
            ),
        ).select(
            "bucket",
            "node",
            (-col("n_shared") / col("size")).alias("priority"),
            struct(
                "size", (col("n_shared") - col("position")).alias("remaining")
            ).alias("traits"),
        )
        records = prefix_sets.select(
            "node", struct("size", "prefixes", "shared").alias("record")
        )
        roots = cluster_candidates(
            entries, records, similarity.verify, scratch, similarity.may_link
        )

        nodes_with_root = with_root(nodes.select("node", "digest", "first_copy"), roots)
        grouped = with_group_aggregates(
            nodes_with_root, "root", F.min("first_copy")["key"].alias("first")
        )
        # Pruned rows bypass the join to avoid skew on their null digest.
        groups = sets.join(grouped, "digest").unionByName(
            sets.filter("digest IS NULL"), allowMissingColumns=True
        )
        return scratch.result(
            groups.select("key", "size", "first"), "similar-documents", sparse=True
        )


def similar_documents(
    documents: DataFrame, similarity: SetSimilarity = SetSimilarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected component) per input row."""
    return _find_duplicate_groups(documents, similarity).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        coalesce("first", "key")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SetSimilarity = SetSimilarity()
) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged. Rows without shingles are always kept."""
    duplicates = (
        _find_duplicate_groups(documents, similarity)
        .filter(col("first").isNotNull())
        .groupBy("key", (col("key") == col("first")).alias("is_first"))
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    rows = keyed_rows(documents)
    deduplicated = rows.join(duplicates.hint("shuffle_hash"), "key", "left_anti")
    tied_keys = duplicates.filter("is_first")
    if not tied_keys.isEmpty():
        tied_rows = rows.join(tied_keys, "key", "left_semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("key").agg(min_by("row", to_json("row")))
        )
    return deduplicated.select("row.*")
