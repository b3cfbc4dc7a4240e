"""Exact edit distance threshold checks over code points, using the diagonal transition algorithm (Ukkonen 1985).

A pair at distance d costs about d * d steps on top of scanning the texts. Each edit is vectorised across a chunk.
Before that, a lower bound rejects most dissimilar pairs and an upper bound accepts most long near-duplicates.
Pairs that need more than a few edits fall back to a bit-parallel search, which computes a whole column of the dynamic
programming (DP) matrix per step. Large batches of short pairs use vectorised banded DP instead.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from riskloom.llm.batches import chunk_slices, lengths_to_offsets
from riskloom.llm.grams import edit_distance_lower_bound, ngram_hashes

# Sentinels outside the Unicode range, so the end of a text never matches anything on the other side.
LEFT_END, RIGHT_END = 0x110000, 0x110001
CHARS_PER_BATCH = 1 << 20
COLUMNS_PER_BATCH = 256
# Shorter n-grams are shared by unrelated texts; with longer ones, each edit changes more n-grams.
NGRAM_CHARS = 4
# The exact search is cheap up to this many edits.
SMALL_EDIT_LIMIT = 256
# Long pairs are split after shared n-grams of CUT_CHARS characters, sampled at a rate of 1 in CUT_SPACING.
CUT_CHARS, CUT_SPACING = 16, 32
# Splitting only pays off for texts longer than this.
LONG_TEXT_CHARS = 10_000
# Approximate cost of one bit-parallel column, measured in diagonal transition steps.
STEPS_PER_COLUMN = 10
# Batch sizes for banded DP: the fewest pairs worth vectorising, and the most whose bands fit in the CPU cache.
MIN_ABREAST, MAX_ABREAST = 24, 384
STEPS_PER_CHECK = 32
# Even above the small edit limit, banded DP beats a per-pair search for bands of up to this many cells.
SMALL_MATRIX_CELLS = 1 << 19
# Approximate maximum text size and pair count per tile.
TILE_BYTES, TILE_PAIRS = 1 << 26, 1 << 18


def _concat_code_points(
    texts: Sequence[str], sentinel: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all code points with `sentinel` after each text, plus start offsets and lengths as column vectors."""
    offsets = lengths_to_offsets(list(map(len, texts)))
    code_points = np.insert(
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32),
        offsets[1:],
        sentinel,
    )
    return (
        code_points,
        (offsets[:-1] + np.arange(len(texts)))[:, None],
        np.diff(offsets)[:, None],
    )


def _common_prefix_lengths(
    left: np.ndarray, left_pos: np.ndarray, right: np.ndarray, right_pos: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, using an exponentially growing lookahead."""

    def is_mismatch(left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        return left.take(left_idx, mode="clip") != right.take(right_idx, mode="clip")

    lengths = np.zeros_like(left_pos)
    active = np.flatnonzero(~is_mismatch(left_pos, right_pos))
    width = 1
    while len(active):
        width = max(1, min(4 * width, CHARS_PER_BATCH // len(active)))
        lookahead = lengths[active, None] + np.arange(width)
        mismatches = is_mismatch(
            left_pos[active, None] + lookahead, right_pos[active, None] + lookahead
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch]
    return lengths


def _bounded_edit_distances(
    lefts: Sequence[str], rights: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Return each pair's exact edit distance if it is within the pair's limit, and an upper bound otherwise."""
    left, left_starts, heights = _concat_code_points(lefts, LEFT_END)
    right, right_starts, widths = _concat_code_points(rights, RIGHT_END)
    distances = np.zeros(len(limits), np.int64)
    active = np.arange(len(limits))
    rows = np.zeros((len(active), 1), np.int64)
    edits = 0
    while len(active):
        diagonals = np.arange(-edits, edits + 1)
        rows = np.minimum(rows, np.minimum(heights[active], widths[active] - diagonals))
        left_pos = left_starts[active] + rows
        right_pos = right_starts[active] + diagonals + rows
        rows += _common_prefix_lengths(
            left, left_pos.ravel(), right, right_pos.ravel()
        ).reshape(rows.shape)
        reached_end = (
            (rows == heights[active]) & (diagonals == widths[active] - heights[active])
        ).any(axis=1)

        is_pending = ~reached_end & (edits < limits[active])
        done = active[~is_pending]
        # The remaining suffixes need at most one edit per character of the longer suffix.
        distances[done] = edits + (
            np.maximum(heights[done], widths[done] - diagonals) - rows[~is_pending]
        ).min(axis=1)
        active, edits = active[is_pending], edits + 1
        prev_rows = np.full((len(active), 2 * edits + 3), -1)
        prev_rows[:, 2:-2] = rows[is_pending]
        rows = np.maximum(
            np.maximum(prev_rows[:, 1:-1], prev_rows[:, 2:]) + 1, prev_rows[:, :-2]
        )
    return distances


def within_edit_distance(
    lefts: Sequence[str], rights: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Return whether each pair of texts is within its limit of insertions, deletions and substitutions."""
    return _bounded_edit_distances(lefts, rights, limits) <= limits


def _sample_unique_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Sample the n-grams that occur exactly once in the text, and return their hashes and end positions."""
    hashes = ngram_hashes([text], CUT_CHARS)[0][: len(text)]
    positions = np.flatnonzero(hashes % CUT_SPACING == 0)
    distinct, first_idx, counts = np.unique(
        hashes[positions], return_index=True, return_counts=True
    )
    return distinct[counts == 1], positions[first_idx[counts == 1]] + 1


def _alignment_points(left: str, right: str) -> np.ndarray:
    """Return position pairs for the longest common subsequence of the two texts' sampled unique n-grams."""
    (left_hashes, left_ends), (right_hashes, right_ends) = _sample_unique_ngrams(
        left
    ), _sample_unique_ngrams(right)
    _, left_idx, right_idx = np.intersect1d(
        left_hashes, right_hashes, assume_unique=True, return_indices=True
    )
    matches = np.column_stack((left_ends[left_idx], right_ends[right_idx]))[
        np.argsort(left_ends[left_idx])
    ]
    tails, ranks, chain = [], [], []
    for position in matches[:, 1].tolist():
        ranks.append(rank := bisect_left(tails, position))
        tails[rank : rank + 1] = [position]
    for i in reversed(range(len(ranks))):
        if ranks[i] == len(tails) - len(chain) - 1:
            chain.append(i)
    return matches[chain[::-1]]


def edit_distance_upper_bound(left: str, right: str) -> int:
    """Return an upper bound on the edit distance by summing the edits of the segments between alignment points."""
    lefts, rights = (
        [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]
        for text, split_points in zip(
            (left, right), _alignment_points(left, right).T.tolist()
        )
    )
    return int(
        _bounded_edit_distances(
            lefts, rights, np.full(len(lefts), SMALL_EDIT_LIMIT)
        ).sum()
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which does not change the edit distance."""
    left_chars = _to_code_points(left)
    right_chars = _to_code_points(right)
    min_len = min(len(left), len(right))
    start = np.append(left_chars[:min_len] != right_chars[:min_len], True).argmax()
    end = np.append(
        left_chars[::-1][: min_len - start] != right_chars[::-1][: min_len - start],
        True,
    ).argmax()
    return left[start : len(left) - end], right[start : len(right) - end]


def within_edit_distance_myers(left: str, right: str, limit: int) -> bool:
    """Return whether two texts are within `limit` edits, encoding each DP column as bit vectors (Myers 1999).

    Only rows reachable by an alignment within the limit are kept: from `low`, whose score is `base_score`, to `high`.
    `vp` and `vn` hold the positive and negative vertical deltas, `hp` the positive horizontal deltas, and `d0` the zero
    diagonal deltas.
    """
    shorter, longer = sorted((_to_code_points(left), _to_code_points(right)), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > limit:
        return False
    slack, low, high, base_score, vp, vn = (limit - length_diff) // 2, 0, 0, 0, 0, 0

    def score_at(row: int) -> int:
        prefix_mask = (1 << row - low) - 1
        return (
            base_score + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
        )

    for start in range(0, len(shorter), COLUMNS_PER_BATCH):
        end = min(len(shorter), start + COLUMNS_PER_BATCH)
        new_low = max(0, start - slack)
        new_high = min(len(longer), end + length_diff + slack)
        vp |= (1 << new_high - low) - (1 << high - low)
        base_score, vp, vn = (
            score_at(new_low) + end - start,
            vp >> new_low - low,
            vn >> new_low - low,
        )
        low, high, band_mask = new_low, new_high, (1 << new_high - new_low) - 1
        chars, char_indices = np.unique(shorter[start:end], return_inverse=True)
        packed_matches = np.packbits(
            chars[:, None] == longer[low:high], axis=1, bitorder="little"
        )
        match_masks = [
            int.from_bytes(row.tobytes(), "little") for row in packed_matches
        ]
        for char_idx in char_indices.tolist():
            xv = match_masks[char_idx] | vn
            d0 = (((xv & vp) + vp) ^ vp) | xv
            hp = (vn | (band_mask ^ (d0 | vp))) << 1 | 1
            vp, vn = (
                (vp & d0) << 1 | (band_mask ^ (d0 | hp))
            ) & band_mask, hp & d0 & band_mask
        # Exit early: scores never decrease along the diagonal that ends in the last cell.
        if score_at(end + length_diff) > limit:
            return False
    return True


def _to_padded_matrix(texts: Sequence[str], n_rows: int, first_row: int) -> np.ndarray:
    """Return one column of code points per text, starting at `first_row` and padded at both ends with one sentinel."""
    code_points = np.full((len(texts), n_rows), LEFT_END, np.uint32)
    for row, text in zip(code_points, texts):
        row[first_row : first_row + len(text)] = _to_code_points(text)
    return np.ascontiguousarray(code_points.T)


def within_by_bands(
    lefts: Sequence[str], rights: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Compute `within_edit_distance` by banded DP, for limits up to a few hundred and length differences within them.

    Each step advances every diagonal reachable within a limit by one cell: first the even diagonals, then the odd ones.
    A common prefix or suffix does not change the distance, so all DP matrices are padded to the same size.
    """
    shorter, longer = zip(*(sorted(pair, key=len) for pair in zip(lefts, rights)))
    lengths = np.array(list(map(len, longer)))
    length_diffs = lengths - list(map(len, shorter))
    n_below, n_above = (
        int((limits + sign * length_diffs).max()) // 4 + 1 for sign in (-1, 1)
    )
    width = n_below + n_above + 1
    n_rows = lengths.max() + STEPS_PER_CHECK + width + 1
    source, target = _to_padded_matrix(shorter, n_rows, n_above)[
        ::-1
    ].copy(), _to_padded_matrix(longer, n_rows, n_below)
    scores = np.abs(np.arange(-2 * n_below, 2 * n_above + 2, dtype=np.int16))[
        :, None
    ].repeat(len(limits), axis=1)
    even, odd, active = scores[::2].copy(), scores[1::2].copy(), np.arange(len(limits))
    is_within = np.zeros(len(limits), bool)
    for start in range(0, lengths.max() + 1, STEPS_PER_CHECK):
        for step in range(start, start + STEPS_PER_CHECK):
            chars = source[n_rows - step - width : n_rows - step]
            even += chars != target[step : step + width]
            indel_scores = odd + 1
            np.minimum(even, indel_scores, out=even)
            np.minimum(even[1:], indel_scores[:-1], out=even[1:])
            odd += chars != target[step + 1 : step + width + 1]
            indel_scores = even + 1
            np.minimum(odd, indel_scores, out=odd)
            np.minimum(odd[:-1], indel_scores[1:], out=odd[:-1])
        # Prune early: scores never decrease along the diagonal that ends in the last cell.
        final_diag = length_diffs[active] // 2 + n_below, np.arange(len(active))
        is_within[active] = (
            np.where(length_diffs[active] % 2, odd[final_diag], even[final_diag])
            <= limits[active]
        )
        is_pending = is_within[active] & (lengths[active] > start + STEPS_PER_CHECK)
        if not is_pending.any():
            break
        if 2 * is_pending.sum() <= len(active):
            active, source, target, even, odd = (
                x.compress(is_pending, -1) for x in (active, source, target, even, odd)
            )
        # Clip to prevent overflow; the exact score is irrelevant once it exceeds every limit.
        even, odd = (x.clip(max=int(limits.max()) + 1) for x in (even, odd))
    return is_within


def verify_pairs(
    lefts: Sequence[str], rights: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Compute `within_edit_distance`, batching pairs with small, similar limits when there are enough of them."""
    is_within = np.zeros(len(limits), bool)
    limit_buckets = defaultdict(list)
    remaining = []
    for i, (left, right, limit) in enumerate(zip(lefts, rights, limits.tolist())):
        if abs(len(left) - len(right)) > limit:
            continue
        left, right = _strip_common_affixes(left, right)
        max_len = max(len(left), len(right))
        if max_len <= limit:
            is_within[i] = True
        elif (limit < SMALL_EDIT_LIMIT and len(left) <= LONG_TEXT_CHARS) or max(
            limit, SMALL_EDIT_LIMIT
        ) * max_len <= SMALL_MATRIX_CELLS:
            limit_buckets[limit.bit_length()].append((limit, i, left, right))
        else:
            remaining.append((limit, i, left, right))

    def verify_batch(verifier: Callable[..., np.ndarray], pairs: list[tuple]) -> None:
        batch_limits, indices, *texts = (
            [pair[field] for pair in pairs] for field in range(4)
        )
        is_within[indices] = verifier(*texts, np.array(batch_limits))

    for pairs in limit_buckets.values():
        if len(pairs) < MIN_ABREAST:
            remaining += pairs
            continue
        for batch in batched(
            sorted(pairs), math.ceil(len(pairs) / math.ceil(len(pairs) / MAX_ABREAST))
        ):
            verify_batch(within_by_bands, batch)
    verify_batch(_verify_with_bounds, remaining)
    return is_within


def _verify_with_bounds(
    lefts: Sequence[str], rights: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Verify pairs using lower and upper bounds, running an exact search only when the bounds are inconclusive."""
    is_within = np.zeros(len(limits), bool)
    close_pairs = {}
    for i, (left, right, limit) in enumerate(zip(lefts, rights, limits.tolist())):
        min_edits = edit_distance_lower_bound(left, right, NGRAM_CHARS)
        cap = math.isqrt(STEPS_PER_COLUMN * len(left))
        if min_edits > limit:
            continue
        if (
            len(left) > LONG_TEXT_CHARS
            and 2 * min_edits <= limit
            and edit_distance_upper_bound(left, right) <= limit
        ):
            is_within[i] = True
        elif 2 * min_edits <= cap:
            close_pairs[i] = left, right, min(limit, cap)
        else:
            is_within[i] = within_edit_distance_myers(left, right, limit)
    lefts, rights, caps = (
        [pair[field] for pair in close_pairs.values()] for field in range(3)
    )
    for (i, (left, right, cap)), bound in zip(
        close_pairs.items(), _bounded_edit_distances(lefts, rights, np.array(caps))
    ):
        limit = int(limits[i])
        is_within[i] = bound <= limit or (
            cap < limit and within_edit_distance_myers(left, right, limit)
        )
    return is_within


def edit_limits(
    max_lengths: np.ndarray, max_percent: int, max_edits: int | None
) -> np.ndarray:
    return (
        (max_lengths.astype(np.int64) * max_percent // 100)
        .clip(0, max_edits)
        .astype(np.int64)
    )


def is_within_edit_limit(
    left: Column | str, right: Column | str, max_percent: int, max_edits: int | None
) -> Column:
    """Return a boolean column indicating whether two non-null texts are within the edit limit.

    The limit is `max_percent` of the longer text's length, capped at `max_edits` if given.
    """

    @arrow_udf("boolean")
    def verify_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lefts, rights in batches:
            limits = edit_limits(
                np.maximum(pc.utf8_length(lefts), pc.utf8_length(rights)),
                max_percent,
                max_edits,
            )
            for chunk in chunk_slices(lefts):
                yield pa.array(
                    verify_pairs(
                        lefts[chunk].to_pylist(),
                        rights[chunk].to_pylist(),
                        limits[chunk],
                    )
                )

    return verify_udf(left, right)


def verify_in_tiles(
    pairs: DataFrame, texts: DataFrame, max_percent: int, max_edits: int | None
) -> DataFrame:
    """Add a `linked` column to `pairs`, using the same check as `is_within_edit_limit`.

    `pairs` should be materialised, with columns `a` and `b` referencing nodes in `texts(node, text)`.
    Nodes are hash-partitioned into groups, and each tile holds the pairs between two groups. A text is shuffled once
    per tile that needs it, regardless of how many of that tile's pairs reference it.
    """
    degrees = (
        pairs.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    sizes = degrees.join(
        texts.select("node", octet_length("text").alias("size")), "node"
    )
    n_endpoints, n_bytes = sizes.agg(F.sum("count"), F.sum("size")).first()
    if not n_endpoints:
        return pairs.withColumn("linked", lit(False))
    n_tiles = max(
        4 * pairs.sparkSession.sparkContext.defaultParallelism,
        n_endpoints // (2 * TILE_PAIRS),
    )
    n_groups = max(math.isqrt(2 * n_tiles), math.ceil(2 * n_bytes / TILE_BYTES))
    group_a, group_b = (pmod(xxhash64(column), lit(n_groups)) for column in ("a", "b"))
    tiled_pairs = pairs.withColumn(
        "tile", least(group_a, group_b) * n_groups + greatest(group_a, group_b)
    )
    tile_nodes = tiled_pairs.select(
        col("tile").alias("home"), explode(array("a", "b")).alias("node")
    ).distinct()

    def verify_tile(tile: pa.Table, nodes: pa.Table) -> pa.Table:
        strings = np.array(nodes["text"].to_pylist(), object)
        lengths = pc.utf8_length(nodes["text"]).to_numpy()
        a, b = (
            pc.index_in(tile[column], nodes["node"]).to_numpy() for column in ("a", "b")
        )
        max_lengths = np.maximum(lengths[a], lengths[b])
        limits = edit_limits(max_lengths, max_percent, max_edits)
        splits = np.diff(lengths_to_offsets(max_lengths)[:-1] // CHARS_PER_BATCH)
        batches = np.split(np.arange(len(a)), np.flatnonzero(splits) + 1)
        linked = np.concatenate(
            [
                verify_pairs(strings[a[idx]], strings[b[idx]], limits[idx])
                for idx in batches
            ]
        )
        return tile.drop_columns("tile").append_column("linked", pa.array(linked))

    # Repartition explicitly: Spark would size partitions by bytes, which is a poor proxy for the compute cost here.
    n_tasks = max(n_tiles, n_groups)
    tile_texts = (
        tile_nodes.join(texts, "node").repartition(n_tasks, "home").groupBy("home")
    )
    schema = pairs.withColumn("linked", lit(None).cast("boolean")).schema
    return (
        tiled_pairs.repartition(n_tasks, "tile")
        .groupBy("tile")
        .cogroup(tile_texts)
        .applyInArrow(verify_tile, schema)
    )
