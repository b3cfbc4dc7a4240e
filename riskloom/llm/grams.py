"""Character n-gram sketches of texts. An edit changes only the n-grams that overlap it."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, get, struct

from riskloom.llm.batches import map_chunks, mix64, lengths_to_offsets

ANCHOR_CHARS = 12
ANCHOR_BANDS = 64
BAND_ANCHORS = 3
N_BINS = ANCHOR_BANDS * BAND_ANCHORS
NO_ANCHOR = np.iinfo(np.uint64).max
BITMAP_CHARS, BITMAP_WORDS = 3, 64
# Small enough for a chunk's hashes to fit in the CPU cache.
SKETCH_BYTES = 1 << 17


def _combine_hashes(
    prefix_hashes: np.ndarray, suffix_hashes: np.ndarray, suffix_len: int
) -> np.ndarray:
    """Combine prefix and suffix hashes into the polynomial hashes of the full n-grams."""
    hashes = prefix_hashes[: len(suffix_hashes)] * np.uint64(
        pow(0x9E3779B97F4A7C15, suffix_len, 1 << 64)
    )
    hashes += suffix_hashes
    return hashes


def ngram_hashes(texts: Sequence[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram, including the padded n-grams at both ends of each text."""
    padding = "\0" * (size - 1)
    code_points = np.frombuffer(
        padding.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    # As in binary exponentiation, each bit of `size` doubles the n-gram length, and a set bit adds one character.
    hashes, length = code_points, 1
    for bit in f"{size:b}"[1:]:
        hashes = _combine_hashes(hashes, hashes[length:], length)
        length = 2 * length
        if bit == "1":
            hashes = _combine_hashes(hashes, code_points[length:], 1)
            length = length + 1
    return mix64(hashes), np.repeat(
        np.arange(len(texts)), [len(text) + size - 1 for text in texts]
    )


class AnchorBands:
    """Computes MinHash LSH bands, whose collision probability depends on the edit rate rather than on text length.

    An anchor is the n-gram with the minimum hash in one bin of the hash range (one-permutation hashing). With 5%
    scattered edits, two texts match in over a third of the bins, and so share a band about 95% of the time.
    """

    def __init__(self):
        # Densification: each empty bin probes the others in its own order to decorrelate the bands (Shrivastava 2017).
        self.donors = (
            mix64(np.arange(N_BINS * N_BINS, dtype=np.uint64))
            .reshape(N_BINS, -1)
            .argsort(axis=1)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        hashes, text_idx = ngram_hashes(texts.to_pylist(), ANCHOR_CHARS)
        min_hashes = np.full((len(texts), N_BINS), NO_ANCHOR, np.uint64)
        np.minimum.at(
            min_hashes.ravel(),
            text_idx * N_BINS + ((hashes >> 32) * N_BINS >> 32).view(np.int64),
            hashes,
        )

        anchors, (rows, bins) = min_hashes.copy(), np.nonzero(min_hashes == NO_ANCHOR)
        for probe_bins in np.split(self.donors, [4, 16, 64], axis=1):
            candidates = min_hashes[rows[:, None], probe_bins[bins]]
            anchors[rows, bins] = selected = candidates[
                np.arange(len(rows)), (candidates != NO_ANCHOR).argmax(axis=1)
            ]
            rows = rows[selected == NO_ANCHOR]
            bins = bins[selected == NO_ANCHOR]

        bands = np.arange(ANCHOR_BANDS, dtype=np.uint64)
        for anchor_slice in np.split(anchors, BAND_ANCHORS, axis=1):
            bands = mix64(bands + anchor_slice)
        return _to_list_array(bands)


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([rows.shape[1]] * len(rows)), rows.view(np.int64).ravel()
    )


def _ngram_bitmaps(texts: pa.Array) -> pa.Array:
    """Build a bitmap per text, setting a bit for each n-gram occurrence. Repeated occurrences are hashed separately."""
    bits = np.zeros((len(texts), 64 * BITMAP_WORDS), bool)
    for row, text in zip(bits, texts.to_pylist()):
        hashes = np.sort(ngram_hashes([text], BITMAP_CHARS)[0])
        occurrence_idx = np.arange(len(hashes)) - np.searchsorted(hashes, hashes)
        row[mix64(hashes + occurrence_idx.astype(np.uint64)) % len(row)] = True
    return _to_list_array(np.packbits(bits, axis=1).view(np.uint64))


def ngram_counts(text: Column) -> Column:
    """Return a struct of the text's `length` and its n-gram counts encoded as a `bitmap`."""
    bitmap = map_chunks(text, lambda: _ngram_bitmaps, "array<long>", SKETCH_BYTES)
    return struct(F.length(text).cast("long").alias("length"), bitmap.alias("bitmap"))


def passes_ngram_filter(left: Column, right: Column, limit: Column) -> Column:
    """Compare two `ngram_counts` structs, returning false only if the edit distance exceeds `limit` (Ukkonen 1992).

    A substitution removes and adds up to n n-grams each, and an insertion or deletion changes one n-gram fewer.
    The Hamming distance between the bitmaps is a lower bound on the number of differing n-grams.
    """
    length_diff = F.abs(left["length"] - right["length"])
    bit_diffs = [
        bit_count(get(left["bitmap"], i).bitwiseXOR(get(right["bitmap"], i)))
        for i in range(BITMAP_WORDS)
    ]
    return (length_diff <= limit) & (
        sum(bit_diffs, length_diff) <= 2 * BITMAP_CHARS * limit
    )


def bitmap_lower_bounds(
    lefts: np.ndarray, rights: np.ndarray, length_diffs: np.ndarray
) -> np.ndarray:
    """Return the edit distance lower bound used by `passes_ngram_filter` for each pair of bitmap rows."""
    bit_diffs = np.bitwise_count((lefts ^ rights).view(np.uint64)).sum(
        axis=1, dtype=np.int64
    )
    return -(-(bit_diffs + length_diffs) // (2 * BITMAP_CHARS))


def edit_distance_lower_bound(left: str, right: str, size: int) -> int:
    """Return a lower bound on the edit distance, based on the counts of n-grams of `size` characters."""
    hashes, text_idx = ngram_hashes([left, right], size)
    bins = (hashes >> 62 - len(hashes).bit_length()).view(np.int64)
    ngram_distance = int(np.abs(np.bincount(bins, 2 * text_idx - 1)).sum())
    return -(-(ngram_distance + abs(len(left) - len(right))) // (2 * size))
