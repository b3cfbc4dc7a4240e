"""Document fingerprints based on the randomised CGK edit embedding (Chakraborty et al. 2016; Zhang and Zhang 2017).

At each step, a random walk emits the character at its pointer, then advances or stays according to a random bit that
depends only on the step and that character. All texts share these bits, so two walks misaligned by an edit soon
resynchronise: a small edit distance maps to a small Hamming distance. A fingerprint samples steps across the full
length of several walks. Texts that match on a band of samples become candidate pairs. Scattered edits keep long walks
misaligned, so texts that match on a band of content-defined anchors (MinHash values) are candidates too. Candidates
are then verified by edit distance.

Null texts are treated as empty, and long texts are not truncated. Identical texts, including duplicate rows, have the
same fingerprint and form one group, as do all empty texts. Rows with a null or duplicate id are grouped like any other.
An empty input produces an empty result.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    lit,
    octet_length,
    sequence,
    substring,
    transform,
    xxhash64,
)

from riskloom.llm.batches import (
    chunk_slices,
    to_binary_array,
    to_bytes_and_offsets,
    map_chunks,
    mix64,
    lengths_to_offsets,
)
from riskloom.llm.components import (
    drop_singleton_buckets,
    cluster_candidates,
    with_root,
    with_group_aggregates,
)
from riskloom.llm.edit_crowds import link_large_buckets
from riskloom.llm.edit_distance import is_within_edit_limit, verify_in_tiles
from riskloom.llm.grams import (
    ANCHOR_BANDS,
    SKETCH_BYTES,
    AnchorBands,
    ngram_counts,
    passes_ngram_filter,
)
from riskloom.llm.scratch import ScratchStorage
from riskloom.llm.text import text_or_empty
from riskloom.operators.joins import lookup_join

N_WALKS = 6
SAMPLES_PER_WALK = 40
FINGERPRINT_BYTES = N_WALKS * SAMPLES_PER_WALK
BAND_SAMPLES = 10
# Anchor bands are shuffled in batches, so each batch can free its disk space before the next one runs.
BANDS_PER_BATCH = 32
# Maximum edit distance between near-duplicates, as a percentage of the longer text's length.
MAX_EDIT_PERCENT = 10

# All walks read from one circular tape of random bits, with a separate offset for each character and each walk.
TAPE_BITS = 1 << 16
# Walks are vectorised across texts, so a larger chunk amortises the steps of its longest text over more texts.
CHUNK_BYTES = 1 << 23
CHARS_PER_BATCH = 1 << 16
# Step counts are stored per strip of this many characters. Only strips that contain a sample are recomputed.
STRIP_CHARS = 8


class Embedder:
    """Computes fingerprints from shared pseudorandom tables that are identical across tasks and runs."""

    def __init__(self):
        positions = np.arange(TAPE_BITS)
        set_bits = np.flatnonzero(np.tile(mix64(positions.astype(np.uint64)) & 1, 2))
        # For each tape position, the number of steps until the pointer advances.
        self.stays = (
            set_bits[np.searchsorted(set_bits, positions)] - positions + 1
        ).astype(np.uint16)
        self.onward = positions.astype(np.uint16) + self.stays
        self.origins = (np.arange(N_WALKS) * (TAPE_BITS // N_WALKS)).astype(np.uint16)

        # Precompute the steps at which each size-1 reservoir sample is replaced. This keeps sampling uniform over a
        # walk of any length, and walks of similar length mostly sample the same steps.
        self.replacements = np.zeros((64, FINGERPRINT_BYTES))
        draws = (
            mix64(
                np.arange(self.replacements.size, dtype=np.uint64) + TAPE_BITS
            ).reshape(64, -1)
            / 2.0**64
        )
        for i in range(1, 64):
            self.replacements[i] = np.floor(
                (self.replacements[i - 1] + 1) / draws[i]
            ).clip(max=2.0**62)

    def walk(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of steps each walk spends on each row of `symbols` (a character or a strip)."""
        strips = symbols if symbols.ndim == 2 else symbols[:, None]
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        width = strips.shape[1]
        starts = offsets[longest_first]
        lengths = lengths[longest_first]
        tape_pos = self.origins[:, None].repeat(len(lengths), axis=1)
        n_done = 0
        # The extra last column absorbs writes from blocks that run past the end of a text.
        step_counts = np.empty((N_WALKS, len(strips) + 1), np.uint16)
        while n_active := np.count_nonzero(lengths > n_done):
            local_idx = np.arange(
                n_done,
                min(lengths[0], n_done + CHARS_PER_BATCH // (width * n_active) + 1),
            )[:, None]
            strip_idx = np.where(
                local_idx < lengths[:n_active], local_idx + starts[:n_active], -1
            )
            chars = (
                strips.take(strip_idx, axis=0).swapaxes(1, 2).reshape(-1, 1, n_active)
            )
            # Each row holds the next character of every active text, repeated per walk. It starts as a delta from the
            # previous character and is updated in place to a tape position.
            block = np.diff(chars, axis=0, prepend=np.uint16(0)).repeat(N_WALKS, axis=1)
            cursors = tape_pos[:, :n_active].ravel()
            advance = self.onward.take
            for row in block.reshape(len(block), -1):
                row += cursors
                cursors = advance(row, mode="wrap")
            end_pos = advance(block[width - 1 :: width]) - chars[width - 1 :: width]
            step_counts[:, strip_idx] = np.diff(
                end_pos, axis=0, prepend=tape_pos[None, :, :n_active]
            ).swapaxes(0, 1)
            tape_pos = end_pos[-1]
            n_done = n_done + len(local_idx)
        return step_counts[:, :-1].T

    def steps_within(
        self, strips: np.ndarray, walk: int, prior_steps: np.ndarray
    ) -> np.ndarray:
        """Return cumulative step counts by character and strip, for a walk entering each strip after `prior_steps`."""
        start_pos = self.origins[walk] + prior_steps.astype(np.uint16)
        cum_steps = [np.uint16(0)]
        for chars in strips.T:
            cum_steps.append(
                cum_steps[-1] + self.stays.take(start_pos + cum_steps[-1] + chars)
            )
        return np.array(cum_steps[1:])

    def sampled_steps(self, walk: int, n_steps: np.ndarray) -> np.ndarray:
        replacements = self.replacements.T[
            walk * SAMPLES_PER_WALK : (walk + 1) * SAMPLES_PER_WALK
        ].astype(np.int64)
        return np.column_stack(
            [
                steps[np.searchsorted(steps, n_steps.clip(1)) - 1]
                for steps in replacements
            ]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        lengths = pc.utf8_length(texts).to_numpy()
        offsets = lengths_to_offsets(-(-lengths // STRIP_CHARS))
        chars, symbols = _split_into_strips(texts, offsets)
        step_counts = self.walk(symbols, offsets)

        samples = np.zeros((len(texts), N_WALKS, SAMPLES_PER_WALK), np.uint8)
        non_empty = np.flatnonzero(lengths)
        last_strips = offsets[non_empty + 1] - 1
        last_chars = (lengths[non_empty] - 1) % STRIP_CHARS
        step_offsets = np.zeros(len(symbols) + 1, np.int64)
        for walk in range(N_WALKS):
            step_offsets[1:] = step_counts[:, walk]
            np.cumsum(step_offsets, out=step_offsets)
            first_steps = step_offsets[offsets[non_empty]]
            n_steps = step_offsets[last_strips] - first_steps
            n_steps += self.steps_within(symbols[last_strips], walk, n_steps)[
                last_chars, np.arange(len(non_empty))
            ]

            steps = self.sampled_steps(walk, n_steps).ravel()
            first_steps = first_steps.repeat(SAMPLES_PER_WALK)
            strips = np.searchsorted(step_offsets, first_steps + steps, "right") - 1
            prior_steps = step_offsets[strips] - first_steps
            cum_steps = self.steps_within(
                symbols.take(strips, axis=0), walk, prior_steps
            )
            emitted = chars[
                strips,
                (cum_steps <= (steps - prior_steps).astype(np.uint16)).sum(
                    axis=0, dtype=np.uint8
                ),
            ]
            samples[non_empty, walk] = mix64(
                steps.astype(np.uint64) << 21 | emitted
            ).reshape(-1, SAMPLES_PER_WALK)
        return to_binary_array(
            samples.ravel(), np.arange(len(texts) + 1) * FINGERPRINT_BYTES
        )


def _split_into_strips(
    texts: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and their tape offsets, one strip per row. Each text's last strip is padded."""
    code_points, symbols = (
        np.empty((offsets[-1], STRIP_CHARS), dtype) for dtype in (np.uint32, np.uint16)
    )
    for chunk in chunk_slices(texts, SKETCH_BYTES):
        padded = "".join(
            text + "\0" * (-len(text) % STRIP_CHARS)
            for text in texts[chunk].to_pylist()
        )
        rows = slice(offsets[chunk.start], offsets[chunk.stop])
        code_points[rows] = np.frombuffer(
            padded.encode("utf-32-le"), np.uint32
        ).reshape(-1, STRIP_CHARS)
        symbols[rows] = code_points[rows] * np.uint32(0x9E3779B1) >> 16
    return code_points, symbols


class _Sketcher:
    """Computes `fingerprint` and `anchors` in one UDF, since separate UDFs would need two Python workers per task."""

    def __init__(self):
        self.embed = Embedder()
        self.anchor = AnchorBands()

    def __call__(self, texts: pa.Array) -> pa.Array:
        anchors = pa.concat_arrays(
            [self.anchor(texts[chunk]) for chunk in chunk_slices(texts, SKETCH_BYTES)]
        )
        return pa.StructArray.from_arrays(
            [self.embed(texts), anchors], ["fingerprint", "anchors"]
        )


def fingerprint(text: Column | str) -> Column:
    """Return the text's fingerprint: one byte per sample, hashed from the step and the character it emitted."""
    return map_chunks(text_or_empty(text), Embedder, "binary", CHUNK_BYTES)


def _band_hashes(band_size: int) -> Column:
    """Hash each band of `band_size` samples in `fingerprint`, including its offset to keep bands distinct."""
    starts = sequence(lit(1), lit(FINGERPRINT_BYTES - band_size + 1), lit(band_size))
    return transform(
        starts,
        lambda start: xxhash64(start, substring("fingerprint", start, band_size)),
    )


def _sample_match_ratio(left: pa.Array, right: pa.Array) -> pa.Array:
    left_samples, right_samples = (
        np.frombuffer(to_bytes_and_offsets(side)[0], np.uint8) for side in (left, right)
    )
    return pa.array(
        (left_samples == right_samples).reshape(-1, FINGERPRINT_BYTES).mean(axis=1)
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint samples: 1 for identical texts, and below 0.2 for unrelated ones."""
    return arrow_udf(_sample_match_ratio, "double")(left, right)


def _candidate_entries(
    sketches: DataFrame, band_samples: int, scratch: ScratchStorage
) -> DataFrame:
    """Return a (`node`, `priority`, `bucket`) row for each band that a distinct text shares with another text."""

    def find_shared_buckets(bands: Column) -> DataFrame:
        # The text with the most exact duplicates is most likely the original, so it makes the best pivot.
        nodes = sketches.groupBy("node").agg(
            first(bands).alias("bands"), (-count("*")).alias("priority")
        )
        entries = nodes.select("node", "priority", explode("bands").alias("bucket"))
        return scratch.table(
            drop_singleton_buckets(entries, scratch), "edit-candidates", sparse=True
        )

    batches = [
        F.slice("anchors", start + 1, BANDS_PER_BATCH)
        for start in range(0, ANCHOR_BANDS, BANDS_PER_BATCH)
    ]
    return reduce(
        DataFrame.union,
        map(find_shared_buckets, [_band_hashes(band_samples), *batches]),
    )


def edit_groups(
    documents: DataFrame,
    max_percent: int = MAX_EDIT_PERCENT,
    max_edits: int | None = None,
    band_samples: int = BAND_SAMPLES,
) -> DataFrame:
    """Cluster near-duplicate documents by edit distance.

    Returns one row per input row: `doc_id`, `fingerprint` and `component_id`, the smallest id in the row's connected
    component.

    Two texts are linked if they share a band and their edit distance is at most `max_percent` of the longer text's
    length, capped at `max_edits` if given. This holds regardless of text length or bucket size. There are no false
    positives, but near-duplicates are more likely to share no band as edits become denser across the whole text.
    """

    def verify(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn(
            "linked", is_within_edit_limit("left", "right", max_percent, max_edits)
        )

    def verify_remaining(pairs: DataFrame) -> DataFrame:
        return verify_in_tiles(
            pairs, records.withColumnRenamed("record", "text"), max_percent, max_edits
        )

    def link_large(large_buckets: DataFrame, features: DataFrame) -> DataFrame:
        node_texts = records.withColumnRenamed("record", "text")
        return link_large_buckets(
            large_buckets, features, node_texts, max_percent, max_edits, scratch
        )

    def prefilter(left: Column, right: Column) -> Column:
        return passes_ngram_filter(
            left,
            right,
            floor(greatest(left["length"], right["length"]) * max_percent / 100),
        )

    def get_features(node_records: DataFrame) -> DataFrame:
        n_bytes = octet_length("record").alias("n_bytes")
        return node_records.select(
            "node", ngram_counts(col("record")).alias("traits"), n_bytes
        )

    texts = documents.select("doc_id", text_or_empty("text").alias("text")).withColumn(
        "node", xxhash64("text")
    )
    with ScratchStorage(documents.sparkSession) as scratch:
        sketch = map_chunks(
            col("text"),
            _Sketcher,
            "struct<fingerprint: binary, anchors: array<long>>",
            CHUNK_BYTES,
        )
        sketches = texts.select("doc_id", "node", sketch.alias("sketch")).select(
            "doc_id", "node", "sketch.*"
        )
        sketches = scratch.table(sketches, "fingerprints")
        entries = _candidate_entries(sketches, band_samples, scratch)

        candidates = lookup_join(
            texts,
            entries.select("node").distinct(),
            ["node"],
            "semi",
            spread_by="doc_id",
        )
        records = scratch.table(
            candidates.groupBy("node").agg(first("text").alias("record")),
            "edit-texts",
            sparse=True,
        )
        roots = cluster_candidates(
            entries,
            records,
            verify,
            scratch,
            prefilter,
            get_features,
            verify_remaining,
            link_large,
        )
        groups = with_group_aggregates(
            with_root(sketches, roots), "root", F.min("doc_id").alias("component_id")
        )
        return scratch.result(
            groups.select("doc_id", "fingerprint", "component_id"),
            "edit-groups",
            sparse=True,
        )
