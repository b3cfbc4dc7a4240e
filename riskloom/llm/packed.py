"""Aggregate large volumes of (hash, integer) pairs without creating a Spark row for each pair.

The hash range is partitioned into task-sized slices. Each chunk's pairs are combined map-side and packed into one row
per slice for the shuffle. When there are so many slices that these rows would be tiny, the pairs go through a
multi-level shuffle, where each level narrows the hash range and combines them again. As a result, a hot key that
appears in every chunk does not skew its slice.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.batches import chunk_slices, to_binary_array

PACKED_SCHEMA = "slice long, keys binary, values binary"


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values, with a trailing True sentinel."""
    starts = np.ones(len(sorted_values) + 1, bool)
    starts[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return starts


def _unpack(
    packed: pa.RecordBatch | pa.Table, key_type: type
) -> tuple[np.ndarray, np.ndarray]:
    keys, values = (b"".join(packed[name].to_pylist()) for name in ("keys", "values"))
    return np.frombuffer(keys, key_type), np.frombuffer(values, np.int64)


@dataclass(frozen=True)
class PackedAggregate:
    """Aggregate packed int64 values by key. Keys must be uniformly distributed uint64 values."""

    n_slices: int
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
    """Takes the values sorted by key and the boundary offsets of each key's run, and returns one value per key."""
    key_type: type = np.uint64
    """Key dtype within a slice. Types narrower than 64 bits keep only the low bits, so keys may collide."""
    max_fan_out: int = 4096

    def _slices_by_level(self) -> list[int]:
        counts = [self.n_slices]
        while counts[0] > self.max_fan_out:
            counts.insert(0, math.ceil(counts[0] / self.max_fan_out))
        return counts

    def _combined(
        self, keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        bounds = np.flatnonzero(run_start_mask(keys[order]))
        return keys[order[bounds[:-1]]], self.combine(values[order], bounds)

    def pack(
        self, keys: np.ndarray, values: np.ndarray, level: int = 0
    ) -> pa.RecordBatch:
        """Combine a chunk's pairs by key and pack them into one `PACKED_SCHEMA` row per non-empty slice."""
        n_slices, *next_levels = self._slices_by_level()[level:]
        keys, values = self._combined(keys, values)
        slice_ids = ((keys >> 32) * np.uint64(n_slices) >> 32).astype(np.int64)
        bounds = np.flatnonzero(run_start_mask(slice_ids))
        packed = [
            to_binary_array(column, bounds)
            for column in (keys if next_levels else keys.astype(self.key_type), values)
        ]
        return pa.record_batch(
            [slice_ids[bounds[:-1]], *packed], ["slice", "keys", "values"]
        )

    def reduce(
        self,
        packed: DataFrame,
        finalize: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Reduce the packed rows by key and apply `finalize` to each slice's distinct keys and combined values."""

        def repack(
            level: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunk_slices(batch["keys"]):
                    yield self.pack(*_unpack(batch[chunk], np.uint64), level)

        def finalize_slice(rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [finalize(*self._combined(*_unpack(rows, self.key_type)))]
            )

        for level in range(1, len(self._slices_by_level())):
            packed = packed.hint("rebalance", "slice").mapInArrow(
                partial(repack, level), PACKED_SCHEMA
            )
        return packed.groupBy("slice").applyInArrow(finalize_slice, schema)
