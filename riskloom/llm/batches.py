"""Vectorised work on bounded chunks of text inside tasks."""

import gc
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_SIZE = 1 << 21
# More objects than the interpreter freezes by itself, and fewer than a worker's modules hold.
_GC_FREEZE_THRESHOLD = 10_000


class TokenBatch(NamedTuple):
    """The tokens of several texts. Those of text `i` are `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> list[slice]:
    """Cut texts or lists into runs of about `size` bytes or elements. No value is ever split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    chunk_of = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size
    cuts = np.flatnonzero(np.diff(chunk_of, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*cuts, len(values)])]


def _freeze_gc() -> None:
    """Workers collect garbage after every task. Spare them walking all loaded modules for that each time."""
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.freeze()


def map_chunks(
    values: Column,
    new_worker: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    size: int = CHUNK_SIZE,
) -> Column:
    """Compute a column chunk by chunk. Each task calls `new_worker` once, and its result on every chunk."""

    def by_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _freeze_gc()
        work = new_worker()
        for batch in batches:
            for chunk in chunk_slices(batch, size):
                yield work(batch[chunk])

    # The result is deterministic. Saying otherwise keeps the optimizer from computing it once for each use.
    return arrow_udf(by_chunk, result_type).asNondeterministic()(values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Strings or binary values end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each run `values[offsets[i]:offsets[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one. The constants are those of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def tokenize(data: bytes, offsets: np.ndarray, byte_classes: bytes) -> TokenBatch:
    """Find the runs of bytes of one class other than 0 within each text, and hash each run to 64 bits."""
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_edge = np.ones(len(data) + 1, bool)
    is_edge[1:-1] = classes[1:] != classes[:-1]
    is_edge[offsets] = True
    starts = np.flatnonzero(is_edge[:-1] & (classes != 0))
    ends = np.flatnonzero(is_edge[1:] & (classes != 0)) + 1
    return TokenBatch(
        starts,
        ends,
        _hash_tokens(data, starts, ends - starts),
        np.searchsorted(starts, offsets),
    )


def _hash_tokens(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each run in blocks of eight bytes, each mixed with the number of bytes left in the run."""
    block_at = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    n_blocks = (lengths + 7) // 8
    first_block = lengths_to_offsets(n_blocks)[:-1]
    run = np.repeat(np.arange(len(starts)), n_blocks)
    skipped = 8 * (np.arange(len(run)) - first_block[run])
    left = (lengths[run] - skipped).astype(np.uint64)
    blocks = block_at[starts[run] + skipped] << (64 - 8 * np.minimum(left, 8))
    return np.add.reduceat(mix64(mix64(blocks) + left), first_block)
