"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary of ranks.

Text is pre-tokenized into pieces by a regex, and each piece is encoded independently by repeatedly merging the
adjacent token pair with the lowest rank, leftmost first on ties. A segment tree over the piece's byte positions holds
that pair at its root. Each merge updates three leaves, so encoding a piece of n bytes takes O(n log n).

Null or empty text encodes to no tokens, and null or empty ids decode to empty bytes. Texts and pieces are never
truncated. Special tokens are treated as ordinary text. Rows are processed independently: duplicates are preserved,
and empty input produces empty output. Letter and number classes follow the `regex` package's Unicode version.
"""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from riskloom.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    map_chunks,
    lengths_to_offsets,
)
from riskloom.llm.text import text_or_empty

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern used to train the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")
NO_RANK = (1 << 31) - 1
# Each task clears its cache of encoded pieces once it exceeds this many entries.
PIECE_CACHE_SIZE = 400_000
# Pieces are held as Python strings, which use about 12x the chunk size in memory.
CHUNK_BYTES = 1 << 20
# Number of leaves per batch, chosen so the segment trees fit in the CPU cache.
LEAVES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """Rank lookups for token bytes and for mergeable token pairs. A token's id is its rank."""

    ranks: dict[bytes, int]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        pairs = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        keys, pair_ranks = np.array(
            [*pairs, (NO_RANK << 32 | NO_RANK, NO_RANK)]
        ).T.copy()
        return cls(
            ranks,
            np.array([ranks[bytes([byte])] for byte in range(256)]),
            keys,
            pair_ranks,
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_RANK
        )


class SegmentTrees:
    """One min segment tree per piece. Leaves store `rank << 32 | position`, so ties go to the leftmost position."""

    def __init__(self, ranks: np.ndarray):
        n_trees, self.width = ranks.shape
        self.levels = np.arange(self.width.bit_length())[:, None]
        nodes = np.empty((n_trees, 2 * self.width), np.int64)
        nodes[:, self.width :] = ranks << 32 | np.arange(self.width)
        for level_start in self.width >> self.levels[1:, 0]:
            children = nodes[:, 2 * level_start : 4 * level_start]
            nodes[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self.nodes = nodes.ravel()

    def least(self, tree_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each tree in `tree_ids`."""
        roots = self.nodes[2 * self.width * tree_ids + 1]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(
        self, tree_ids: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per tree and recompute its ancestors as a running minimum of it and the siblings on its path."""
        tree_offsets = 2 * self.width * tree_ids
        path = (self.width + positions) >> self.levels
        candidates = np.concatenate(
            ([ranks << 32 | positions], self.nodes[tree_offsets + (path[:-1] ^ 1)])
        )
        self.nodes[tree_offsets + path] = np.minimum.accumulate(candidates)


def _apply_merges(
    pieces: list[bytes], width: int, vocabulary: Vocabulary
) -> list[bytes]:
    """Return packed token ids for pieces of up to `width` bytes. Each iteration applies one merge per active piece."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    # Each token is stored at its first byte's position. The extra last column is a sentinel for both ends of a piece.
    tokens = np.full((len(pieces), width + 1), NO_RANK)
    tokens[np.arange(width + 1) < lengths[:, None]] = vocabulary.byte_ids[
        np.frombuffer(b"".join(pieces), np.uint8)
    ]
    next_links = np.tile(np.arange(1, width + 2), (len(pieces), 1))
    prev_links = next_links - 2
    trees = SegmentTrees(vocabulary.rank_of(tokens[:, :-1], tokens[:, 1:]))

    active = np.arange(len(pieces))
    while len(active := active[trees.least(active)[0] != NO_RANK]):
        merged_ids, left_pos = trees.least(active)
        right_pos = next_links[active, left_pos]
        prev_pos = prev_links[active, left_pos]
        next_pos = next_links[active, right_pos]
        tokens[active, left_pos], tokens[active, right_pos] = merged_ids, NO_RANK
        next_links[active, left_pos], prev_links[active, next_pos] = next_pos, left_pos
        trees.update(active, right_pos, NO_RANK)
        # Position -1 wraps to the last leaf, which never starts a pair.
        trees.update(
            active,
            prev_pos % width,
            vocabulary.rank_of(tokens[active, prev_pos], merged_ids),
        )
        trees.update(
            active, left_pos, vocabulary.rank_of(merged_ids, tokens[active, next_pos])
        )

    is_token = tokens != NO_RANK
    return to_binary_array(
        tokens[is_token].astype(ID_TYPE), lengths_to_offsets(is_token.sum(axis=1))
    ).to_pylist()


def _encode_pieces(pieces: set[str], vocabulary: Vocabulary) -> dict[str, bytes]:
    """Map each piece to its packed token ids. Pieces already in the vocabulary skip merging."""
    encoded, pieces_by_width = {}, {}
    for piece in pieces:
        piece_bytes = piece.encode()
        if piece_bytes in vocabulary.ranks:
            encoded[piece] = vocabulary.ranks[piece_bytes].to_bytes(
                ID_TYPE.itemsize, "little"
            )
        else:
            pieces_by_width.setdefault(
                1 << (len(piece_bytes) - 1).bit_length(), []
            ).append(piece_bytes)
    for width, bucket in pieces_by_width.items():
        batch_size = max(1, LEAVES_PER_BATCH // width)
        for start in range(0, len(bucket), batch_size):
            batch = bucket[start : start + batch_size]
            encoded.update(
                zip(map(bytes.decode, batch), _apply_merges(batch, width, vocabulary))
            )
    return encoded


def _make_encoder(
    vocabulary: Vocabulary, pattern: str, packed: bool
) -> Callable[[pa.Array], pa.Array]:
    pretokenize = regex.compile(pattern).findall
    cache = {}

    def encode(texts: pa.Array) -> pa.Array:
        if len(cache) > PIECE_CACHE_SIZE:
            cache.clear()
        pieces_per_text = [
            pretokenize(text, concurrent=False) for text in texts.to_pylist()
        ]
        cache.update(
            _encode_pieces(set().union(*pieces_per_text).difference(cache), vocabulary)
        )
        encoded = pa.array(
            [b"".join(map(cache.__getitem__, pieces)) for pieces in pieces_per_text],
            pa.binary(),
        )
        return encoded if packed else _unpack_token_ids(encoded)

    return encode


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    data, offsets = to_bytes_and_offsets(packed.fill_null(b""))
    return pa.ListArray.from_arrays(
        offsets // ID_TYPE.itemsize, np.frombuffer(data, ID_TYPE).astype(np.int32)
    )


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    token_lookup = pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
    )

    def decode(ids: pa.Array) -> pa.Array:
        ids = ids if pa.types.is_list(ids.type) else _unpack_token_ids(ids)
        tokens = token_lookup.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        data, offsets = to_bytes_and_offsets(tokens)
        bounds = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return to_binary_array(np.frombuffer(data, np.uint8), offsets[bounds])

    return decode


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a file with one base64 token and rank per line. Defaults to the multilingual file in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    lines = filter(None, map(bytes.split, file.read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer:
    """BPE column functions. The vocabulary is broadcast, so executors do not need access to its file."""

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ):
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary.of(ranks))
        self._pattern = pattern

    def encode(self, text: Column | str, packed: bool = False) -> Column:
        """Encode text as an array of token ids or, if `packed`, as little-endian uint32 bytes for data loaders."""
        vocabulary = self._vocabulary
        pattern = self._pattern
        texts = text_or_empty(text)
        ids_type = "binary" if packed else "array<int>"
        return map_chunks(
            texts,
            lambda: _make_encoder(vocabulary.value, pattern, packed),
            ids_type,
            CHUNK_BYTES,
        )

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Return a struct of token `ids` and their `decoded` bytes, using one Python worker instead of two."""
        vocabulary = self._vocabulary
        pattern = self._pattern

        def make_mapper() -> Callable[[pa.Array], pa.Array]:
            encode = _make_encoder(vocabulary.value, pattern, packed)
            decode = _make_decoder(vocabulary.value)
            return lambda texts: pa.StructArray.from_arrays(
                [ids := encode(texts), decode(ids)], ["ids", "decoded"]
            )

        result_type = (
            f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: binary>"
        )
        return map_chunks(text_or_empty(text), make_mapper, result_type, CHUNK_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, in array or packed form, to bytes. An out-of-vocabulary id fails the job."""
        vocabulary = self._vocabulary
        ids = col(ids) if isinstance(ids, str) else ids
        return map_chunks(ids, lambda: _make_decoder(vocabulary.value), "binary")
