"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al. 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next free slot
in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard moves few rows between
the others. The table is independent of the data and is broadcast, so assigning a row takes one hash and one lookup.

Null keys are hashed like any other value. Rows with equal keys, including duplicates, go to the same shard. Other
columns pass through unchanged, including null or long values. Empty input produces no shards.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from riskloom.session import create_local_df

TABLE_SIZE = 65_537
# Upper bound on the broadcast table size. Supports 40,000 shards at 100 slots each.
MAX_TABLE_SIZE = 1 << 22


def shard_names(count: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(count)]


def _slot_permutation(shard: str, size: int) -> Iterator[int]:
    """Return the slots in the shard's preference order. Because `size` is prime, any stride visits every slot."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table. The result depends on the shard names but not on their order."""
    if not shards or not all(shards) or len(set(shards)) < len(shards):
        raise ValueError("name at least one shard, and each only once")
    if not max(2, len(shards)) <= size <= MAX_TABLE_SIZE or any(
        size % n == 0 for n in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime from the number of shards to {MAX_TABLE_SIZE}"
        )
    slot_to_shard = [""] * size
    round_robin = itertools.cycle(
        [(shard, _slot_permutation(shard, size)) for shard in sorted(shards)]
    )
    for shard, permutation in itertools.islice(round_robin, size):
        slot_to_shard[next(slot for slot in permutation if not slot_to_shard[slot])] = (
            shard
        )
    return slot_to_shard


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add a `shard` column without a shuffle. Keep `table_size` fixed when resharding to avoid remapping every row."""
    lookup_df = create_local_df(
        df.sparkSession,
        list(enumerate(build_lookup_table(shards, table_size))),
        "slot long, shard string",
    )
    hashed_df = df.select(
        pmod(xxhash64(key), lit(table_size)).alias("slot"), struct("*").alias("row")
    )
    joined_df = hashed_df.join(broadcast(lookup_df), "slot")
    return joined_df.select(
        col("row").withField("shard", col("shard")).alias("row")
    ).select("row.*")


def write_shards(
    df: DataFrame,
    path: str,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write Parquet partitioned by shard to the new directory `path`, and return the data read back from it.

    The rebalance hint lets multiple tasks write a shard that is large or skewed by a hot key.
    """
    sharded_df = assign_shards(df, shards, key, table_size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
