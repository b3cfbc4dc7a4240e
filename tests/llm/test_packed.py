import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.packed import PACKED_SCHEMA, PackedAggregate
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize("max_fan_out", [3, 4096])
def test_packed_sum_matches_group_by_regardless_of_shuffle_count(spark, max_fan_out):
    pairs_df = spark.range(0, 3000, 1, 3).selectExpr(
        "xxhash64(if(id % 3 = 0, 0, id % 500)) AS key", "id AS value"
    )
    sum_aggregate = PackedAggregate(
        20,
        lambda values, bounds: np.add.reduceat(values, bounds[:-1]),
        max_fan_out=max_fan_out,
    )

    def pack_batches(batches):
        return (
            sum_aggregate.pack(
                batch["key"].to_numpy().view(np.uint64), batch["value"].to_numpy()
            )
            for batch in batches
        )

    def to_record_batch(keys, values):
        return pa.record_batch({"key": keys.view(np.int64), "value": values})

    result_df = sum_aggregate.reduce(
        pairs_df.mapInArrow(pack_batches, PACKED_SCHEMA),
        to_record_batch,
        "key long, value long",
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        pairs_df.groupBy("key").sum("value")
    )
