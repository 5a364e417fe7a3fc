from functools import partial

import numpy as np
import pytest

from tallyflow.llm.parcels import PACKET_SCHEMA, ShuffleRouter
from tallyflow.llm.tasks import map_partitions


@pytest.mark.parametrize(
    "fan_out, parcels_sent, partitions", [(64, 200, 50), (4, 16, 8)]
)
def test_delivers_each_record_once_with_bounded_packets_and_partitions(
    spark, fan_out, parcels_sent, partitions
):
    router = ShuffleRouter(destinations=50, fields=2, words=2, fan_out=fan_out)

    def pack_batch(batch):
        ids = batch["id"].to_numpy()
        return router.pack(
            ids,
            np.column_stack([ids, -ids]),
            lambda indices: b"".join(b"w%d  " % n for n in ids[indices]),
        )

    def check_records(fields, words):
        ids, negated_ids = fields
        intact = np.array_equal(ids, -negated_ids) and words == b"".join(
            b"w%d  " % n for n in ids
        )
        return [[sorted(ids.tolist())], [intact]]

    packets_df = map_partitions(
        spark.range(0, 1_000, 1, 4), partial(map, pack_batch), PACKET_SCHEMA
    )
    delivered_df = router.deliver(
        packets_df, check_records, "ids array<bigint>, intact boolean"
    )
    assert sorted(delivered_df.collect()) == [
        (list(range(first_id, 1_000, 50)), True) for first_id in range(50)
    ]
    assert (packets_df.count(), delivered_df.rdd.getNumPartitions()) == (
        parcels_sent,
        partitions,
    )
