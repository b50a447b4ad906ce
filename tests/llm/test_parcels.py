"""Test that records are routed to their key's bucket regardless of the number of shuffle stages."""

import pyarrow as pa
import pytest

from wellpulse.llm.parcels import PARCEL_SCHEMA, Route


@pytest.mark.parametrize("fan_out", [3, 64])
def test_partitions_records_into_buckets_by_key(spark, fan_out):
    route = Route(20, lambda records: records["id"].to_numpy(), fan_out)

    def pack_batches(batches):
        for batch in batches:
            yield from route.pack(pa.table(batch)).to_batches()

    def collect_ids(records):
        return pa.table({"ids": [sorted(records["id"].to_pylist())]})

    packed_df = spark.range(1_000, numPartitions=5).mapInArrow(
        pack_batches, PARCEL_SCHEMA
    )
    buckets = route.deliver(packed_df, collect_ids, "ids array<long>").collect()
    assert sorted(row.ids for row in buckets) == [
        list(range(n, 1_000, 20)) for n in range(20)
    ]
