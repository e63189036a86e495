import numpy as np
import pytest

from scourline.llm.frames import map_batches
from scourline.llm.packets import PACKET_SCHEMA, RecordLayout, map_buckets
from tests.support import assert_rows_equal, get_physical_plan

NUMBER_LAYOUT = RecordLayout(number=np.int64, is_odd=bool)


@pytest.mark.parametrize(
    "buckets, shuffles",
    [(1, 1), (2**14, 1), (2**14 + 1, 2), (12_000_000, 3), (2**31 - 1, 4)],
)
def test_routes_each_record_to_its_bucket_exactly_once_across_shuffle_stages(
    spark, buckets, shuffles
):
    bucket_ids = np.append(
        np.random.default_rng(0).integers(buckets, size=98), [0, buckets - 1]
    ).astype(np.uint64)

    def pack_batches(batches):
        for batch in batches:
            for numbers in (batch["id"].to_numpy(), np.empty(0, np.int64)):
                yield NUMBER_LAYOUT.pack(
                    bucket_ids[numbers % 100],
                    buckets,
                    number=numbers,
                    is_odd=numbers % 2,
                )

    def unpack_bucket(bucket):
        entries = NUMBER_LAYOUT.unpack(bucket)
        bucket_columns = {
            "bucket": [bucket["address"][0].as_py()] * len(entries),
            "held": [len(entries)] * len(entries),
        }
        yield {
            "number": entries["number"].copy(),
            "is_odd": entries["is_odd"].copy(),
            **bucket_columns,
        }

    packets_df = map_batches(
        spark.range(-1000, 1000, numPartitions=5), pack_batches, PACKET_SCHEMA
    )
    result_df = map_buckets(
        packets_df,
        buckets,
        unpack_bucket,
        "number bigint, is_odd boolean, bucket bigint, held bigint",
    )
    assert get_physical_plan(result_df).count("Exchange") == shuffles
    expected_buckets = [
        (int(bucket_id), 20 * int((bucket_ids == bucket_id).sum()))
        for bucket_id in bucket_ids
    ]
    assert_rows_equal(
        result_df,
        [(n, n % 2 == 1, *expected_buckets[n % 100]) for n in range(-1000, 1000)],
    )


@pytest.mark.parametrize("buckets", [100, 10_000, 1_000_000, 100_000_000])
def test_packets_batch_many_records_regardless_of_bucket_count(buckets):
    numbers = np.arange(300_000)
    bucket_ids = np.random.default_rng(0).integers(buckets, size=len(numbers))
    packet_sizes = NUMBER_LAYOUT.pack(
        bucket_ids, buckets, number=numbers, is_odd=numbers % 2
    )["entries"]
    assert packet_sizes.sum() == len(numbers) and packet_sizes.mean() > 16
