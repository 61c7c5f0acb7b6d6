"""Test that records round-trip through packed blocks for any number of shards."""

import numpy as np
import pytest

from tillwatch.llm.exchange import pack_blocks, unpack_blocks


@pytest.mark.parametrize("n_records", [0, 1, 500])
@pytest.mark.parametrize("n_shards", [1, 7, 30_000_000])
def test_records_round_trip_through_shard_blocks(n_records, n_shards):
    records = np.random.default_rng(n_records).integers(
        2**64, size=(3, n_records), dtype=np.uint64
    )
    shards = records[0] % n_shards
    blocks = pack_blocks(records, records[0], n_shards)
    assert blocks["shard"].to_pylist() == np.unique(shards).tolist()
    assert np.array_equal(
        unpack_blocks(blocks["block"], 3), records[:, np.argsort(shards, kind="stable")]
    )
    for index, shard in enumerate(blocks["shard"].to_pylist()):
        assert np.array_equal(
            unpack_blocks(blocks["block"][index : index + 1], 3),
            records[:, shards == shard],
        )
