"""Test the Bloom filter against exact set membership."""

import numpy as np
import pyarrow as pa
import pytest

from dqstream.llm.hash_filter import HashFilter


@pytest.mark.parametrize("size", [0, 1_000, 100_000])
def test_no_false_negatives_and_low_false_positive_rate(spark, size):
    hashes = np.random.default_rng(size).integers(-(2**63), 2**63, size + 100_000)
    hashes[:4] = 0, -1, -(2**63), 2**63 - 1
    members = hashes[:size]
    non_members = hashes[size:]
    bloom_filter = HashFilter(spark.createDataFrame(pa.table({"key": members})))
    assert bloom_filter.may_have(members).all()
    assert bloom_filter.may_have(non_members).mean() < 0.001
