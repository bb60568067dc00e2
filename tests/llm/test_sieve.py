import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwright.llm import sieve
from reelwright.llm.sieve import BloomFilter

NON_MEMBER_HASHES = np.random.default_rng(0).integers(
    2**64, size=(1000, 200), dtype=np.uint64
)


def build_sieve_and_members(spark, count):
    hashes_df = spark.range(count).select(F.xxhash64("id").alias("hash"))
    return (
        BloomFilter.of(hashes_df.select(F.array("hash").alias("hashes")), "hashes"),
        hashes_df.toArrow()["hash"].to_numpy(),
    )


@pytest.mark.parametrize("count", [0, 1, 60_000, 1_000_000])
def test_bloom_filter_has_no_false_negatives_and_low_false_positive_rate(spark, count):
    bloom_filter, members = build_sieve_and_members(spark, count)
    false_positive_mask = bloom_filter.passes(NON_MEMBER_HASHES)
    assert bloom_filter.passes(members).all()
    assert (
        false_positive_mask.shape == NON_MEMBER_HASHES.shape
        and false_positive_mask.mean() < 2e-4
    )


def test_saturated_bloom_filter_respects_max_size_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "_MAX_CELLS", 64)
    bloom_filter, members = build_sieve_and_members(spark, 1000)
    assert len(bloom_filter.cells) == 64 and bloom_filter.passes(members).all()
