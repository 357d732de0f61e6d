"""Test that the Bloom filter has no false negatives at any size and few false positives until it saturates."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan
from tillstar.llm import bloom


def make_hash_df(spark, num_rows):
    return spark.range(num_rows).withColumn("hash", F.xxhash64("id"))


@pytest.mark.parametrize(
    ("max_bytes", "most_others"),
    [(bloom.MAX_FILTER_BYTES, 100), (20_000, 100_000), (0, 10**6)],
    ids=["roomy", "a byte per hash", "full"],
)
def test_has_no_false_negatives(spark, max_bytes, most_others):
    matched_df, unmatched_df = bloom.sieve(
        make_hash_df(spark, 10**6), make_hash_df(spark, 20_000), "hash", max_bytes
    )
    true_positives, false_positives = matched_df.agg(
        F.count_if(F.col("id") < 20_000), F.count_if(F.col("id") >= 20_000)
    ).first()
    assert (
        true_positives == 20_000
        and false_positives <= most_others
        and unmatched_df.count() == 10**6 - true_positives - false_positives
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(matched_df)


def test_null_hashes_and_empty_filter_never_match(spark):
    df_with_nulls = make_hash_df(spark, 10).withColumn(
        "hash", F.when(F.col("id") < 4, F.col("hash"))
    )
    assert [df.count() for df in bloom.sieve(df_with_nulls, df_with_nulls, "hash")] == [
        4,
        6,
    ]
    assert [
        df.count() for df in bloom.sieve(df_with_nulls, make_hash_df(spark, 0), "hash")
    ] == [0, 10]
