import numpy as np
import pyarrow as pa

from batchload.llm.key_filter import KeyFilter

KEYS, OTHERS = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (2, 20_000))


def build_key_filter(spark, keys):
    return KeyFilter.of(spark.createDataFrame(pa.table({"key": keys})))


def test_filter_matches_all_keys_with_few_false_positives(spark):
    key_filter = build_key_filter(spark, KEYS)
    assert key_filter.may_hold(KEYS).all() and key_filter.may_hold(OTHERS).mean() < 0.01
    assert not key_filter.is_overfull


def test_overfull_filter_has_bounded_size_and_no_false_negatives(
    spark, overfull_filters
):
    key_filter = build_key_filter(spark, KEYS)
    assert key_filter.is_overfull and key_filter.slots.value.nbytes == 8
    assert key_filter.may_hold(KEYS).all()


def test_empty_filter_matches_no_keys(spark):
    assert not build_key_filter(spark, KEYS[:0]).may_hold(OTHERS).any()
