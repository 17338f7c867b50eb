"""Tests for SimHash fingerprints, probe planning and the Hamming distance self-join."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from landfall.llm.hamming import find_hamming_edges
from landfall.llm.pigeonhole import (
    CostModel,
    allocate_thresholds,
    choose_partition_count,
    learn_partitions,
)
from landfall.llm.simhash import drop_near_duplicates, find_near_duplicates
from landfall.runtime import create_local_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import lowercase_ascii, reference_components, split_words


def reference_simhash(text):
    words = split_words(lowercase_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int(((hashes >> bit) & 1).sum()) > len(hashes)
    )


def find_close_pairs(codes, max_distance):
    return [
        pair
        for pair in combinations(set(codes), 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]


def create_fingerprints_df(spark, codes):
    return create_local_df(
        spark,
        zip(np.array(list(codes), np.uint64).view(np.int64).tolist()),
        "code BIGINT",
    )


def test_components_match_brute_force(docs):
    doc_codes = [
        (doc_id, reference_simhash(text))
        for doc_id, text in collect_rows(docs.select("doc_id", "text"))
    ]
    codes = [code for _, code in doc_codes]
    components = reference_components(codes, find_close_pairs(codes, 3))
    expected, canonical_ids = [], {}
    for doc_id, code in sorted(
        doc_codes, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        is_first = components[code] not in canonical_ids
        expected.append(
            (
                doc_id,
                f"{code:016x}",
                canonical_ids.setdefault(components[code], doc_id),
                is_first,
            )
        )
    assert_rows(find_near_duplicates(docs), expected)


def test_deduplication_keeps_one_full_row_per_component(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"), zip([None, -(2**62), 1, 3, 4, 5, 8, 8, 2**62])
    )


@pytest.mark.parametrize(
    ("max_distance", "n_partitions"), [(3, 4), (3, 3), (3, 2), (5, None), (0, None)]
)
def test_edges_give_exact_components_with_chains_and_skewed_bucket(
    spark, max_distance, n_partitions
):
    rng = random.Random(5)
    codes = {rng.getrandbits(20) << 22 for _ in range(400)}
    for _ in range(100):
        code = rng.getrandbits(64)
        for _ in range(6):
            code ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 2))
            )
            codes.add(code)
    edges = collect_rows(
        find_hamming_edges(
            create_fingerprints_df(spark, codes),
            max_distance,
            n_partitions,
            tile_side=16,
        )
    )
    actual = reference_components(
        codes, [(src % 2**64, dst % 2**64) for src, dst in edges]
    )
    assert actual == reference_components(codes, find_close_pairs(codes, max_distance))


def test_correlated_bits_share_a_partition_that_is_not_probed(spark):
    rng = random.Random(2)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    codes = np.uint64(
        [
            rng.getrandbits(64) & ~correlated_mask | rng.choice([0, correlated_mask])
            for _ in range(4000)
        ]
    )
    partitions = learn_partitions(create_fingerprints_df(spark, codes), 3)
    assert partitions[0].mask == correlated_mask
    thresholds = allocate_thresholds(
        [CostModel(partition, 3).costs(codes) for partition in partitions]
    )
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    units = allocate_thresholds(list(costs)) + 1
    allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for code in range(50):
        assert tuple(units[:, code]) == min(
            allocations, key=lambda allocation: costs[range(3), allocation, code].sum()
        )


def test_partition_count_decreases_with_more_fingerprints():
    assert [choose_partition_count(n_codes, 3) for n_codes in (10**5, 10**10)] == [4, 2]
