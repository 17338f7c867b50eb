"""Tests for variable-size best-fit bin packing and sequence packing."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from landfall.llm import recipe
from landfall.llm.best_fit import pack_bins
from landfall.llm.packing import pack_documents, training_cost
from tests.comparing import collect_rows


@pytest.mark.parametrize(
    ("lengths", "costs", "bins", "capacities"),
    [
        pytest.param(
            [12, 9, 9, 2], {20: 1}, [0, 1, 1, 1], [20, 20], id="tightest bin, not first"
        ),
        pytest.param(
            [6, 6, 6],
            {10: 10, 20: 21},
            [0, 0, 0],
            [20],
            id="a dearer size that fills better",
        ),
        pytest.param(
            [10, 10], {10: 10, 20: 21}, [0, 1], [10, 10], id="the cheaper size"
        ),
        pytest.param(
            [17, 7, 3],
            {8: 12, 10: 13, 20: 40},
            [0, 1, 0],
            [20, 8],
            id="downsized at the end",
        ),
        pytest.param([], {8: 1}, [], [], id="nothing"),
    ],
)
def test_pack_bins_matches_hand_computed_cases(lengths, costs, bins, capacities):
    assert [actual.tolist() for actual in pack_bins(np.array(lengths, int), costs)] == [
        bins,
        capacities,
    ]


@given(st.lists(st.integers(1, 64), min_size=1, max_size=80))
def test_each_bin_uses_smallest_sufficient_capacity(lengths):
    sizes = [8, 24, 64]
    bins, capacities = pack_bins(
        np.array(lengths), {size: training_cost(size) for size in sizes}
    )
    loads = np.bincount(bins, lengths)
    assert loads.all() and capacities.tolist() == [
        min(size for size in sizes if size >= n) for n in loads
    ]


def test_every_token_is_packed_exactly_once(docs, tokenize):
    sequences = collect_rows(
        pack_documents(
            docs, recipe.vocabulary(), (512, 1024, 4096), shard_bytes=500_000
        )
    )
    actual_chunks = Counter()
    for _, capacity, n_tokens, doc_ids, starts, lengths, token_ids in sequences:
        assert (
            n_tokens == len(token_ids) == sum(lengths) <= capacity in (512, 1024, 4096)
        )
        actual_chunks.update(
            zip(
                doc_ids,
                starts,
                map(tuple, np.split(token_ids, np.cumsum(lengths)[:-1])),
            )
        )

    expected_chunks = Counter()
    for doc_id, text in collect_rows(docs.select("doc_id", "text")):
        token_ids = tokenize(text)
        expected_chunks.update(
            (doc_id, i, tuple(token_ids[i : i + 4096]))
            for i in range(0, len(token_ids), 4096)
        )
    assert actual_chunks == expected_chunks
    assert len({sequence[0] for sequence in sequences}) == len(sequences)
    assert sum(sequence[2] for sequence in sequences) >= 0.97 * sum(
        sequence[1] for sequence in sequences
    )


def test_packing_balances_duplicates_across_shards_and_ignores_row_order(spark):
    docs_df = spark.range(0, 3000, 1, 2).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS doc_id", "'a text' AS text"
    )
    baseline, reordered = (
        collect_rows(pack_documents(df, recipe.vocabulary(), (64,), shard_bytes=21_001))
        for df in (docs_df, docs_df.sortWithinPartitions("id", ascending=False))
    )
    assert sorted(baseline) == sorted(reordered)
    docs_per_shard = Counter(
        sequence[0] >> 32 for sequence in baseline for _ in sequence[3]
    )
    assert len(docs_per_shard) == 10 and max(docs_per_shard.values()) < 360


def test_capacities_must_be_positive(no_docs):
    with pytest.raises(ValueError, match="positive"):
        pack_documents(no_docs, recipe.vocabulary(), (0, 512))
