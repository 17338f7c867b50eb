"""Tests for binary fuse filters, snapshots and exact deduplication."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from landfall.llm import fuse_filter, reports, snapshots
from landfall.llm.exact_dedup import (
    deduplicate_batch,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from landfall.llm.snapshots import Snapshot
from landfall.runtime import default_options, materialize
from landfall.statements import load_statement
from tests.comparing import assert_rows, connect_duckdb, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lowercase_ascii,
    get_executed_plan,
)


def reference_dedup(texts):
    doc_ids_by_text = defaultdict(list)
    for doc_id, text in texts:
        doc_ids_by_text[lowercase_ascii(text)].append(doc_id)
    for text, doc_ids in doc_ids_by_text.items():
        doc_ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(doc_ids):
            yield doc_id, doc_ids[0], len(doc_ids), rank == 0, sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize(
    ("n_keys", "n_shards"), [(0, 1), (1, 1), (300, 100), (40_000, 5)]
)
def test_filters_have_no_false_negatives_and_few_false_positives(
    spark, n_keys, n_shards
):
    def make_digests(start, end):
        return spark.range(start, end).selectExpr(
            "unhex(sha2(string(id), 256)) AS digest"
        )

    filters_df = materialize(
        fuse_filter.build_filters(make_digests(0, n_keys), n_shards)
    )
    assert (
        fuse_filter.probe_filters(make_digests(0, n_keys), filters_df, n_shards).count()
        == n_keys
    )
    assert (
        fuse_filter.probe_filters(
            make_digests(-50_000, 0), filters_df, n_shards
        ).count()
        < 50_000 / 200
    )
    if n_keys > 10_000:
        assert filters_df.agg(F.sum(F.length("cells"))).first()[0] * 8 < 11 * n_keys


def test_sample_data_matches_reference_sql(spark, sample_data):
    with connect_duckdb(sample_data) as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_data}/documents.parquet'")
        expected = conn.sql(load_statement("equal_texts")).fetchall()
    assert_rows(reports.exact_dedup(spark, sample_data), expected)


@pytest.mark.parametrize("n_batches", [1, 3])
def test_edge_case_results_are_independent_of_batch_count(odd_docs, n_batches):
    assert_rows(
        find_exact_duplicates(odd_docs, n_batches), reference_dedup(EDGE_CASE_TEXTS)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        snapshots, "_digest", lambda: F.unhex(F.substring(F.sha2("text", 256), 1, 1))
    )
    texts = [
        (doc_id, "copy" if doc_id % 3 == 0 else f"text {doc_id % 70}")
        for doc_id in range(200)
    ]
    actual_df = find_exact_duplicates(create_documents_df(spark, texts)).drop(
        "text_sha256"
    )
    assert_rows(actual_df, [row[:4] for row in reference_dedup(texts)])


def test_drop_duplicates_keeps_one_complete_row_per_text(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    rows = collect_rows(deduped_df)
    assert deduped_df.columns == odd_docs.columns and set(rows) <= set(
        collect_rows(odd_docs)
    )
    expected = {
        digest: doc_id
        for doc_id, _, _, is_kept, digest in reference_dedup(EDGE_CASE_TEXTS)
        if is_kept
    }
    assert len(rows) == len(expected)
    assert {
        sha256(lowercase_ascii(text).encode()).hexdigest(): doc_id
        for doc_id, text, *_ in rows
    } == expected


def test_deduplicates_new_batch_against_reopened_snapshot_without_shuffling_it(
    spark, tmp_path
):
    first_path = str(tmp_path / "day 1")
    second_path = str(tmp_path / "day 2")
    Snapshot.freeze(
        create_documents_df(spark, [(1, "old"), (2, "OLD"), (3, "only here")]),
        first_path,
    )
    batch = Snapshot.freeze(
        create_documents_df(spark, [(10, "Old"), (11, "new"), (12, "New")]), second_path
    )
    decisions_df = deduplicate_batch(batch, [Snapshot(spark, first_path)]).select(
        "doc_id", "keep_id", "kept"
    )
    assert_rows(decisions_df, [(10, 2, False), (11, 12, False), (12, 12, True)])

    with default_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_lines = get_executed_plan(
            Snapshot(spark, first_path).find(batch)
        ).splitlines()
    text_scans = [line for line in plan_lines if "FileScan" in line and "text#" in line]
    assert ["Bucketed: true" in scan for scan in text_scans] == [True, True]
    with pytest.raises(FileExistsError):
        Snapshot.freeze(create_documents_df(spark, []), first_path)
