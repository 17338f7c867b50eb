"""End-to-end tests for the corpus pipeline, from documents to packed sequences."""

from collections import Counter

import corpus_pipeline
from landfall.llm.corpus import DOCUMENT_COLUMNS, TABLES
from landfall.runtime import materialize, create_local_df
from tests.comparing import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)

CLEAN = {doc_id: generate_prose(doc_id, 400) for doc_id in range(100, 250)}
# Synthetic data: "zounds" and "gadzooks" are placeholders for toxic words.
TOXIC = {
    doc_id: f"{generate_prose(doc_id, 400)} Zounds, gadzooks!"
    for doc_id in range(250, 280)
}
DUPLICATES = {
    300: CLEAN[100].upper(),
    301: CLEAN[101].replace(" ", "  "),
    302: CLEAN[102] + " ",
}


def write_labels(spark, output_dir, rows):
    create_local_df(spark, rows, TABLES["labels"]).write.parquet(
        f"{output_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tokenize, tmp_path):
    write_labels(
        spark,
        tmp_path,
        [(doc_id, None, int(doc_id in TOXIC)) for doc_id in CLEAN | TOXIC],
    )
    texts = [*EDGE_CASE_TEXTS, *(CLEAN | TOXIC | DUPLICATES).items()]
    docs_df = create_documents_df(spark, texts)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
        docs_df = materialize(
            stage(spark, with_conflicting_columns(docs_df), str(tmp_path))
        )
        outputs.append(collect_rows(docs_df))
    non_toxic, exact_deduped, near_deduped, mixed, sequences = outputs

    def count_removed_ids(before, after):
        return Counter(row[0] for row in before) - Counter(row[0] for row in after)

    assert count_removed_ids(texts, non_toxic) == Counter(list(TOXIC))
    assert count_removed_ids(non_toxic, exact_deduped) == Counter(
        [1, 2, 5, None, None, 100]
    )
    assert count_removed_ids(exact_deduped, near_deduped) == Counter(
        [7, 2**62 + 1, 301, 302]
    )
    assert set(mixed) < set(near_deduped) and len(set(mixed)) < len(mixed)
    packed_token_counts = Counter(
        token for sequence in sequences for token in sequence[-1]
    )
    assert packed_token_counts == Counter(
        token for row in mixed for token in tokenize(row[1])
    )


def test_empty_corpus_returns_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    write_labels(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
