"""Tests for tokenization, the record format, and indexed token files."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from landfall.llm import recipe, reports, tokenizing
from landfall.llm.framing import (
    CorruptRecordError,
    encode_record,
    iter_records,
    decode_record,
)
from landfall.llm.token_files import read_token_files, write_token_files
from landfall.llm.tokenizing import Vocabulary
from landfall.runtime import default_options
from tests.comparing import collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_prose

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def encode(vocabulary, texts):
    batches = pa.table({"text": pa.array(texts, pa.string())}).to_batches(
        max_chunksize=7
    )
    encoded_batches = (
        np.split(ids, lengths.cumsum()[:-1])
        for _, ids, lengths in vocabulary.encode(batches)
    )
    return [sequence.tolist() for batch in encoded_batches for sequence in batch]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(), min_size=40))
def test_per_word_encoding_matches_full_text_encoding(tokenize, texts):
    assert encode(recipe.vocabulary(), texts) == [tokenize(text) for text in texts]


def test_per_word_encoding_handles_word_boundary_edge_cases(tokenize):
    latin1_chars = [chr(code) for code in range(256)]
    rng = random.Random(6)
    fragments = [
        *" \t\n.!'sSΣİéJ\u0301\u030c" * 12,
        *latin1_chars,
        "<|endoftext|>",
        "'ll",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    texts += [
        " ".join(first + second for second in latin1_chars) for first in latin1_chars
    ]
    assert encode(recipe.vocabulary(), texts) == [tokenize(text) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(tokenize, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 100)
    texts = [generate_prose(seed, 50) for seed in range(30)]
    assert encode(recipe.vocabulary(), texts) == [tokenize(text) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_texts_and_supports_32_bit_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        Vocabulary.from_file(path, 0, word_wise=True)
    texts = [text or "" for _, text in EDGE_CASE_TEXTS[:-2]]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000]
        for text in texts
    ]
    assert encode(Vocabulary.from_file(path, 70_000), texts) == expected


@pytest.mark.parametrize("dtype", ["<u2", "<u4"])
def test_decode_record_detects_corruption(dtype):
    record = encode_record(np.array([7, 0, 65_535], dtype))
    assert decode_record(record).tolist() == [7, 0, 65_535]
    for offset in range(len(record)):
        # Deliberately corrupt the record by truncating it or flipping one bit.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                decode_record(corrupted)


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, docs, tokenize, tmp_path):
    output_dir = tmp_path / "token files"
    with default_options(spark, NO_COALESCE_CONF):
        write_token_files(docs, str(output_dir), recipe.vocabulary())
    records = collect_rows(read_token_files(spark, str(output_dir)))
    sequences = [np.frombuffer(record[-1], "<u4").tolist() for record in records]

    expected = [
        (doc_id, tokenize(text))
        for doc_id, text, *_ in collect_rows(docs.orderBy("doc_id"))
    ]
    assert [record[0] for record in records] == [doc_id for doc_id, _ in expected]
    assert sorted(
        zip((record[0] for record in records), sequences), key=repr
    ) == sorted(expected, key=repr)
    lengths = [len(ids) for ids in sequences]
    assert [record[1:4] for record in records] == [
        (i, sum(lengths[:i]), length) for i, length in enumerate(lengths)
    ]

    scanned = []
    for path in sorted(output_dir.glob("records/*")):
        with path.open("rb") as stream:
            scanned += [ids.tolist() for ids in iter_records(stream)]
    assert scanned == sequences


def test_report_lists_offset_length_and_checksum_per_document(
    spark, tokenize, tmp_path
):
    texts = [(doc_id, generate_prose(doc_id, doc_id) or None) for doc_id in range(30)]
    create_documents_df(spark, reversed(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected, offset = [], 0
    for doc_id, text in texts:
        ids = np.array(tokenize(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_rows(reports.token_records(spark, str(tmp_path))) == expected


def test_seeded_shuffle_overwrite_protection_and_truncation_detection(spark, tmp_path):
    docs = create_documents_df(
        spark, [(doc_id, generate_prose(doc_id, 20)) for doc_id in range(60)]
    )
    output_dir = str(tmp_path)
    write_token_files(docs, output_dir, recipe.vocabulary())
    unshuffled, shuffled, repeated, reseeded = (
        collect_rows(read_token_files(spark, output_dir, seed))
        for seed in (None, 1, 1, 2)
    )
    assert (
        sorted(shuffled)
        == sorted(reseeded)
        == unshuffled
        != shuffled
        == repeated
        != reseeded
    )

    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, recipe.vocabulary())
    # Deliberately truncate one record file.
    record_file = next(tmp_path.glob("records/*.bin"))
    record_file.write_bytes(record_file.read_bytes()[:-3])
    with pytest.raises(PythonException, match=record_file.name):
        read_token_files(spark, output_dir).collect()
