"""Executor-side SAS7BDAT decoding, implemented as a thin wrapper around the pandas reader."""

from __future__ import annotations

import struct
import weakref
from collections.abc import Iterable, Iterator
from types import MethodType
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.io.sas import sas_constants
from pandas.io.sas.sas7bdat import SAS7BDATReader

ENCODING = "ISO-8859-1"
_BATCH_RECORDS = 32_768

# Records stored as one array per column: doubles, or objects holding bytes. Missing values are NaN.
Chunk = dict[str, np.ndarray]


class SasFile(SAS7BDATReader):
    """A SAS file reader that parses the header eagerly and reads records on demand."""

    def layout(self) -> list[str]:
        """Return the columns in declared order, each formatted as ``name:type``."""
        type_names = [
            "double" if type_code == b"d" else "string"
            for type_code in self.column_types()
        ]
        return [
            f"{name.lower()}:{type_name}"
            for name, type_name in zip(self.column_names, type_names)
        ]

    def count_records(self, pages: bytes) -> int:
        """Count the records in complete, uncompressed pages using their page headers."""
        count = 0
        for page in range(len(pages) // self.page_bytes):
            offset = page * self.page_bytes + self._page_bit_offset
            page_type, n_blocks, n_subheaders = struct.unpack_from(
                f"{self.byte_order}3H", pages, offset
            )
            page_type &= sas_constants.page_type_mask2
            if page_type in (sas_constants.page_data_type, sas_constants.page_mix_type):
                count += n_blocks - n_subheaders
        return count

    @property
    def page_bytes(self) -> int:
        return self._page_length

    def _get_properties(self) -> None:
        # Break a reference cycle before pandas parses the header. The reader stores its own bound methods,
        # which would keep the file and its entire Arrow batch in memory until the next garbage collection.
        weak_self = weakref.proxy(self)
        processors = self._subheader_processors
        self._subheader_processors = [
            method and MethodType(method.__func__, weak_self) for method in processors
        ]
        super()._get_properties()

    def _chunk_to_dataframe(self) -> Chunk:
        # Skip pandas' DataFrame construction, which takes several times as long as decoding a small file.
        if self._current_row_in_chunk_index < self._string_chunk.shape[1]:
            raise ValueError("the file ends before its last record")
        doubles = iter(
            self._byte_chunk.view(f"{self.byte_order}d").astype(float, copy=False)
        )
        strings = iter(self._string_chunk)
        columns = zip(self.column_names, self._column_types)
        return {
            name.lower(): next(doubles if type_code == b"d" else strings)
            for name, type_code in columns
        }


class SasSplit(NamedTuple):
    """A range of ``count`` records after the first ``skip`` in a file. A ``count`` of None means all."""

    file: pa.NativeFile
    skip: int = 0
    count: int | None = None

    def chunks(self, read_schema: pa.Schema, first_record: int = 1) -> Iterator[Chunk]:
        """Yield chunks with the ``read_schema`` columns and a ``record_no`` starting at ``first_record``."""
        reader = SasFile(self.file)
        count = reader.row_count if self.count is None else self.count
        if self.skip and count:
            reader.read(self.skip)
        for offset in range(0, count, _BATCH_RECORDS):
            record_numbers = (
                np.arange(offset, min(offset + _BATCH_RECORDS, count)) + first_record
            )
            decoded, nulls = reader.read(len(record_numbers)), np.full(
                len(record_numbers), None
            )
            chunk = {
                field.name: _cast_values(decoded.get(field.name, nulls), field.type)
                for field in read_schema
            }
            yield chunk | {"record_no": record_numbers}


def extract_split(
    file: pa.NativeFile, start: int, end: int, record_offset: int = 0
) -> SasSplit | None:
    """Return a split for the pages that begin in a byte range preceded by ``record_offset`` records.

    The file prefix (everything through the first page of records) followed by any run of later
    pages is itself a readable file. Records in the prefix belong to the range that starts at zero,
    as do all records of a compressed file.

    The header's row count is authoritative however the file is split: no range reads past it, and
    the last range requests all remaining records, so reading it fails if any are missing.
    """
    if file.size() <= end - start or (reader := SasFile(file)).compression:
        return None if start else SasSplit(file)
    page_size = reader.page_bytes
    prefix_size = file.tell()
    prefix = file.read_at(prefix_size, 0)
    body_start, body_end = (
        max(offset + (prefix_size - offset) % page_size, prefix_size)
        for offset in (start, end)
    )
    body = (
        file.read_at(body_end - body_start, body_start)
        if body_start < file.size()
        else b""
    )
    n_prefix = reader.count_records(prefix[-page_size:])
    skip = n_prefix if start else 0
    n_stored = n_prefix + reader.count_records(body) - skip
    n_left = max(reader.row_count - record_offset, 0)
    return SasSplit(
        pa.BufferReader(prefix + body),
        skip,
        min(n_stored, n_left) if end < file.size() else n_left,
    )


def null_record(schema: pa.Schema) -> Chunk:
    """Return a single record with ``record_no`` 0 and a null for every column in ``schema``."""
    return {
        field.name: _cast_values(np.full(1, None), field.type) for field in schema
    } | {"record_no": np.array([0])}


def to_batches(chunks: Iterable[Chunk], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Combine chunks, possibly from many small files, into larger Arrow record batches."""
    buffered, n_records = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        n_records += len(chunk["record_no"])
        if n_records >= _BATCH_RECORDS:
            yield _to_record_batch(buffered, schema)
            buffered, n_records = [], 0
    if buffered:
        yield _to_record_batch(buffered, schema)


def _to_record_batch(chunks: list[Chunk], schema: pa.Schema) -> pa.RecordBatch:
    columns = []
    for field in schema:
        values = pa.array(
            np.concatenate([chunk[field.name] for chunk in chunks]), from_pandas=True
        )
        if values.type == pa.binary():
            dict_array = values.dictionary_encode()
            strings = [
                raw.decode(ENCODING)
                for raw in dict_array.dictionary.to_numpy(zero_copy_only=False)
            ]
            values = pa.array(strings).take(dict_array.indices)
        columns.append(values.cast(field.type))
    return pa.record_batch(columns, schema=schema)


def _cast_values(values: np.ndarray, target_type: pa.DataType) -> np.ndarray:
    """Cast a column between numeric and string values if it does not match ``target_type``."""
    if (target_type == pa.string()) == (values.dtype == object):
        return values
    if target_type == pa.string():
        return np.where(np.isnan(values), None, np.strings.mod(b"%.15g", values))
    return pd.to_numeric(values, errors="coerce").astype(float)
