"""The record format of token files. All numbers are unsigned and little-endian.

======== =========================================================
8 bytes  length of the payload
4 bytes  masked CRC-32 of those 8 bytes
payload  one byte that gives the width of an id (2 or 4), then the ids
4 bytes  masked CRC-32 of the payload
======== =========================================================

The length has its own checksum, so a reader never uses a corrupt length. Checksums are masked
(rotated and offset) because the CRC of data that embeds plain CRCs is weak.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
# Standard CRC mask for record logs: rotate right by 15 bits and add this constant.
_MASK_OFFSET = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def encode_record(ids: np.ndarray) -> bytes:
    """Encode a sequence of unsigned little-endian token ids as one record."""
    payload = bytes([ids.itemsize]) + ids.tobytes()
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def decode_record(record: bytes) -> np.ndarray:
    """Validate a complete record's length and both checksums, and return its token ids."""
    payload = record[_HEADER_BYTES:-_CHECKSUM_BYTES]
    checksum = record[-_CHECKSUM_BYTES:]
    if (
        _read_payload_length(record) != len(payload)
        or _masked_checksum(payload) != checksum
    ):
        raise CorruptRecordError("The payload of a record is damaged or cut short")
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1)


def iter_records(stream: BinaryIO) -> Iterator[np.ndarray]:
    """Read an open file sequentially and yield each record's token ids. No index is required."""
    while header := stream.read(_HEADER_BYTES):
        yield decode_record(
            header + stream.read(_read_payload_length(header) + _CHECKSUM_BYTES)
        )


def _read_payload_length(record: bytes) -> int:
    length = record[:_LENGTH_BYTES]
    if _masked_checksum(length) != record[_LENGTH_BYTES:_HEADER_BYTES]:
        raise CorruptRecordError("The length of a record is damaged or cut short")
    return int.from_bytes(length, "little")


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )
