"""Build minimal readable SAS7BDAT files (64-bit, little-endian) for tests."""

from __future__ import annotations

import math
import struct
from collections.abc import Mapping, Sequence

from pandas.io.sas.sas_constants import magic, rle_compression

PAGE_BYTES = 8192
TEXT_WIDTH = 16
_PAGE_HEADER_BYTES = 40
_META, _DATA, _MIXED = 0x000, 0x100, 0x200
_COMPRESSED_ROW = b"\x04\x01"


def build_sas_file(
    columns: Mapping[str, type],
    records: Sequence[Sequence],
    mixed: bool = False,
    miscount: int = 0,
) -> bytes:
    """Build a file with ``float`` and ``str`` columns. If ``mixed``, records begin on the metadata page.

    The row count declared in the header exceeds the actual count by ``miscount``.
    """
    rows = [b"".join(map(_encode_cell, record, columns.values())) for record in records]
    widths = [8 if kind is float else TEXT_WIDTH for kind in columns.values()]
    first_page_rows = rows[:5] if mixed else []
    remaining_rows = rows[len(first_page_rows) :]
    rows_per_page = (PAGE_BYTES - _PAGE_HEADER_BYTES) // sum(widths)

    subheaders = _build_subheaders(
        columns, widths, len(rows) + miscount, len(first_page_rows)
    )
    pages = [_build_page(_MIXED if mixed else _META, subheaders, first_page_rows)]
    pages += [
        _build_page(_DATA, [], remaining_rows[i : i + rows_per_page])
        for i in range(0, len(remaining_rows), rows_per_page)
    ]
    return _with_header(pages)


def build_compressed_sas_file(column_name: str, texts: Sequence[str]) -> bytes:
    """Build a run-length encoded file with one text column. Values must be 6 to 13 characters long."""
    copy_opcode, blanks_opcode = 0x80 - 1, 0xE0 - 2
    rows = [
        bytes(
            [
                copy_opcode + len(text),
                *text.encode(),
                blanks_opcode + TEXT_WIDTH - len(text),
            ]
        )
        for text in texts
    ]
    subheaders = _build_subheaders(
        {column_name: str}, [TEXT_WIDTH], len(rows), 0, rle_compression
    )
    pages = [
        _build_page(_META, rows[i : i + 100], [], _COMPRESSED_ROW)
        for i in range(0, len(rows), 100)
    ]
    return _with_header([_build_page(_META, subheaders, []), *pages])


def _with_header(pages: Sequence[bytes]) -> bytes:
    header = bytearray(1024)
    header[:38] = magic + b"3\0\0" + b"3\0" + b"\x01"
    struct.pack_into("<IIQ", header, 200, len(header), PAGE_BYTES, len(pages))
    return bytes(header) + b"".join(pages)


def _encode_cell(value, kind: type) -> bytes:
    if kind is float:
        return struct.pack("<d", math.nan if value is None else value)
    return (value or "").encode("latin-1").ljust(TEXT_WIDTH)


def _build_subheaders(
    columns, widths, n_rows: int, n_mixed_rows: int, compression: bytes = b""
) -> list[bytes]:
    row_size_subheader = bytearray(b"\xf7" * 4 + bytes(804))
    struct.pack_into(
        "<QQ16xQ40xQ",
        row_size_subheader,
        40,
        sum(widths),
        n_rows,
        len(columns),
        n_mixed_rows,
    )
    text = bytes(40) + compression
    names = b""
    attributes = b""
    for index, (name, kind) in enumerate(columns.items()):
        names += struct.pack("<HHH2x", 0, len(text), len(name))
        attributes += struct.pack(
            "<QI2xBx", sum(widths[:index]), widths[index], 1 + (kind is str)
        )
        text += name.encode("latin-1")
    return [
        bytes(row_size_subheader),
        b"\xf6" * 4 + struct.pack("<4xQ8x", len(columns)),
        struct.pack("<qH", -3, len(text)) + text[2:],
        struct.pack("<q8x", -1) + names + bytes(12),
        struct.pack("<q8x", -4) + attributes + bytes(12),
        *[struct.pack("<q56x", -1026)] * len(columns),
    ]


def _build_page(
    kind: int, subheaders: Sequence[bytes], rows: Sequence[bytes], flags: bytes = b""
) -> bytes:
    page_header = struct.pack(
        "<32xHHH2x", kind, len(subheaders) + len(rows), len(subheaders)
    )
    subheader_data = b""
    for subheader in subheaders:
        subheader_data = subheader + subheader_data
        page_header += struct.pack(
            "<QQ8s", PAGE_BYTES - len(subheader_data), len(subheader), flags
        )
    return (page_header + b"".join(rows)).ljust(
        PAGE_BYTES - len(subheader_data), b"\0"
    ) + subheader_data
