"""Build Excel 97-2003 (BIFF8) files to test the library's decoder against real workbooks."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from struct import pack

from stemline.sources import xls

Sheet = Mapping[tuple[int, int], str]

_RECORD_BYTES = 8_224
_SECTOR_BYTES = 512
_INDEX = 0xFFFFFFFC
_TABLE = 0xFFFFFFFD
_END = 0xFFFFFFFE
_FREE = 0xFFFFFFFF

# Strings that a spreadsheet would store as numbers and display unchanged.
_INTEGER_PATTERN = re.compile(r"0|-?[1-9][0-9]{0,7}")
_DECIMAL_PATTERN = re.compile(r"-?[1-9][0-9]{0,7}\.[0-9]{0,5}[1-9]")


def _encode_record(record_type: int, data: bytes = b"") -> bytes:
    return pack("<HH", record_type, len(data)) + data


def _encode_shared_strings(strings: Sequence[str]) -> bytes:
    chunks = [bytearray(pack("<II", len(strings), len(strings)))]
    for text in strings:
        is_utf16 = max(text) > "\xff"
        data = text.encode("utf-16-le" if is_utf16 else "latin-1")
        if len(chunks[-1]) + 5 > _RECORD_BYTES:
            chunks.append(bytearray())
        chunks[-1] += pack("<HB", len(data) >> is_utf16, is_utf16)
        while len(data) > (
            free_bytes := (_RECORD_BYTES - len(chunks[-1])) >> is_utf16 << is_utf16
        ):
            chunks[-1] += data[:free_bytes]
            chunks.append(bytearray([is_utf16]))
            data = data[free_bytes:]
        chunks[-1] += data
    return b"".join(
        _encode_record(xls.CONTINUE if n else xls.SST, chunk)
        for n, chunk in enumerate(chunks)
    )


def _encode_cell(row: int, column: int, text: str, string_ids: dict[str, int]) -> bytes:
    header = pack("<HHH", row, column, 0)
    if _INTEGER_PATTERN.fullmatch(text):
        return _encode_record(xls.RK, header + pack("<i", int(text) << 2 | 2))
    if _DECIMAL_PATTERN.fullmatch(text):
        return _encode_record(xls.NUMBER, header + pack("<d", float(text)))
    return _encode_record(
        xls.LABELSST, header + pack("<I", string_ids.setdefault(text, len(string_ids)))
    )


def _encode_substream(substream_type: int, body: bytes) -> bytes:
    return (
        _encode_record(xls.BOF, pack("<HH12x", xls.BIFF8, substream_type))
        + body
        + _encode_record(xls.EOF)
    )


def _encode_compound_file(stream: bytes) -> bytes:
    """Wrap the stream in an OLE2 compound file. Sector order is stream, directory, FAT, DIFAT."""
    stream = stream.ljust(
        max(4_096, -(-len(stream) // _SECTOR_BYTES) * _SECTOR_BYTES), b"\0"
    )
    n_stream = len(stream) // _SECTOR_BYTES
    n_fat = n_stream // 125 + 1
    n_difat = -(-max(n_fat - 109, 0) // 127)
    fat_start = n_stream + 1
    difat_start = n_stream + 1 + n_fat

    def pack_uint32s(values: Sequence[int], count: int) -> bytes:
        return pack(f"<{count}I", *values, *[_FREE] * (count - len(values)))

    def encode_dir_entry(
        name: str, entry_type: int, child: int, start: int, size: int
    ) -> bytes:
        encoded = name.encode("utf-16-le")
        return pack(
            "<64sHBBIII36xIQ",
            encoded,
            len(encoded) + 2,
            entry_type,
            1,
            _FREE,
            _FREE,
            child,
            start,
            size,
        )

    fat = [*range(1, n_stream), _END, _END, *[_TABLE] * n_fat, *[_INDEX] * n_difat]
    fat_sectors = range(fat_start, difat_start)
    difat = b"".join(
        pack_uint32s(fat_sectors[109 + 127 * n :][:127], 127)
        + pack("<I", difat_start + n + 1 if n + 1 < n_difat else _END)
        for n in range(n_difat)
    )
    header = xls.SIGNATURE + pack("<16x5H10x", 0x3E, 3, 0xFFFE, 9, 6)
    header += pack_uint32s(
        [n_fat, n_stream, 0, 4_096, _END, 0, difat_start if n_difat else _END, n_difat],
        8,
    )
    directory = encode_dir_entry("Root Entry", 5, 1, _END, 0) + encode_dir_entry(
        "Workbook", 2, _FREE, 0, len(stream)
    )
    body = (
        stream
        + directory.ljust(_SECTOR_BYTES, b"\0")
        + pack_uint32s(fat, n_fat * 128)
        + difat
    )
    return header + pack_uint32s(fat_sectors[:109], 109) + body


def encode_workbook(sheets: Sequence[Sheet]) -> bytes:
    """Encode sheets as an XLS workbook. Each sheet maps (row, column) to a non-empty string."""
    string_ids: dict[str, int] = {}
    sheet_streams = [
        _encode_substream(
            0x10,
            b"".join(
                _encode_cell(*position, text, string_ids)
                for position, text in sorted(sheet.items())
            ),
        )
        for sheet in sheets
    ]
    shared_strings = _encode_shared_strings(list(string_ids))

    def encode_globals(offset: int) -> bytes:
        sheet_records = b""
        for index, sheet_stream in enumerate(sheet_streams):
            name = f"Sheet{index + 1}".encode()
            sheet_records += _encode_record(
                xls.BOUNDSHEET, pack("<IHBB", offset, 0, len(name), 0) + name
            )
            offset += len(sheet_stream)
        return _encode_substream(0x05, sheet_records + shared_strings)

    return _encode_compound_file(
        encode_globals(len(encode_globals(0))) + b"".join(sheet_streams)
    )
