"""Parse cell values from the first sheet of a binary (Excel 97-2003) workbook.

Implements the subset of the public [MS-CFB] and [MS-XLS] specifications needed to read cell values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from struct import iter_unpack, pack, unpack_from

import numpy as np

SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")
_FIRST_SPECIAL_SECTOR = 0xFFFFFFFA

# Record types.
FORMULA = 0x0006
EOF = 0x000A
FILEPASS = 0x002F
CONTINUE = 0x003C
BOUNDSHEET = 0x0085
MULRK = 0x00BD
SST = 0x00FC
LABELSST = 0x00FD
NUMBER = 0x0203
LABEL = 0x0204
BOOLERR = 0x0205
STRING = 0x0207
RK = 0x027E
BOF = 0x0809
BIFF8 = 0x0600

_ERROR_CODES = {
    0: "#NULL!",
    7: "#DIV/0!",
    15: "#VALUE!",
    23: "#REF!",
    29: "#NAME?",
    36: "#NUM!",
}


def _extract_workbook_stream(content: bytes) -> bytes:
    """Extract the 'Workbook' stream from the compound file."""
    if not content.startswith(SIGNATURE):
        raise ValueError("not a binary workbook")
    sector_size = 1 << unpack_from("<H", content, 30)[0]
    sectors = memoryview(content)[sector_size:]
    directory_sector, mini_stream_cutoff, mini_fat_sector = unpack_from(
        "<I4xII", content, 48
    )
    difat_sector, n_difat_sectors = unpack_from("<II", content, 68)

    def unpack_uint32s(data: bytes) -> list[int]:
        return [value for (value,) in iter_unpack("<I", data)]

    def read_chain(
        sector: int, fat: Sequence[int], data: bytes = sectors, size: int = sector_size
    ) -> bytes:
        chunks = []
        while sector < _FIRST_SPECIAL_SECTOR:
            if len(chunks) * size > len(data):
                raise ValueError("sectors form a loop")
            chunks.append(data[sector * size : (sector + 1) * size])
            sector = fat[sector]
        return b"".join(chunks)

    difat = unpack_uint32s(content[76:512])
    for _ in range(min(n_difat_sectors, len(content) // sector_size)):
        *fat_sectors, difat_sector = unpack_uint32s(
            sectors[difat_sector * sector_size : (difat_sector + 1) * sector_size]
        )
        difat += fat_sectors
    fat = unpack_uint32s(
        b"".join(sectors[i * sector_size : (i + 1) * sector_size] for i in difat)
    )
    entries = list(iter_unpack("<64sH50xII4x", read_chain(directory_sector, fat)))
    for name, name_length, start_sector, stream_size in entries:
        if name[: name_length - 2].decode("utf-16-le", "replace").lower() == "workbook":
            if stream_size >= mini_stream_cutoff:
                return read_chain(start_sector, fat)[:stream_size]
            mini_fat = unpack_uint32s(read_chain(mini_fat_sector, fat))
            return read_chain(
                start_sector, mini_fat, read_chain(entries[0][2], fat), 64
            )[:stream_size]
    raise ValueError("no Excel 97-2003 workbook in the file")


class _Record:
    """A sequential reader over a BIFF record and its CONTINUE records."""

    def __init__(self, chunks: list[bytes]):
        self.data, *continuations = chunks
        self._rest, self._at = continuations[::-1], 0

    def take(self, n_bytes: int) -> bytes:
        chunk = self.data[self._at : self._at + n_bytes]
        self._at += len(chunk)
        if len(chunk) == n_bytes:
            return chunk
        self.data, self._at = self._rest.pop(), 0
        return chunk + self.take(n_bytes - len(chunk))

    def number(self, n_bytes: int) -> int:
        return int.from_bytes(self.take(n_bytes), "little")

    def text(self) -> str:
        """Read a string. Each continuation may switch between one and two bytes per character."""
        remaining_chars = self.number(2)
        flags = self.number(1)
        trailer_size = (4 * self.number(2) if flags & 8 else 0) + (
            self.number(4) if flags & 4 else 0
        )
        utf16_bytes = b""
        while True:
            char_width = 1 + (flags & 1)
            n_chars = min(remaining_chars, (len(self.data) - self._at) // char_width)
            chunk = self.take(n_chars * char_width)
            utf16_bytes += (
                chunk
                if char_width == 2
                else chunk.decode("latin-1").encode("utf-16-le")
            )
            remaining_chars -= n_chars
            if not remaining_chars:
                self.take(trailer_size)
                return utf16_bytes.decode("utf-16-le", "replace")
            flags = self.number(1)


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, _Record]]:
    """Yield (type, record) pairs from the substream at ``offset``, skipping embedded charts."""
    depth = 0
    while True:
        (record_type,), chunks = unpack_from("<H", stream, offset), []
        while not chunks or stream[offset : offset + 2] == pack("<H", CONTINUE):
            (length,) = unpack_from("<H", stream, offset + 2)
            chunks.append(stream[offset + 4 : offset + 4 + length])
            offset += 4 + length
        depth += (record_type == BOF) - (record_type == EOF)
        if depth <= 0:
            return
        if depth == 1:
            yield record_type, _Record(chunks)


def _format_number(value: float) -> str:
    """Return the shortest decimal string that round-trips. Dates remain Excel serial numbers."""
    return np.format_float_positional(value, trim="-")


def _format_rk_number(packed: int) -> str:
    value = (
        packed >> 2 if packed & 2 else unpack_from("<d", pack("<4xi", packed & ~3))[0]
    )
    return _format_number(value / 100 if packed & 1 else float(value))


def _format_bool_or_error(value: int, is_error: bool) -> str:
    return _ERROR_CODES.get(value, "#N/A") if is_error else "true" if value else "false"


def iter_first_sheet_cells(content: bytes) -> Iterator[tuple[int, int, str]]:
    """Yield (row, column, text) for each populated cell. Formulas yield their cached result."""
    stream = _extract_workbook_stream(content)
    shared_strings, sheet_offsets = [], []
    for record_type, record in _iter_records(stream, 0):
        if record_type == FILEPASS or record_type == BOF and record.number(2) != BIFF8:
            raise ValueError("the workbook is encrypted or older than Excel 97")
        if record_type == BOUNDSHEET:
            sheet_offsets.append(record.number(4))
        elif record_type == SST:
            record.take(4)
            shared_strings = [record.text() for _ in range(record.number(4))]

    row = column = 0
    for record_type, record in _iter_records(stream, sheet_offsets[0]):
        if record_type in (LABELSST, LABEL, NUMBER, RK, MULRK, BOOLERR, FORMULA):
            row, column = unpack_from("<HH", record.take(6))
        if record_type == LABELSST:
            yield row, column, shared_strings[record.number(4)]
        elif record_type in (LABEL, STRING):
            yield row, column, record.text()
        elif record_type in (RK, MULRK):
            rk_data = record.data[4:10] if record_type == RK else record.data[4:-2]
            for offset, (packed,) in enumerate(iter_unpack("<2xi", rk_data)):
                yield row, column + offset, _format_rk_number(packed)
        elif record_type == BOOLERR:
            yield row, column, _format_bool_or_error(*record.take(2))
        elif record_type in (NUMBER, FORMULA):
            value = record.take(8)
            if record_type == NUMBER or value[6:] != b"\xff\xff":
                yield row, column, _format_number(unpack_from("<d", value)[0])
            elif value[0] in (1, 2):
                yield row, column, _format_bool_or_error(value[2], value[0] == 2)
