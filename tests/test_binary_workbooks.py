"""Tests for the XLS decoder, using workbooks built from raw BIFF records."""

from __future__ import annotations

import shutil
from struct import pack

import pytest

from stemline import cli
from stemline.sinks.store import Store
from stemline.sources.exports import ExportSchemaError
from stemline.sources.workbooks import (
    decode_workbooks,
    read_workbook_lines,
    read_workbooks,
)
from stemline.sources.xls import iter_first_sheet_cells
from tests.support.compare import assert_same_rows
from tests.support.xls_writer import encode_workbook

END_OF_CHAIN = 0xFFFFFFFE


def encode_record(record_type: int, data: bytes = b"") -> bytes:
    return pack("<HH", record_type, len(data)) + data


def encode_cell(record_type: int, row: int, column: int, data: bytes) -> bytes:
    return encode_record(record_type, pack("<HHH", row, column, 0) + data)


def label(row: int, column: int, text: str) -> bytes:
    return encode_cell(
        0x204, row, column, pack("<HB", len(text), 1) + text.encode("utf-16-le")
    )


def part(body: bytes) -> bytes:
    return encode_record(0x809, pack("<H14x", 0x600)) + body + encode_record(0x00A)


def build_workbook(sheet: bytes, shared_strings: bytes = b"") -> bytes:
    """Build a compound file that stores the workbook in the mini stream (64-byte sectors)."""

    def encode_sector(*values: int) -> bytes:
        return pack(f"<{len(values)}I", *values).ljust(512, b"\xff")

    def encode_dir_entry(name: str, start: int, size: int) -> bytes:
        return pack(
            "<64sH50xIQ", name.encode("utf-16-le"), 2 * len(name) + 2, start, size
        )

    sheet_offset = len(part(encode_record(0x85, bytes(4)) + shared_strings))
    stream = part(
        encode_record(0x85, pack("<I", sheet_offset)) + shared_strings
    ) + part(sheet)
    header = bytes.fromhex("d0cf11e0a1b11ae1") + pack("<22xHH14x", 9, 6)
    return b"".join(
        [
            (header + encode_sector(1, 0, 4096, 2, 1, END_OF_CHAIN, 0, 0))[:512],
            encode_sector(
                0xFFFFFFFD, END_OF_CHAIN, END_OF_CHAIN, *range(4, 11), END_OF_CHAIN
            ),
            (
                encode_dir_entry("Root Entry", 3, 4096)
                + encode_dir_entry("Workbook", 0, len(stream))
            ).ljust(512, b"\0"),
            encode_sector(*range(1, 64), END_OF_CHAIN),
            stream.ljust(4096, b"\0"),
        ]
    )


def table(*lines: list[str]) -> bytes:
    rows = [["Register"], [], [], [], [], *lines]
    return build_workbook(
        b"".join(
            label(r, c, text)
            for r, row in enumerate(rows)
            for c, text in enumerate(row)
        )
    )


def test_decodes_all_cell_types():
    rich_text = pack("<HBHI", 2, 0x0C, 1, 3) + b"ab" + bytes(4 + 3)
    continued_text = pack("<HB", 5, 0) + b"caf"
    shared_strings = encode_record(0xFC, pack("<II", 2, 2) + rich_text + continued_text)
    shared_strings += encode_record(0x3C, b"\x01" + "é€".encode("utf-16-le"))
    sheet = [
        encode_cell(0xFD, 0, 0, pack("<I", 0)),
        encode_cell(0xFD, 0, 1, pack("<I", 1)),
        encode_cell(0x203, 1, 0, pack("<d", 45268.25)),
        encode_cell(0x203, 1, 1, pack("<d", 1e21)),
        encode_cell(0x27E, 1, 2, pack("<i", -7 << 2 | 2)),
        encode_record(
            0xBD, pack("<HHHiHiH", 2, 0, 0, 0x3FF00000, 0, 30140 << 2 | 3, 1)
        ),
        encode_cell(0x205, 3, 0, bytes([1, 0])),
        encode_cell(0x205, 3, 1, bytes([7, 1])),
        encode_cell(0x006, 4, 0, pack("<d", 2.5)),
        encode_cell(0x006, 4, 1, bytes(6) + b"\xff\xff")
        + encode_record(0x207, pack("<HB", 3, 0) + b"sum"),
        part(encode_cell(0x203, 9, 9, pack("<d", 1))),
    ]
    values = [
        text
        for _, _, text in iter_first_sheet_cells(
            build_workbook(b"".join(sheet), shared_strings)
        )
    ]
    numbers = ["45268.25", "1" + "0" * 21, "-7", "1", "301.4"]
    assert values == ["ab", "café€", *numbers, "true", "#DIV/0!", "2.5", "sum"]


def test_numbers_lines_from_first_used_cell_and_reports_corrupt_files(spark, tmp_path):
    valid_workbook = build_workbook(label(3, 2, "a") + label(5, 4, "b"))
    (tmp_path / "sound.XLS").write_bytes(valid_workbook)
    # Simulate a truncated file.
    (tmp_path / "cut.xls").write_bytes(valid_workbook[:1100])
    (tmp_path / "notes.txt").write_text("not a workbook")
    lines = read_workbooks(spark, str(tmp_path))
    assert_same_rows(
        lines.selectExpr("line_no", "cells", "error IS NOT NULL"),
        [
            (0, ["a"], False),
            (1, [], False),
            (2, ["", "", "b"], False),
            (None, None, True),
        ],
    )


def test_converts_workbooks_to_export_lines_and_chains(spark, store, tmp_path):
    headers = ["Target", "Based On", "Creation Date", "Author", "Comments", "Shelf"]
    code = table(
        ["Software P/N", "Version", *headers], ["K1", "A", "SD CT", "", "", "", "", "9"]
    )
    study = table(["Préf", "Number", *headers], ["12", "345", "SD CT", "K1-A"])
    (tmp_path / "7").mkdir()
    paths = [
        tmp_path / "7" / f"{source}.xls" for source in ("code", "ct_code", "study")
    ]
    for path, content in zip(paths, (code, code, study)):
        path.write_bytes(content)

    lines = read_workbook_lines(spark, *map(str, paths))
    assert_same_rows(
        lines.select("source", "row_no", "reference", "based_on", "other_cells"),
        [
            ("code", 6, "K1-A", None, '{"Shelf":"9"}'),
            ("ct_code", 6, "K1-A", None, '{"Shelf":"9"}'),
            ("study", 6, "12000345", "K1-A", '{"Shelf":null}'),
        ],
    )
    with pytest.raises(ExportSchemaError, match="study: missing_column"):
        read_workbook_lines(spark, *[str(paths[0])] * 3)

    shutil.copytree(tmp_path / "7", tmp_path / "8")
    paths[1].write_bytes(b"not a workbook")
    cli.main(["convert", str(tmp_path), f"--output={tmp_path}/csv"], spark)
    unused = Store(spark, f"{tmp_path}/csv").read("unused_workbooks").drop("path")
    assert_same_rows(unused, [(7, "ct_code", "not a binary workbook")])
    cli.main(
        ["deliveries", f"{tmp_path}/csv", "--replay", f"--output={store.folder}"], spark
    )
    quarantine = store.read("quarantine").select("delivery_id", "source", "reason")
    assert_same_rows(quarantine, [(7, "ct_code", "missing")])
    members = store.read("chains").select("delivery_id", "seq", "reference")
    assert_same_rows(members, [(8, 1, "K1-A"), (8, 2, "12000345")])
    tags = store.read("tags").select("delivery_id", "run", "tag")
    assert_same_rows(tags, [(8, "K1-A", "K1-A"), (8, "K1-A", "12000345")])


def test_preserves_cell_positions_at_max_row_count(spark):
    sheet = {(row, 0): f"{row} " + "é€"[row % 2] * 3_000 for row in range(2_000)}
    content = encode_workbook([sheet | {(65_535, 1): "d"}, {(0, 0): "second sheet"}])
    assert len(content) > 109 * 128 * 512
    lines = decode_workbooks(
        spark.createDataFrame([("a", content)], "path string, content binary")
    )
    assert_same_rows(
        lines.select("line_no", "cells"),
        [
            *((n, [sheet[n, 0]] if n < 2_000 else []) for n in range(65_535)),
            (65_535, ["", "d"]),
        ],
    )
