from __future__ import annotations

from itertools import product
from pathlib import Path

import pytest

from stemline.archives.unpack import unpack_archives
from stemline.plans.prepare import (
    convert_workbooks,
    load_converted_workbooks,
    prepare_deliveries,
)
from stemline.queries.chains import MEMBER_COLUMNS
from stemline.runtime.scratch import materialize
from stemline.sources.exports import (
    ExportSchemaError,
    read_csv_exports,
    read_lines,
    read_parquet_exports,
    union_exports,
)
from stemline.sources.folders import list_folder
from stemline.sources.sheets import extract_data_lines
from stemline.sources.tables import SCHEMAS, read_table
from tests.support.archive_model import sha256
from tests.support.awkward_data import build_zip
from tests.support.compare import assert_same_rows, read_csv_records, get_executed_plan


def test_schema_error_lists_missing_and_mismatched_columns(spark, awkward):
    exports = dict(read_parquet_exports(spark, awkward.data_dir))
    exports["study"] = exports["study"].drop("pref", "based_on")
    exports["code"] = exports["code"].withColumnRenamed("site", "plant")
    exports["ct_code"] = exports["ct_code"].selectExpr(
        "* EXCEPT (version)", "1 AS version"
    )
    with pytest.raises(ExportSchemaError) as exc_info:
        union_exports(exports)
    assert "study lacks the required columns ['pref', 'based_on']" in str(
        exc_info.value
    )
    assert "ct_code has the columns ['version'], which are not text" in str(
        exc_info.value
    )
    assert "ct_code lacks the columns ['plant']" in str(exc_info.value)


def test_unused_columns_are_pruned(spark, awkward):
    plan = get_executed_plan(read_lines(spark, awkward.data_dir).select("author"))
    assert plan.count("ReadSchema: struct<author:string>") == 3


def test_reads_csv_exports_with_workbook_headers_and_crlf(spark, tmp_path):
    common_header = (
        "Target,Based On,Creation Date,Author,Comments,Study Number,Shelf No.\r\n"
    )
    files = {
        "code": f'Software P/N,Version,{common_header}K1,B,t,,4, ,"a,\r\n""b""",007,\r\nK1,,t,,,,\\,,9\r\n',
        "ct_code": f"\ufeffSoftware P/N,Version,{common_header}",
        "study": f"Préf,Number,{common_header}12,0345,t,,,,NULL,,\r\n",
    }
    for source, text in files.items():
        (tmp_path / f"{source}_export.csv").write_bytes(text.encode())
    lines = union_exports(read_csv_exports(spark, str(tmp_path)))
    assert_same_rows(
        lines.select(
            "row_no", "reference", "author", "comments", "study_number", "shelf_no_"
        ),
        [
            (0, "K1-B", " ", 'a,\r\n"b"', "007", None),
            (1, "K1", None, "\\", None, "9"),
            (0, "12000345", None, "NULL", None, None),
        ],
    )


def test_workbooks_convert_to_ordered_18_column_csv_and_build_chains(
    spark, awkward, store
):
    convert_workbooks(
        read_table(spark, awkward.data_dir, "sheet_rows"), store, lines_per_file=20
    )
    assert_same_rows(
        extract_data_lines(load_converted_workbooks(store)), awkward.convert_workbooks()
    )

    sheet = {
        n: [cell or "" for cell in cells]
        for n, cells in awkward.workbooks[2, "study"].items()
    }
    folder = Path(*store.locations("workbooks"), "delivery_id=2", "source=study")
    for part in (0, 1):
        lines = [sheet[n] for n in sorted(sheet) if n > 5 and n // 20 == part]
        assert (
            read_csv_records(folder / f"part={part}") == [sheet[5], *lines]
            and len(sheet[5]) == 18
        )

    prepare_deliveries(materialize(load_converted_workbooks(store)), store)
    members = store.read("chains").select("delivery_id", *MEMBER_COLUMNS)
    assert_same_rows(members, awkward.workbooks_to_chains())


def test_workbook_conversion_preserves_special_characters(spark, store):
    special_chars = [
        "",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\0",
        "\t",
        "#",
        "\ufeff",
        "\u2028",
        "😀",
    ]
    texts = ["".join(chars) for chars in product(special_chars, repeat=3)]
    rows = [
        (1, "", 0, line_no, [text] * 18)
        for line_no, text in enumerate(["head", *texts], 5)
    ]
    convert_workbooks(spark.createDataFrame(rows, SCHEMAS["sheet_rows"]), store)
    converted = extract_data_lines(load_converted_workbooks(store))
    assert_same_rows(
        converted, [(1, "", n, [text or None] * 18) for n, text in enumerate(texts, 6)]
    )


def test_folder_source_lists_each_file_once_and_reports_unreadable_paths(
    spark, tmp_path
):
    files = {
        "a.zip": b"1",
        "_b.zip": b"2",
        ".c/é:1.zip": b"3",
        "x/y=1/z/e.zip": b"",
        "d.gz": b"4",
    }
    files["K1-A:2.zip"] = b"5"
    for path, content in files.items():
        Path(tmp_path, path).parent.mkdir(parents=True, exist_ok=True)
        Path(tmp_path, path).write_bytes(content)
    symlinks = {
        "x/loop.zip": tmp_path,
        "dead.zip": tmp_path / "none",
        "self.zip": "self.zip",
    }
    for path, target in symlinks.items():
        Path(tmp_path, path).symlink_to(target)
    listing = list_folder(spark, str(tmp_path))
    sizes = [(path, len(content)) for path, content in files.items()]
    assert_same_rows(listing.files.select("path", "size_bytes"), sizes)
    assert_same_rows(
        listing.problems.filter("reason != ''").select("path"), zip(symlinks)
    )

    for deleted_path in ("a.zip", "d.gz"):
        Path(tmp_path, deleted_path).unlink()
        del files[deleted_path]
    manifests = unpack_archives(listing.files).manifests
    assert_same_rows(
        manifests.selectExpr("archive", "status", "checksum", "error IS NOT NULL"),
        [
            *(
                (path, "unreadable", sha256(content), False)
                for path, content in files.items()
            ),
            ("a.zip", "unreadable", None, True),
            ("d.gz", "ignored", None, False),
        ],
    )
    assert "EvalPython" not in get_executed_plan(manifests)


def test_zip_entry_names_are_decoded_without_utf8_flag(spark):
    zip_bytes = build_zip([("caf??", b"")])
    files = [
        ("a.zip", zip_bytes.replace(b"??", "é".encode())),
        ("b.zip", zip_bytes.replace(b"??", b"\x82s")),
    ]
    entries = unpack_archives(
        spark.createDataFrame(files, "path string, content binary")
    ).entries
    assert_same_rows(
        entries.select("archive", "entry"), [("a.zip", "café"), ("b.zip", "cafés")]
    )


def test_corrupt_archives_do_not_fail_the_job(spark):
    # Generate copies of one synthetic archive, corrupting each byte offset in turn.
    valid_zip = build_zip([("w/a.txt", b"text\n" * 20), ("w/b/", b"")])
    files = [
        (
            f"{i}-{mask}.zip",
            valid_zip[:i] + bytes([valid_zip[i] ^ mask]) + valid_zip[i + 1 :],
        )
        for i in range(len(valid_zip))
        for mask in (0x01, 0xFF)
    ]
    files_df = spark.createDataFrame(files, "path string, content binary")
    manifests = unpack_archives(files_df, git_ids=True, contents_of="").manifests
    statuses = [row.status for row in manifests.collect()]
    assert len(statuses) == len(files) and set(statuses) == {"ok", "unreadable"}
