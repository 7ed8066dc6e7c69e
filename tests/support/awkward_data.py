"""Generate a small input dataset with a high density of edge cases.

All names, comments, corrupt archives and malformed cells are synthetic test data.
"""

from __future__ import annotations

import datetime
import io
import random
import warnings
import zipfile
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stemline.sources.tables import HEADERS, KEY_COLUMNS, SOURCES, VALUE_COLUMNS
from tests.support.xls_writer import encode_workbook

START = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)

PRODUCTS = [
    "K70415T",
    "XK70415T",
    "0T",
    "B",
    "Éa😀",
    "P 1",
    "HEAD",
    "-q",
    "a/b",
    "x.lock",
    "it's",
]
LABELS = [None, "", "A", "A", "AB", "B", "Bx", "1", "12", "2", "C", "D", "E"]
LABELS += ["a", "1..2", "é", "A "]
TARGETS = ["SD CT 4"] * 9 + [
    "SD CT 2",
    "x SD CT",
    "SD MX",
    "LD CT",
    "sd ct",
    "OLD CT",
    None,
    "",
]
EDGE_CASE_DATES = [
    None,
    "",
    "TBD",
    "9999",
    "4.1e4",
    "41000",
    "41000,5",
    "41000d",
    " 41000",
    "41000\n",
]
EDGE_CASE_DATES += [
    "-1.5",
    "NaN",
    "1e400",
    "-90000000",
    "89999999.9",
    "+.5e5",
    "41000.",
]
EDGE_CASE_DATES += ["٤١٠٠٠", "73050.9"]
AUTHORS = [
    None,
    "",
    "Ann Lee",
    "ann lee",
    "AnnLee",
    "Zoé Du Bois",
    "İpek ΟΔΟΣ",
    "Bo\xa0Ray",
    " ",
]
COMMENTS = [
    None,
    "",
    "fix",
    "NULL",
    " ",
    'a, "b"',
    "back\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo",
]
COMMENTS += ["cr\rcr", "\n", "\r\n", '"', '""', "#note", "tab\t", "é😀", "﻿mark"]
COMMENTS += ["x" * 9000 + "ő" * 9000]
CONTENTS = [
    b"",
    b"a\n",
    b"a\nb\n",
    b"b\na\nc",
    b"a\r\nb\r\n",
    b"\x00\x01",
    b"caf\xe9\n",
    b"\n\n",
]
CONTENTS += [b"a\nb\nc\nd\n", b"a\nc\nb\nd\ne\n", b"notice\n"]
FILE_NAMES = 'a.c b.c src/a.c src/x/y.o src.lst src-b inc/é.h out/z.bin q"r'.split()

_TIME = pa.timestamp("us", "UTC")
_TYPES = {
    **dict.fromkeys(["row_no", "update_id", "delivery_id", "request_id"], pa.int64()),
    **dict.fromkeys(["sheet_no", "line_no"], pa.int32()),
    **dict.fromkeys(["exported_at", "received_at", "modified_at"], _TIME),
    "cells": pa.list_(pa.string()),
    "content": pa.binary(),
}
COLUMNS = {
    **{
        f"{s}_export": ["row_no", *key, *VALUE_COLUMNS]
        for s, key in KEY_COLUMNS.items()
    },
    "export_updates": [
        "update_id",
        "exported_at",
        "received_at",
        "source",
        "row_no",
        *HEADERS,
    ],
    "sheet_rows": ["delivery_id", "source", "sheet_no", "line_no", "cells"],
    "archive_files": ["path", "modified_at", "content"],
    "workbook_files": ["path", "delivery_id", "source", "content"],
    "replay_requests": ["request_id", "selector", "start_archive"],
}


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    schema = pa.schema(
        [(column, _TYPES.get(column, pa.string())) for column in COLUMNS[name]]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder``; omitted tables are written with no rows."""
    for name in COLUMNS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def build_zip(
    members: Iterable[tuple[str, bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, data in members:
            archive.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()


class _RegistryLineGenerator:
    """Generate registry lines, mostly based on recent ones, with frequent data entry errors."""

    def __init__(self, rng: random.Random):
        self.chance = rng
        self.typed = ["K70415T-A"]

    def line(self, source: str) -> dict:
        choice = self.chance.choice
        rand = self.chance.random
        if source == "study":
            key = {
                "pref": choice(["1", "12", "012"]),
                "number": f"{self.chance.randrange(60):03}",
            }
            reference = str(int(key["pref"]) * 10**6 + int(key["number"]))
            if rand() < 0.15:
                key[choice(list(key))] = choice(
                    [None, "", "x", "1000000", "1234567890", "7\n", "-1"]
                )
        else:
            label = choice(LABELS) if rand() < 0.6 else str(self.chance.randrange(150))
            key = {
                "software_pn": choice(PRODUCTS) if rand() < 0.99 else None,
                "version": label,
            }
            reference = "-".join(filter(None, key.values()))
        recent_ref = choice(self.typed[-6:])
        noisy_refs = [
            None,
            "NEW",
            reference,
            recent_ref.lower(),
            f" {recent_ref}",
            recent_ref[:-1],
            choice(self.typed),
        ]
        noisy_refs += [f"{choice(PRODUCTS)}-{choice(LABELS[2:])}", "K70415T-A"]
        self.typed.append(reference)
        day = 40_000 + len(self.typed) // 2 + self.chance.randrange(4)
        return {
            **key,
            "target": choice(TARGETS),
            "based_on": recent_ref if rand() < 0.65 else choice(noisy_refs),
            "creation_date": (
                f"{day}{choice(['', '', '.25'])}"
                if rand() < 0.85
                else choice(EDGE_CASE_DATES)
            ),
            "author": choice(AUTHORS),
            "comments": choice(COMMENTS),
            "archive_date": choice([None, str(day + 9)]),
            "study_number": choice([None, "007"]),
            "hardware": choice([None, "board A", "board B"]),
        }

    def export(self, source: str, n_lines: int) -> list[dict]:
        row_numbers = sorted(
            self.chance.sample(range(-5, 3 * n_lines), n_lines - 1)
        ) + [10**15]
        return [{"row_no": row_no, **self.line(source)} for row_no in row_numbers]


def _edge_case_lines() -> list[dict]:
    """Return two roots matching one selector, a reissue on a trunk, and cycles with descendants."""
    edges = [
        ("K70415T-A", "NEW"),
        ("XK70415T-A", "NEW"),
        ("X-2", "XK70415T-A"),
        ("R-1", "R-1"),
    ]
    edges += [
        ("R-1", "NEW"),
        ("T-2", "T-1"),
        ("T-1", "C-1"),
        ("C-1", "C-2"),
        ("C-2", "C-3"),
    ]
    edges += [("C-3", "C-1"), ("D-1", "D-1"), ("D-1", "D-1")]
    return [
        {
            "row_no": 5_000 + n,
            "software_pn": reference,
            "based_on": based_on,
            "target": "SD CT 4",
            "creation_date": "TBD 2" if "K70415T" in reference else "40020",
        }
        for n, (reference, based_on) in enumerate(edges)
    ]


def _generate_updates(
    generator: _RegistryLineGenerator, exports: dict[str, list[dict]]
) -> list[dict]:
    rng, updates = generator.chance, []
    for update_id in range(45):
        source = rng.choice([*SOURCES, "code", "code", "other"])
        existing_row = rng.choice(exports.get(source, exports["code"])[-25:])
        new_row = {
            "row_no": rng.choice([existing_row["row_no"], 9_000 + update_id]),
            **generator.line(source),
        }
        edits = [
            {},
            {"target": "SD MX"},
            {"target": "SD CT"},
            {"site": "x"},
            {"based_on": "NEW"},
        ]
        exported_at = START + datetime.timedelta(hours=12 * rng.randrange(12))
        delay = rng.choice([-1.5, 0, 60.7, 86_400, 86_400.5, 1_500_000])
        updates.append(
            {
                **(
                    new_row
                    if rng.random() < 0.6
                    else {**existing_row, **rng.choice(edits)}
                ),
                "update_id": update_id,
                "source": source,
                "exported_at": exported_at,
                "received_at": exported_at + datetime.timedelta(seconds=delay),
            }
        )
    return updates + rng.sample(updates, 8)


def _generate_archive(rng: random.Random) -> bytes:
    prefix = rng.choice(["", "w/", "w/v/"])
    names = rng.sample(FILE_NAMES, rng.randint(4, len(FILE_NAMES)))
    members = [(prefix + name, rng.choice(CONTENTS)) for name in names]
    extras = [
        (f"{prefix}.git/HEAD", b"x"),
        ("stray.txt", b"x"),
        (f"{prefix}empty/", b""),
    ]
    extras += [(f"{prefix}.gitignore", b"out/\n*.o\n"), (members[0][0], b"again\n")]
    members += rng.sample(extras, rng.randrange(3))
    valid_zip = build_zip(
        members, rng.choice([zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
    )
    unsafe_path = rng.choice(["/abs", "../up", members[0][0] + "/below"])
    bad_checksum_zip = build_zip([("a", b"payload")], zipfile.ZIP_STORED).replace(
        b"payload", b"PAYLOAD"
    )
    edge_cases = [
        b"",
        valid_zip[:-9],
        bad_checksum_zip,
        build_zip([]),
        build_zip([*members, (unsafe_path, b"")]),
    ]
    edge_cases += [build_zip([("only/.git/HEAD", b"x"), ("only/a.c", b"a\n")])]
    return valid_zip if rng.random() < 0.8 else rng.choice(edge_cases)


def _generate_archive_files(generator: _RegistryLineGenerator) -> list[dict]:
    rng = generator.chance
    templates = [
        "Sources {}.zip",
        "{}.ZIP",
        "old/{0}/{0}.zip.bak",
        "_{}.zip",
        "{}.txt",
        "z/{}:1.zip",
    ]
    references = (
        rng.sample(generator.typed, 50) + generator.typed[-25:] + ["unlabelled"]
    )
    paths = {rng.choice(templates).format(ref) for ref in references} | {
        "Sources K70415T-A.zip"
    }
    offsets = [-30, -29.5, 0, 0.00001, 30, 31, 32.5, 33.000001, 400]
    return [
        {
            "path": path,
            "modified_at": START + datetime.timedelta(days=rng.choice(offsets)),
            "content": _generate_archive(rng),
        }
        for path in sorted(paths)
    ]


def _generate_sheet_rows(rng: random.Random) -> list[dict]:
    """Generate sheet rows: deliveries 1 to 3 are valid; later ones have an invalid second workbook."""
    rows = [
        {
            "delivery_id": 9,
            "source": "code",
            "sheet_no": 1,
            "line_no": 5,
            "cells": ["x"],
        }
    ]
    for delivery in range(1, 9):
        generator = _RegistryLineGenerator(rng)
        column_order = rng.sample(VALUE_COLUMNS, len(VALUE_COLUMNS))
        for source, key in KEY_COLUMNS.items():
            names = [*key, *column_order] if delivery % 2 else [*column_order, *key]
            header = ["Plant" if name == "site" else HEADERS[name] for name in names]
            lines = [
                ["Register"],
                [],
                ["", 'a "b"\nc'],
                [None],
                ["x"],
                [*header, "Target"],
            ]
            for _ in range(30):
                line = generator.line(source)
                cells = [line.get(name) or "" for name in names] + ["remark"]
                lines.append(cells[: rng.choice([0, 12, *[19] * 10])])
            if source == "ct_code" and delivery > 3:
                renames = {
                    4: {"Author": "author"},
                    5: {"Plant": "Status"},
                    6: {"Plant": ""},
                }
                lines[5] = [
                    renames.get(delivery, {}).get(name, name) for name in header
                ]
                lines = lines[: {7: 5, 8: 0}.get(delivery)]
            sheet_key = {"delivery_id": delivery, "source": source, "sheet_no": 0}
            rows += [
                {**sheet_key, "line_no": n + n // 20, "cells": c}
                for n, c in enumerate(lines)
            ]
    return rng.sample(rows, len(rows))


def _build_workbook_files(sheet_rows: list[dict]) -> list[dict]:
    """Encode each first sheet as an XLS file, then add a duplicate, a corrupt and an empty workbook."""
    sheets = {}
    for row in sorted(sheet_rows, key=lambda row: (row["delivery_id"], row["source"])):
        cells = {
            (row["line_no"], n): text for n, text in enumerate(row["cells"]) if text
        }
        if row["sheet_no"] == 0:
            sheets.setdefault((row["delivery_id"], row["source"]), {}).update(cells)
    files = [(*key, encode_workbook([cells])) for key, cells in sheets.items()]
    files += [files[0], (2, "code", b"cut off"), (3, "study", encode_workbook([{}]))]
    return [
        dict(zip(COLUMNS["workbook_files"], (f"{-n % 7}/{n}.xls", *file)))
        for n, file in enumerate(files)
    ]


def write_edge_case_data(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    generator = _RegistryLineGenerator(rng)
    exports = {
        source: generator.export(source, n) for source, n in zip(SOURCES, (220, 70, 50))
    }
    exports["code"] += _edge_case_lines()
    updates = _generate_updates(generator, exports)
    selectors = [
        "K70415T-A",
        "K70415T-A",
        "",
        "T",
        "R-1",
        "none",
        " ",
        "0.-A",
        "😀",
        "'",
        "%",
    ]
    start_archives = [None, "Sources K70415T-A.zip", "no such file.zip"]
    return write_tables(
        folder,
        **{
            f"{source}_export": rng.sample(rows, len(rows))
            for source, rows in exports.items()
        },
        export_updates=updates,
        archive_files=_generate_archive_files(generator),
        sheet_rows=(sheet_rows := _generate_sheet_rows(rng)),
        workbook_files=_build_workbook_files(sheet_rows),
        replay_requests=[
            {
                "request_id": n,
                "selector": selector,
                "start_archive": start_archives[n % 3],
            }
            for n, selector in enumerate(selectors)
        ],
    )
