"""A synthetic registry of seven versions, small enough to verify by hand."""

from __future__ import annotations

from pathlib import Path

from tests.support.awkward_data import START, write_tables, build_zip

_CELL_COLUMNS = ("target", "based_on", "creation_date", "comments", "author")


def make_code_line(
    row_no: int, product: str, version: str | None, *cells: str | None
) -> dict:
    return {
        "row_no": row_no,
        "software_pn": product,
        "version": version,
        **dict(zip(_CELL_COLUMNS, cells)),
    }


def make_study_line(row_no: int, number: str, *cells: str | None) -> dict:
    return {
        "row_no": row_no,
        "pref": "12",
        "number": number,
        **dict(zip(_CELL_COLUMNS, cells)),
    }


def make_archive_rows(trees: dict[str, dict[str, bytes]]) -> list[dict]:
    """Build one archive per reference. Two empty folders keep the project root at the top-level folder."""
    return [
        {
            "path": f"Sources {reference}.zip",
            "modified_at": START,
            "content": build_zip(
                (f"w/{path}", data)
                for path, data in (tree | {"1/": b"", "2/": b""}).items()
            ),
        }
        for reference, tree in trees.items()
    ]


TABLES = {
    "code_export": [
        make_code_line(1, "P1", "A", "SD CT 4", None, "40000", "initial", "Ann Lee"),
        make_code_line(2, "P1", "B", "SD CT 4", "P1-A", "40100", "fix", "Ann Lee"),
        make_code_line(3, "P1", "C", "SD CT 4", "P1-B", "40200"),
        make_code_line(4, "Q2", None, "SD CT 4", None, "40050", "alone", "Ann Lee"),
        make_code_line(5, "M9", "A", "SD MX", None, "40000"),
        make_code_line(6, "M9", "B", "SD MX", "M9-A", "40001"),
    ],
    "ct_code_export": [
        make_code_line(1, "P1", "D", "SD CT 2", "P1-B", "40250", "branch", "Bob Ray")
    ],
    "study_export": [
        make_study_line(1, "345", "SD CT 2", "P1-D", "40300", "study", "Bob Ray"),
        make_study_line(2, "346", "SD CT 2", "P1-C", None, "late", "Zoé Du Bois"),
    ],
    "archive_files": make_archive_rows(
        {"P1-A": {"a.c": b"1\n"}, "P1-D": {"a.c": b"2\n", "b.c": b""}}
    ),
}


def write_example(folder: Path) -> str:
    return write_tables(folder, **TABLES)
