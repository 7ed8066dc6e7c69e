"""Git ref name validation, signature formatting and object id computation."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stemline.functions.commit_text import NO_AUTHOR

FILE_MODE = "100644"
FOLDER_MODE = "40000"

# Patterns that Git forbids in branch and tag names.
_ILLEGAL_NAME_PATTERN = "|".join(
    [
        r"[\x00-\x20\x7f\\~^:?*\[]",
        r"\.\.|@\{",
        r"\A-|\.\z",
        r"\A(@|HEAD)\z",
        r"(\A|/)(/|\.|\z)",
        r"\.lock(/|\z)",
    ]
)


def _sanitize_signature_sql(column: str) -> str:
    """Build SQL that strips '<', '>' and newlines and trims a signature field as Git does."""
    trim_pattern = r"[\x00-\x20\\.,:;\x22\x27]+"
    return rf"regexp_replace(translate({column}, '<>\n', ''), r'\A{trim_pattern}|{trim_pattern}\z', '')"


# SQL that formats commit metadata as a 'name <email> time' signature.
SIGNATURE_SQL = f"""concat(
    coalesce(nullif({_sanitize_signature_sql("author_name")}, ''), '{NO_AUTHOR}'),
    ' <', {_sanitize_signature_sql("author_email")}, '> ', commit_unix, ' +0000'
)"""


def is_illegal_name(column: str) -> Column:
    return F.col(column).rlike(_ILLEGAL_NAME_PATTERN)


def object_header(object_type: str, size: int) -> bytes:
    return f"{object_type} {size}\0".encode()


def object_id(object_type: str, body: bytes) -> str:
    return hashlib.sha1(object_header(object_type, len(body)) + body).hexdigest()


def tree_id(blob_ids: Mapping[str, str]) -> str:
    """Compute the root tree id from a mapping of file paths to blob ids."""
    entries_by_depth = defaultdict(lambda: defaultdict(list))

    def add_entry(segments: tuple[str, ...], mode: str, child_id: str) -> None:
        name = segments[-1]
        sort_key = f"{name}/" if mode == FOLDER_MODE else name
        entry = f"{mode} {name}\0".encode() + bytes.fromhex(child_id)
        entries_by_depth[len(segments) - 1][segments[:-1]].append((sort_key, entry))

    def hash_tree(children: list[tuple[str, bytes]]) -> str:
        return object_id("tree", b"".join(entry for _, entry in sorted(children)))

    for path, blob_id in blob_ids.items():
        add_entry(tuple(path.split("/")), FILE_MODE, blob_id)
    for depth in range(max(entries_by_depth, default=0), 0, -1):
        for folder, children in entries_by_depth[depth].items():
            add_entry(folder, FOLDER_MODE, hash_tree(children))
    return hash_tree(entries_by_depth[0][()])


EMPTY_TREE_ID = tree_id({})
