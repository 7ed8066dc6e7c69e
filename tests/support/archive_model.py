"""Reference implementations of archive parsing, Git tree hashing and line diffs on raw bytes."""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
import zlib
from pathlib import PurePosixPath

import numpy as np


def sha256(data: bytes | None) -> str | None:
    return None if data is None else hashlib.sha256(data).hexdigest()


def git_id(object_type: str, body: bytes) -> str:
    return hashlib.sha1(
        b"%s %d\0%s" % (object_type.encode(), len(body), body)
    ).hexdigest()


def tree_id(tree: dict[str, bytes]) -> str:
    body = b""
    for child in sorted(
        {"".join(path.partition("/")[:2]) for path in tree}, key=str.encode
    ):
        if child.endswith("/"):
            subtree = {
                p[len(child) :]: data for p, data in tree.items() if p.startswith(child)
            }
            body += f"40000 {child[:-1]}\0".encode() + bytes.fromhex(tree_id(subtree))
        else:
            body += f"100644 {child}\0".encode() + bytes.fromhex(
                git_id("blob", tree[child])
            )
    return git_id("tree", body)


def split_lines(data: bytes | None) -> list[bytes]:
    return re.findall(rb"[^\n]*\n|[^\n]+", data or b"")


def lcs_length(old: list, new: list) -> int:
    """Return the longest common subsequence length, using row-by-row dynamic programming."""
    line_ids = {line: line_id for line_id, line in enumerate(new)}
    new_ids = np.array([line_ids[line] for line in new], int)
    row = np.zeros(len(new) + 1, int)
    for line in old:
        diagonal = row[:-1] + (new_ids == line_ids.get(line, -1))
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], diagonal))
    return int(row[-1])


def find_ignore_pattern(tree: dict[str, bytes], path: str) -> str | None:
    """Return the .gitignore rule that excludes ``path``, if any. Supports only simple wildcards."""
    parts = path.split("/")
    for end in range(1, len(parts) + 1):
        matched_rule = None
        for start in range(end):
            rules = (
                tree.get("/".join([*parts[:start], ".gitignore"]), b"").decode().split()
            )
            for rule in rules:
                glob = rule.lstrip("!").rstrip("/")
                glob = glob.lstrip("/") if "/" in glob else f"**/{glob}"
                matches_entry_type = end < len(parts) or not rule.endswith("/")
                if matches_entry_type and PurePosixPath(*parts[start:end]).full_match(
                    glob
                ):
                    matched_rule = rule
        if matched_rule and not matched_rule.startswith("!"):
            return matched_rule
    return None


class Archive:
    def __init__(self, path: str, content: bytes, modified_at=None):
        self.path = path
        self.size = len(content)
        self.modified_at = modified_at
        self.members = []
        self.entries = {}
        self.tree = {}
        self.root = ""
        self.is_zip = ".zip" in path.lower()
        self.status = self._open(content) if self.is_zip else "ignored"

    def _open(self, content: bytes) -> str:
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(content))
            members = [
                (info.filename, zip_file.read(info)) for info in zip_file.infolist()
            ]
        except (zipfile.BadZipFile, zlib.error, EOFError, ValueError):
            return "unreadable"
        names = [name for name, _ in members]
        folders = {
            name[: i + 1]
            for name in names
            for i, char in enumerate(name)
            if char == "/"
        }
        if any(
            n.startswith("/") or "/../" in f"/{n}/" or n + "/" in folders for n in names
        ):
            return "unsafe"
        for depth in range(1, len(folders) + 1):
            folders_at_depth = [
                folder for folder in folders if folder.count("/") == depth
            ]
            if len(folders_at_depth) != 1:
                break
            self.root = folders_at_depth[0]
        self.members = members
        self.entries = {name: data for name, data in members if not name.endswith("/")}
        files_under_root = {
            n[len(self.root) :]: d
            for n, d in self.entries.items()
            if n.startswith(self.root)
        }
        self.tree = {
            path: data
            for path, data in files_under_root.items()
            if "/.git/" not in f"/{path}/"
        }
        self.n_inside = len(files_under_root)
        return "ok"
