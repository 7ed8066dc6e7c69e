"""Infer the directory layout of a ZIP archive from its member names."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable


class ArchiveLayout:
    """Directory tree inferred from member names. Directories end in '/'; the top level is ''."""

    def __init__(self, member_names: Iterable[str]):
        self._names = list(member_names)
        self._subfolders: dict[str, set[str]] = defaultdict(set)
        for name in self._names:
            folder = ""
            for segment in name.split("/")[:-1]:
                self._subfolders[folder].add(f"{folder}{segment}/")
                folder = f"{folder}{segment}/"

    def is_unsafe(self) -> bool:
        """Check for absolute paths, path traversal and file/directory name collisions."""
        folders = set().union(*self._subfolders.values())
        return any(
            name.startswith("/") or ".." in name.split("/") or f"{name}/" in folders
            for name in self._names
        )

    def project_root(self) -> str:
        """Return the topmost directory that does not have exactly one subdirectory."""
        root = ""
        while len(self._subfolders[root]) == 1:
            (root,) = self._subfolders[root]
        return root


def get_relative_path(member_name: str, root: str) -> str | None:
    """Return the path relative to ``root``, or None if outside it or in a '.git' directory."""
    path = member_name[len(root) :]
    return (
        path if member_name.startswith(root) and ".git" not in path.split("/") else None
    )
