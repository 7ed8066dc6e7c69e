"""Pure-Python, row-by-row reference model of the registry, version chains and commit histories."""

from __future__ import annotations

import datetime
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

SOURCES = ("code", "ct_code", "study")


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


class Line:
    """An export row that exposes its cell values as attributes."""

    def __init__(self, source: str, cells: dict):
        self.source = source
        self.cells = {
            name: None if value == "" else value for name, value in cells.items()
        }
        self.__dict__.update(self.cells)
        self.key = (source, self.row_no)
        self.selected = "SD CT" in (self.target or "")

    @cached_property
    def reference(self) -> str | None:
        if self.source == "study":
            parts = (self.pref or "", self.number or "")
            if all(re.fullmatch("[0-9]{1,9}", part) for part in parts):
                return str(int(parts[0]) * 10**6 + int(parts[1]))
            return None
        return self.software_pn and "-".join(
            filter(None, (self.software_pn, self.version))
        )

    @cached_property
    def serial(self) -> float:
        text = self.creation_date or ""
        try:
            value = float(text) if set(text) <= set("0123456789+-.eE") else 0
        except ValueError:
            return 0
        return value if abs(value) < 9e7 else 0

    @property
    def day(self) -> int | None:
        return int(self.serial) if 25569 <= int(self.serial) <= 73050 else None

    @property
    def created_on(self) -> datetime.date | None:
        return self.day and datetime.date(1899, 12, 30) + datetime.timedelta(self.day)

    @property
    def commit_unix(self) -> int:
        return (int(self.serial) - 25569) * 86400

    @property
    def author_name(self) -> str:
        return self.author or "no_author_found"


class Registry:
    """Copies of the input rows, with ``id``, ``pos``, ``parent``, ``is_tip`` and ``walk`` added."""

    def __init__(self, lines: Iterable[Line], numeric: bool = False):
        rows = [Line(line.source, line.cells) for line in lines]
        rows.sort(key=lambda row: (SOURCES.index(row.source), row.row_no))
        for row_id, row in enumerate(rows):
            row.id = row_id
        if numeric:
            rows.sort(key=lambda row: row.serial if row.day else 0, reverse=True)
        else:
            rows.sort(key=lambda row: row.creation_date or "", reverse=True)
        self.rows = rows
        self.holders = group_by(rows, lambda row: row.reference)
        seen_predecessors = set()
        for row_pos, row in enumerate(rows):
            row.pos = row_pos
            row.parent = next(
                (r for r in self.holders.get(row.based_on, ()) if r is not row), None
            )
            row.is_tip = row.reference not in seen_predecessors
            seen_predecessors.add(row.based_on)
        for row in rows:
            visited, node = {}, row
            while node and node not in visited:
                visited[node], node = None, node.parent
            row.walk, row.cycle_entry = list(visited), node

    @cached_property
    def chains(self) -> dict[int, list[Line]]:
        tips = [
            row
            for row in self.rows
            if row.is_tip and row.parent and not row.cycle_entry
        ]
        return {chain_id: tip.walk[::-1] for chain_id, tip in enumerate(tips, 1)}

    @cached_property
    def keyed_chains(self) -> dict[int, list[Line]]:
        return {
            n: chain
            for n, chain in self.chains.items()
            if all(r.reference for r in chain)
        }

    def selected_by(self, selector: str) -> dict[int, list[Line]]:
        return {
            n: c for n, c in self.keyed_chains.items() if selector in c[0].reference
        }

    @cached_property
    def families(self) -> dict[str, dict[int, list[Line]]]:
        groups = group_by(self.keyed_chains.items(), lambda item: item[1][0].reference)
        return {run: dict(items) for run, items in groups.items()}

    @cached_property
    def runs(self) -> dict[str, list[Commit]]:
        return {
            run: build_commit_history(run, chains)
            for run, chains in self.families.items()
        }

    @property
    def commits(self) -> list[Commit]:
        return [commit for commits in self.runs.values() for commit in commits]

    def member_rows(self) -> list[tuple]:
        return [
            (
                chain_id,
                seq,
                chain[0].reference,
                r.id,
                r.reference,
                r.based_on,
                r.creation_date,
            )
            for chain_id, chain in self.chains.items()
            for seq, r in enumerate(chain, 1)
        ]


@dataclass(eq=False)
class Commit:
    run: object
    seq: int
    parent: Commit | None
    branch: str
    chain_id: int
    on_trunk: bool
    row: Line
    is_orphan: bool = False

    @property
    def key(self) -> tuple:
        return self.run, self.seq

    @property
    def reference(self) -> str | None:
        return self.row.reference if self.seq else None

    @property
    def id(self) -> int | None:
        return self.row.id if self.seq else None

    @property
    def parent_seq(self) -> int | None:
        return self.parent and self.parent.seq

    @property
    def texts(self) -> tuple:
        email = self.row.author_name.replace(" ", "") + "@example.com"
        comments = self.row.comments or (
            "no_comment_found" if self.on_trunk else "no_comments_found"
        )
        return (
            self.row.author_name,
            email.lower() if self.on_trunk else email,
            f"[{self.reference}] {comments}" if self.seq else "First init",
            self.row.commit_unix,
        )

    @property
    def content(self) -> tuple:
        return self.parent_seq, self.branch, self.reference, *self.texts

    def lineage(self) -> list[Commit]:
        ancestry = [self]
        while ancestry[-1].parent:
            ancestry.append(ancestry[-1].parent)
        return ancestry


def build_commit_history(run: object, chains: dict[int, list[Line]]) -> list[Commit]:
    """Build all commits for one run, attaching chains with no fork point to the initial commit."""
    commits, by_reference, by_substring = [], {}, {}
    for chain_id, chain in chains.items():
        on_trunk = not commits
        if on_trunk:
            commits.append(
                Commit(run, 0, None, chain[0].reference, chain_id, True, chain[0])
            )
        head = commits[0] if on_trunk else None
        for prev, row in zip([None, *chain], chain):
            reference = row.reference
            if reference in by_substring and not on_trunk:
                continue
            fork = prev and (
                by_reference.get(prev.reference) or by_substring[prev.reference]
            )
            branch = head.branch if head else reference
            parent = head or fork
            head = Commit(
                run, len(commits), parent or commits[0], branch, chain_id, on_trunk, row
            )
            head.is_orphan = parent is None
            commits.append(head)
            by_reference.setdefault(reference, head)
            for end in range(1, len(reference) + 1):
                for start in range(end):
                    by_substring.setdefault(reference[start:end], head)
    return commits


def truncate_at_first_orphan(commits: list[Commit]) -> tuple[list[Commit], int | None]:
    orphan = next((commit for commit in commits if commit.is_orphan), None)
    return (commits[: orphan.seq], orphan.chain_id) if orphan else (commits, None)


def is_invalid_ref_name(name: str) -> bool:
    parts = name.split("/")
    return (
        any(ord(char) <= 32 or char in "\x7f\\~^:?*[" for char in name)
        or ".." in name
        or "@{" in name
        or name.startswith("-")
        or name.endswith(".")
        or name in ("@", "HEAD")
        or any(
            not part or part.startswith(".") or part.endswith(".lock") for part in parts
        )
    )


def get_first_commits(commits: Iterable[Commit]) -> list[Commit]:
    """Return the earliest commit for each reference in each run."""
    groups = group_by((c for c in commits if c.seq), lambda c: (c.run, c.reference))
    return [group[0] for group in groups.values()]


def get_tagged_commits(commits: Iterable[Commit]) -> set[Commit]:
    return {
        commit
        for commit in get_first_commits(commits)
        if not is_invalid_ref_name(commit.reference)
    }
