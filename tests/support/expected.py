"""Expected rows for every query with an exact result, computed by brute-force reference models."""

from __future__ import annotations

import datetime
import re
import struct
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import pyarrow.parquet as pq

from stemline.sources.tables import HEADERS
from stemline.sources.xls import iter_first_sheet_cells
from tests.support.archive_model import (
    Archive,
    lcs_length,
    git_id,
    find_ignore_pattern,
    split_lines,
    sha256,
    tree_id,
)
from tests.support.lineage_model import (
    SOURCES,
    Commit,
    Line,
    Registry,
    get_first_commits,
    group_by,
    build_commit_history,
    is_invalid_ref_name,
    get_tagged_commits,
    truncate_at_first_orphan,
)

Rows = Iterator[tuple]

SECOND = datetime.timedelta(seconds=1)
KEY_NAMES = {"code": ["software_pn", "version"], "study": ["pref", "number"]}
KEY_NAMES["ct_code"] = KEY_NAMES["code"]
VALUE_NAMES = list(HEADERS)[4:]


def get_display_values(r: Line) -> tuple:
    return r.reference, r.based_on, r.creation_date, r.target, r.author, r.comments


class Inputs:
    """Input tables from one data directory, plus intermediate results shared across queries."""

    def __init__(self, data_dir: str, **table_overrides: list[dict]):
        self.data_dir = data_dir
        self._replaced = table_overrides

    def table(self, name: str) -> list[dict]:
        if name in self._replaced:
            return self._replaced[name]
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    @cached_property
    def lines(self) -> list[Line]:
        return [
            Line(source, row)
            for source in SOURCES
            for row in self.table(f"{source}_export")
        ]

    @cached_property
    def references(self) -> set[str]:
        return {line.reference for line in self.lines} - {None}

    @cached_property
    def registry(self) -> Registry:
        return Registry(line for line in self.lines if line.selected)

    @cached_property
    def updates(self) -> list[Line]:
        deduplicated = {row["update_id"]: row for row in self.table("export_updates")}
        return [Line(row.pop("source"), row) for row in deduplicated.values()]

    @cached_property
    def updated_lines(self) -> dict[tuple, Line]:
        sorted_updates = sorted(
            self.updates, key=lambda line: (line.exported_at, line.update_id)
        )
        return {
            line.key: line
            for line in self.lines + sorted_updates
            if line.source in SOURCES
        }

    @cached_property
    def updated_registry(self) -> Registry:
        return Registry(line for line in self.updated_lines.values() if line.selected)

    @cached_property
    def archives(self) -> dict[str, Archive]:
        return {row["path"]: Archive(**row) for row in self.table("archive_files")}

    @property
    def sound_archives(self) -> list[Archive]:
        return [archive for archive in self.archives.values() if archive.status == "ok"]

    @cached_property
    def candidates(self) -> dict[str, list[str]]:
        """Map each known reference to the sorted ZIP archive paths containing it as a substring."""
        known_references = self.references | {line.reference for line in self.updates}
        paths_by_reference = {}
        for path in sorted(
            path for path, archive in self.archives.items() if archive.is_zip
        ):
            substrings = {path[i:j] for j in range(len(path) + 1) for i in range(j)}
            for reference in substrings & known_references:
                paths_by_reference.setdefault(reference, []).append(path)
        return paths_by_reference

    def with_sources(
        self, commits: list[Commit], archive: str | None = None
    ) -> list[Commit]:
        from_seq = None
        for commit in commits:
            commit.is_own = commit.reference in self.candidates
            if commit.is_own:
                archive = self.candidates[commit.reference][0]
                from_seq = commit.seq
            commit.archive, commit.from_seq = archive if commit.seq else None, from_seq
            commit.tree = (
                self.archives[archive].tree if commit.archive in self.archives else {}
            )
        return commits

    @cached_property
    def commits(self) -> list[Commit]:
        return [
            c
            for commits in self.registry.runs.values()
            for c in self.with_sources(commits)
        ]

    @property
    def version_commits(self) -> list[Commit]:
        return [commit for commit in self.commits if commit.seq]

    @property
    def branches(self) -> list[list[Commit]]:
        return list(
            group_by(self.version_commits, lambda c: (c.run, c.chain_id)).values()
        )

    @staticmethod
    def changes(commit: Commit) -> list[tuple]:
        old, new = commit.parent.tree, commit.tree
        entries = [
            (path, old.get(path), new.get(path)) for path in sorted({*old, *new})
        ]
        return [entry for entry in entries if entry[1] != entry[2]]

    @cached_property
    def workbooks(self) -> dict[tuple, dict[int, list]]:
        first_sheet_rows = (
            row for row in self.table("sheet_rows") if row["sheet_no"] == 0
        )
        sheets = group_by(
            first_sheet_rows, lambda row: (row["delivery_id"], row["source"])
        )
        return {
            key: {
                r["line_no"]: [c or None for c in (r["cells"] + [""] * 18)[:18]]
                for r in rows
            }
            for key, rows in sheets.items()
        }


class ExportResults(Inputs):
    def convert_workbooks(self) -> Rows:
        for key, lines in self.workbooks.items():
            yield from (
                (*key, i, cells) for i, cells in lines.items() if i > 5 and 5 in lines
            )

    def workbook_schema_check(self) -> Rows:
        for delivery in {row["delivery_id"] for row in self.table("sheet_rows")}:
            expected_cols = None
            for source in SOURCES:
                lines = self.workbooks.get((delivery, source), {})
                headers = [name for name in lines.get(5, []) if name]
                key_cols = [HEADERS[name] for name in KEY_NAMES[source]]
                required = {
                    *key_cols,
                    "Target",
                    "Based On",
                    "Creation Date",
                    "Author",
                    "Comments",
                }
                value_cols = [name for name in headers if name not in key_cols]
                violations = {
                    "missing": not lines,
                    "no_header": 5 not in lines,
                    "missing_column": required - set(headers),
                    "duplicate_column": len(set(headers)) < len(headers),
                    "mismatch": expected_cols and expected_cols != value_cols,
                }
                status = next(
                    (name for name, applies in violations.items() if applies), "ok"
                )
                expected_cols = (
                    value_cols if (source, status) == ("code", "ok") else expected_cols
                )
                n_lines = sum(line_no > 5 for line_no in lines)
                yield delivery, source, status, len(required - set(headers)), n_lines

    def sound_deliveries(self) -> Iterator[tuple[int, Expected]]:
        for delivery, checks in group_by(
            self.workbook_schema_check(), lambda row: row[0]
        ).items():
            if any(check[2] != "ok" for check in checks):
                continue
            lines = []
            for source in SOURCES:
                sheet = self.workbooks[delivery, source]
                for line_no in (line_no for line_no in sheet if line_no > 5):
                    by_header = dict(zip(sheet[5], sheet[line_no]))
                    cells = {
                        name: by_header.get(header) for name, header in HEADERS.items()
                    }
                    lines.append(Line(source, {"row_no": line_no, **cells}))
            expected = Expected(self.data_dir, archive_files=[], export_updates=[])
            expected.lines = lines
            yield delivery, expected

    def workbooks_to_chains(self) -> Rows:
        for delivery, expected in self.sound_deliveries():
            yield from (
                (delivery, *member) for member in expected.build_version_chains()
            )

    def decode_binary_workbooks(self) -> Rows:
        for path, delivery, source, content in (
            r.values() for r in self.table("workbook_files")
        ):
            try:
                cells = {
                    (row, col): text
                    for row, col, text in iter_first_sheet_cells(content)
                }
            except (ValueError, LookupError, struct.error) as error:
                yield delivery, source, None, None, path, str(error)
                continue
            ends = {row: col + 1 for row, col in sorted(cells)}
            first_col = min((col for _, col in cells), default=0)
            for line_no, row in enumerate(
                range(min(ends, default=0), max(ends, default=-1) + 1)
            ):
                values = [
                    cells.get((row, col), "")
                    for col in range(first_col, ends.get(row, 0))
                ]
                yield delivery, source, line_no, values, path, None

    def migrate_binary_workbooks(self) -> Rows:
        decoded = [row for row in self.decode_binary_workbooks() if not row[5]]
        paths = {
            min(r[4] for r in rows)
            for rows in group_by(decoded, lambda r: r[:2]).values()
        }
        columns = ("delivery_id", "source", "line_no", "cells")
        sheet_rows = [
            dict(zip(columns, row), sheet_no=0) for row in decoded if row[4] in paths
        ]
        for delivery, expected in Expected(
            self.data_dir, sheet_rows=sheet_rows
        ).sound_deliveries():
            metadata = {
                c.key: (c.parent_seq, c.branch, c.texts[0], *c.texts[2:])
                for c in expected.commits
            }
            for outcome in expected.version_fates():
                yield delivery, *outcome, *metadata.get(outcome[-2:], [None] * 5)

    def version_keys(self) -> Rows:
        for line in self.lines:
            if line.source != "study":
                problem = None if line.software_pn else "missing"
            elif not line.reference:
                problem = "not_numeric" if line.pref and line.number else "missing"
            else:
                problem = "overlap" if int(line.number) >= 10**6 else None
            yield *line.key, line.reference, problem, line.selected

    def version_dates(self) -> Rows:
        for line in self.lines:
            yield *line.key, int(line.serial), line.commit_unix, line.created_on

    def export_column_profile(self) -> Rows:
        for source in SOURCES:
            for column in KEY_NAMES[source] + VALUE_NAMES:
                cells = [
                    line.cells[column] for line in self.lines if line.source == source
                ]
                values = [cell for cell in cells if cell]
                yield (
                    *(
                        source,
                        column,
                        len(cells),
                        len(cells) - len(values),
                        len(set(values)),
                    ),
                    sum(value != value.strip(" ") for value in values),
                    sum("\n" in value or "\r" in value for value in values),
                    max(map(len, values), default=None),
                )

    def build_registry(self) -> Rows:
        for r in self.registry.rows:
            yield *r.key, r.id, r.pos, *get_display_values(
                r
            ), r.archive_date, r.study_number, r.expedition_date

    def successor_relation(self) -> Rows:
        for based_on, rows in group_by(
            self.registry.rows, lambda row: row.based_on
        ).items():
            yield based_on, [row.reference for row in rows], len(rows)

    def duplicate_references(self) -> Rows:
        for reference, rows in self.registry.holders.items():
            if reference and len(rows) > 1:
                variants = {
                    (r.based_on, r.creation_date, r.author, r.comments) for r in rows
                }
                predecessors = {row.based_on for row in rows}
                counts = (len(rows), len(variants), len(predecessors))
                yield reference, *counts, rows[0].id, reference in predecessors

    def dangling_predecessors(self) -> Rows:
        def normalize(text: str) -> bytes:
            return text.encode().strip(b" ").upper()

        normalized_references = set(map(normalize, self.references))
        for row in self.registry.rows:
            if row.based_on and not row.parent:
                causes = {
                    "self": row.based_on == row.reference,
                    "filtered_out": row.based_on in self.references,
                    "spelling": normalize(row.based_on) in normalized_references,
                }
                cause = next(
                    (name for name, applies in causes.items() if applies), "unknown"
                )
                yield row.id, row.reference, row.based_on, cause

    def predecessor_typo_candidates(self) -> Rows:
        alphabet = ["", *set("".join(self.references))]
        for text, n_rows in Counter(row.based_on for row in self.registry.rows).items():
            if text and text not in self.references:
                splits = [
                    (text[:i], text[i + n :])
                    for i in range(len(text) + 1)
                    for n in (0, 1)
                ]
                edits = {
                    left + char + right for left, right in splits for char in alphabet
                }
                matches = edits & self.references
                yield from (
                    (text, candidate, n_rows, len(matches)) for candidate in matches
                )

    def author_identities(self) -> Rows:
        by_author = group_by(
            self.registry.rows, lambda r: r.author_name.replace(" ", "").lower()
        )
        for username, rows in by_author.items():
            counts = Counter(row.author_name for row in rows)
            dates = [row.created_on for row in rows if row.day] or [None]
            canonical_name = max(sorted(counts), key=counts.get)
            yield f"{username}@example.com", canonical_name, len(counts), len(
                rows
            ), min(dates), max(dates)


class LineageResults(Inputs):
    def build_version_chains(self) -> Rows:
        yield from self.registry.member_rows()

    def rebuild_for_other_target(self, pattern="SD MX|^LD CT") -> Rows:
        matched = (
            line
            for line in self.lines
            if line.target and re.search(pattern, line.target)
        )
        yield from Registry(matched).member_rows()

    def chain_summary(self) -> Rows:
        for chain_id, chain in self.registry.chains.items():
            base = chain[0].reference
            yield chain_id, base, f"{base or ''}_{chain_id}", len(chain), chain[
                -1
            ].reference

    def chains_of_selector(self, selector: str) -> Rows:
        yield from (
            row for row in self.chain_summary() if row[1] and selector in row[1]
        )

    def chains_per_target(self) -> Rows:
        for target, lines in group_by(self.lines, lambda line: line.target).items():
            for chain_id, chain in Registry(lines if target else []).chains.items():
                yield target, chain_id, chain[0].reference, chain[-1].reference, len(
                    chain
                )

    def chains_by_numeric_date(self) -> Rows:
        for chain_id, chain in Registry(
            self.registry.rows, numeric=True
        ).chains.items():
            yield chain_id, chain[-1].id, chain[-1].reference, chain[0].reference, len(
                chain
            )

    def base_references(self) -> Rows:
        families = group_by(
            self.registry.chains.items(), lambda item: item[1][0].reference or ""
        )
        for list_no, (base, items) in enumerate(families.items(), 1):
            chains = [chain for _, chain in items]
            n_versions = len(set().union(*chains))
            yield base, list_no, items[0][0], len(chains), n_versions, max(
                map(len, chains)
            )

    def version_links(self) -> Rows:
        child_counts = Counter(row.parent for row in self.registry.rows)
        for r in self.registry.rows:
            yield r.id, r.pos, r.reference, r.parent and r.parent.id, r.is_tip, child_counts[
                r
            ]

    def version_roots(self) -> Rows:
        for row in self.registry.rows:
            root = (row.walk[-1].id, row.walk[-1].reference, len(row.walk) - 1)
            yield row.id, row.reference, *([None] * 3 if row.cycle_entry else root)

    def lineage_cycles(self) -> Rows:
        for row in self.registry.rows:
            if entry := row.cycle_entry:
                cycle = [member.id for member in entry.walk]
                yield row.id, row.reference, min(cycle), len(
                    cycle
                ), entry.id, row.walk.index(entry)

    def ancestor_closure(self) -> Rows:
        for row in self.registry.rows:
            for distance, ancestor in enumerate(row.walk[1:], 1):
                yield row.id, ancestor.id, row.reference, ancestor.reference, distance

    def descendant_counts(self) -> Rows:
        descendants = {row: [] for row in self.registry.rows if not row.cycle_entry}
        parents = {row.parent for row in descendants}
        for row in descendants:
            for distance, ancestor in enumerate(row.walk[1:], 1):
                descendants[ancestor].append((distance, row not in parents))
        for row, entries in descendants.items():
            n_leaves = sum(is_leaf for _, is_leaf in entries)
            yield row.id, row.reference, len(entries), n_leaves, max(
                entries, default=[0]
            )[0]

    def repair_version_dates(self) -> Rows:
        for row in (row for row in self.registry.rows if not row.cycle_entry):
            latest = max((r.created_on for r in row.walk if r.day), default=None)
            if row.day:
                status = "raised" if latest > row.created_on else "kept"
            else:
                status = "inherited" if latest else "undated"
            yield row.id, row.created_on, latest, status

    def connected_families(self) -> Rows:
        components = {reference: [reference] for reference in self.references}
        for line in self.lines:
            if line.reference and line.based_on in components:
                small, large = sorted(
                    (components[line.reference], components[line.based_on]), key=len
                )
                if small is not large:
                    large += small
                    components.update(dict.fromkeys(small, large))
        for members in {
            id(members): members for members in components.values()
        }.values():
            component_id = min(members)
            yield from (
                (reference, component_id, len(members)) for reference in members
            )

    def bridge_filtered_links(self) -> Rows:
        for row in Registry(line for line in self.lines if line.reference).rows:
            if row.selected:
                ancestors = (
                    (*r.key, r.reference, n)
                    for n, r in enumerate(row.walk[1:])
                    if r.selected
                )
                yield *row.key, row.reference, *next(ancestors, [None] * 4)


class HistoryResults(Inputs):
    def commit_log(self) -> Rows:
        for c in self.commits:
            yield *c.key, c.parent_seq, c.branch, c.chain_id, c.id, c.reference

    def commit_metadata(self) -> Rows:
        yield from ((*commit.key, *commit.texts) for commit in self.commits)

    def history_branches(self) -> Rows:
        for branch in self.branches:
            first, head = branch[0], branch[-1]
            fork = (
                (None, None)
                if first.on_trunk
                else (first.parent.seq, first.parent.branch)
            )
            branch_fields = (first.run, first.branch, first.chain_id, first.on_trunk)
            yield *branch_fields, *fork, head.seq, head.reference, len(branch)

    def history_tags(self) -> Rows:
        for commit in get_tagged_commits(self.commits):
            name, email, _, timestamp = commit.texts
            yield commit.run, commit.reference, commit.seq, name, email, timestamp

    def branch_divergence(self) -> Rows:
        trunk_lengths = {b[0].run: len(b) for b in self.branches if b[0].on_trunk}
        for head in (branch[-1] for branch in self.branches if not branch[0].on_trunk):
            ahead = [commit for commit in head.lineage() if not commit.on_trunk]
            base = ahead[-1].parent
            depth = len({commit.branch for commit in ahead})
            n_behind = trunk_lengths[head.run] - base.seq
            yield head.run, head.branch, base.seq, base.reference, len(
                ahead
            ), n_behind, depth

    def history_rejects(self) -> Rows:
        for row in self.registry.rows:
            if row.is_tip and row.cycle_entry:
                yield "cycle", row.id, row.reference, None
        for row in set().union(*self.registry.chains.values()):
            if not row.reference:
                yield "null_reference", row.id, None, None
        first_commits = set(get_first_commits(self.commits))
        for commit in self.version_commits:
            if commit not in first_commits:
                yield "duplicate_tag", commit.id, commit.reference, commit.run
            if is_invalid_ref_name(commit.reference):
                yield "bad_name", commit.id, commit.reference, commit.run

    def substring_skips(self) -> Rows:
        for run, chains in self.registry.families.items():
            commits = self.registry.runs[run][1:]
            chain_counts = Counter(
                ref for c in chains.values() for ref in {r.reference for r in c}
            )
            for ref in chain_counts.keys() - {commit.reference for commit in commits}:
                first_match = next(
                    commit for commit in commits if ref in commit.reference
                )
                yield run, ref, first_match.reference, first_match.seq, chain_counts[
                    ref
                ]

    def version_fates(self) -> Rows:
        registry = self.registry
        outcomes = {
            r.key: ["cyclic" if r.cycle_entry else "unchained"] for r in registry.rows
        }
        for outcome, chains in (
            ("rejected", registry.chains),
            ("skipped", registry.keyed_chains),
        ):
            outcomes.update(
                {row.key: [outcome] for chain in chains.values() for row in chain}
            )
        outcomes.update(
            {c.row.key: ["committed", *c.key] for c in self.version_commits}
        )
        for line in self.lines:
            yield *line.key, line.reference, *(
                outcomes.get(line.key, ["filtered"]) + [None] * 2
            )[:3]

    def replay_family(
        self, selector="K70415T-A", start_archive="Sources K70415T-A.zip"
    ) -> Rows:
        commits, _ = truncate_at_first_orphan(
            build_commit_history(selector, self.registry.selected_by(selector))
        )
        for commit in self.with_sources(commits, start_archive):
            yield commit.seq, *commit.content, commit.archive, len(commit.tree)

    def replay_all_families(self) -> Rows:
        tagged = get_tagged_commits(self.commits)
        for c in self.commits:
            yield *c.key, *c.content, c.archive, len(c.tree), (
                c.reference if c in tagged else None
            )

    def replay_requested_runs(self) -> Rows:
        for request_id, selector, start_archive in (
            r.values() for r in self.table("replay_requests")
        ):
            chains = self.registry.selected_by(selector)
            if not chains:
                yield request_id, "empty", 0, None, 0, 0, None, None
                continue
            commits, orphan_chain = truncate_at_first_orphan(
                build_commit_history(request_id, chains)
            )
            last = self.with_sources(commits, start_archive)[-1]
            summary = (
                last.seq,
                len({c.chain_id for c in commits}),
                last.reference,
                last.archive,
            )
            yield request_id, "stopped" if orphan_chain else "done", len(
                chains
            ), orphan_chain, *summary

    def replay_combined_families(self) -> Rows:
        for c in build_commit_history("T-A", self.registry.selected_by("T-A")):
            yield c.seq, c.parent_seq, c.branch, c.chain_id, c.id, c.reference, c.is_orphan

    def migration_report(self) -> Rows:
        for run, commits in group_by(self.commits, lambda commit: commit.run).items():
            sizes = [len(data) for commit in commits for data in commit.tree.values()]
            yield (
                *(run, len(self.registry.families[run]), len(commits)),
                len({commit.chain_id for commit in commits}),
                *(
                    len(get_tagged_commits(commits)),
                    sum(commit.is_own for commit in commits),
                ),
                *(len(sizes), sum(sizes)),
                [commit for commit in commits if commit.on_trunk][-1].reference,
            )


class ArchiveResults(Inputs):
    def archive_health(self) -> Rows:
        for a in self.archives.values():
            sizes = [len(data) for _, data in a.members]
            counts = (len(sizes), sum(sizes)) if a.status == "ok" else (None, None)
            yield a.path, a.status, a.size, *counts

    def archive_entries(self) -> Rows:
        for a in self.sound_archives:
            yield from (
                (a.path, name, len(data), sha256(data))
                for name, data in a.entries.items()
            )

    def archive_project_roots(self) -> Rows:
        for a in self.sound_archives:
            excluded_counts = (len(a.entries) - a.n_inside, a.n_inside - len(a.tree))
            yield a.path, a.root, a.root.count("/"), len(a.tree), *excluded_counts

    def archive_trees(self) -> Rows:
        for a in self.sound_archives:
            yield from (
                (a.path, path, len(data), sha256(data)) for path, data in a.tree.items()
            )

    def tree_ids(self) -> Rows:
        for root_id, archives in group_by(
            self.sound_archives, lambda a: tree_id(a.tree)
        ).items():
            yield from ((archive.path, root_id, len(archives)) for archive in archives)

    def blob_store(self) -> Rows:
        files = (
            (data, a.path) for a in self.sound_archives for data in a.tree.values()
        )
        for data, occurrences in group_by(files, lambda entry: entry[0]).items():
            yield git_id("blob", data), len(data), len(occurrences), len(
                set(occurrences)
            )

    def archive_match(self) -> Rows:
        for reference in self.registry.holders.keys() - {None}:
            paths = self.candidates.get(reference, [])
            yield reference, min(paths, default=None), len(paths)

    def suspect_archive_matches(self) -> Rows:
        by_length = sorted(
            self.references & self.candidates.keys(), key=lambda r: (len(r), r)
        )
        longest_match = {
            path: ref for ref in by_length for path in self.candidates[ref]
        }
        for ref in self.registry.holders.keys() & self.candidates.keys():
            paths = self.candidates[ref]
            valid_paths = [
                p
                for p in paths
                if longest_match[p] == ref or ref not in longest_match[p]
            ]
            if paths[0] not in valid_paths:
                yield ref, paths[0], longest_match[paths[0]], min(
                    valid_paths, default=None
                )

    def unused_archives(self) -> Rows:
        committed = {commit.reference for commit in self.commits}
        refs_by_reason = {
            "other_target": self.references,
            "not_committed": self.registry.holders,
        }
        reasons = {
            path: reason
            for reason, refs in {**refs_by_reason, "shadowed": committed}.items()
            for ref in refs
            for path in self.candidates.get(ref, ())
        }
        used_paths = {commit.archive for commit in self.commits}
        for archive in self.archives.values():
            if archive.is_zip and archive.path not in used_paths:
                yield archive.path, reasons.get(archive.path, "unknown"), archive.size

    def commit_archives(self) -> Rows:
        for c in self.version_commits:
            yield *c.key, c.reference, c.archive, c.is_own, c.from_seq

    def nearest_archived_ancestor(self) -> Rows:
        for commit in self.version_commits:
            archived = (
                (c.seq, c.archive, n)
                for n, c in enumerate(commit.lineage())
                if c.is_own
            )
            nearest = next(archived, [None] * 3)
            yield *commit.key, *nearest, nearest[1] != commit.archive

    def commit_snapshots(self) -> Rows:
        for c in self.commits:
            yield from (
                (*c.key, path, len(data), sha256(data)) for path, data in c.tree.items()
            )

    def unstaged_files(self, commits: list[Commit] | None = None) -> Rows:
        tracked = {None: set()}
        for commit in self.commits if commits is None else commits:
            new_paths = commit.tree.keys() - tracked[commit.parent]
            ignored = {
                p: rule
                for p in new_paths
                if (rule := find_ignore_pattern(commit.tree, p))
            }
            tracked[commit] = commit.tree.keys() - ignored.keys()
            yield from ((*commit.key, *item) for item in ignored.items())

    def deliver_requested_sources(self) -> Rows:
        for request_id, selector, start_archive in (
            r.values() for r in self.table("replay_requests")
        ):
            commits, _ = truncate_at_first_orphan(
                build_commit_history(request_id, self.registry.selected_by(selector))
            )
            ignored = {
                row[1:3]
                for row in self.unstaged_files(
                    self.with_sources(commits, start_archive)
                )
            }
            for c in commits[1:]:
                staged = {
                    p: data for p, data in c.tree.items() if (c.seq, p) not in ignored
                }
                stats = (
                    len(staged),
                    sum(map(len, staged.values())),
                    len(c.tree) - len(staged),
                )
                yield *c.key, c.parent_seq, c.reference, c.archive, *stats, tree_id(
                    staged
                )

    def snapshot_ignore_rules(self) -> Rows:
        ignored = {row[:3] for row in self.unstaged_files()}
        yield from (row for row in self.commit_snapshots() if row[:3] not in ignored)

    def commit_file_changes(self) -> Rows:
        for commit in self.version_commits:
            for path, old, new in self.changes(commit):
                change_type = (
                    "added" if old is None else "deleted" if new is None else "modified"
                )
                yield *commit.key, path, change_type, sha256(old), sha256(new)

    def file_renames(self) -> Rows:
        for commit in self.version_commits:
            changes = self.changes(commit)
            deleted = group_by(
                (c for c in changes if c[2] is None), lambda change: change[1]
            )
            for path, old, new in changes:
                if old is None and new and deleted.get(new):
                    yield *commit.key, path, deleted[new].pop(0)[0], sha256(new)

    def commit_line_stats(self) -> Rows:
        for commit in self.version_commits:
            pairs = [(old or b"", new or b"") for _, old, new in self.changes(commit)]
            texts = [
                (split_lines(old), split_lines(new))
                for old, new in pairs
                if 0 not in old + new
            ]
            common = sum(lcs_length(old, new) for old, new in texts)
            n_old, n_new = (sum(len(pair[side]) for pair in texts) for side in (0, 1))
            yield *commit.key, len(pairs), len(pairs) - len(
                texts
            ), n_new - common, n_old - common

    def file_last_change(self) -> Rows:
        for head in (branch[-1] for branch in self.branches):
            lineage = list(enumerate(head.lineage()))
            for path, data in head.tree.items():
                distance, c = next(
                    (n, c) for n, c in lineage if c.parent.tree.get(path) != data
                )
                yield head.run, head.branch, path, c.seq, c.reference, c.row.author_name, distance

    def commit_ids(self) -> Rows:
        ids = {None: None}
        for commit in self.commits:
            *identity, message, time = commit.texts
            strip_chars = "".join(map(chr, range(33))) + "\\.,:;\"'"
            name, email = (
                re.sub("[<>\n]", "", text).strip(strip_chars) for text in identity
            )
            name = name or "no_author_found"
            root_id = tree_id(commit.tree)
            parent_id = ids[commit.parent]
            lines = [f"tree {root_id}", *([f"parent {parent_id}"] if parent_id else [])]
            lines += [
                f"{role} {name} <{email}> {time} +0000"
                for role in ("author", "committer")
            ]
            ids[commit] = git_id("commit", "\n".join([*lines, "", message]).encode())
            yield *commit.key, root_id, parent_id, ids[commit]


class UpdateResults(Inputs):
    def merge_export_updates(self) -> Rows:
        existing = {line.key: line for line in self.lines if line.selected}
        for key, new in self.updated_lines.items():
            old = existing.get(key)
            if old and new.selected:
                columns = KEY_NAMES[new.source] + VALUE_NAMES
                is_unchanged = all(
                    old.cells[column] == new.cells[column] for column in columns
                )
                yield *key, (
                    "unchanged" if is_unchanged else "updated"
                ), *get_display_values(new)
            elif old or new.selected:
                yield *key, "deleted" if old else "inserted", *get_display_values(
                    old or new
                )

    def refresh_chains(self) -> Rows:
        for chain in self.updated_registry.chains.values():
            for seq, r in enumerate(chain, 1):
                yield *chain[-1].key, seq, chain[
                    0
                ].reference, *r.key, r.reference, r.creation_date

    def history_refresh_plan(self) -> Rows:
        before = self.registry.runs
        after = self.updated_registry.runs
        for run in {*before, *after}:
            old, new = (
                [c.content for c in runs.get(run, [])] for runs in (before, after)
            )
            prefix_length = [*(a == b for a, b in zip(old, new)), False].index(False)
            actions = {"create": not old, "drop": not new, "keep": old == new}
            default_action = "append" if prefix_length == len(old) else "rewrite"
            action = next(
                (name for name, applies in actions.items() if applies), default_action
            )
            yield run, action, len(old), len(new), prefix_length

    def refresh_histories(self) -> Rows:
        actions = {run: action for run, action, *_ in self.history_refresh_plan()}
        for run, commit_seq, *rest in self.after_updates().replay_all_families():
            yield run, commit_seq, actions[run], *rest

    def after_updates(self) -> Expected:
        updated = Expected(self.data_dir)
        updated.lines = list(self.updated_lines.values())
        return updated

    def stream_registry_upsert(self) -> Rows:
        for key, line in self.updated_lines.items():
            if line.selected:
                yield *key, line.cells.get("update_id"), *get_display_values(line)

    def stream_update_activity(self) -> Rows:
        groups = group_by(
            self.updates, lambda update: (update.exported_at.date(), update.source)
        )
        for key, updates in groups.items():
            delays = [update.received_at - update.exported_at for update in updates]
            n_late = sum(delay > datetime.timedelta(hours=24) for delay in delays)
            n_selected = sum(update.selected for update in updates)
            yield *key, len(updates), n_selected, n_late, max(delays) // SECOND

    def stream_predecessor_arrival(self) -> Rows:
        by_ref = group_by(self.updates, lambda update: update.reference)
        for u in (update for update in self.updates if update.based_on):
            arrivals = [
                other.received_at
                for other in by_ref.get(u.based_on, ())
                if other is not u
            ]
            if u.based_on in self.references:
                outcome = "known", u.received_at
            elif arrivals and min(arrivals) <= u.received_at:
                outcome = "in_order", u.received_at
            else:
                outcome = ("waited", min(arrivals)) if arrivals else ("pending", None)
            yield u.update_id, u.reference, u.based_on, *outcome

    def stream_archive_ingest(self) -> Rows:
        for reference in self.registry.holders.keys() & self.candidates.keys():
            a = self.archives[self.candidates[reference][0]]
            yield reference, a.path, a.status, len(a.tree), sum(
                map(len, a.tree.values())
            )

    def stream_version_archive_join(self) -> Rows:
        for update in (update for update in self.updates if update.selected):
            for path in self.candidates.get(update.reference, ()):
                lag = self.archives[path].modified_at - update.exported_at
                if abs(lag) <= datetime.timedelta(days=30):
                    yield update.update_id, path, update.reference, lag // SECOND


class Expected(
    ExportResults, LineageResults, HistoryResults, ArchiveResults, UpdateResults
):
    """Each method yields the expected rows for the corresponding query or job, in column order."""
