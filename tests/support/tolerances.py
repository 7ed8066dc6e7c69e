"""Validators for queries that return estimates, predictions or one of several valid results.

Each takes the input tables and the query's result rows, and returns any metrics it computes.
"""

from __future__ import annotations

from collections import Counter
from statistics import mean, median

import numpy as np

from tests.support.archive_model import lcs_length, split_lines
from tests.support.expected import Inputs
from tests.support.lineage_model import Line, group_by, get_tagged_commits

# Minimum test set size for a meaningful comparison with the baseline.
MIN_TEST_LINES = 100


def _assign_split(line: Line, is_labelled: object) -> str:
    return ("train" if line.row_no % 5 else "test") if is_labelled else "unlabelled"


def _assert_close(estimate: int, values: set) -> None:
    exact = len(values - {None})
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def approx_target_cardinality(inputs: Inputs, rows: list[tuple]) -> None:
    groups = group_by(inputs.lines, lambda line: (False, line.target)) | {
        (True, None): inputs.lines
    }
    assert Counter(row[:2] for row in rows) == Counter(groups.keys())
    for is_total, target, n_rows, *estimates in rows:
        lines = groups[is_total, target]
        assert n_rows == len(lines)
        for column, estimate in zip(("reference", "based_on", "author"), estimates):
            _assert_close(estimate, {getattr(line, column) for line in lines})


def approx_release_gaps(inputs: Inputs, rows: list[tuple]) -> None:
    dated_rows = (
        row for row in inputs.registry.rows if row.parent and row.day and row.parent.day
    )
    groups = group_by(dated_rows, lambda row: (row.source, row.created_on.year))
    assert Counter(row[:2] for row in rows) == Counter(groups.keys())
    for source, year, n_gaps, *quantiles in rows:
        gaps = sorted(row.day - row.parent.day for row in groups[source, year])
        assert n_gaps == len(gaps) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [rank for rank, gap in enumerate(gaps, 1) if gap == value]
            assert any(
                abs(rank - probability * n_gaps) <= 0.01 * n_gaps + 1 for rank in ranks
            )


def approx_frequent_predecessors(inputs: Inputs, rows: list[tuple]) -> None:
    counts = Counter(line.based_on for line in inputs.lines if line.based_on)
    tolerance = 0.001 * counts.total()
    assert {value for value, n in counts.items() if n >= 2 * tolerance} <= {
        row[0] for row in rows
    }
    for based_on, estimate, is_version in rows:
        assert counts[based_on] >= tolerance >= abs(estimate - counts[based_on])
        assert is_version == (based_on in inputs.references)


def approx_repository_size(inputs: Inputs, rows: list[tuple]) -> None:
    runs = group_by(
        (commit for commit in inputs.commits if commit.tree), lambda commit: commit.run
    )
    assert sorted(row[0] for row in rows) == sorted(runs)
    for run, n_files, n_contents, n_paths in rows:
        files = [item for commit in runs[run] for item in commit.tree.items()]
        assert n_files == len(files)
        _assert_close(n_paths, {path for path, _ in files})
        _assert_close(n_contents, {data for _, data in files})


def closest_archive(inputs: Inputs, rows: list[tuple]) -> float:
    contents = {a.path: set(a.tree.values()) - {b""} for a in inputs.sound_archives}
    assert sorted(row[0] for row in rows) == sorted(
        path for path in contents if contents[path]
    )
    postings = ((data, n) for n, row in enumerate(rows) for data in contents[row[0]])
    inverted_index = {
        data: np.array([n for _, n in group])
        for data, group in group_by(postings, lambda posting: posting[0]).items()
    }
    sizes = np.array([len(contents[row[0]]) for row in rows])
    hits = [True]
    for n, (archive, closest, similarity) in enumerate(rows):
        blobs = contents[archive]
        overlaps = np.bincount(
            np.concatenate([inverted_index[data] for data in blobs]),
            minlength=len(rows),
        )
        overlaps[n] = 0
        max_jaccard = (overlaps / (sizes + len(blobs) - overlaps)).max()
        if closest is None:
            assert similarity is None
        else:
            assert closest != archive
            assert (
                similarity
                == len(blobs & contents[closest]) / len(blobs | contents[closest])
                >= 0.5
            )
        assert max_jaccard < 1 or similarity == 1
        if max_jaccard >= 0.6:
            hits.append(bool((similarity or 0) >= max_jaccard - 0.1))
    assert mean(hits) >= 0.95
    return mean(hits)


def line_blame(inputs: Inputs, rows: list[tuple]) -> None:
    """Check that each line's commit changed the file and that every version since contains the line.

    Any longest common subsequence is a valid alignment, but the latest change must not be blamed
    for more lines than a minimal diff adds.
    """
    blame_by_file = group_by(sorted(rows), lambda row: row[:2])
    for head in (branch[-1] for branch in inputs.branches if branch[0].on_trunk):
        trunk = head.lineage()[::-1]
        for path, data in head.tree.items():
            lines = [] if 0 in data else split_lines(data)
            blame_rows = blame_by_file.pop((head.run, path), [])
            assert [row[2] for row in blame_rows] == list(range(1, len(lines) + 1))
            versions = [commit.tree.get(path) for commit in trunk]
            change_seqs = [
                seq
                for seq in range(1, len(trunk))
                if versions[seq] != versions[seq - 1]
            ]
            lines_by_seq = {seq: set(split_lines(versions[seq])) for seq in change_seqs}
            for line, (*_, text, seq, reference, author_name) in zip(lines, blame_rows):
                stripped = (
                    line[:-1].removesuffix(b"\r") if line.endswith(b"\n") else line
                )
                assert text in (
                    stripped.decode(errors="replace"),
                    stripped.decode("latin-1"),
                )
                assert (reference, author_name) == (
                    trunk[seq].reference,
                    trunk[seq].texts[0],
                )
                assert seq in change_seqs and all(
                    line in lines_by_seq[n] for n in change_seqs if n >= seq
                )
            previous = versions[change_seqs[-1] - 1] or b""
            n_unchanged = (
                0 if 0 in previous else lcs_length(split_lines(previous), lines)
            )
            assert sum(row[4] < change_seqs[-1] for row in blame_rows) == n_unchanged
    assert not blame_by_file


def export_import_streams(inputs: Inputs, rows: list[tuple]) -> None:
    runs = group_by(inputs.commits, lambda commit: commit.run)
    assert sorted(row[0] for row in rows) == sorted(runs)
    assert len({row[1] for row in rows}) == len(rows)
    for run, _, *counts, n_bytes in rows:
        commits = runs[run]
        contents = {data for commit in commits for data in commit.tree.values()}
        n_edits = sum(len(inputs.changes(commit)) for commit in commits[1:])
        assert counts == [
            len(commits),
            len(get_tagged_commits(commits)),
            len(contents),
            n_edits,
        ]
        assert n_bytes > sum(map(len, contents))


def predict_target(inputs: Inputs, rows: list[tuple]) -> tuple | None:
    results = {row[:2]: row[2:] for row in rows}
    assert len(results) == len(rows) == len(inputs.lines)
    for line in inputs.lines:
        split, label, score, predicted = results[line.key]
        assert (split, label) == (
            _assign_split(line, line.target),
            line.selected if line.target else None,
        )
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    splits = group_by(inputs.lines, lambda line: results[line.key][0])
    if len(splits.get("test", ())) < MIN_TEST_LINES:
        return None
    label_counts = Counter((line.hardware, line.selected) for line in splits["train"])
    accuracy = mean(results[line.key][3] == line.selected for line in splits["test"])
    baseline = mean(
        (label_counts[line.hardware, True] >= label_counts[line.hardware, False])
        == line.selected
        for line in splits["test"]
    )
    assert accuracy >= baseline - 0.02
    return accuracy, baseline


def predict_creation_day(inputs: Inputs, rows: list[tuple]) -> tuple | None:
    results = {row[:2]: row[2:] for row in rows}
    assert len(results) == len(rows) == len(inputs.lines)
    for line in inputs.lines:
        split, known_day, predicted_day = results[line.key]
        assert (split, known_day) == (_assign_split(line, line.day), line.day)
        assert 25569 <= predicted_day <= 73050
    splits = group_by(inputs.lines, lambda line: results[line.key][0])
    if len(splits.get("test", ())) < MIN_TEST_LINES:
        return None
    median_day = median(line.day for line in splits["train"])
    mae = mean(abs(results[line.key][2] - line.day) for line in splits["test"])
    baseline = mean(abs(median_day - line.day) for line in splits["test"])
    assert mae <= baseline / 2
    return mae, baseline


def predict_predecessor(inputs: Inputs, rows: list[tuple]) -> tuple | None:
    results = {row[:2]: row[2:] for row in rows}
    assert len(results) == len(rows)
    code_lines = (
        line for line in inputs.lines if line.source != "study" and line.software_pn
    )
    hits = []
    for lines in group_by(
        code_lines, lambda line: (line.source, line.software_pn)
    ).values():
        candidates = {}
        for line in sorted(lines, key=lambda line: line.row_no):
            candidates.pop(line.reference, None)
            if candidates:
                reference, split, predicted = results.pop(line.key)
                assert split == _assign_split(line, line.based_on in candidates)
                assert reference == line.reference and predicted in candidates
                if split == "test":
                    latest = next(reversed(candidates))
                    hits.append((predicted == line.based_on, latest == line.based_on))
            candidates[line.reference] = None
    assert not results
    if len(hits) < MIN_TEST_LINES:
        return None
    accuracy, baseline = map(mean, zip(*hits))
    assert accuracy >= baseline - 0.01
    return accuracy, baseline
