"""Line-level diff statistics and blame. Each distinct pair of contents is diffed only once."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.functions import lines
from stemline.history.commits import COMMIT_KEY
from stemline.operators.decoding import decode_rows
from stemline.operators.joins import join_dimension
from stemline.operators.ordering import add_row_numbers
from stemline.runtime.scratch import materialize, materialize_and_measure

# Number of file revisions merged per group at each level of the tree reduction.
FAN_IN = 256

_ALL_LINES = 2**31 - 1
_RUNS_SCHEMA = "runs array<struct<n_lines: int, origin: int, node: bigint>>"
_FILE_KEY = ["run", "rel_path"]
_PAIR_KEY = ["old_sha256", "new_sha256"]
_PAIR_SCHEMA = "old_sha256 binary, new_sha256 binary"


def _digests_to_binary(df: DataFrame, *digest_columns: str) -> DataFrame:
    """Convert hex digests to binary to halve their size, as they dominate the shuffle volume."""
    return df.withColumns({name: F.unhex(name) for name in digest_columns})


def _select_text_contents(contents: DataFrame) -> DataFrame:
    """Select text contents (no NUL bytes) and add their line count as ``n_lines``."""
    newline_count_sql = (
        r"length(content) - length(replace(decode(content, 'ISO-8859-1'), '\n'))"
    )
    unterminated_line_sql = "int(length(content) > 0 AND NOT endswith(content, X'0A'))"
    return (
        _digests_to_binary(contents, "sha256")
        .filter("NOT contains(content, X'00')")
        .selectExpr(
            "sha256",
            "content",
            f"{newline_count_sql} + {unterminated_line_sql} AS n_lines",
        )
    )


def _get_modified_text_pairs(changes: DataFrame, texts: DataFrame) -> DataFrame:
    pairs = changes.filter("change_type = 'modified'").select(*_PAIR_KEY).distinct()
    for side in ("old", "new"):
        content = texts.selectExpr(f"sha256 AS {side}_sha256", f"content AS {side}")
        pairs = join_dimension(pairs, content, [f"{side}_sha256"], "inner")
    return pairs.select(*_PAIR_KEY, "old", "new")


def _count_common_lines_per_pair(pairs: Iterator[tuple]) -> Iterator[dict]:
    for old_sha256, new_sha256, old, new in pairs:
        n_common = lines.count_common_lines(
            lines.split_lines(old), lines.split_lines(new)
        )
        yield {"old_sha256": old_sha256, "new_sha256": new_sha256, "n_common": n_common}


def _align_lines(pairs: Iterator[tuple]) -> Iterator[dict]:
    for old_sha256, new_sha256, old, new in pairs:
        line_runs = lines.run_length_encode(
            lines.find_line_origins(lines.split_lines(old), lines.split_lines(new))
        )
        yield {"old_sha256": old_sha256, "new_sha256": new_sha256, "runs": line_runs}


def compute_line_stats(
    commits: DataFrame, changes: DataFrame, contents: DataFrame
) -> DataFrame:
    """Count changed files, changed binary files, and lines added and removed per commit."""
    changes = materialize(_digests_to_binary(changes, *_PAIR_KEY))
    texts = materialize(_select_text_contents(contents))
    common_counts = decode_rows(
        _get_modified_text_pairs(changes, texts),
        _count_common_lines_per_pair,
        f"{_PAIR_SCHEMA}, n_common int",
    )
    file_stats = join_dimension(changes, common_counts, _PAIR_KEY)
    for side in ("old", "new"):
        line_counts = texts.selectExpr(f"sha256 AS {side}_sha256", "n_lines")
        file_stats = join_dimension(
            file_stats, line_counts, [f"{side}_sha256"]
        ).selectExpr(
            "* EXCEPT (n_lines)",
            f"if({side}_sha256 IS NULL, 0, n_lines) - coalesce(n_common, 0) AS only_{side}",
        )
    is_binary = "only_old IS NULL OR only_new IS NULL"
    commit_stats = file_stats.groupBy(*COMMIT_KEY).agg(
        F.expr("count(*) AS n_changed"),
        F.expr(f"count_if({is_binary}) AS n_binary"),
        F.expr(f"sum(if({is_binary}, 0, only_new)) AS lines_added"),
        F.expr(f"sum(if({is_binary}, 0, only_old)) AS lines_removed"),
    )
    version_commits = commits.filter("commit_seq > 0").select(*COMMIT_KEY)
    return version_commits.join(commit_stats, COMMIT_KEY, "left").fillna(0)


def blame(changes: DataFrame, contents: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Attribute each ``line`` of each text file at a head to the commit ``node`` that added it.

    ``changes`` must cover a single linear history per run, such as the trunk.

    Each revision is encoded as runs of added or retained lines. These diffs compose, so they are
    merged by tree reduction and no single task has to replay a file's entire history. Renames are
    not followed, and binary files produce no rows.
    """
    revisions = add_row_numbers(
        _digests_to_binary(changes, *_PAIR_KEY),
        ["commit_seq"],
        "revision",
        within=_FILE_KEY,
    )
    revisions = materialize(revisions.drop("commit_seq"))
    digests = revisions.select(
        F.explode(F.array_compact(F.array(*_PAIR_KEY))).alias("digest")
    )
    distinct_digests = digests.selectExpr("lower(hex(digest)) AS sha256").distinct()
    texts = materialize(
        _select_text_contents(contents.join(distinct_digests, "sha256", "left_semi"))
    )
    alignments = decode_rows(
        _get_modified_text_pairs(revisions, texts),
        _align_lines,
        f"{_PAIR_SCHEMA}, {_RUNS_SCHEMA}",
    )
    full_rewrite_sql = (
        f"array(struct({_ALL_LINES} AS n_lines, int(NULL) AS origin, node))"
    )
    attributed_run_sql = (
        "struct(r.n_lines, r.origin, if(r.origin IS NULL, node, NULL) AS node)"
    )
    diffs, metrics = materialize_and_measure(
        join_dimension(revisions, alignments, _PAIR_KEY).selectExpr(
            *_FILE_KEY,
            "revision",
            "new_sha256 AS sha256",
            f"coalesce(transform(runs, r -> {attributed_run_sql}), {full_rewrite_sql}) AS runs",
        ),
        last="coalesce(max(revision), 0)",
    )
    max_revision = metrics["last"]
    while max_revision:
        grouped_diffs = diffs.selectExpr("*", f"revision div {fan_in} AS span")
        sorted_diffs = grouped_diffs.repartition(
            *_FILE_KEY, "span"
        ).sortWithinPartitions(*_FILE_KEY, "revision")
        diffs = materialize(
            decode_rows(
                sorted_diffs, _compose_revisions, diffs.schema.toNullable().toDDL()
            )
        )
        max_revision //= fan_in

    line_nodes_sql = (
        "transform(runs, r -> array_repeat(r.node, least(r.n_lines, n_lines)))"
    )
    charset_sql = "if(is_valid_utf8(string(content)), 'UTF-8', 'ISO-8859-1')"
    return (
        join_dimension(diffs, texts, ["sha256"], "inner")
        .selectExpr(
            *_FILE_KEY,
            rf"slice(split(decode(content, {charset_sql}), '\r?\n'), 1, n_lines) AS line",
            f"flatten({line_nodes_sql}) AS node",
        )
        .selectExpr(*_FILE_KEY, "posexplode(arrays_zip(line, node)) AS (place, blamed)")
        .selectExpr(*_FILE_KEY, "place + 1 AS line_no", "blamed.*")
    )


def _compose_revisions(revisions: Iterator[tuple]) -> Iterator[dict]:
    for (run, rel_path, span), group in groupby(revisions, key=itemgetter(0, 1, -1)):
        composed_runs = None
        for *_, sha256, raw_runs, _ in group:
            line_runs = [lines.LineRun(**fields) for fields in raw_runs]
            composed_runs = (
                line_runs
                if composed_runs is None
                else list(lines.compose_runs(composed_runs, line_runs))
            )
        yield {
            "run": run,
            "rel_path": rel_path,
            "revision": span,
            "sha256": sha256,
            "runs": composed_runs,
        }
