"""First migration stage: build and store version chains from exports or workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stemline.lineage.graph import Lineage, cluster_by_family, summarize_families
from stemline.lineage.links import build_successor_rows
from stemline.lineage.registry import (
    DEFAULT_TARGET_PATTERN,
    LINKING_COLUMNS,
    as_versions,
    build_numbered_keys,
    select_versions,
    sort_merge_numbered_keys,
)
from stemline.lineage.updates import memberships
from stemline.operators.joins import broadcast_if_small
from stemline.plans.replay import clear_histories
from stemline.runtime.parallel import run_concurrently
from stemline.runtime.scratch import materialize
from stemline.sinks.csv_files import (
    LINES_PER_FILE,
    line_numbers,
    build_workbook_records,
    write_base_references,
    write_workbooks,
)
from stemline.sinks.store import Release, Store
from stemline.sources import sheets
from stemline.sources.sheets import STANDARD_LAYOUT, SheetLayout

# Tables derived from the registry, which become stale when it is rebuilt.
_DERIVED_TABLES = (
    "relation",
    "chains",
    "base_references",
    "endless_tips",
    "memberships",
    "applied_updates",
)


def store_registry(
    lines: DataFrame,
    store: Store,
    target_pattern: str = DEFAULT_TARGET_PATTERN,
    date_order: str = "text",
) -> None:
    """Publish only the numbered and sorted ``registry`` table from the unioned export lines."""
    versions = select_versions(lines, target_pattern)
    keys = build_numbered_keys(versions, date_order=date_order)
    with store.release() as release:
        _reset_release(release, date_order, target_pattern)
        release.replace(
            "registry", sort_merge_numbered_keys(versions, keys, date_order=date_order)
        )


def prepare(
    lines: DataFrame,
    store: Store,
    target_pattern: str = DEFAULT_TARGET_PATTERN,
    date_order: str = "text",
    expect_updates: bool = False,
) -> None:
    """Publish the registry, relation, chains and base references, overwriting earlier output.

    Tips whose ancestry contains a cycle are written to ``endless_tips``. ``expect_updates`` also
    precomputes each row's family in ``memberships``; otherwise the first update has to compute it.
    """
    with store.release() as release:
        _reset_release(release, date_order, target_pattern)
        lineage = _link_and_write_versions(
            release, select_versions(lines, target_pattern), date_order
        )
        if expect_updates:
            release.replace("memberships", memberships(lineage))


def prepare_per_target(
    lines: DataFrame, store: Store, date_order: str = "text"
) -> None:
    """Prepare each target as a separate registry; the tables can be filtered by ``target``."""
    with store.release() as release:
        _reset_release(release, date_order)
        _link_and_write_versions(
            release,
            as_versions(lines.filter("target IS NOT NULL")),
            date_order,
            ["target"],
        )


def prepare_deliveries(
    sheet_rows: DataFrame,
    store: Store,
    target_pattern: str = DEFAULT_TARGET_PATTERN,
    date_order: str = "text",
    layout: SheetLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Prepare each delivery of three workbooks as a separate registry.

    Deliveries that fail header validation are listed in ``quarantine`` and do not block the rest.
    Returns the export lines of the valid deliveries, regardless of target.
    """
    header_checks = materialize(sheets.validate_headers(sheet_rows, layout))
    lines = sheets.extract_export_lines(sheet_rows, header_checks, layout)
    versions = materialize(select_versions(lines, target_pattern))
    failed_checks = header_checks.filter("status != 'ok'").withColumnRenamed(
        "status", "reason"
    )
    with store.release() as release:
        _reset_release(release, date_order)
        _link_and_write_versions(release, versions, date_order, ["delivery_id"])
        release.replace("quarantine", failed_checks)
    return lines


def convert_workbooks(
    sheet_rows: DataFrame,
    store: Store,
    layout: SheetLayout = STANDARD_LAYOUT,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Publish each workbook as CSV under ``workbooks``, with its own header and no extra columns.

    Each record's original sheet line number is stored in the ``workbook_lines`` table.
    """
    records = build_workbook_records(sheet_rows, layout, lines_per_file)
    with store.release() as release:
        release.replace_files(
            "workbooks", lambda path: write_workbooks(records, path, layout)
        )
        release.replace("workbook_lines", line_numbers(records))


def load_converted_workbooks(
    store: Store, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Read the output of :func:`convert_workbooks` as input for :func:`prepare_deliveries`."""
    (folder,) = store.locations("workbooks")
    return sheets.read_converted_workbooks(folder, store.read("workbook_lines"), layout)


def _reset_release(
    release: Release, date_order: str, target_pattern: str | None = None
) -> None:
    """Drop the derived tables and histories, and record the new settings.

    Later updates are filtered by ``target_pattern``; without one the store accepts no updates.
    """
    release.withdraw(*_DERIVED_TABLES)
    release.note("target_pattern", target_pattern)
    release.note("date_order", date_order)
    clear_histories(release)


def _link_and_write_versions(
    release: Release, versions: DataFrame, date_order: str, scope: Sequence[str] = ()
) -> Lineage:
    """Build the lineage and write the registry and its derived tables.

    Only the keys are numbered and linked. The full rows are sorted and written concurrently.
    """
    release.note("scope", list(scope))
    keys = build_numbered_keys(versions, scope, date_order)
    sorted_rows = sort_merge_numbered_keys(versions, keys, scope, date_order)

    def build_chains() -> tuple[Lineage, DataFrame]:
        lineage = Lineage(keys, scope, without=("id", "based_on", "creation_date"))
        return lineage, lineage.chains

    (lineage, chains), registry = run_concurrently(
        keys.sparkSession,
        build_chains,
        lambda: release.replace_now("registry", sorted_rows),
    )
    members = lineage.members(chains, registry)
    families = summarize_families(chains, scope)
    release.replace("chains", cluster_by_family(members, scope))
    release.replace("relation", build_successor_rows(keys, scope))
    cyclic_tips = keys.join(
        broadcast_if_small(lineage.endless_tips().select("pos")), "pos", "left_semi"
    )
    release.replace(
        "endless_tips", cyclic_tips.select("pos", *scope, "id", *LINKING_COLUMNS)
    )
    release.replace_files(
        "base_references",
        lambda path: write_base_references(families, path, scope=scope),
    )
    return lineage
