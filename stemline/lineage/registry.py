"""The registry: the export lines of the selected targets, numbered and sorted newest first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stemline.functions.dates import plausible_serial
from stemline.operators.ordering import add_row_numbers
from stemline.operators.parcels import join_by_partition, plan_partitions
from stemline.sources.tables import KEY_PARTS, LINE_KEY, SOURCES

# The machine line to migrate by default.
DEFAULT_TARGET_PATTERN = "SD CT"

DATE_ORDERS = ("text", "numeric")

# The minimal columns needed to sort and link versions. The others are several times larger.
LINKING_COLUMNS = (*LINE_KEY, "reference", "based_on", "creation_date")


def is_selected(pattern: str = DEFAULT_TARGET_PATTERN) -> Column:
    """Return whether ``target`` contains a match for the regex, or null if ``target`` is null."""
    return F.col("target").rlike(pattern)


def select_versions(
    lines: DataFrame, pattern: str = DEFAULT_TARGET_PATTERN
) -> DataFrame:
    """Filter lines to the selected targets and convert them to registry rows."""
    return as_versions(lines.filter(is_selected(pattern)))


def as_versions(lines: DataFrame) -> DataFrame:
    """Replace the reference's component columns with their hash, ``key_digest``.

    The hash lets a later export register as a change even if only their formatting differs.
    """
    key_json = F.to_json(F.struct(*KEY_PARTS))
    return lines.withColumn("key_digest", F.xxhash64(key_json)).drop(*KEY_PARTS)


def distinct_references(lines: DataFrame) -> DataFrame:
    return lines.select("reference").filter("reference IS NOT NULL").distinct()


def export_order() -> list[Column]:
    sources = ", ".join(f"'{source}'" for source in SOURCES)
    return [F.expr(f"array_position(array({sources}), source)"), F.col("row_no")]


def newest_first(date_order: str = "text") -> list[Column]:
    """Return the registry sort order: date descending, nulls last, ties in export order.

    "text" compares raw ``creation_date`` strings, so '9999' and 'TBD' sort as recent dates.
    "numeric" compares plausible date serials numerically and treats all other values as null.
    """
    return [_sort_date(date_order).desc_nulls_last(), *export_order()]


def _sort_date(date_order: str) -> Column:
    if date_order not in DATE_ORDERS:
        raise ValueError(f"date_order must be one of {DATE_ORDERS}, not {date_order!r}")
    if date_order == "text":
        return F.col("creation_date")
    # Grouping by a floating-point key adds a shuffle. This decimal type preserves every digit.
    return plausible_serial().cast("decimal(38, 20)")


def with_ids(versions: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``id``: the zero-based row number in export order, restarting in each ``scope``."""
    return add_row_numbers(versions, export_order(), "id", within=scope)


def with_positions(
    versions: DataFrame, scope: Sequence[str] = (), date_order: str = "text"
) -> DataFrame:
    """Add ``pos``: the zero-based row number, newest first.

    Numbering does not restart per ``scope``, so ``pos`` is unique across registries.
    """
    return add_row_numbers(versions, [*scope, *newest_first(date_order)], "pos")


def build_numbered_keys(
    versions: DataFrame, scope: Sequence[str] = (), date_order: str = "text"
) -> DataFrame:
    """Select the :data:`LINKING_COLUMNS` and add ``id`` and ``pos``."""
    keys = versions.select(*scope, *LINKING_COLUMNS)
    return with_positions(with_ids(keys, scope), scope, date_order)


def join_numbered_keys(
    versions: DataFrame, keys: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join the numbered ``keys`` back to the full rows in ``versions``."""
    index_columns = [name for name in keys.columns if name not in versions.columns]
    return versions.join(
        keys.select(*scope, *LINE_KEY, *index_columns), ["row_no", "source", *scope]
    )


def sort_merge_numbered_keys(
    versions: DataFrame,
    keys: DataFrame,
    scope: Sequence[str] = (),
    date_order: str = "text",
) -> DataFrame:
    """Join :func:`build_numbered_keys` output to the full rows and sort by ``pos`` in one shuffle.

    Both sides are range-partitioned on the registry sort order with the same bounds, then joined
    within each partition.
    """
    index_columns = [name for name in keys.columns if name not in versions.columns]
    line_key = ["row_no", "source", *scope]
    join_keys = [*line_key, "creation_date"]
    partition_size, n_partitions = plan_partitions(versions)
    bounds = _range_bounds(keys, partition_size, scope, date_order)
    full_rows = _with_range_partition_id(
        versions.dropna(subset=line_key), bounds, scope, date_order, n_partitions
    )
    key_rows = _with_range_partition_id(
        keys.select(*join_keys, *index_columns), bounds, scope, date_order, n_partitions
    )
    payload_columns = [f"`{name}`" for name in versions.drop(*line_key).columns]
    joined = join_by_partition(full_rows, key_rows, join_keys, n_partitions)
    return joined.select(
        *line_key, *payload_columns, *index_columns
    ).sortWithinPartitions("pos")


def _sort_key(scope: Sequence[str], date_order: str) -> Column:
    source_rank, row_no = export_order()
    return F.struct(
        *scope,
        _sort_date(date_order).alias("date"),
        source_rank.alias("export"),
        row_no,
    )


def _range_bounds(
    keys: DataFrame, partition_size: int, scope: Sequence[str], date_order: str
) -> Column:
    """Return an array of the starting sort keys of all range partitions except the first."""
    boundary_rows = keys.filter(f"pos > 0 AND pos % {partition_size} = 0")
    bounds = boundary_rows.select("pos", _sort_key(scope, date_order).alias("key"))
    bounds_json = ",".join(
        key for _, key in sorted(bounds.select("pos", F.to_json("key")).collect())
    )
    return F.from_json(
        F.lit(f"[{bounds_json}]"), ArrayType(bounds.schema["key"].dataType)
    )


def _with_range_partition_id(
    df: DataFrame,
    bounds: Column,
    scope: Sequence[str],
    date_order: str,
    n_partitions: int,
) -> DataFrame:
    """Add ``_part``: the number of ``bounds`` at or before the row, found by binary search."""
    fields = [*scope, "date", "export", "row_no"]
    sort_key = F.col("_sort_key")
    df = df.withColumns({"_sort_key": _sort_key(scope, date_order), "_part": F.lit(0)})
    for bit in reversed(range((n_partitions - 1).bit_length())):
        candidate_id = F.col("_part") + (1 << bit)
        bound = F.get(bounds, candidate_id - 1)
        # Swap the date operands because dates sort in descending order.
        lhs = F.struct(
            *[
                (bound if name == "date" else sort_key)[name].alias(name)
                for name in fields
            ]
        )
        rhs = F.struct(
            *[
                (sort_key if name == "date" else bound)[name].alias(name)
                for name in fields
            ]
        )
        meets_bound = (candidate_id < n_partitions) & (lhs >= rhs)
        df = df.withColumn(
            "_part", F.when(meets_bound, candidate_id).otherwise(F.col("_part"))
        )
    return df.drop("_sort_key")
