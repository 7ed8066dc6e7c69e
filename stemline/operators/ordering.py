"""Row numbering and forward fill without a window over an entire table or group."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stemline.operators.joins import join_dimension
from stemline.runtime.scratch import materialize_and_measure

# monotonically_increasing_id() puts the row index in the low bits and the partition ID above them.
_INDEX_BITS = 33

FILL_BLOCK_ROWS = 8_192
CLUSTER_BLOCK_SIZE = 1_024
MIN_SORT_ROWS = 20_000


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, restarting for each ``within`` group.

    Rows are range-partitioned to spread large groups across tasks, then materialized with their
    index in the partition. Only one row count per partition is collected. ``order_by`` must have
    no ties and the ``within`` columns must be non-null.
    """
    sort_keys = [*within, *order_by]
    numbered = add_row_numbers_prepartitioned(
        df.repartitionByRange(*sort_keys), sort_keys, output_col, start
    )
    if not within:
        return numbered
    group_offsets = numbered.groupBy(*within).agg(
        F.expr(f"min({output_col}) AS _first")
    )
    return (
        join_dimension(numbered, group_offsets, within)
        .withColumn(output_col, F.expr(f"{output_col} - _first + {start}"))
        .drop("_first")
    )


def add_row_numbers_prepartitioned(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Like :func:`add_row_numbers`, for input that is already range-partitioned by ``order_by``."""
    partition_id = f"int(shiftright({output_col}, {_INDEX_BITS}))"
    materialized, metrics = materialize_and_measure(
        df.sortWithinPartitions(*order_by).withColumn(
            output_col, F.monotonically_increasing_id()
        ),
        is_split=f"max({partition_id}) > 0",
    )
    row_counts = (
        dict(materialized.groupBy(F.expr(partition_id)).count().collect())
        if metrics["is_split"]
        else {}
    )
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=start
    )
    offset = (
        f"from_json('{json.dumps(list(offsets))}', 'array<bigint>')[{partition_id}]"
    )
    return materialized.withColumn(
        output_col, F.expr(f"{offset} + {output_col} % {1 << _INDEX_BITS}")
    )


def forward_fill(
    df: DataFrame,
    column: str,
    within: Sequence[str],
    order_col: str,
    block_rows: int = FILL_BLOCK_ROWS,
) -> DataFrame:
    """Replace each null in ``column`` with the last preceding non-null value in its group.

    ``order_col`` holds a non-negative row number. Groups are split into blocks of ``block_rows``
    and filled in parallel; a window over one row per block carries values across block boundaries.
    """
    block_key = [*within, "_block"]
    blocks = df.selectExpr("*", f"{order_col} div {block_rows} AS _block")
    preceding_blocks_window = (
        Window.partitionBy(*within)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_values = (
        blocks.groupBy(*block_key)
        .agg(
            F.expr(
                f"max_by({column}, if({column} IS NULL, NULL, {order_col})) AS _last"
            )
        )
        .select(
            *block_key,
            F.last("_last", True).over(preceding_blocks_window).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    block_window = (
        Window.partitionBy(*block_key)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.join(carryover_values, block_key, "left")
        .withColumn(
            column, F.coalesce(F.last(column, True).over(block_window), "_carried")
        )
        .drop("_block", "_carried")
    )


def sort_by_row_number(df: DataFrame, column: str, n_rows: int) -> DataFrame:
    """Sort by consecutive zero-based row numbers. The range bounds are known, avoiding sampling."""
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(max_partitions, n_rows // MIN_SORT_ROWS + 1)
    partition_id = F.expr(f"int({column} div {n_rows // n_partitions + 1})")
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(column)


def cluster_rows(
    df: DataFrame, by: Sequence[str], sequence_cols: Sequence[str]
) -> DataFrame:
    """Cluster rows for data skipping, so that a filter on ``by`` skips most of each file.

    Rows with equal keys are colocated in blocks of consecutive ``sequence_cols`` values. Unlike
    directory partitioning, this gives evenly sized files regardless of skew, and unlike a global
    sort it does not evaluate the input twice.
    """
    block_ids = [
        F.expr(f"{column} div {CLUSTER_BLOCK_SIZE}") for column in sequence_cols
    ]
    return df.repartition(*by, *block_ids).sortWithinPartitions(*by, *sequence_cols)


def top_n_per_group(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n}").drop("_place")
