"""Joins that shuffle rows as compressed columnar blocks.

A row of many short strings takes about four times as much space in a shuffle as in a Parquet file.
Each task therefore serializes its rows into Parquet blocks by target partition, Spark shuffles the
blocks, and the receiving task joins them. A partition must fit in a task's memory;
:func:`plan_partitions` sizes partitions accordingly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PART_BYTES = 24 << 20
MIN_PARTITION_ROWS = 4_096
SHARE_ROWS = 400_000
PARCEL_ROWS = 65_536
BUFFER_BYTES = 32 << 20
BATCH_BYTES = 4 << 20


def plan_partitions(rows: DataFrame) -> tuple[int, int]:
    """Return the rows per partition and the number of partitions. This scans ``rows`` once."""
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{4 * len(rows.columns)}L", *string_sizes])
    n_rows, avg_row_bytes = rows.selectExpr(
        "count(*)", f"coalesce(avg({row_bytes}), 1)"
    ).first()
    rows_per_core = math.ceil(
        n_rows / rows.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_partition = min(
        max(rows_per_core, MIN_PARTITION_ROWS), math.ceil(PART_BYTES / avg_row_bytes)
    )
    return rows_per_partition, max(math.ceil(n_rows / rows_per_partition), 1)


def join_by_partition(
    left: DataFrame, right: DataFrame, on: Sequence[str], n_partitions: int
) -> DataFrame:
    """Run a null-safe inner join, placing rows with ``_part`` = ``n`` in output partition ``n``.

    Both sides must have a partition ID column ``_part`` that is determined by the keys in ``on``.
    """
    blocks = _serialize_partitions(left, "_left").unionByName(
        _serialize_partitions(right, "_right"), allowMissingColumns=True
    )
    schemas = [side.drop("_part").schema for side in (left, right)]
    return _join_serialized_blocks(
        _group_blocks_by_partition(blocks, n_partitions), *schemas, on
    )


def join_on_row_number(
    facts: DataFrame, rows: DataFrame, number: str, n_facts: int
) -> DataFrame:
    """Inner join about ``n_facts`` narrow ``facts`` to materialized ``rows`` numbered from 0.

    Each partition is a range of row numbers. A range referenced by many facts is salted, with its
    rows replicated for each salt value, so that a hot key is spread across tasks.
    """
    rows_per_partition, n_partitions = plan_partitions(rows)
    range_id = F.expr(f"{number} div {rows_per_partition} % {n_partitions}")
    salt_counts = facts.groupBy(range_id.alias("_range")).agg(
        F.expr(f"ceil(count(*) / {SHARE_ROWS}) AS _n_shares")
    )

    def build_salted_blocks(df: DataFrame, salt: Column, side: str) -> DataFrame:
        salted = df.join(
            F.broadcast(salt_counts), range_id == F.col("_range")
        ).withColumn("_share", salt)
        with_partition_id = salted.withColumn(
            "_part", F.expr(f"_range + _share * {n_partitions}")
        )
        blocks = _serialize_partitions(
            with_partition_id.drop("_range", "_n_shares", "_share"), side
        )
        # The + 1 makes the task count coprime with n_partitions, so a range's salts reach all tasks.
        return _group_blocks_by_partition(
            blocks, n_partitions * math.ceil(n_facts / n_partitions / SHARE_ROWS) + 1
        )

    fact_blocks = build_salted_blocks(
        facts, F.pmod(F.xxhash64(*facts.columns), "_n_shares"), "_left"
    )
    lookup_blocks = build_salted_blocks(
        rows, F.expr("explode(sequence(0, _n_shares - 1))"), "_right"
    )
    paired_blocks = fact_blocks.join(lookup_blocks.hint("merge"), "_part")
    return _join_serialized_blocks(paired_blocks, facts.schema, rows.schema, [number])


def _serialize_partitions(df: DataFrame, side: str) -> DataFrame:
    """Serialize rows into Parquet blocks in the column ``side``, each tagged with its ``_part``."""
    data_cols = [f"`{name}` AS c{n}" for n, name in enumerate(df.drop("_part").columns)]
    projected = df.selectExpr("int(_part) AS _part", *data_cols)
    return projected.mapInArrow(
        partial(_serialize_batches, side), f"_part int, {side} binary"
    )


def _group_blocks_by_partition(blocks: DataFrame, n_tasks: int) -> DataFrame:
    block_lists = [
        F.collect_list(side).alias(side) for side in blocks.drop("_part").columns
    ]
    return blocks.repartitionById(n_tasks, "_part").groupBy("_part").agg(*block_lists)


def _join_serialized_blocks(
    parts: DataFrame, left: StructType, right: StructType, on: Sequence[str]
) -> DataFrame:
    left, right = left.toNullable(), right.toNullable()
    non_key_fields = [field for field in (*left, *right) if field.name not in on]
    output_schema = StructType([*(left[name] for name in on), *non_key_fields])
    join_fn = partial(
        _join_batches, *map(to_arrow_schema, (left, right, output_schema)), list(on)
    )
    return parts.select("_left", "_right").mapInArrow(join_fn, output_schema)


def _serialize_batches(
    side: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        partition_ids, payload = batch["_part"].to_numpy(), batch.drop_columns("_part")
        sort_indices = np.argsort(partition_ids, kind="stable")
        partition_starts = np.flatnonzero(np.diff(partition_ids[sort_indices])) + 1
        split_points = np.union1d(
            partition_starts, np.arange(PARCEL_ROWS, len(sort_indices), PARCEL_ROWS)
        )
        block_indices = np.split(sort_indices, split_points)
        yield pa.record_batch(
            {
                "_part": partition_ids[[indices[0] for indices in block_indices]],
                side: [
                    _to_parquet_bytes(payload.take(indices))
                    for indices in block_indices
                ],
            }
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= BUFFER_BYTES:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffer_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _to_parquet_bytes(rows: pa.RecordBatch) -> bytes:
    encodings = {}
    for name, column in zip(rows.column_names, rows.columns):
        if pa.types.is_integer(column.type):
            encodings[name] = "BYTE_STREAM_SPLIT"
        elif pa.types.is_string(column.type) and _is_high_cardinality(
            column[:MIN_PARTITION_ROWS]
        ):
            encodings[name] = "DELTA_LENGTH_BYTE_ARRAY"
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(rows),
        sink,
        compression="zstd",
        column_encoding=encodings,
        use_dictionary=[name for name in rows.column_names if name not in encodings],
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _is_high_cardinality(values: pa.Array) -> bool:
    return 2 * len(values.unique()) > len(values)


def _deserialize_blocks(blocks: pa.ListScalar, schema: pa.Schema) -> pa.Table:
    tables = [
        pq.ParquetFile(block.as_buffer()).read(use_threads=False) for block in blocks
    ]
    return (
        pa.concat_tables(tables)
        .rename_columns(schema.names)
        .cast(schema)
        .combine_chunks()
    )


def _join_batches(
    left: pa.Schema,
    right: pa.Schema,
    joined: pa.Schema,
    on: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the matching row indices, then build the joined rows one small batch at a time."""
    for block_lists in (pair for batch in batches for pair in zip(*batch.columns)):
        if not all(map(len, block_lists)):
            continue
        left_table = _deserialize_blocks(block_lists[0], left)
        right_table = _deserialize_blocks(block_lists[1], right)
        left_indices, right_indices = _compute_join_indices(left_table, right_table, on)
        cumulative_bytes = np.cumsum(
            _estimate_row_bytes(left_table)[left_indices]
            + _estimate_row_bytes(right_table)[right_indices]
        )
        split_points = np.flatnonzero(np.diff(cumulative_bytes // BATCH_BYTES)) + 1
        for batch_indices in zip(
            np.split(left_indices, split_points), np.split(right_indices, split_points)
        ):
            sides = (
                left_table.take(batch_indices[0]),
                right_table.take(batch_indices[1]),
            )
            columns = {name: side[name] for side in sides for name in side.column_names}
            yield from pa.table(columns, joined).to_batches()


def _compute_join_indices(
    left: pa.Table, right: pa.Table, on: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    left_cols = {"_left": np.arange(len(left))}
    right_cols = {"_right": np.arange(len(right))}
    for name in on:
        key_values = pa.concat_arrays([*left[name].chunks, *right[name].chunks])
        codes = key_values.dictionary_encode(null_encoding="encode").indices
        left_cols[name], right_cols[name] = codes[: len(left)], codes[len(left) :]
    pairs = pa.table(left_cols).join(
        pa.table(right_cols), on, join_type="inner", use_threads=False
    )
    return pairs["_left"].to_numpy(), pairs["_right"].to_numpy()


def _estimate_row_bytes(rows: pa.Table) -> np.ndarray:
    string_cols = (column for column in rows.columns if pa.types.is_string(column.type))
    lengths = (
        pc.binary_length(column).fill_null(0).to_numpy() for column in string_cols
    )
    return sum(lengths, np.full(len(rows), 4 * rows.num_columns))
