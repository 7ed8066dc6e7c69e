"""Apply a file decoder to the rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 2_000
BATCH_BYTES = 32 << 20

Decoder = Callable[[Iterator[tuple]], Iterable[Mapping[str, Any]]]


def decode_rows(df: DataFrame, decoder: Decoder, schema: str) -> DataFrame:
    """Pass each partition's rows to ``decoder`` as tuples and return the records it yields.

    Input arrives in Arrow batches but is converted to Python objects one row at a time. Output is
    emitted in bounded batches, because a decoded partition may far exceed a worker's memory.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            tuple(value.as_py() for value in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        buffer, buffer_bytes = [], 0
        for record in decoder(rows):
            buffer.append(record)
            buffer_bytes += sum(
                len(value) for value in record.values() if isinstance(value, bytes)
            )
            if len(buffer) >= BATCH_ROWS or buffer_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(decode_partition, output_schema)
